"""Nearest codes against a full comparison."""

import random

import numpy as np

from halyard.llm import code_search
from halyard.llm.code_search import SegmentIndex, nearest_codes, sign_code


def _expected(codes, queries, k):
    out = set()
    for q, c in queries:
        near = sorted((sum(a != b for a, b in zip(c, d)), i) for i, d in codes if i != q and d)
        out |= {(q, r + 1, i, d) for r, (d, i) in enumerate(near[:k])}
    return out


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(code_search, "SHARD_CODES", 1000)
    rng = random.Random(4)
    centres = [[rng.choice("01") for _ in range(40)] for _ in range(5)]
    flip = lambda c: "".join(b if rng.random() > 0.08 else rng.choice("01") for b in c)
    codes = [(i, flip(rng.choice(centres))) for i in range(2500)]
    codes += [(3000 + i, codes[0][1]) for i in range(30)] + [(4000, None)]
    df = spark.createDataFrame(codes, "id long, code string")
    queries = [c for c in codes if c[0] % 50 == 0 and c[1]]
    got = {tuple(r) for r in nearest_codes(df, df.where("id % 50 = 0"), 10).collect()}
    assert got == _expected(codes, queries, 10)


def test_few_codes_and_odd_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, -1.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0])], "id long, v array<double>")
    codes = df.select("id", sign_code("v").alias("code"))
    assert [r.code for r in codes.orderBy("id").collect()] == ["10", "11", None, None, None]
    assert sorted(map(tuple, nearest_codes(codes, codes).collect())) == [(0, 1, 1, 1), (1, 1, 0, 1)]
    assert nearest_codes(codes.where("id > 9"), codes).count() == 0


def test_searches_end_by_their_bound(spark, data_root):
    """Searches over the stored embeddings leave codes unread, and find what a full comparison finds."""
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    codes = vectors.select("vec_id", sign_code("embedding").alias("code")).dropna().toPandas()
    index, read = SegmentIndex(codes.vec_id.to_numpy(), codes.code), []
    for at in range(0, len(index.ids), 50):
        ids, distance = index.nearest(index.codes[at], 10, index.ids[at])
        full = np.bitwise_count(index.codes ^ index.codes[at]).sum(axis=1, dtype=int)
        want = sorted((d, i) for d, i in zip(full, index.ids) if i != index.ids[at])[:10]
        assert list(zip(distance, ids)) == want
        read.append(index.read)
    assert max(read) < len(codes) and np.mean(read) < 0.6 * len(codes)
