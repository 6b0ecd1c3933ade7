"""Groups of near copies against all pairs compared on small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import near_duplicates
from halyard.llm.near_duplicates import near_duplicate_groups, overlaps, spanning_pairs


def _expected(rows, percent=85):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for i, t in rows:
        w = (t or "").translate(lower).encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[:k]:
            x, y = sets[a], sets[b]
            if 100 * len(x & y) >= percent * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_groups_match_all_pairs(spark):
    """Made-up copies with one to five changed words, chains, exact copies and odd rows."""
    rng = random.Random(3)
    text = lambda n: [rng.choice("abcdefghijklmnop") * rng.randrange(1, 6) for _ in range(n)]
    rows = [None, "", "\t\n", "one", "ONE", "one two", "a b c d", "A b\tc d", "x " * 3000]
    base = text(150)
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz") * 7
        rows.append(" ".join(copy))
    chain = text(120)
    for k in range(12):
        chain = [*chain[2:], *text(2)]
        rows.append(" ".join(chain))
    rows += [" ".join(text(80)) for _ in range(20)]
    rows = [((i * 37) % 211, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"hub": F.lit(1), "size": F.lit(1)})
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(df).collect()}
    assert got == _expected(rows)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 20000])
def test_links_between_documents_that_are_not_near_the_hub(spark, monkeypatch, block):
    """Made-up pages with one long common part: only those with the shortest own part are near all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = []
    for site in range(8):
        common = [f"s{site}c{k}" for k in range(304)]
        for page in range(70):
            own = 22 if page % 35 == 7 else 28
            rows.append((len(rows), " ".join(common + [f"s{site}p{page}w{k}" for k in range(own)])))
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _expected(rows)


def test_overlaps_and_spanning_pairs():
    rng = np.random.default_rng(4)
    for top in (30, 400, 5000):
        x, y = ([np.unique(rng.integers(0, top, rng.integers(0, 60))) for _ in range(n)] for n in (40, 30))
        shared = overlaps(x, y)
        assert shared.tolist() == [[len(np.intersect1d(a, b)) for b in y] for a in x]
        near = shared > np.quantile(shared, 0.97)
        pairs = spanning_pairs(near)
        assert len(pairs) < 70 and all(near[p] for p in pairs)
        reach = lambda cells: _expected_roots([(a, 40 + b) for a, b in cells], 70)
        assert reach(pairs) == reach(np.argwhere(near).tolist())


def _expected_roots(pairs, n):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("rows", [[], [(4, None), (5, "")]])
def test_tables_without_words(spark, rows):
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(i, 0, i, True) for i, _ in rows]
