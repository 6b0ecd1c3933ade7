"""Group documents that are nearly the same.

Documents are compared as sets of word shingles. Many universal hash minima
per set, cut into bands, bring likely partners together; their signatures and
then their full sets are compared; the confirmed links are joined into groups
by alternating large-star and small-star steps. Where a band with many
documents is still in several groups after that, those are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.repeats import spread
from halyard.llm.words import by_portion, mix, split_words, stored, texts_of
from halyard.operators.filters import keep_rows

#: Bands with more documents than this are first linked through a hub instead of in pairs.
PAIRED_BAND = 24
#: Shingles in a block of documents that is compared with another block at once.
BLOCK_SHINGLES = 1 << 20
#: Bits that say which documents may be compared in full: 8 MB, whatever the input.
ASKED_BITS = 1 << 26


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle names per text; A-Z count as a-z.

    A text with fewer than ``width`` words has its whole sequence as one
    shingle; one without words has none.
    """
    words = split_words([(t or "").encode().lower() for t in texts])
    names, first = words.names(), words.first
    n = max(len(names) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(5) + names[k : k + n])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for name in names[a:b]:
                whole = mix(whole * np.uint64(7) + name)
            out.append(whole)
    return out


def _sketches(width: int, bands: int, rows: int):
    """doc_id -> set size, set fingerprint, one-byte signature and band keys."""
    rng = np.random.default_rng(11)
    factor = rng.integers(0, 1 << 31, (bands * rows, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, (bands * rows, 1)).astype(np.uint32)
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def work(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for doc, shingles in zip(pdf.doc_id, shingle_sets(list(pdf.text), width)):
            if not len(shingles):
                out.append((doc, 0, None, None, None))
                continue
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            low = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
            for at in range(0, len(short), 1024):
                low = np.minimum(low, (short[None, at : at + 1024] * factor + shift).min(axis=1))
            keys = salt
            for k in range(rows):
                keys = mix(keys * np.uint64(3) + low.reshape(bands, rows)[:, k])
            again = mix(shingles)
            mark = np.array([again.sum(), np.bitwise_xor.reduce(again), len(shingles)], np.uint64).tobytes()
            out.append((doc, len(shingles), mark, (mix(low.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes(), keys.view(np.int64)))
        return pd.DataFrame(out, columns=["doc_id", "n_shingles", "mark", "signature", "bands"])

    return by_portion(work)


def _candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (hub, doc) that share a band, and the members of large bands.

    In a small band every pair is taken. In a larger one every document is
    paired with the hub, the document whose bands are the fullest. That links
    most members; ``_missed_links`` finds what it leaves out.
    """
    member = sketches.select("doc_id", F.explode("bands").alias("band"))
    band = member.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    member = stored(member.join(band, "band"), "bands")
    weight = member.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    small, large = member.where(F.col("size") <= PAIRED_BAND), member.where(F.col("size") > PAIRED_BAND)
    lists = small.groupBy("band").agg(F.sort_array(F.collect_list("doc_id")).alias("docs"))
    first = lists.select("docs", F.posexplode("docs").alias("at", "hub"))
    pairs = first.select("hub", F.explode(F.expr("slice(docs, at + 2, size(docs))")).alias("doc"))
    hubs = large.join(weight, "doc_id").groupBy("band").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("top"))
    hubs = hubs.select("band", (-F.col("top.col2")).alias("hub"))
    spokes = large.join(hubs, "band").where("hub <> doc_id").select("hub", F.col("doc_id").alias("doc"))
    return pairs.unionAll(spokes).distinct(), large


def overlaps(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``x`` shares with each set of ``y``."""
    sizes = np.array([len(s) for s in [*x, *y]], np.int64)
    out = np.zeros((len(x), len(y)))
    if not len(x) or not len(y):
        return out
    names, place = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Shingles that the same sets hold are counted once, with a weight.
    holders = np.zeros(len(names), np.uint64)
    np.add.at(holders, place, mix(owner.astype(np.uint64) + np.uint64(1)))
    _, one, weight = np.unique(holders, return_index=True, return_counts=True)
    kind = np.full(len(names), -1)
    kind[one] = np.arange(len(one))
    kind, n = kind[place], len(one)
    order = np.argsort(kind, kind="stable")
    order = order[kind[order] >= 0]
    kind, owner = kind[order], owner[order]
    left = owner < len(x)
    row, row_kind, col, col_kind = owner[left], kind[left], owner[~left] - len(x), kind[~left]
    rows, cols = np.bincount(row_kind, minlength=n), np.bincount(col_kind, minlength=n)
    # Few pairs are counted one by one, many by multiplying matrices.
    many = rows * cols > out.size // 256
    few = ~many[row_kind]
    at = spread((np.cumsum(cols) - cols)[row_kind[few]], cols[row_kind[few]])
    np.add.at(out, (np.repeat(row[few], cols[row_kind[few]]), col[at]), weight[col_kind[at]])
    dense = np.flatnonzero(many)
    for a in range(0, len(dense), 1024):
        part = dense[a : a + 1024]
        number = np.full(n, -1)
        number[part] = np.arange(len(part))
        p, q = np.zeros((len(x), len(part))), np.zeros((len(y), len(part)))
        own, other = number[row_kind] >= 0, number[col_kind] >= 0
        p[row[own], number[row_kind[own]]] = weight[row_kind[own]]
        q[col[other], number[col_kind[other]]] = 1
        out += p @ q.T
    return out


def spanning_pairs(near: np.ndarray) -> list[tuple[int, int]]:
    """At most one (row, column) per row and column that together connect what all true cells connect."""
    out, rows, cols = [], near.any(axis=1), np.ones(near.shape[1], bool)
    while rows.any():
        wave = np.array([rows.argmax()])
        while len(wave):
            rows[wave] = False
            new = np.flatnonzero(near[wave].any(axis=0) & cols)
            if not len(new):
                break
            cols[new] = False
            out += zip(wave[near[np.ix_(wave, new)].argmax(axis=0)].tolist(), new.tolist())
            wave = np.flatnonzero(near[:, new].any(axis=1) & rows)
            out += zip(wave.tolist(), new[near[np.ix_(wave, new)].argmax(axis=1)].tolist()) if len(wave) else []
    return out


def _missed_links(large: DataFrame, roots: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """Links (a, b) between groups that meet in a large band; None if each such band is in one group.

    Groups that meet, directly or through others, form a circle. All documents
    of a circle outside its largest group are compared with the whole circle,
    block by block.
    """
    member = large.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    split = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    member = stored(member.join(split, "band").select("doc_id", "root", "low").distinct(), "split-bands")
    if member.isEmpty():
        return None
    circles = connected(member.select(F.col("root").alias("a"), F.col("low").alias("b")).distinct()).toDF("root", "circle")
    docs = member.select("doc_id", "root").distinct().join(circles, "root", "left")
    docs = docs.withColumn("circle", F.coalesce("circle", "root")).join(sets_of(docs.select("doc_id")), "doc_id")
    # The 512 keep blocks of short documents from holding too many of them.
    group = docs.groupBy("circle", "root").agg(F.sum(F.size("shingles") + 512).alias("size"))
    circle = group.groupBy("circle").agg(F.max(F.struct("size", "root")).alias("top"), F.sum("size").alias("size"))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES)
    circle = circle.select("circle", F.col("top.root").alias("top"), blocks(F.col("size") - F.col("top.size")).alias("m"), blocks(F.col("size")).alias("n"))
    docs = docs.join(circle, "circle")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).alias
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias
    columns = ["circle", "doc_id", "root", "shingles"]
    outer = docs.where("root <> top").select(*columns, F.lit(True).alias("outer"), own("m")("i"), every("n")("j"))
    whole = docs.select(*columns, F.lit(False).alias("outer"), every("m")("i"), own("n")("j"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf[pdf.outer], pdf[~pdf.outer]
        shared = overlaps(list(x.shingles), list(y.shingles))
        sizes = x.shingles.map(len).to_numpy(np.int64)[:, None] + y.shingles.map(len).to_numpy(np.int64)
        near = (100 * shared >= percent * (sizes - shared)) & (x.root.to_numpy()[:, None] != y.root.to_numpy())
        pairs = np.array(spanning_pairs(near), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": x.doc_id.to_numpy()[pairs[:, 0]], "b": y.doc_id.to_numpy()[pairs[:, 1]]})

    return outer.unionAll(whole).groupBy("circle", "i", "j").applyInPandas(compare, "a long, b long")


def _perhaps_asked(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in ``asked``, so that few texts are shuffled.

    Ids are hashed to places in a bitmap of fixed size, which every task gets.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ASKED_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    maps = asked.select(bucket, bit).repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.select("*", bucket, bit).join(F.broadcast(maps), "bucket")
    return keep_rows(found, F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(docs.columns)


def _agreement(hashes: int):
    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, hashes) for s in (a, b))
        return pd.Series((x == y).mean(axis=1))

    return share


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (a, b): columns node, root.

    Alternates large-star steps (link larger neighbours to the smallest) and
    small-star steps (link smaller neighbours to the smallest) until every
    node hangs on its root. Takes a logarithmic number of rounds in practice.
    """
    edges, before = stored(links.select("a", "b").where("a <> b"), "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 85, bands: int = 64, rows: int = 4) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (whether the document is that one). Documents without
    words are alone. With the defaults, two documents at the threshold share
    no band once in 10^20 cases.
    """
    sketches = stored(texts_of(docs).mapInPandas(_sketches(width, bands, rows), "doc_id long, n_shingles long, mark binary, signature binary, bands array<long>"), "sketches")
    same = sketches.where("mark IS NOT NULL").groupBy("mark").agg(F.min("doc_id").alias("chief"))
    chiefs = sketches.join(same.select(F.col("chief").alias("doc_id")), "doc_id", "left_semi")
    hub, doc = (chiefs.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"s_{x}")) for x in ("hub", "doc"))
    error = 5 * (percent / 100 * (1 - percent / 100) / (bands * rows)) ** 0.5
    candidates, large = _candidates(chiefs)
    likely = candidates.join(hub, "hub").join(doc, "doc").where(f"100 * least(n_hub, n_doc) >= {percent} * greatest(n_hub, n_doc)")
    likely = stored(likely.where(_agreement(bands * rows)("s_hub", "s_doc") >= percent / 100 - error).select("hub", "doc"), "pairs")

    def sets(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": pdf.doc_id, "shingles": [s.view(np.int64) for s in shingle_sets(list(pdf.text), width)]})

    def sets_of(asked: DataFrame) -> DataFrame:
        return stored(_perhaps_asked(texts_of(docs), asked).join(asked, "doc_id").mapInPandas(by_portion(sets), "doc_id long, shingles array<long>"), "sets")

    full = sets_of(likely.select(F.explode(F.array("hub", "doc")).alias("doc_id")).distinct())
    pairs = likely.join(full.toDF("hub", "x"), "hub").join(full.toDF("doc", "y"), "doc")
    shared = F.size(F.array_intersect("x", "y"))
    links = pairs.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select(F.col("hub").alias("a"), F.col("doc").alias("b"))
    roots = connected(links)
    missed = _missed_links(large, roots, sets_of, percent)
    if missed is not None:
        roots = connected(roots.toDF("a", "b").unionAll(missed))
    roots = roots.withColumnRenamed("node", "chief")
    groups = same.join(roots, "chief", "left").select("mark", F.coalesce("root", "chief").alias("group"))
    group = F.coalesce("group", "doc_id")
    return sketches.join(groups, "mark", "left").select("doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))
