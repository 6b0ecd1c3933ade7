"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are cut into segments, each with its own index. A search looks up segment
values at a growing radius, one segment after the other: once the first j have
been searched to radius r and the others to r - 1, every code within
``segments * r + j - 1`` bits has been seen. It ends as soon as the k-th best
verified distance is not larger than that. Segments have about as many
values as there are codes, so that a lookup finds about one code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_CODES = 16_384


def sign_code(vector: str) -> Column:
    """One bit per element of an array column: whether it is positive. Null for an array that is null, empty or holds a null."""
    bits = F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0"))
    return F.when((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.array_join(bits, ""))


def _segments(codes: pd.Series, count: int) -> np.ndarray:
    """Codes as rows of ``count`` numbers, each from about as many bits."""
    text = np.frombuffer("".join(codes).encode(), np.uint8).reshape(len(codes), -1) - 48
    bits = np.zeros((len(codes), count, 16), np.uint8)
    for i, columns in enumerate(np.array_split(np.arange(text.shape[1]), count)):
        bits[:, i, 16 - len(columns) :] = text[:, columns]
    return np.packbits(bits, axis=2).view(">u2")[..., 0].astype(np.uint16)


class SegmentIndex:
    """Codes sorted by the value of each segment; ``read`` is how many the last search compared."""

    def __init__(self, ids: np.ndarray, codes: pd.Series) -> None:
        width, wanted = len(codes.iloc[0]), min(max(np.log2(len(ids)), 4), 16)
        self.segments = max(round(width / wanted), -(-width // 16))
        bits = -(-width // self.segments)
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes = ids[order], _segments(codes, self.segments)[order]
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        values = np.arange((1 << bits) + 1)
        self.start = np.stack([np.searchsorted(np.sort(c), values) for c in self.codes.T], axis=1)
        by_radius = np.bitwise_count(values[:-1])
        self.masks = [np.flatnonzero(by_radius == r) for r in range(bits + 1)]

    def nearest(self, code: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by id, leaving out the id ``without``."""
        seen = self.ids == without
        ids, distance = self.ids[:0], np.zeros(0, np.int64)
        for step in range(self.segments * len(self.masks)):
            radius, segment = divmod(step, self.segments)
            probe = self.masks[radius] ^ int(code[segment])
            lo, hi = self.start[probe, segment], self.start[probe + 1, segment]
            # All places from lo to hi of each lookup, one after the other.
            place = np.arange((hi - lo).sum()) + np.repeat(hi - np.cumsum(hi - lo), hi - lo)
            found = self.order[place, segment]
            new = found[~seen[found]]
            seen[new] = True
            ids = np.concatenate([ids, self.ids[new]])
            distance = np.concatenate([distance, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)])
            best = np.lexsort([ids, distance])[:k]
            ids, distance = ids[best], distance[best]
            if len(ids) == k and distance[-1] <= step:
                break
        self.read = int(seen.sum())
        return ids, distance


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k codes nearest to each query code, exactly.

    Both inputs have ``id`` (long) and ``code`` (a string of 0 and 1, of one
    length); rows with a null are left out. A query never finds its own id.
    Repeated codes are separate answers; ties go to the smaller id. Returns
    id, rank (from 1), neighbor_id and distance; fewer than k rows where there
    are fewer codes. Every shard of the codes sees the whole query set, so
    that set should be a small part of the table.
    """
    codes = codes.select("id", "code").dropna()
    queries = queries.select("id", "code").dropna()
    shards = codes.count() // SHARD_CODES + 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "id", "code")

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(wanted):
            index = SegmentIndex(own.id.to_numpy(), own.code)
            for asker, code in zip(wanted.id, _segments(wanted.code, index.segments)):
                ids, distance = index.nearest(code, k, asker)
                found.append((asker, ids, distance))
        return pd.DataFrame(found, columns=["id", "ids", "distances"])

    local = codes.select(shard, "id", "code").groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(search, "id long, ids array<long>, distances array<long>")
    pairs = F.transform(F.arrays_zip("distances", "ids"), lambda x: F.struct(x.distances.alias("distance"), x.ids.alias("neighbor_id")))
    merged = local.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))
    return merged.select("id", F.posexplode("best").alias("at", "hit")).select("id", (F.col("at") + 1).alias("rank"), "hit.neighbor_id", "hit.distance")
