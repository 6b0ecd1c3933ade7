"""Find benchmark items that stand, perhaps slightly edited, inside documents.

An item that may have k edited words is cut into k + 1 pieces. At least one of
them then stands unedited wherever the item does, so looking up all pieces
misses nothing. The words around every piece found are compared with the item
by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.repeats import spread
from halyard.llm.words import by_portion, mix, split_words, texts_of

#: Benchmark text that one pass over the documents carries to the tasks.
ITEM_BYTES = 8 << 20
#: Words that are compared with an item at a time.
_COMPARED = 1 << 18


def edits_inside(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fewest word edits between ``item`` and any stretch of ``text``, or of each row of it."""
    at = np.arange(text.shape[-1] + 1)
    row = np.zeros((*text.shape[:-1], len(at)), np.int64)
    for i, name in enumerate(item):
        new = np.empty_like(row)
        new[..., 0] = i + 1
        new[..., 1:] = np.minimum(row[..., 1:] + 1, row[..., :-1] + (text != name))
        row = np.minimum.accumulate(new - at, axis=-1) + at
    return row.min(axis=-1)


def _lower(texts: list[str | None]):
    return split_words([(t or "").encode().lower() for t in texts])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 20) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds an item with at most ``percent`` % word edits.

    Takes docs (doc_id, text) and benchmark (item_id, text); letter case A-Z
    and white space don't matter. Null or empty texts match nothing. All such
    pairs are found, whatever the item's length; one of fewer than five words
    has no room for an edit at 20 %. Returns doc_id, item_id and edits, the
    fewest word edits, one row per pair. A benchmark of more than ITEM_BYTES
    is searched in several passes. ``percent`` must be below 100.
    """
    if not 0 <= percent < 100:
        raise ValueError("percent must be at least 0 and below 100")
    items = benchmark.select("item_id", "text").dropna().dropDuplicates(["item_id", "text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        hits = _search(docs, [r.item_id for r in part], [r.text for r in part], percent)
        found = hits if found is None else found.unionAll(hits)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _runs(names: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending lengths, a name for the words from each word on."""
    run = np.zeros(len(names), np.uint64)
    for k in range(lengths[-1] if lengths else 0):
        run = run[: max(len(names) - k, 0)]
        run = mix(run * np.uint64(3) + names[k:])
        if k + 1 in lengths:
            yield k + 1, run


def _search(docs: DataFrame, item_ids: list[int], texts: list[str], percent: int) -> DataFrame:
    words = _lower(texts)
    names, first = words.names(), words.first
    items = [names[a:b] for a, b in zip(first[:-1], first[1:])]
    cuts: dict[int, list[tuple[int, int]]] = {}
    for i, item in enumerate(items):
        n, parts = len(item), len(item) * percent // 100 + 1
        for a, b in ((n * k // parts, n * (k + 1) // parts) for k in range(parts if n else 0)):
            cuts.setdefault(b - a, []).append((i, a))
    lengths, pieces = sorted(cuts), {}
    for length, run in _runs(names, lengths):
        owner, offset = np.array(cuts[length]).T
        keys = run[first[owner] + offset]
        order = np.argsort(keys, kind="stable")
        pieces[length] = keys[order], owner[order], offset[order]

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        words = _lower(list(pdf.text))
        names, first = words.names(), words.first
        found = [np.empty((3, 0), np.int64)]
        for length, run in _runs(names, lengths):
            keys, owner, offset = pieces[length]
            lo = np.searchsorted(keys, run)
            met = np.flatnonzero(keys[np.minimum(lo, len(keys) - 1)] == run)
            lo, copies = lo[met], np.searchsorted(keys, run[met], side="right") - lo[met]
            piece, met = spread(lo, copies), np.repeat(met, copies)
            found.append(np.stack([owner[piece], np.searchsorted(first, met, side="right") - 1, met - offset[piece]]))
        item, doc, start = np.unique(np.concatenate(found, axis=1), axis=1)
        heads = np.flatnonzero(np.diff(item, prepend=-1))
        rows = []
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(item)]):
            own = items[item[a]]
            slack = len(own) * percent // 100
            around = np.arange(-slack, len(own) + slack)
            step = max(_COMPARED // len(around), 1)
            for c in range(a, b, step):
                part = slice(c, min(c + step, b))
                at, of = start[part, None] + around, doc[part, None]
                inside = (at >= first[of]) & (at < first[of + 1])
                # Words of other documents count as 0, a name that no word has.
                edits = edits_inside(own, np.where(inside, names[np.clip(at, 0, len(names) - 1)], np.uint64(0)))
                near = np.flatnonzero(edits <= slack)
                rows += [(pdf.doc_id.iloc[d], item_ids[item[a]], e) for d, e in zip(doc[part][near].tolist(), edits[near].tolist())]
        return pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

    return texts_of(docs).mapInPandas(by_portion(search), "doc_id long, item_id long, edits int")
