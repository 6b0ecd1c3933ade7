"""Find windows of text that occur more than once, without moving whole texts.

Documents are dealt into blocks of a few megabytes by their id. A window (50
bytes, 35 words, ...) gets a key that depends only on its own content, so equal
windows have equal keys wherever they stand. The work then goes to and fro
between blocks and key buckets:

1. each block posts its distinct keys;
2. each bucket tells the blocks which of their keys another block also has;
3. each block posts the distinct pieces of text that lie under shared keys;
4. each bucket compares the pieces exactly and gives every window a verdict;
5. each block applies the verdicts to its documents.

A block posts a key or a piece once however often it holds it, so a passage
that stands in a third of all documents sends one small record per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import mix

BLOCK_BYTES = 6 << 20
_LONGEST_RUN = 64
_NOTE = "block int, bucket int, kind int, sizes binary, owners binary, body binary"


@dataclass
class Reading:
    """A block's texts as one buffer of units (bytes or words).

    Unit ``i`` covers ``body[begins[i]:ends[i]]``; ``first`` holds each
    document's first unit and, at the end, the number of units. ``keys[i]``
    is the content key of the window that starts at unit ``i``. ``whole[i]``
    names all of that window; it is given where a repeat in the same document
    counts.
    """

    body: bytes
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    whole: np.ndarray | None = None


@dataclass
class Piece:
    """Distinct texts under shared keys and where each of them occurs."""

    texts: list[bytes]
    which: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    docs: np.ndarray


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours; the result is ``width - 1`` shorter."""
    if len(x) < width:
        return x[:0]
    out, span = x, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _distinct(x: np.ndarray) -> np.ndarray:
    """Sorted unsigned values, each once."""
    x = np.sort(x)
    return x[np.diff(x, prepend=~x[:1]) != 0]


def _numbers(texts: list[bytes], seen: dict[bytes, int]) -> np.ndarray:
    """The number of each text in ``seen``, to which new ones are added."""
    seen.update(zip(dict.fromkeys(filterfalse(seen.__contains__, texts)), count(len(seen))))
    return np.fromiter(map(seen.__getitem__, texts), np.int64, len(texts))


def _runs(r: Reading, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and key of each run of windows with one key."""
    n = len(r.keys)
    valid = np.zeros(n + 1, bool)
    lengths = np.diff(r.first)
    for_start, for_end = r.first[:-1], r.first[1:] - window + 1
    long = lengths >= window
    edges = np.zeros(n + 2, np.int32)
    np.add.at(edges, for_start[long], 1)
    np.add.at(edges, for_end[long], -1)
    valid[:n] = np.cumsum(edges[:n]) > 0
    change = np.ones(n + 1, bool)
    change[1:n] = (r.keys[1:] != r.keys[:-1]) | (valid[1:n] != valid[: n - 1])
    change[r.first[:-1][lengths > 0]] = True
    at = np.flatnonzero(change)
    size = np.diff(at)
    at = at[:-1]
    keep = valid[at]
    at, size = at[keep], size[keep]
    if len(size) and size.max() > _LONGEST_RUN:
        parts = -(-size // _LONGEST_RUN)
        base = np.repeat(at, parts)
        step = (np.arange(len(base)) - np.repeat(np.cumsum(parts) - parts, parts)) * _LONGEST_RUN
        size = np.minimum(np.repeat(size, parts) - step, _LONGEST_RUN)
        at = base + step
    return at, size, mix(r.keys[at])


def _posted(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted keys by bucket; a bucket is an equal share of all values."""
    step = (1 << 64) // buckets + 1
    cuts = np.searchsorted(keys, np.array([b * step for b in range(1, buckets)], np.uint64))
    cuts = np.concatenate([[0], cuts, [len(keys)]])
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), slice(int(cuts[b]), int(cuts[b + 1]))


def _notes(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["block", "bucket", "kind", "sizes", "owners", "body"])


def _repeat_inside(whole: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each run holds a window twice, as a phrase said over and over does."""
    run, names = np.repeat(np.arange(len(at)), size), whole[spread(at, size)]
    order = np.argsort(names, kind="stable")
    names, run = names[order], run[order]
    out = np.zeros(len(at), bool)
    out[run[1:][(names[1:] == names[:-1]) & (run[1:] == run[:-1])]] = True
    return out


def _pieces(r: Reading, ids: np.ndarray, shared: np.ndarray, window: int) -> tuple[Piece, np.ndarray]:
    """Distinct pieces under keys that other blocks or several places here hold, or that repeat inside."""
    at, size, keys = _runs(r, window)
    order = np.argsort(keys)
    held, again = keys[order], np.zeros(len(keys), bool)
    same = held[1:] == held[:-1]
    again[order[1:][same]] = again[order[:-1][same]] = True
    if len(shared):
        again[order[shared[np.minimum(np.searchsorted(shared, held), len(shared) - 1)] == held]] = True
    if r.whole is not None:
        again |= _repeat_inside(r.whole, at, size)
    at, size, keys = at[again], size[again], keys[again]
    lo, hi, body = r.begins[at].tolist(), r.ends[at + size + window - 2].tolist(), r.body
    seen: dict[bytes, int] = {}
    which = _numbers([body[a:b] for a, b in zip(lo, hi)], seen)
    doc = ids[np.searchsorted(r.first, at, side="right") - 1]
    counts = np.bincount(which, minlength=len(seen))
    smallest = np.full(len(seen), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, doc)
    first_key = np.zeros(len(seen), np.uint64)
    first_key[which] = keys
    return Piece(list(seen), which, at, size, counts, smallest), first_key


def _sizes(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.uint32, len(texts))


def _split_texts(sizes: bytes, packed: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
    body = pa.decompress(packed, ends[-1], "zstd", asbytes=True)
    return [body[a:b] for a, b in zip([0, *ends], ends)]


def verdicts_by_window(
    docs: DataFrame,
    window: int,
    read: Callable[[list[bytes]], Reading],
    judge: Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    apply: Callable[[Reading, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run the exchange described above over ``docs`` (doc_id, data binary).

    ``judge(texts, smallest_doc, count)`` returns the number of windows of
    each text and a verdict (int64) for every window; ``apply(reading, ids,
    starts, verdicts)`` makes the result rows of a block from the verdicts of
    the windows that start at ``starts``.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES + 1)
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), "doc_id", "data").repartition(n, "block")

    def post_keys(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = _distinct(_runs(read(list(pdf.data)), window)[2])
        return _notes([(pdf.block.iloc[0], b, 0, None, None, keys[s].tobytes()) for b, s in _posted(keys, n)])

    def find_shared(pdf: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(x, np.uint64) for x in pdf.body]
        keys, copies = np.unique(np.concatenate(held), return_counts=True)
        keys = keys[copies > 1]
        back = [(block, np.intersect1d(x, keys, assume_unique=True)) for block, x in zip(pdf.block, held)]
        return _notes([(block, pdf.bucket.iloc[0], 0, None, None, x.tobytes()) for block, x in back if len(x)])

    def gather(pdf: pd.DataFrame, notes: pd.DataFrame) -> tuple[Reading, np.ndarray, Piece, list[tuple[int, np.ndarray]]]:
        pdf = pdf.sort_values("doc_id")
        ids, r = pdf.doc_id.to_numpy(np.int64), read(list(pdf.data))
        shared = [np.frombuffer(x, np.uint64) for x in notes.body[notes.kind == 0]]
        piece, keys = _pieces(r, ids, np.sort(np.concatenate(shared)) if shared else np.empty(0, np.uint64), window)
        order = np.argsort(keys, kind="stable")
        return r, ids, piece, [(b, order[s]) for b, s in _posted(keys[order], n)]

    def post_pieces(pdf: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return _notes([])
        _, _, piece, sent = gather(pdf, notes)
        rows = []
        for b, own in sent:
            out = [piece.texts[i] for i in own.tolist()]
            owners = np.stack([piece.docs[own], piece.counts[own]]).astype(np.int64)
            rows.append((pdf.block.iloc[0], b, 1, _sizes(out).tobytes(), owners.tobytes(), pa.compress(b"".join(out), "zstd", asbytes=True)))
        return _notes(rows)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        seen: dict[bytes, int] = {}
        which = [_numbers(_split_texts(s, b), seen) for s, b in zip(pdf.sizes, pdf.body)]
        owners = [np.frombuffer(x, np.int64).reshape(2, -1) for x in pdf.owners]
        smallest, count = np.full(len(seen), np.iinfo(np.int64).max), np.zeros(len(seen), np.int64)
        for own, (doc, copies) in zip(which, owners):
            np.minimum.at(smallest, own, doc)
            np.add.at(count, own, copies)
        windows, verdict = judge(list(seen), smallest, count)
        begin = np.cumsum(windows) - windows
        change = np.ones(len(verdict), bool)
        change[1:] = verdict[1:] != verdict[:-1]
        change[begin] = True
        at = np.flatnonzero(change)
        value, span = verdict[at], np.diff(np.append(at, len(verdict)))
        lo = np.searchsorted(at, begin)
        parts = np.diff(np.append(lo, len(at)))
        rows = []
        for block, own in zip(pdf.block, which):
            take = spread(lo[own], parts[own])
            rows.append((block, pdf.bucket.iloc[0], 1, span[take].astype(np.uint8).tobytes(), None, value[take].tobytes()))
        return _notes(rows)

    def settle(pdf: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return apply(read([]), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        r, ids, piece, sent = gather(pdf, notes)
        told = {b: (s, v) for b, k, s, v in zip(notes.bucket, notes.kind, notes.sizes, notes.body) if k == 1}
        spans = [np.repeat(np.frombuffer(told[b][1], np.int64), np.frombuffer(told[b][0], np.uint8)) for b, _ in sent]
        verdict = np.concatenate([*spans, np.empty(0, np.int64)])
        order = np.concatenate([*(own for _, own in sent), np.empty(0, np.int64)]).astype(np.int64)
        windows = np.zeros(len(piece.texts), np.int64)
        windows[piece.which] = piece.sizes
        begin = np.zeros(len(windows), np.int64)
        begin[order] = np.cumsum(windows[order]) - windows[order]
        starts = spread(piece.starts, piece.sizes)
        return apply(r, ids, starts, verdict[spread(begin[piece.which], piece.sizes)])

    keys = texts.groupBy("block").applyInPandas(post_keys, _NOTE)
    shared = keys.groupBy("bucket").applyInPandas(find_shared, _NOTE)
    pieces = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(post_pieces, _NOTE)
    told = shared.unionAll(pieces.groupBy("bucket").applyInPandas(compare, _NOTE))
    return texts.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(settle, schema)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every (start, size) range, one after the other."""
    sizes = sizes.astype(np.int64)
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
