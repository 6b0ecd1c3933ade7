"""Remove byte strings that an earlier document already holds.

Candidate pieces of text meet in buckets (see ``repeats``), where a suffix
array brings equal strings together. It is built in two stages: only suffixes
smaller than their successors are sorted directly; the others follow from one
scan over the buckets of first bytes. Common prefixes of neighbours then show
which strings repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.repeats import Reading, sliding_min, spread, verdicts_by_window
from halyard.llm.words import mix, texts_of

_GRAM = 16
#: What the first half of a gram is multiplied by when two halves of 1, 2, 4 and 8 bytes become one.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, half, 1 << 64)) for half in (1, 2, 4, 8)]
#: Keys are made for so many bytes at a time, whose numbers fit into a core's cache.
_STRETCH = 1 << 15


def _words(text: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions as one big-endian number."""
    return np.ndarray((n,), ">u8", text, strides=(1,)).astype(np.uint64)


def window_keys(body: bytes, length: int) -> np.ndarray:
    """For each byte, the smallest mixed gram of the ``length`` bytes from there on; 0 where fewer are left."""
    data, keys = np.frombuffer(body, np.uint8), np.zeros(len(body), np.uint64)
    for a in range(0, len(body) - length + 1, _STRETCH):
        x = data[a : a + _STRETCH + length - 1].astype(np.uint64)
        for i, factor in enumerate(_FACTORS):
            x = x[: -(1 << i)] * factor + x[1 << i :]
        low = sliding_min(mix(x), length - _GRAM + 1)
        keys[a : a + len(low)] = low
    return keys


def _sorted_suffixes(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the ``depth`` bytes from there on at least.

    Eight bytes come first. As many as fit into a number beside the number of
    their group then order those that are still equal.
    """
    first = words[at]
    order = np.argsort(first)
    at, first, done = at[order], first[order], 8
    place, number = np.arange(len(at)), first
    while True:
        same = number[1:] == number[:-1]
        tied = np.append(same, False) | np.append(False, same) if len(number) else same
        group = np.cumsum(np.append(True, ~same))[: len(number)][tied]
        place = place[tied]
        if done >= depth or not len(place):
            return at
        taken = 8 - -(-int(group[-1]).bit_length() // 8)
        number = (group.astype(np.uint64) << np.uint64(8 * taken)) | (words[at[place] + done] >> np.uint64(64 - 8 * taken))
        order = np.argsort(number)
        at[place], number, done = at[place[order]], number[order], done + taken


def suffix_order(body: bytes, depth: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of ``body`` that start in the given ranges, ordered by ``depth`` bytes at least.

    A few suffixes past each range, from which its last ones follow, are
    also returned.
    """
    n = len(body)
    if n == 0:
        return np.empty(0, np.int64)
    text = np.frombuffer(body + bytes(depth + 16), np.uint8)
    own = text[:n]
    unlike = np.where(own != text[1 : n + 1], np.arange(n), n - 1)
    unlike = np.minimum.accumulate(unlike[::-1])[::-1]
    rising = text[unlike] < text[unlike + 1]
    rising[unlike == n - 1] = False
    settled = np.where(rising, np.arange(n), n - 1)
    settled = np.minimum.accumulate(settled[::-1])[::-1]
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, settled[ends - 1] + 1, -1)
    wanted = np.cumsum(edges[:-1]) > 0
    direct = np.flatnonzero(rising & wanted)
    words = _words(text, n + depth)
    direct = _sorted_suffixes(words, direct, depth)
    cuts = np.searchsorted(own[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[-1]:
        waiting[own[-1]].append(np.array([n - 1]))
    out = []
    for c in np.flatnonzero(np.bincount(own, minlength=256)).tolist():
        wave = np.concatenate([*waiting[c], np.empty(0, np.int64)])
        while len(wave):
            out.append(wave)
            before = wave[wave > 0] - 1
            before = before[wanted[before]]
            _deal(before[own[before] > c], own, waiting)
            wave = before[own[before] == c]
        last = direct[cuts[c] : cuts[c + 1]]
        out.append(last)
        before = last[last > 0] - 1
        _deal(before[wanted[before] & (own[before] > c)], own, waiting)
    return np.concatenate(out)


def _deal(found: np.ndarray, own: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    first = own[found]
    order = np.argsort(first, kind="stable")
    found, first = found[order], first[order]
    heads = np.flatnonzero(np.diff(first, prepend=-1))
    for c, part in zip(first[heads].tolist(), np.split(found, heads[1:])):
        waiting[c].append(part)


def same_prefix(body: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` share their first ``length`` bytes."""
    words = _words(np.frombuffer(body + bytes(8), np.uint8), len(body))
    same = np.arange(len(a))
    for k in [*range(0, length - 7, 8), max(length - 8, 0)]:
        same = same[words[a[same] + k] == words[b[same] + k]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every ``length``-byte string that also starts in a smaller doc_id.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Overlapping strings count, judged on the input. A null text is
    empty; texts shorter than ``length`` stay whole. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes). ``length`` must be at least 2 * 16.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")

    def read(texts: list[bytes]) -> Reading:
        body = b"".join(texts)
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
        at = np.arange(len(body))
        return Reading(body, at, at + 1, first, window_keys(body, length))

    def judge(texts: list[bytes], smallest: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        body = b"".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = sizes - length + 1
        begins = np.cumsum(sizes) - sizes
        starts = spread(begins, windows)
        number = np.full(len(body), -1)
        number[starts] = np.arange(len(starts))
        order = suffix_order(body, length, begins, begins + windows)
        order = order[number[order] >= 0]
        heads = np.flatnonzero(np.append(True, ~same_prefix(body, order[1:], order[:-1], length)))
        owner = np.repeat(smallest, windows)[number[order]]
        verdict = np.empty(len(starts), np.int64)
        verdict[number[order]] = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(order))))
        return windows, verdict

    def apply(r: Reading, ids: np.ndarray, starts: np.ndarray, earliest: np.ndarray) -> pd.DataFrame:
        owner = ids[np.searchsorted(r.first, starts, side="right") - 1] if len(starts) else earliest
        hit = starts[earliest < owner]
        edges = np.zeros(len(r.body) + 1, np.int32)
        edges[hit] += 1
        edges[hit + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        data, rows = np.frombuffer(r.body, np.uint8), []
        for doc, a, b in zip(ids.tolist(), r.first[:-1].tolist(), r.first[1:].tolist()):
            cut = gone[a:b]
            kept = data[a:b][~cut].tobytes()
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(b > a and cut[0])
            rows.append((doc, b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    data = texts_of(docs).select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return verdicts_by_window(data, length, read, judge, apply, schema)
