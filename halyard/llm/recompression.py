"""Remove long word passages that occur more than once anywhere in a corpus.

Words are renamed in rounds, as in grammar compression by recompression:
first short runs of one word, then pairs of neighbours, get new symbols. A
symbol's name is computed from the names it replaces, so equal passages have
the same symbols inside, in every task and without a shared dictionary. Where
two places share such a symbol, the passages around it are compared word by
word (see ``repeats`` for how candidates meet).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.repeats import Reading, sliding_min, verdicts_by_window
from halyard.llm.words import mix, split_words, texts_of

#: Longest run of one word that becomes a single symbol; longer runs stay single words.
_RUN = 2
#: Words beside a symbol on which its extent can depend, and its longest extent,
#: after a round of runs and two rounds of pairs.
_CONTEXT = 8
_EXTENT = 4 * _RUN
_REST = np.uint64((1 << 44) - 1)


def _name_runs(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each maximal run of exactly two equal symbols by one."""
    new = np.ones(len(names) + 1, bool)
    new[1:-1] = names[1:] != names[:-1]
    heads = np.flatnonzero(new)
    two = heads[:-1][np.diff(heads) == _RUN]
    keep = np.ones(len(names), bool)
    keep[two + 1] = False
    names = names.copy()
    names[two] = mix(names[two] + np.uint64(0x2545F4914F6CDD1D))
    return names[keep], at[keep]


def _name_pairs(names: np.ndarray, at: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace every (left, right) pair by one symbol; a bit of its name puts a symbol left or right."""
    right = (names >> np.uint64(bit)) & np.uint64(1) == 1
    pair = np.flatnonzero(~right[:-1] & right[1:])
    keep = np.ones(len(names), bool)
    keep[pair + 1] = False
    names = names.copy()
    names[pair] = mix(names[pair] * np.uint64(3) + names[pair + 1])
    return names[keep], at[keep]


def symbols(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols left after all rounds."""
    at = np.arange(len(names))
    if len(names) > 1:
        names, at = _name_runs(names, at)
    for bit in (7, 19):
        if len(names) > 1:
            names, at = _name_pairs(names, at, bit)
    return names, at


def surroundings(names: np.ndarray) -> np.ndarray:
    """A name for the words around each word that lie in every window whose key it can set."""
    out, run, span = np.zeros(len(names), np.uint64), names, 1
    before = run
    while span < 2 * _CONTEXT and len(run) > span:
        before, run = run, mix(run[:-span] * np.uint64(3) + run[span:])
        span *= 2
    if span == 2 * _CONTEXT:
        after = run[_CONTEXT:]
        out[_CONTEXT : _CONTEXT + len(after)] = mix(before[: len(after)] * np.uint64(5) + after)
    return out


def window_names(names: np.ndarray, length: int) -> np.ndarray:
    """A name for the ``length`` words from each word on; the last ones, cut short, are 0."""
    out, run, span = np.zeros(len(names), np.uint64), names, 1
    while span < length and len(run):
        step = min(span, length - span)
        run = mix(run[:-step] * np.uint64(3) + run[step:])
        span += step
    out[: len(run)] = run
    return out


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every ``length``-word window whose words also start anywhere else.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Words are the pieces between ASCII white space, unchanged. A
    repeat in the same document counts, windows may overlap, and all are
    judged on the input. A null text has no words. Returns doc_id, n_words,
    n_removed, kept_sha256 and kept (remaining words joined by one space).
    """
    inside = length - 2 * _CONTEXT - _EXTENT + 1
    if inside < _EXTENT:
        raise ValueError(f"length must be at least {2 * _CONTEXT + 2 * _EXTENT - 1}")

    def read(texts: list[bytes]) -> Reading:
        words = split_words(texts)
        plain = words.names()
        names, at = symbols(plain)
        named = np.full(len(words.begins), np.iinfo(np.uint64).max)
        # The symbol decides which one is smallest; the rest tells common symbols apart.
        named[at] = (names & ~_REST) | (surroundings(plain)[at] & _REST)
        low = sliding_min(named[_CONTEXT:], inside)
        keys = np.zeros(len(words.begins), np.uint64)
        keys[: len(low)] = low
        return Reading(words.body, words.begins, words.ends, words.first, keys, window_names(plain, length))

    def judge(texts: list[bytes], smallest: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen: dict[bytes, int] = {}
        windows, which = [], []
        for text in texts:
            gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            begins = [0, *(gaps + 1).tolist()]
            ends = [*gaps.tolist(), len(text)][length - 1 :]
            windows.append(len(ends))
            which += [seen.setdefault(text[a:b], len(seen)) for a, b in zip(begins, ends)]
        windows, which = np.array(windows), np.array(which)
        total = np.zeros(len(seen), np.int64)
        np.add.at(total, which, np.repeat(count, windows))
        return windows, np.minimum(total[which], 2)

    def apply(r: Reading, ids: np.ndarray, starts: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
        hit = starts[copies > 1]
        edges = np.zeros(len(r.begins) + 1, np.int32)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        gone, rows = np.cumsum(edges[:-1]) > 0, []
        for doc, a, b in zip(ids.tolist(), r.first[:-1].tolist(), r.first[1:].tolist()):
            left = np.flatnonzero(~gone[a:b]) + a
            kept = b" ".join(r.body[x:y] for x, y in _joined(left, r))
            rows.append((doc, b - a, b - a - len(left), hashlib.sha256(kept).hexdigest(), kept.decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    data = texts_of(docs).select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    return verdicts_by_window(data, length, read, judge, apply, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def _joined(left: np.ndarray, r: Reading) -> list[tuple[int, int]]:
    """Byte ranges of the maximal runs of kept words."""
    if not len(left):
        return []
    cut = np.flatnonzero(np.diff(left) > 1)
    heads, tails = np.append(left[0], left[cut + 1]), np.append(left[cut], left[-1])
    return list(zip(r.begins[heads].tolist(), r.ends[tails].tolist()))
