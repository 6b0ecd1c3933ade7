"""Group words that are spelled almost alike.

Words one edit apart differ in at most two places of their letter multisets,
read as binary vectors with a place for each letter and its occurrence. The
places are dealt into parts; dropping every choice of as many parts as may
differ leaves signatures of which near words share at least one. An edit also
leaves one half of a word as it is, which joins the signature and keeps
rearranged syllables apart. Words meet in an equi-join on signatures, and the
edit distance decides.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import Words, by_portion, mix, stored, texts_of

#: Parts that the places of a vector are dealt into, for words of equal length and one letter apart.
PARTS, PARTS_LONGER = 4, 3
_LATIN = 0xC3


def letter_runs(texts: list[bytes]) -> Words:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z."""
    body = b"\n".join(texts).lower() + b"\n"
    data = np.frombuffer(body, np.uint8)
    letter = (data >= ord("a")) & (data <= ord("z")) | (data == _LATIN)
    letter[1:] |= data[:-1] == _LATIN
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    return Words(body, begins, ends, np.searchsorted(begins, np.concatenate([[0], np.cumsum(sizes)])))


def _slips(runs: Words, doc_ids: list[int], word: np.ndarray, found: list[bytes]) -> np.ndarray:
    """crc32 of ``<doc_id>:<run>`` for every run. The checksum is linear, so
    that of a document and that of a word are combined by the word's size."""
    size = runs.ends - runs.begins
    doc = np.repeat(np.arange(len(doc_ids)), np.diff(runs.first))
    kinds, kind = np.unique(doc << 32 | size, return_inverse=True)
    blank = [(zlib.crc32(b"%d:" % doc_ids[k >> 32]), bytes(k & 0xFFFFFFFF)) for k in kinds.tolist()]
    shift = np.array([zlib.crc32(zeros, seed) ^ zlib.crc32(zeros) for seed, zeros in blank], np.int64)
    return np.array([zlib.crc32(w) for w in found], np.int64)[word] ^ shift[kind]


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, slip_in: int | None = None) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs: word and n, ``least`` or more.

    With ``slip_in`` about one in that many words loses a letter in all of a
    document, chosen by a hash of the document and the word: spelling mistakes
    for trying a correction on clean texts.
    """

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        runs = letter_runs([(t or "").encode() for t in pdf.text])
        _, at, word = np.unique(runs.names(), return_index=True, return_inverse=True)
        found = [runs.body[a:b] for a, b in zip(runs.begins[at].tolist(), runs.ends[at].tolist())]
        hit = np.zeros(len(word), bool)
        changed = []
        if slip_in and len(word):
            drawn = _slips(runs, pdf.doc_id.tolist(), word, found)
            hit = drawn % slip_in == 0
            for w, h in zip(word[hit].tolist(), drawn[hit].tolist()):
                text = found[w].decode()
                changed.append(text[: h % len(text)] + text[h % len(text) + 1 :])
        out = pd.DataFrame({"word": [w.decode() for w in found] + changed,
                            "n": np.concatenate([np.bincount(word[~hit], minlength=len(found)), np.ones(len(changed), np.int64)])})
        return out[(out.n > 0) & (out.word.str.len() >= shortest)]

    counted = texts_of(docs).mapInPandas(by_portion(count), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part_hashes(points: np.ndarray, word: np.ndarray, n: int, parts: int) -> np.ndarray:
    """A hash of what each word's letter multiset holds in each part."""
    order = np.lexsort((points, word))
    points, word = points[order], word[order]
    new = np.append(True, (points[1:] != points[:-1]) | (word[1:] != word[:-1]))
    at = np.arange(len(points))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    place = mix(points * np.uint64(1 << 32) + occurrence.astype(np.uint64) + np.uint64(1))
    out = np.zeros((parts, n), np.uint64)
    np.add.at(out, ((place >> np.uint64(40)) % np.uint64(parts), word), mix(place))
    return out


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two lists of signatures per word. Two words one edit apart, the first
    not longer, share one between the first list of the one and the second of
    the other."""
    size = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(size) - size
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = np.zeros(len(points) + 1, np.uint64)
    power = np.full(len(points) + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    np.cumsum((points + np.uint64(1)) * np.multiply.accumulate(power)[:-1], out=runs[1:])
    power[1:] = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    back = np.multiply.accumulate(power)

    def halves(short: np.ndarray) -> list[np.ndarray]:
        """The first and the last half of each word, halved like a word of ``short`` letters."""
        head, tail = short // 2, short - short // 2
        cuts = ((first, first + head), (first + size - tail, first + size))
        return [mix(mix((runs[b] - runs[a]) * back[a]) + (short * 2 + side).astype(np.uint64)) for side, (a, b) in enumerate(cuts)]

    def kept(parts: int, dropped: int) -> list[np.ndarray]:
        hashes = _part_hashes(points, np.repeat(np.arange(len(words)), size), len(words), parts)
        out = []
        for gone in combinations(range(parts), dropped):
            total = np.full(len(words), sum(1 << p for p in gone) + 64 * dropped, np.uint64)
            for p in set(range(parts)) - set(gone):
                total = mix(total * np.uint64(3) + hashes[p])
            out.append(total)
        return out

    equal = [k ^ h for k in kept(PARTS, 2) for h in halves(size)]
    longer = kept(PARTS_LONGER, 1)
    as_short, as_long = ([k ^ h for k in longer for h in halves(s)] for s in (size, size - 1))
    return np.array([*equal, *as_short]).T.view(np.int64), np.array([*equal, *as_long]).T.view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart: a and b,
    once each, from a table of distinct words."""

    def sign(batches):
        for pdf in batches:
            mine, other = signatures(list(pdf.word))
            yield pd.DataFrame({"word": pdf.word, "mine": list(mine), "other": list(other)})

    signed = stored(words.select("word").where("length(word) > 1").mapInPandas(sign, "word string, mine array<long>, other array<long>"), "spelling")
    a = signed.select(F.col("word").alias("a"), F.explode("mine").alias("signature"))
    b = signed.select(F.col("word").alias("b"), F.explode("other").alias("signature"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return a.join(b, "signature").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def group_spellings(words: DataFrame) -> DataFrame:
    """Lead each word to the spelling that it most likely stands for.

    Takes distinct words with their counts (``word``, ``n``), of two letters or
    more. A word's form is its most frequent near word (the first in code-point
    order among equals) if that occurs at least twice as often, else null.
    Returns word, form, root (where the forms lead in the end; the word itself
    without a form), n, n_near and form_n. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    best = both.join(counts, "b").groupBy("a").agg(
        F.count("b").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    likely = -F.col("best.less") >= 2 * F.col("n")
    formed = stored(words.join(best, words["word"] == best["a"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.b")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    # Counts at least double with each form, so chains are short; each step doubles how far a link reaches.
    most = formed.agg(F.max("n")).first()[0] or 1
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log2(most + 1) + 1))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
