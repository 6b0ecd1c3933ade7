"""Repeated bytes and passages against brute-force versions on small texts."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from halyard.llm.recompression import remove_repeated_passages
from halyard.llm.suffix_dedup import remove_earlier_strings, suffix_order, window_keys


def _texts():
    """Made-up texts with shared passages, long runs, odd bytes and short rows."""
    rng = random.Random(5)
    words = ["the", "of", "ñandú", "a", "schön", "x" * 60, "and\tso", "\x00\x1f", "end.\n"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [make(n) for n in (40, 34, 35, 36, 90)]
    out = [None, "", " ", "a" * 49, "a" * 50, "a" * 400, "ab" * 300, "word " * 200, "word " * 36]
    for i in range(60):
        out.append(make(rng.randrange(60)) + " " + rng.choice(shared)[rng.randrange(9) :] + " " + make(rng.randrange(30)))
    return out + [out[12], out[12], shared[4] + " " + shared[4]]


def _cut_bytes(rows, length):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for p in range(len(data[i]) - length + 1):
            first.setdefault(data[i][p : p + length], i)
    for i, b in data.items():
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if first[b[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def _cut_words(rows, length):
    words = {i: (t or "").encode().split() for i, t in rows}
    windows = {i: [tuple(w[p : p + length]) for p in range(len(w) - length + 1)] for i, w in words.items()}
    count, out = Counter(x for w in windows.values() for x in w), {}
    for i, w in words.items():
        gone = {q for p, x in enumerate(windows[i]) if count[x] > 1 for q in range(p, p + length)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def _frame(spark, texts):
    rows = [(7 * i % 1009 - 20, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"block": F.lit(1), "data": F.lit("x")})
    return rows, df.repartition(3)


def test_earlier_strings_match_brute_force(spark):
    rows, df = _frame(spark, _texts())
    got = {r[0]: tuple(r[1:5]) for r in remove_earlier_strings(df).collect()}
    assert got == _cut_bytes(rows, 50)


def test_repeated_passages_match_brute_force(spark):
    rows, df = _frame(spark, _texts())
    got = {r[0]: tuple(r[1:4]) for r in remove_repeated_passages(df).collect()}
    assert got == _cut_words(rows, 35)


def test_phrases_repeated_back_to_back_in_one_document(spark):
    """Made-up texts whose only repeats lie inside one stretch, with periods of 1 to 14 words."""
    texts = []
    for period in range(1, 15):
        for n in (35, 36, 42, 60, 98, 99):
            phrase = [f"w{period}x{n}x{k}" for k in range(period)]
            texts.append(" ".join(["start", *(phrase * n)[:n], "end"]))
    rows, df = _frame(spark, [*texts, "word " * 36])
    got = {r[0]: tuple(r[1:4]) for r in remove_repeated_passages(df).collect()}
    assert got == _cut_words(rows, 35)


def test_empty_and_all_null_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_strings(df).count() == remove_repeated_passages(df).count() == 0
    df = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert remove_earlier_strings(df).first().n_bytes == remove_repeated_passages(df).first().n_words == 0


def test_suffix_order_is_the_sorted_order():
    rng = random.Random(1)
    for alphabet in (b"ab", b"abcdefgh", bytes(range(256))):
        body = bytes(rng.choice(alphabet) for _ in range(700)) + b"a" * 80
        starts, ends = np.array([0, 100, 400]), np.array([60, 300, len(body)])
        asked = {i for a, b in zip(starts, ends) for i in range(a, b)}
        got = suffix_order(body, 50, starts, ends).tolist()
        assert asked <= set(got) and len(set(got)) == len(got)
        prefixes = [(body + bytes(60))[i : i + 50] for i in got if i in asked]
        assert prefixes == sorted(prefixes)


def test_window_keys_do_not_depend_on_what_stands_before():
    """Equal windows meet by their keys, also across the stretches in which keys are made."""
    rng = random.Random(2)
    passage = bytes(rng.randrange(256) for _ in range(40_000))
    alone = window_keys(passage, 50)
    assert (window_keys(bytes(30_011) + passage, 50)[30_011:] == alone).all()
    assert (alone[-49:] == 0).all() and (alone[:-49] != 0).all()
    assert len(window_keys(b"a" * 49, 50)) == 49 and len(window_keys(b"", 50)) == 0
