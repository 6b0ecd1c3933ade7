"""Benchmark passages planted in made-up documents."""

import random

from halyard.llm.contamination import edits_inside, find_benchmark_items
import numpy as np


def _edits(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[-1] + 1, row[j] + (x != y)))
        row = new
    return min(row)


def test_planted_passages_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(1, 8))) for _ in range(3000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(60)] + [["Tiny", "item"]]
    docs, want = [], {}
    for i, item in enumerate(items):
        for changes in (0, 0, len(item) // 12, len(item) // 3):
            copy = list(item)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "changed" if rng.random() < 0.7 else ""
            before = text(rng.randrange(200))
            docs.append((len(docs), " ".join(before + copy + text(rng.randrange(3))).upper()))
            edits = _edits([w.lower() for w in item], docs[-1][1].lower().split())
            if 100 * edits <= 20 * len(item):
                want[docs[-1][0], i] = edits
    docs += [(1000, None), (1001, ""), (1002, "one")]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(900, None), (901, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r[0], r[1]): r[2] for r in find_benchmark_items(df, spark.createDataFrame(bench, "item_id long, text string")).collect()}
    assert got.keys() <= want.keys()
    assert {k for k, v in want.items() if v == 0} <= got.keys()
    assert len(got) >= 0.98 * len(want)
    assert find_benchmark_items(df, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_all_items_are_found_at_the_threshold(spark):
    """Made-up items of 1 to 30 words with as many words replaced, dropped or added as 20 % allow, and one more."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(n)] for n in range(1, 31) for _ in range(4)]
    docs, want = [], {}
    for i, item in enumerate(items):
        for changes in (len(item) // 5, len(item) // 5, len(item) // 5 + 1):
            copy = list(item)
            for at in sorted(rng.sample(range(len(copy)), changes), reverse=True):
                copy[at : at + 1] = rng.choice([[word()], [], [copy[at], word()]])
            docs.append((len(docs), " ".join([word() for _ in range(rng.randrange(9))] + copy + [word() for _ in range(rng.randrange(9))])))
            edits = _edits(item, docs[-1][1].split())
            if 100 * edits <= 20 * len(item):
                want[docs[-1][0], i] = edits
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r[0], r[1]): r[2] for r in find_benchmark_items(df, bench).collect()} == want


def test_edits_inside():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 4, 8), rng.integers(0, 4, rng.integers(0, 15))
        assert edits_inside(a, b) == _edits(list(a), list(b))
