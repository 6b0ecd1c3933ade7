"""Pattern matches against plain regular expressions; the tagger on unseen lines."""

import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from halyard.llm.personal_data import KINDS, LABELLED_LINES, ShapeTagger, _shape, all_spans, find_personal_data
from halyard.llm.words import text_column

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0


def _expected(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if kind == "ip" and any(float(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


def test_patterns_match_plain_expressions(spark):
    """Random strings made up of the characters that the patterns care about."""
    rng = random.Random(9)
    pieces = ["@", ".", "a", "-", "+", " ", "1", "255.", "4556737586899855", "+1 (212) 555-0147", "x.y@z.example", "é", "\n", "%", "00"]
    texts = [None, "", "9" * 8_000, "a" * 8_000 + "@", "1." * 2_000, "0" * 5_000 + "1.2.3.4"] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(rows).collect():
        want = _expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[r.doc_id]
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
        assert (r.masked is None) == (texts[r.doc_id] is None)


def test_tagger_adds_secrets_and_leaves_plain_numbers():
    """Made-up lines that are not in the training table."""
    tagger = ShapeTagger().fit(LABELLED_LINES)
    texts = [
        'el token = "a7898f631d0c339a0d2af2f50c7613fcfdcec734" ouoi de',
        'und TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"!! EDNTEA',
        "Licensed under the Apache License, Version 2.0.",
        "sed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
        "there were 14 dogs and 3 cats in 2003",
    ]
    added = [[s for s in every if s not in base] for base, every in all_spans(texts, tagger)]
    assert [len(a) for a in added] == [1, 1, 0, 0, 0, 0]
    assert texts[0][added[0][0][0] : added[0][0][2]] == "a7898f631d0c339a0d2af2f50c7613fcfdcec734"


def test_labels_are_the_best_of_all_paths():
    """Short lines of made-up words, decoded together and by trying every sequence of labels."""
    tagger, rng = ShapeTagger().fit(LABELLED_LINES), random.Random(5)
    weight = lambda name: tagger.weights[tagger.features.get(name, 0)]
    pool = ["a", "the", "call", "+1", "(", "212", ")", "555-0147", "10.0.0.1", "kim@host", "=", '"', "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "4556737586899855", "2019", "Version"]
    lines = [[rng.choice(pool) for _ in range(rng.randrange(1, 6))] for _ in range(150)]
    labels = tagger.label([w for line in lines for w in [*line, "\n"]])
    at = other = 0
    for line in lines:
        own, at = labels[at : at + len(line)], at + len(line) + 1
        size = lambda i: _shape(line[i])[1] if 0 <= i < len(line) else "edge"
        score = [sum(map(weight, [*_shape(w), f"left {size(i - 1)}", f"right {size(i + 1)}", f"left word {line[i - 1].lower() if i else ''}"])) for i, w in enumerate(line)]
        paths = np.array(list(itertools.product(range(len(KINDS) + 1), repeat=len(line))), int)
        worth = lambda p: sum(score[i][p[:, i]] for i in range(len(line))) + tagger.moves[p[:, :-1], p[:, 1:]].sum(axis=1)
        assert abs(worth(own[None].astype(int))[0] - worth(paths).max()) < 1e-9, line
        other += own.any()
    assert 20 < other < 150


def test_whole_texts_are_decoded():
    """Made-up personal data without digits, far from any digit, and late in a long word or text."""
    tagger = ShapeTagger().fit(LABELLED_LINES)
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    texts = ["please write to kim@localhost about it", "so it was. " * 50_000 + f'token = "{secret}"', "-" * 200_000 + " " + "." * 200_000, "12 34 " * 60_000, "", "\n\n"]
    spans = [every for _, every in all_spans(texts, tagger)]
    assert [texts[0][a:b] for a, _, b in spans[0]] == ["kim@localhost"]
    assert [texts[1][a:b] for a, _, b in spans[1]] == [secret]
    assert spans[2] == spans[4] == spans[5] == []


def test_no_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "call +1 (212) 555-0147", "x")], "doc_id long, text string, masked string")
    assert find_personal_data(docs).first().masked == "call [phone]"
    assert find_personal_data(docs.where("doc_id > 1")).count() == 0


def test_long_batches_are_handed_on_in_portions(spark):
    """All texts of a batch keep their own result; the worker sees few of them at once."""
    sizes = text_column(lambda pdf: pd.DataFrame({"n": pdf.text.str.len(), "together": pdf.text.str.len().sum()}), "n long, together long")
    texts = spark.range(0, 400, 1, 1).select("id", F.repeat(F.lit("x"), (10_000 + F.col("id")).cast("int")).alias("text"))
    got = texts.select("id", sizes("text").alias("found")).select("id", "found.*").collect()
    assert [r.n for r in got] == [10_000 + r.id for r in got] and len(got) == 400
    assert max(r.together for r in got) < 600_000
