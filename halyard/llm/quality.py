"""Score the quality of whole texts with a factorisation machine.

A text is a sparse vector: its hashed words by share, and one place for each
structure statistic or metadata column, by the range that its value falls in.
Every place has a weight and a short vector; two places that occur together
add the product of their vectors. The sum over all pairs comes in linear time
from the square of the sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import by_portion, split_words, texts_of

WORD_PLACES = 1 << 14
#: Ranges that each statistic is cut into; the last place is for a missing value.
RANGES = 24
FACTORS = 6
STATISTICS = 12


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def statistics(texts: list[bytes], first: np.ndarray, names: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of structure statistics per text: shares run from 0 to 1, sizes are logarithms divided by 20."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kinds = np.zeros(256, np.int64)
    for kind, letters in enumerate((range(97, 123), range(65, 91), range(48, 58), b".,;:?'-()\"", b" \t", b"\n\r", range(128, 256)), 1):
        kinds[list(letters)] = kind
    doc = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    counts = np.bincount(doc * 8 + kinds[data], minlength=8 * len(texts)).reshape(-1, 8)
    counts[:, 6] -= 1
    n_bytes, n_words = counts.sum(axis=1), np.diff(first)
    word_doc = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((names, word_doc))
    repeated = (names[order][1:] == names[order][:-1]) & (word_doc[order][1:] == word_doc[order][:-1])
    again = np.bincount(word_doc[order][1:][repeated], minlength=len(texts))
    same_as_before = (names[1:] == names[:-1]) & (word_doc[1:] == word_doc[:-1])
    echoed = np.bincount(word_doc[1:][same_as_before], minlength=len(texts))
    short = np.bincount(word_doc[sizes == 1], minlength=len(texts))
    shares = [_share(counts[:, k], n_bytes) for k in (0, 2, 3, 4, 6, 7)]
    return np.column_stack([*shares, np.log1p(n_bytes) / 20, _share(n_bytes, n_words) / 40, _share(again, n_words),
                            _share(echoed, n_words), _share(short, n_words), _share(counts[:, 1], n_bytes)])


@dataclass
class Places:
    """Sparse rows: text ``t`` has value ``value[i]`` at ``place[i]`` for ``i`` in ``first[t]`` to ``first[t + 1]``."""

    place: np.ndarray
    value: np.ndarray
    first: np.ndarray


def places(texts: list[str | None], metadata: np.ndarray) -> Places:
    """Vectors of texts; ``metadata`` has a row for each and NaN where a value is missing."""
    raw = [(t or "").encode() for t in texts]
    words = split_words(raw)
    names = words.names()
    n_words = np.diff(words.first)
    doc = np.repeat(np.arange(len(raw)), n_words)
    slots, count = np.unique(doc * WORD_PLACES + (names % np.uint64(WORD_PLACES)).astype(np.int64), return_counts=True)
    word_doc = slots // WORD_PLACES
    share = np.sqrt(count / np.maximum(n_words, 1)[word_doc])
    stats = statistics(raw, words.first, names, words.ends - words.begins)
    known = np.log1p(np.abs(np.where(np.isfinite(metadata), metadata, 0))) / 20
    cut = np.minimum((np.sqrt(np.hstack([stats, known]).clip(0, 1)) * (RANGES - 1)).astype(np.int64), RANGES - 2)
    cut[:, STATISTICS:][~np.isfinite(metadata)] = RANGES - 1
    extra = (WORD_PLACES + np.arange(cut.shape[1]) * RANGES + cut).ravel()
    extra_doc = np.repeat(np.arange(len(raw)), cut.shape[1])
    order = np.argsort(np.concatenate([word_doc, extra_doc]), kind="stable")
    sizes = np.bincount(word_doc, minlength=len(raw)) + cut.shape[1]
    return Places(np.concatenate([slots % WORD_PLACES, extra])[order], np.concatenate([share, np.full(len(extra), 0.5)])[order],
                  np.concatenate([[0], np.cumsum(sizes)]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def sums(self, rows: Places) -> tuple[np.ndarray, np.ndarray]:
        """The linear part of each row plus its pairs, and the sum of its weighted factors."""
        vectors = self.factors[rows.place] * rows.value[:, None]
        total = np.add.reduceat(vectors, rows.first[:-1])
        squares = np.add.reduceat((vectors * vectors).sum(axis=1), rows.first[:-1])
        linear = np.add.reduceat(self.weights[rows.place] * rows.value, rows.first[:-1])
        return self.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total

    def scores(self, rows: Places) -> np.ndarray:
        return _logistic(self.sums(rows)[0])


def _pick(rows: Places, which: np.ndarray) -> Places:
    sizes = np.diff(rows.first)[which]
    at = np.repeat(rows.first[:-1][which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return Places(rows.place[at], rows.value[at], np.concatenate([[0], np.cumsum(sizes)]))


def fit(rows: Places, good: np.ndarray, metadata: tuple[str, ...] = (), steps: int = 1000, rate: float = 0.08, shrink: float = 2e-4, seed: int = 7) -> QualityModel:
    """Learn from vectors and their labels (1: good) by adaptive gradient steps
    on small batches. Without any row the model scores every text 0.5."""
    draw = np.random.default_rng(seed)
    n = WORD_PLACES + (STATISTICS + len(metadata)) * RANGES
    share = (good.sum() + 1) / (len(good) + 2)
    spread = 0.05 if len(good) else 0.0
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(n), draw.normal(0, spread, (n, FACTORS)), metadata)
    seen_w, seen_f = np.full(n, 1e-3), np.full((n, FACTORS), 1e-3)
    order = np.empty(0, np.int64)
    for _ in range(steps if len(good) else 0):
        if not len(order):
            order = draw.permutation(len(good))
        which, order = order[:32], order[32:]
        batch = _pick(rows, which)
        sizes = np.diff(batch.first)
        raw, total = model.sums(batch)
        miss = np.repeat((_logistic(raw) - good[which]) / len(which), sizes) * batch.value
        each = np.repeat(total, sizes, axis=0) - model.factors[batch.place] * batch.value[:, None]
        at, back = np.unique(batch.place, return_inverse=True)
        step_w = np.bincount(back, miss) + shrink * model.weights[at]
        step_f = np.column_stack([np.bincount(back, miss * each[:, k]) for k in range(FACTORS)]) + shrink * model.factors[at]
        seen_w[at] += step_w**2
        seen_f[at] += step_f**2
        model.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
        model.factors[at] -= rate * step_f / np.sqrt(seen_f[at])
    return model


def _inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    return texts_of(docs, *[F.col(c).cast("double").alias(f"metadata_{i}") for i, c in enumerate(metadata)])


def _places(pdf: pd.DataFrame, metadata: Sequence[str]) -> Places:
    return places(list(pdf.text), pdf[[f"metadata_{i}" for i in range(len(metadata))]].to_numpy(np.float64))


def train_quality_model(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), per_label: int = 2000) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, quality) marks 1 for good or 0 for bad.

    At most ``per_label`` documents of each mark are read, chosen by a hash of
    the id. ``metadata`` names numeric columns of ``docs`` that count as well.
    """
    marks = labels.select("doc_id", "quality").dropna().distinct()
    drawn = [marks.where(F.col("quality") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for mark in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).select(F.col("doc_id").alias("marked"), F.col("quality").cast("int").alias("good"))

    def vectors(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _places(pdf, metadata)
        cut = rows.first[1:-1]
        return pd.DataFrame({"doc_id": pdf.doc_id, "good": pdf.good, "place": np.split(rows.place, cut), "value": np.split(rows.value, cut)})

    texts = _inputs(docs, metadata).join(F.broadcast(chosen), F.col("doc_id") == F.col("marked"))
    found = texts.drop("marked").mapInPandas(by_portion(vectors), "doc_id long, good int, place array<int>, value array<double>").collect()
    found.sort(key=lambda r: (r.doc_id, r.good, r.place))
    rows = Places(np.array([p for r in found for p in r.place], np.int64), np.array([v for r in found for v in r.value]),
                  np.cumsum([0, *(len(r.place) for r in found)]))
    return fit(rows, np.array([r.good for r in found], np.float64), tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """How likely each whole text is a good one: doc_id and score (0 to 1).

    Takes ``doc_id``, ``text`` and the model's metadata columns; others are
    ignored. A null text counts as an empty one, which has a score like any
    other. Repeated rows are scored each time; rows without a doc_id are left
    out; an empty table gives an empty result.
    """

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": pdf.doc_id, "score": model.scores(_places(pdf, model.metadata))})

    return _inputs(docs, model.metadata).mapInPandas(by_portion(score), "doc_id long, score double")
