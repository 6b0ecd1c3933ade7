"""Tell the language of whole texts from their character n-grams.

A multinomial logistic regression on hashed TF-IDF n-grams, trained by
follow-the-regularised-leader with an elastic-net penalty (which keeps most
weights at zero) and calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.words import by_portion, text_column, texts_of

FEATURES = 1 << 13


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character 1- to 3-grams of a text and their counts; letter case is ignored."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    total = np.zeros(FEATURES, np.int64)
    gram = points * np.uint32(0x9E3779B1)
    for n in range(3):
        if len(gram):
            total += np.bincount(gram >> np.uint32(19), minlength=FEATURES)
        gram = (gram[:-1] ^ np.uint32(n + 1)) * np.uint32(0x85EBCA6B) + points[n + 1 :] * np.uint32(0xC2B2AE35)
    at = np.flatnonzero(total)
    return at, total[at]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[at]
        return x / max(np.sqrt(x @ x), 1e-9)

    def probabilities(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.vector(at, counts) @ self.weights[at] / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], idf: np.ndarray, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.05) -> LanguageModel:
    """Train on (features, counts, language) rows; every fifth row sets the temperature."""
    languages = sorted({r[2] for r in rows})
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    data = [(at, model.vector(at, c), languages.index(lang)) for at, c, lang in rows]
    held = data[::5] if len(data) >= 10 else data
    train = [x for i, x in enumerate(data) if i % 5] if len(data) >= 10 else data
    shrunk = lambda z, n: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
    for _ in range(epochs):
        for at, x, y in train:
            w = shrunk(z[at], n[at])
            miss = _softmax(x @ w)
            miss[y] -= 1
            g = x[:, None] * miss
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    model.weights = shrunk(z, n)
    scores = np.array([x @ model.weights[at] for at, x, _ in held])
    truth = np.arange(len(held)), [y for _, _, y in held]
    loss = lambda t: -np.log(_softmax(scores / t)[truth] + 1e-12).mean()
    model.temperature = min(np.geomspace(0.02, 5, 60), key=loss) if len(held) else 1.0
    return model


def train_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a null are left out.

    Document frequencies are counted over all rows. The classifier is fitted
    on about ``per_language`` rows of each language, chosen by a hash of the
    id. Without any labelled text the model knows no language.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna()

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, seen = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.text:
                found[ngram_counts(text)[0]] += 1
                seen += 1
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "docs": [*found, seen]})

    docs = np.zeros(FEATURES + 1)
    for r in rows.select("text").mapInPandas(frequencies, "feature int, docs long").groupBy("feature").agg(F.sum("docs")).collect():
        docs[r[0]] = r[1]
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)))
    idf = np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) + 0.5) / (1 << 20)

    def features(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [ngram_counts(t) for t in pdf.text]
        return pd.DataFrame({"doc_id": pdf.doc_id, "lang": pdf.lang, "at": [a for a, _ in found], "counts": [c for _, c in found]})

    sample = rows.where(draw < share[F.col("lang")]).mapInPandas(by_portion(features), "doc_id long, lang string, at array<int>, counts array<int>")
    drawn = sorted(((r.doc_id * 2654435761 % (1 << 32), np.array(r.at), np.array(r.counts), r.lang) for r in sample.toLocalIterator()), key=lambda r: (r[0], r[3]))
    return fit([r[1:] for r in drawn], idf)


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of a whole text as a struct of lang_pred and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for text in pdf.text:
            if not text or not model.languages or not any(map(str.isalpha, text)):
                out.append(("und", 0.0))
                continue
            p = model.probabilities(*ngram_counts(text))
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return text_column(predict, "lang_pred string, score double")(text)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score, as :func:`language_of` gives them.

    Other columns of ``docs`` are ignored; repeated rows are returned each time.
    """
    return texts_of(docs).select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
