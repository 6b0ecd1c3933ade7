"""Held-out accuracy of the language model, and odd texts."""

import math

import numpy as np
from pyspark.sql import functions as F

from halyard.llm.language import FEATURES, LanguageModel, ngram_counts, predict_language, train_language_model


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held))
    scored = docs.where(held & F.col("lang").isNotNull()).join(predict_language(docs, model), "doc_id")
    right, score = scored.where("lang_pred <> 'und'").agg(F.avg(F.expr("int(lang = lang_pred)")), F.avg("score")).first()
    assert right > 0.97 and abs(score - right) < 0.05
    assert (model.weights == 0).mean() > 0.3
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (5, "½ ² Ⅷ ①"), (4, "der " * 40_000)], "doc_id long, text string").withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in predict_language(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 5)] == ["und"] * 4 and 0 <= got[4].score <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in predict_language(docs, train_language_model(docs)).collect()] == [(1, "und", 0.0)]
    assert predict_language(docs.limit(0), train_language_model(docs.limit(0))).collect() == []


def test_probabilities_equal_working_them_out_by_hand():
    """The hashed vector, its weights and the temperature, against plain loops."""
    draw = np.random.default_rng(4)
    model = LanguageModel(["a", "b"], draw.random(FEATURES), draw.normal(size=(FEATURES, 2)), 0.7)
    at, counts = ngram_counts("Ein kurzer Text, ein Test.")
    assert counts.sum() == 26 + 25 + 24
    x = {int(i): (1 + math.log(c)) * model.idf[i] for i, c in zip(at, counts)}
    size = math.sqrt(sum(v * v for v in x.values()))
    scores = [math.exp(sum(v / size * model.weights[i, k] for i, v in x.items()) / model.temperature) for k in range(2)]
    assert np.allclose(model.probabilities(at, counts), np.array(scores) / sum(scores))
