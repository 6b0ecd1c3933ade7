import math
import random

import numpy as np
from pyspark.sql import functions as F

from halyard.llm.quality import QualityModel, places, score_quality, train_quality_model
from halyard.llm.queries import document_quality


def test_pairs_equal_adding_them_one_by_one():
    rows = places(["one two two", None, "", "three " * 50, "one two"], np.array([[3.0], [np.nan], [0], [7], [-1]]))
    draw = np.random.default_rng(1)
    n = rows.place.max() + 1
    model = QualityModel(0.3, draw.normal(size=n), draw.normal(size=(n, 3)), ("size",))
    for t, score in enumerate(model.scores(rows)):
        at = range(rows.first[t], rows.first[t + 1])
        x = model.bias + sum(model.weights[rows.place[i]] * rows.value[i] for i in at)
        x += sum(model.factors[rows.place[i]] @ model.factors[rows.place[j]] * rows.value[i] * rows.value[j] for i in at for j in at if i < j)
        assert math.isclose(score, 1 / (1 + math.exp(-x)), rel_tol=1e-9)


def test_tells_held_out_documents_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, sf01)
    marked = found.where("held_out").join(labels, "doc_id").select("score", "quality").toPandas()
    rank = marked.score.rank()
    good = marked.quality == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.97
    assert found.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()


def test_odd_rows_and_tables(spark):
    # Made-up texts: half of them shout.
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["a", "quiet", "line", "of", "text"], k=30)) for _ in range(40)]
    rows = [(i, t.upper() + "!!" if i % 2 else t, i % 2, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(50, None, 1, "x"), (51, "", None, "x"), (51, "", None, "x"), (None, "no id", 1, "x"), (52, "word " * 200_000, 1, "x")],
                                 "doc_id long, text string, size int, score string")
    labels = docs.where("doc_id < 40").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"), F.lit(1).alias("text"))
    model = train_quality_model(docs, labels.unionByName(labels), ["size"])
    found = sorted(map(tuple, score_quality(docs, model).collect()))
    assert [d for d, _ in found] == [*range(40), 50, 51, 51, 52] and all(0 <= s <= 1 for _, s in found)
    assert all((s > 0.5) == (d % 2 == 0) for d, s in found[:40])
    none = docs.limit(0)
    assert score_quality(none, model).collect() == []
    assert {s for _, s in score_quality(docs, train_quality_model(none, labels)).collect()} == {0.5}
