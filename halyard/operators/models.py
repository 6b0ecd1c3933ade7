"""Supervised regression with Spark ML, trained and scored on the cluster.

Random forests (trees need no feature scaling, missing values become a
sentinel they can split on, and all trees of a forest grow level by level
in the same passes over the data). Weak features still make trees overfit,
so the prediction is shrunk towards the training median, the best constant
under absolute error, the measure both models are scored on:

    prediction = median + alpha * (forest - median)

with ``alpha`` picked by k-fold cross-validation over the training rows
(never the held-out rows). ``alpha = 0`` is the constant median, the best
constant under absolute error; a larger ``alpha`` is kept only when it beats
the median across the folds by a clear margin. The fold models are kept and
their predictions averaged (bagging), so no extra fit is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0
SHRINK_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def _forest(seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="_raw",
                                 numTrees=40, maxDepth=5, minInstancesPerNode=20, subsamplingRate=0.8,
                                 featureSubsetStrategy="all", seed=seed)


def _shrunk(median: float, alpha: float):
    return F.lit(median) + F.lit(alpha) * (F.col("_raw") - F.lit(median))


def fit_and_score(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    is_holdout: str,
    key: str,
    low: float,
    high: float,
    seed: int = 7,
    folds: int = 3,
    margin: float = 0.01,
) -> DataFrame:
    """Train on examples where ``is_holdout`` is false and add ``prediction``
    (clipped to [low, high]) to every example row. Training rows are split
    into ``folds`` by a hash of ``key`` to choose the shrinkage."""
    filled = examples.withColumn("_label", F.col(label).cast("double"))
    for c in features:
        filled = filled.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(MISSING)))
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_features")
    train = assembler.transform(filled.where(~F.col(is_holdout))).withColumn(
        "_fold", F.pmod(F.xxhash64(F.col(key)), F.lit(folds))).persist()
    median = train.agg(F.percentile_approx("_label", 0.5, 10000).alias("m")).first()["m"]

    totals = [0.0] * len(SHRINK_GRID)
    models = []
    for k in range(folds):
        model = _forest(seed + k).fit(train.where(F.col("_fold") != k))
        models.append(model)
        errors = model.transform(train.where(F.col("_fold") == k)).agg(*[
            F.sum(F.abs(F.col("_label") - _shrunk(median, a))).alias(f"e{i}")
            for i, a in enumerate(SHRINK_GRID)]).first()
        totals = [t + (errors[f"e{i}"] or 0.0) for i, t in enumerate(totals)]
    train.unpersist()
    best = min(range(len(SHRINK_GRID)), key=lambda i: totals[i])
    alpha = SHRINK_GRID[best] if totals[best] < totals[0] * (1 - margin) else 0.0

    scored = assembler.transform(filled)
    for k, model in enumerate(models):
        scored = model.transform(scored).withColumnRenamed("_raw", f"_raw{k}")
    scored = scored.withColumn("_raw", sum(F.col(f"_raw{k}") for k in range(folds)) / folds)
    clipped = F.least(F.greatest(_shrunk(median, alpha), F.lit(low)), F.lit(high))
    return scored.withColumn("prediction", clipped).drop(
        "_features", "_raw", "_label", *[f"_raw{k}" for k in range(folds)], *[f"_f_{c}" for c in features])
