"""Ranking operators: top-k with a deterministic tie-break, per-group maxima
and dense ranks.

All of them run after an aggregation, so they see one row per group rather
than the raw table; the aggregation itself is a two-phase (partial + final)
hash aggregate and the sort is a ``TakeOrderedAndProject`` when a limit is
present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """Keep the first ``k`` rows under ``order``.

    ``order`` must end with the group key so ties break the same way on every
    run; ``orderBy`` directly followed by ``limit`` plans as a top-k, never a
    full sort.
    """
    return df.orderBy(*order).limit(k)


def keep_group_max(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group.

    Ties all survive; NULL values never win (a group whose values are all NULL
    gives no row). The window runs over already-aggregated rows.
    """
    best = F.max(value).over(Window.partitionBy(*group))
    return df.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")


def dense_rank_desc(df: DataFrame, group: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value`` within ``group``, largest first and NULL
    last, as an int column."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def rows_not_larger(df: DataFrame, value: str, name: str) -> DataFrame:
    """For each distinct ``value`` (NULL is the smallest), how many rows have
    one that is not larger, as ``name``.

    The distinct values are sorted over many tasks by range. Each task adds up
    its own counts, and one row per task carries the sums of earlier ranges, so
    no task orders all values. Needs the session's checkpoint folder."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(F.col(value).asc_nulls_first())
    # Stored, because another run of the same plan may draw other ranges.
    ranged = counts.withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum("_rows").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(F.col(value).asc_nulls_first())
    return ranged.withColumn("_inside", F.sum("_rows").over(inside)).join(sums, "_range").select(
        value, (F.col("_inside") + F.col("_before")).alias(name))
