"""De-duplication operators.

``first_by_key`` keeps one whole row per key, chosen by an explicit order, as
an aggregate rather than a window: ``min_by`` over a struct is partially
aggregated on the map side, so a key that holds a third of the rows still
sends only one row per map task through the shuffle, and no task ever has to
hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """One row per distinct ``key`` (NULL keys form one group): the ``columns``
    of the row that comes first under ``order`` (ascending, NULL first)."""
    keys = [key] if isinstance(key, str) else list(key)
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns if c not in keys])


def count_copies(df: DataFrame, key: Sequence[str], columns: Sequence[str], name: str = "copies") -> DataFrame:
    """One row per distinct ``key`` with the smallest whole row among its copies
    and the number of rows that shared the key.

    Most keys have few copies, so combining them before the shuffle would sort
    and hold nearly the whole input of a task for nothing: rows go to the task of
    their key first. Only rows without a whole key, which can be many of one
    group, are combined before."""
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    partial = reduce(or_, [F.col(k).isNull() for k in key])

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.min(row).alias("_row"), F.count(F.lit(1)).alias(name))

    both = grouped(df.where(~partial).repartition(*key)).unionAll(grouped(df.where(partial)))
    return both.select(*[F.col("_row")[c].alias(c) for c in columns], name)
