"""Bringing a stored table up to date without rewriting all of it.

The table is a folder of Parquet files, partitioned by a slice of its key. New
rows replace the stored ones with the same key. Only the slices that new rows
fall into are read and written; Spark swaps them in when the whole write has
succeeded, so a failed run leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.sinks.files import exists

SLICE = "slice"


def write_sliced(rows: DataFrame, path: str, slice_of: Column) -> None:
    """Replace the slices of the table at ``path`` that ``rows`` fall into."""
    (rows.withColumn(SLICE, slice_of).hint("rebalance", SLICE).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(SLICE).parquet(path))


def read_sliced(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path``; one that was never written is empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{ddl}, {SLICE} bigint")
    return spark.read.schema(f"{ddl}, {SLICE} bigint").parquet(path)


def fingerprint(columns: Sequence[str]) -> Column:
    """Two hashes of a row. Hashing skips NULL, so each value comes with whether it is NULL."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values))


def upsert(spark: SparkSession, path: str, ddl: str, new: DataFrame, key: Sequence[str], slice_of: Column) -> None:
    """Put ``new`` rows, at most one for each non-NULL ``key``, into the table at
    ``path``. ``slice_of`` must follow from the key alone. Slices that hold all
    their new rows already are left alone, so a repeated run writes nothing.

    Stored rows are compared by a 128-bit fingerprint, so that whole rows need
    not move for it. One number for each slice that changes comes to the
    caller, never a row."""
    stored = read_sliced(spark, path, ddl)
    columns = [c for c in stored.columns if c != SLICE]
    placed = new.select(*columns).withColumn(SLICE, slice_of)
    have = stored.select(*[F.col(k).alias(f"_{k}") for k in key], fingerprint(columns).alias("_stored"))
    joined = placed.select(*key, SLICE, fingerprint(columns).alias("_new")).join(have, [F.col(k) == F.col(f"_{k}") for k in key], "left")
    changed = joined.where(~F.col("_new").eqNullSafe(F.col("_stored"))).select(SLICE).distinct()
    slices = [r[SLICE] for r in changed.collect()]
    if not slices:
        return
    kept = stored.where(F.col(SLICE).isin(slices)).join(placed.select(*key), list(key), "left_anti")
    coming = placed.where(F.col(SLICE).isin(slices))
    write_sliced(kept.select(*columns).unionByName(coming.select(*columns)), path, slice_of)
