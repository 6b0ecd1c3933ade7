"""Readers for the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halyard.runtime import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
