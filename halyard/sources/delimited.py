"""Readers for directories of delimited text files.

``read_delimited`` reads every file under a path with a declared schema
(no inference pass), skipping each file's header line and keeping the file
each row came from. By default fields may be quoted; ``quoted=False`` gives
the plain comma split of a delimited warehouse table, where ``\\N`` marks
NULL. Fields that do not parse as their column's type become NULL.

``read_by_position`` reads headed CSV files whose header names are not the
names the job wants, renaming the columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, ddl: str, header: bool = True, quoted: bool = True,
                   sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Rows of every file under ``path`` typed by ``ddl``, plus ``source_file``.
    With ``line_breaks`` quoted fields may hold them; each file is then read by
    one task, so large sheets should come as several files."""
    options = {"header": str(header).lower(), "sep": sep, "mode": "PERMISSIVE"}
    if line_breaks:
        options.update(multiLine="true", lineSep="\n")
    if quoted:
        options.update(quote='"', escape='"')
    else:
        options.update(quote="", nullValue="\\N")
    rows = spark.read.schema(ddl).options(**options).csv(path)
    return rows.withColumn("source_file", F.col("_metadata.file_path"))


def read_by_position(spark: SparkSession, path: str, names: Sequence[str], ddl: str | None = None) -> DataFrame:
    """Headed CSV files with their columns renamed to ``names`` by position.
    Without ``ddl`` the types are inferred, which costs an extra pass over
    the files; pass a schema for large inputs. Quoted fields may hold line
    breaks, so each file is read by one task."""
    reader = spark.read.options(header="true", escape='"', multiLine="true", lineSep="\n",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    reader = reader.schema(ddl) if ddl else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)
