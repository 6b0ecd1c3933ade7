"""Publishing messages to a topic.

With ``fmt="kafka"`` the rows go to Spark's Kafka sink (``key``, ``value``,
``partition`` and the ``topic`` option; connection options come from the
caller). Otherwise they are appended as Parquet files with the same columns
under ``<folder>/topic=<topic>``, which a message stream can read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.runtime import run_folder
from halyard.sinks.files import exists


def publish(messages: DataFrame, topic: str, fmt: str = "parquet", options: dict[str, str] | None = None,
            folder: str | None = None) -> None:
    rows = messages.select("key", "value", "partition")
    if fmt == "kafka":
        rows.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("a folder is needed when no Kafka sink is used")
    rows.write.mode("append").format(fmt).options(**(options or {})).save(f"{folder}/topic={topic}")


def append_numbered(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic kept as Parquet files in ``folder``, with the
    next free offsets of their ``partition`` and no gaps.

    The messages are first stored as they come; a message's offset is then its
    place in its file plus the rows of the files before. So all tasks number at
    once, and no topic partition is sorted in one piece. One writer at a time."""
    spark = messages.sparkSession
    staged = run_folder(spark, "staged_messages")
    messages.select("key", "value", "topic", "partition").write.parquet(staged)
    rows = spark.read.parquet(staged).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # Rows of one file go to several topic partitions, each counted for itself.
    inside = Window.partitionBy("file", "partition").orderBy("row")
    files = rows.groupBy("partition", "file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("partition").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("partition", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if exists(spark, folder):
        taken = spark.read.parquet(folder).groupBy("partition").agg((F.max("offset") + 1).alias("taken"))
        bases = bases.join(taken, "partition", "left").withColumn("base", F.col("base") + F.coalesce("taken", F.lit(0)))
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1).join(bases, ["partition", "file"])
    numbered.select("key", "value", "topic", "partition", (F.col("base") + F.col("place")).alias("offset"),
                    F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")).write.mode("append").parquet(folder)
