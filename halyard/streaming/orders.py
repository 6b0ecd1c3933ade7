"""Structured Streaming jobs over the order topic.

Every job runs with a checkpoint, so a restart resumes after the last
committed micro-batch. Outputs are written per batch into
``.../batch_id=<n>`` folders in overwrite mode: if a batch is replayed after
a failure it replaces its own output instead of adding to it, which makes
the sinks exactly-once together with the checkpoint.

Aggregating jobs run in update mode and log each batch's changed groups; the
final answer keeps, per group, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.filters import keep_rows
from halyard.plans.orders import FRAME_BYTES, ValueSchema, check_messages, decode_orders, decode_valid, rejected_messages
from halyard.sinks.files import make_folder
from halyard.sinks.tables import append_csv_stream


def _run_available(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None],
                   mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(fn).outputMode(mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def consume_and_count(
    spark: SparkSession,
    stream: DataFrame,
    schema: ValueSchema,
    checkpoint: str,
    out: str,
    header_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Consume the topic: route rejected messages to ``<out>/rejects``, count
    decoded records per batch into ``<out>/counts``; NULL values are skipped
    and not counted. Returns the running total as one row (``records``)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_messages(batch, schema, header_bytes).persist()
        (rejected_messages(checked)
         .select("topic", "partition", "offset", "key", "value", "reason")
         .write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}"))
        (decode_valid(checked).agg(F.count(F.lit(1)).alias("records"))
         .write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}"))
        checked.unpersist()

    _run_available(stream, checkpoint, per_batch)
    return total_count(spark, f"{out}/counts")


def total_count(spark: SparkSession, counts: str) -> DataFrame:
    """Sum of the per-batch counts written so far (0 before any batch)."""
    try:
        logged = spark.read.schema("records bigint").parquet(counts)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(1).select(F.lit(0).cast("bigint").alias("records"))
    return logged.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))


def _log_updates(stream_agg: DataFrame, checkpoint: str, log: str) -> None:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{log}/batch_id={batch_id}")

    _run_available(stream_agg, checkpoint, per_batch, mode="update")


def latest_per_key(spark: SparkSession, log: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each key, the values logged by the latest batch that updated it."""
    logged = spark.read.parquet(log)
    row = F.struct(*[F.col(c) for c in columns])
    picked = logged.groupBy(*key).agg(F.max_by(row, F.col("_batch")).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in columns])


def decoded_stream(stream: DataFrame, schema: ValueSchema, header_bytes: int = FRAME_BYTES) -> DataFrame:
    """Valid messages decoded into order fields, keeping the message time."""
    return decode_valid(check_messages(stream, schema, header_bytes), keep=("timestamp",))


def hourly_order_counts(
    spark: SparkSession,
    stream: DataFrame,
    schema: ValueSchema,
    checkpoint: str,
    log: str,
    lateness: str = "72 hours",
) -> DataFrame:
    """Event-time counts per one-hour tumbling window. The watermark lets
    Spark drop a window's state once no message later than ``lateness`` can
    still reach it."""
    agg = (decoded_stream(stream, schema)
           .withWatermark("timestamp", lateness)
           .groupBy(F.window("timestamp", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("messages"), F.sum("quantity").alias("quantity"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "messages", "quantity"))
    _log_updates(agg, checkpoint, log)
    return latest_per_key(spark, log, ["window_start"], ["window_end", "messages", "quantity"])


def daily_distinct_items(
    spark: SparkSession,
    stream: DataFrame,
    schema: ValueSchema,
    checkpoint: str,
    log: str,
    rsd: float = 0.015,
) -> DataFrame:
    """Approximate distinct dishes per UTC day (a HyperLogLog++ sketch per
    day held in the state store), late messages counted on their own day.

    ``rsd=0.015`` gives 8192 registers: about 1.2% standard error, so a 5%
    bound sits beyond four standard errors, at half the sketch size (state
    and shuffle per task and day) of ``rsd=0.01``."""
    named = keep_rows(decoded_stream(stream, schema), F.col("item_name").isNotNull())
    agg = (named.groupBy(F.to_date("timestamp").alias("day"))
           .agg(F.approx_count_distinct("item_name", rsd).alias("items")))
    _log_updates(agg, checkpoint, log)
    return latest_per_key(spark, log, ["day"], ["items"])


def decoded_to_csv(
    spark: SparkSession,
    stream: DataFrame,
    schema: ValueSchema,
    folder: str,
    checkpoint: str,
    header_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Append decoded records to headed CSV files under ``folder``, columns
    in schema order, each once. Returns the files read back."""
    return append_csv_stream(decode_valid(check_messages(stream, schema, header_bytes)), folder, checkpoint)


def delivered_orders(stream: DataFrame, schema: ValueSchema, folder: str, checkpoint: str) -> DataFrame:
    """Append the orders of a topic to headed CSV files, each once, with the
    types of the order file and where its message lay in the topic."""
    return append_csv_stream(decode_orders(check_messages(stream, schema)), folder, checkpoint)


def collect_order_lines(stream: DataFrame, schema: ValueSchema, checkpoint: str, out: str) -> DataFrame:
    """Keep the decoded lines of a topic in ``<out>/lines`` and its rejected
    messages, with the reason, in ``<out>/rejects``. Returns all lines kept so
    far: a line may come long after the rest of its order, so none is let go."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = check_messages(batch, schema).persist()
        rejects = rejected_messages(checked).select("topic", "partition", "offset", "key", "value", "reason")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        decode_valid(checked, keep=("timestamp",)).write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")
        checked.unpersist()

    _run_available(stream, checkpoint, per_batch)
    lines = decode_valid(check_messages(stream, schema), keep=("timestamp",)).schema
    make_folder(stream.sparkSession, f"{out}/lines")
    return stream.sparkSession.read.schema(lines).parquet(f"{out}/lines")
