"""File-arrival streams: the playlist ETL over a landing zone, and the
warehouse load of its CSV output.

Both use the file stream source with ``trigger(availableNow=True)``: the
checkpoint records which files were processed, so a restart neither skips
nor repeats a file. Processed landing files move to the processed zone once
their batch is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans import playlists as plan
from halyard.sinks.files import exists, make_folder, move_files
from halyard.sinks.tables import dated_folder, write_dated_csv
from halyard.sources.documents import documents, items

DDL = {"album": plan.ALBUM_DDL, "song": plan.SONG_DDL, "artist": plan.ARTIST_DDL}


def _csv(spark: SparkSession, ddl: str, folder: str) -> DataFrame:
    """An entity's headed CSV batches, with the number of each in ``batch``."""
    return spark.read.schema(ddl).option("header", "true").option("multiLine", "true").option("escape", '"').csv(folder)


def process_new_documents(spark: SparkSession, landing: str, processed: str, checkpoint: str,
                          work: Callable[[DataFrame, int], None]) -> None:
    """Call ``work`` with the ``.json`` documents that landed since the last run
    (``file_name``, ``body``) and the number of the batch, then move their
    files to ``processed``. A batch that is repeated keeps its number.

    Each batch lists its files before it commits. Files move at the end of a
    run, when every batch is committed; if a run stops before that, the next
    one moves what it left."""
    make_folder(spark, landing)
    done = f"{checkpoint.rstrip('/')}_files"
    stream = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", "*.json")
              .load(landing)
              .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        work(batch, batch_id)
        batch.select("file_name").write.mode("overwrite").parquet(f"{done}/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if exists(spark, done):
        waiting = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(landing).select(
            F.col("_metadata.file_name").alias("file_name"))
        move_files(waiting.join(spark.read.parquet(done), "file_name", "left_semi"), landing, processed)


def run_playlist_etl(
    spark: SparkSession,
    landing: str,
    processed: str,
    manifest: DataFrame,
    out: str,
    checkpoint: str,
    run_date: str,
) -> None:
    """Turn newly landed ``.json`` documents into album, song and artist CSV
    folders dated ``run_date``; ``manifest`` maps landed file names to the
    source path and landing time, which order the items. An entity that an
    earlier batch wrote for the same date is not written again."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        its = _landed_items(batch, manifest).persist()
        for entity, frame in (("album", plan.albums(its)), ("song", plan.songs(its)), ("artist", plan.artists(its))):
            folder = dated_folder(out, entity, run_date)
            if exists(spark, folder):
                key = f"{entity}_id"
                earlier = _csv(spark, DDL[entity], folder).where(F.col("batch") != batch_id).select(F.col(key).alias("_id"))
                frame = frame.join(earlier, F.col(key).eqNullSafe(F.col("_id")), "left_anti")
            write_dated_csv(frame, out, entity, run_date, batch_id)
        its.unpersist()

    process_new_documents(spark, landing, processed, checkpoint, per_batch)


def _landed_items(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    return items(documents(batch.join(manifest.select("file_name", "path", "landed_at"), "file_name")))


def extend_popularity_history(spark: SparkSession, landing: str, processed: str, manifest: DataFrame, store: str, checkpoint: str) -> None:
    """Add what newly landed documents say about songs to the history at ``store``.

    A batch appends the versions that begin in it and writes each song's latest
    value, which is all that the next batch reads. A stored version never
    changes: it ends where the next one begins."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = f"{store}/latest/batch={batch_id - 1}"
        latest = spark.read.schema(plan.LATEST_DDL).parquet(before) if exists(spark, before) else spark.createDataFrame([], plan.LATEST_DDL)
        rows = plan.song_values(_landed_items(batch, manifest)).persist()
        versions = f"{store}/versions/batch={batch_id}"
        plan.new_versions(rows, latest).write.mode("overwrite").parquet(versions)
        begun = spark.read.schema(plan.VERSION_DDL).parquet(versions)
        plan.latest_values(rows, begun, latest).write.mode("overwrite").parquet(f"{store}/latest/batch={batch_id}")
        rows.unpersist()

    process_new_documents(spark, landing, processed, checkpoint, per_batch)


def popularity_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions of the history at ``store``, each with the time at which the next one began."""
    if not exists(spark, f"{store}/versions"):
        return plan.closed_versions(spark.createDataFrame([], plan.VERSION_DDL))
    return plan.closed_versions(spark.read.schema(plan.VERSION_DDL).parquet(f"{store}/versions"))


def written_entities(spark: SparkSession, out: str, run_date: str) -> DataFrame:
    """What an ETL run wrote: (entity, entity_id, run_date) per CSV row."""
    frames = [_csv(spark, ddl, dated_folder(out, entity, run_date)).select(
        F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("entity_id"), F.lit(run_date).cast("date").alias("run_date"))
        for entity, ddl in DDL.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def load_new_csv_files(spark: SparkSession, folder: str, ddl: str, table: str, location: str,
                       checkpoint: str) -> DataFrame:
    """Append every new headed CSV file under ``folder`` to ``table`` (read
    with the declared schema, never inferred); returns the table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
    stream = (spark.readStream.schema(ddl).option("header", "true").option("multiLine", "true").option("escape", '"').option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.csv").csv(folder))
    query = (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .toTable(table))
    query.awaitTermination()
    return spark.table(table)
