"""Playlist documents: landed JSON files -> typed nested rows -> items.

Bodies are parsed inside the JVM with ``from_json`` and a declared schema
that names only the fields the jobs use, so there is no inference pass over
the data and unused fields are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions.json_checks import is_single_json_object

# Only the fields the playlist jobs read; anything else in a document is skipped.
PLAYLIST_DDL = """
id string,
external_urls struct<web: string>,
tracks struct<total: bigint, items: array<struct<
  added_at: string,
  track: struct<
    id: string, name: string, duration_ms: bigint, popularity: bigint, explicit: boolean,
    external_urls: struct<web: string>,
    artists: array<struct<id: string, name: string, href: string>>,
    album: struct<
      id: string, name: string, release_date: string, total_tracks: bigint,
      external_urls: struct<web: string>,
      artists: array<struct<id: string>>>>>>>
"""


def is_json_file(path: Column) -> Column:
    return path.endswith(".json")


def bad_file_reason(path: Column, body: Column) -> Column:
    """Why a landed file is not a playlist document (NULL when it is one)."""
    return (F.when(~is_json_file(path), F.lit("not_json_file"))
            .when(~is_single_json_object(body), F.lit("not_json_object")))


def documents(files: DataFrame) -> DataFrame:
    """Landed files that are documents (``.json`` path, one JSON object),
    with the parsed document in ``doc`` and its id in ``playlist_id``."""
    docs = files.where(bad_file_reason(F.col("path"), F.col("body")).isNull())
    parsed = docs.select("path", "landed_at", F.from_json("body", PLAYLIST_DDL).alias("doc"))
    return parsed.withColumn("playlist_id", F.col("doc.id"))


def items(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``tracks.items`` with its 0-based position;
    with ``keep_empty`` a document without items keeps one row of NULLs.
    Otherwise those rows are dropped afterwards: a plain ``posexplode`` makes
    Spark test the list for emptiness first, which parses each document again."""
    rows = docs.select("path", "landed_at", "playlist_id",
                       F.posexplode_outer("doc.tracks.items").alias("position", "item"))
    return rows if keep_empty else rows.where(F.col("position").isNotNull())
