"""Playlist jobs over the landed documents table (``playlist_files``).

Table-based jobs parse the documents on the fly; the ETL jobs first land the
documents as files (one file per document, bad files to a rejects folder),
then process the landing zone as a file stream that archives what it
processed, writing dated CSV folders that the warehouse load picks up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans import playlists as plan
from halyard.runtime import run_folder, table_name, use_utc
from halyard.sinks.files import landing_name, write_named_files
from halyard.sinks.tables import load_table
from halyard.sources.documents import bad_file_reason, documents, is_json_file, items
from halyard.sources.tables import read_table
from halyard.streaming.files import extend_popularity_history, load_new_csv_files, popularity_history, run_playlist_etl, written_entities


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "playlist_files")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(_files(spark, data_dir))


def _items(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    return items(_docs(spark, data_dir), keep_empty)


def playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each document's track list, with its position."""
    return plan.playlist_items(_items(spark, data_dir))


def playlist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per album id, taken from its first item."""
    return plan.albums(_items(spark, data_dir))


def playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id, taken from its first item; artist_id is the album's first artist."""
    return plan.songs(_items(spark, data_dir))


def playlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track artist id, taken from its first credit."""
    return plan.artists(_items(spark, data_dir))


def song_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song columns for every item, repeats across fetches kept."""
    return plan.song_occurrences(_items(spark, data_dir))


def album_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album release dates of year, month or day precision as dates."""
    return plan.album_release_dates(plan.albums(_items(spark, data_dir)))


def song_added_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's first-added text as a UTC instant."""
    return plan.song_added_times(plan.songs(_items(spark, data_dir)))


def landing_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name of every landed path and playlist id from each document's URL."""
    return plan.landing_file_ids(_files(spark, data_dir))


def songs_missing_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose album-artist id has no row among the track artists."""
    its = _items(spark, data_dir)
    return plan.songs_missing_artist(plan.songs(its), plan.artists(its))


def playlist_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks added and removed between consecutive fetches of each playlist."""
    return plan.daily_changes(_docs(spark, data_dir))


def playlist_track_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many consecutive fetches each track stayed in each playlist."""
    return plan.track_tenure(_docs(spark, data_dir))


def song_first_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest added time and number of playlists per song."""
    return plan.song_first_added(_items(spark, data_dir))


def artist_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs crediting each artist."""
    return plan.artist_track_counts(_items(spark, data_dir))


def album_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks seen per album against its stated track count."""
    its = _items(spark, data_dir)
    return plan.album_coverage(plan.albums(its), its)


def approx_distinct_songs_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct songs each playlist has held over its fetches."""
    return plan.approx_distinct_songs(_items(spark, data_dir, keep_empty=True))


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of artists credited together on a track."""
    return plan.collaboration_components(_items(spark, data_dir))


def artist_degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaboration hops of every reachable artist from the most credited one."""
    return plan.degrees_of_separation(_items(spark, data_dir))


def song_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted popularity for every song from its attributes."""
    return plan.popularity_model(_items(spark, data_dir))


def playlist_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing-zone files the ETL must not process, kept in a quarantine table."""
    return load_table(plan.bad_files(_files(spark, data_dir)), "playlist_quarantine")


def playlist_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each fetched ``.json`` document unchanged as its own file under
    a time-stamped name without colons; returns what the zone holds."""
    files = _files(spark, data_dir).where(is_json_file(F.col("path")))
    named = files.select("path", "body", landing_name(F.col("path"), F.col("landed_at")).alias("file_name"))
    zone = run_folder(spark, "playlist_raw_landing")
    written = write_named_files(named, f"{zone}/raw")
    written.write.mode("overwrite").parquet(f"{zone}/written")
    stored = spark.read.text(f"{zone}/raw", wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    # An empty file gives no row.
    return named.select("path", "file_name").join(stored, "file_name", "left").select(
        "path", "file_name", F.coalesce("body", F.lit("")).alias("body"))


def land_for_etl(spark: SparkSession, files: DataFrame, zone: str) -> DataFrame:
    """Land every file of the table in one pass: documents into
    ``to_processed``, other files into ``rejects``. The writer's output is
    saved as the manifest (file name, path, landing time, zone)."""
    named = files.select(
        "path", "landed_at", "body",
        landing_name(F.col("path"), F.col("landed_at")).alias("file_name"),
        F.when(bad_file_reason(F.col("path"), F.col("body")).isNull(), F.lit("to_processed"))
        .otherwise(F.lit("rejects")).alias("zone"))
    written = write_named_files(named, zone, zone="zone", carry=("path", "landed_at"))
    written.withColumn("is_doc", F.col("zone") == "to_processed").write.mode("overwrite").parquet(
        f"{zone}/_manifest")
    return spark.read.parquet(f"{zone}/_manifest")


def _etl(spark: SparkSession, data_dir: str, run_date: str | None) -> tuple[str, str]:
    day = run_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    root = run_folder(spark, "playlist_etl")
    manifest = land_for_etl(spark, _files(spark, data_dir), f"{root}/raw_data")
    run_playlist_etl(spark, f"{root}/raw_data/to_processed", f"{root}/raw_data/processed", manifest,
                     f"{root}/transformed_data", f"{root}/_checkpoint", day)
    return root, day


def playlist_etl(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """One ETL run with a single run date (today, UTC, unless given)."""
    root, day = _etl(spark, data_dir, run_date)
    return written_entities(spark, f"{root}/transformed_data", day)


def warehouse_load_new_files(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """Run the ETL, then load its song CSV files into a warehouse table as a
    file stream, each file once."""
    root, _day = _etl(spark, data_dir, run_date)
    table = table_name("warehouse_songs")
    return load_new_csv_files(spark, f"{root}/transformed_data/song", plan.SONG_DDL, table,
                              f"{root}/warehouse/songs", f"{root}/_warehouse_checkpoint")


def song_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every popularity that each song has had, and from when to when.

    The documents land in two parts, older ones first; the second load reads
    only its own and extends what the first one stored."""
    files = _files(spark, data_dir)
    root = run_folder(spark, "song_popularity_history")
    middle = files.agg(F.timestamp_micros(((F.unix_micros(F.min("landed_at")) + F.unix_micros(F.max("landed_at"))) / 2).cast("bigint"))).first()[0]
    for part in ([files.where(F.col("landed_at") <= middle), files.where(F.col("landed_at") > middle)] if middle else []):
        load_song_popularity(spark, part, root)
    return popularity_history(spark, f"{root}/history")


def load_song_popularity(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Land fetched files under ``root`` and add them to the history there."""
    manifest = land_for_etl(spark, files, f"{root}/raw_data")
    extend_popularity_history(spark, f"{root}/raw_data/to_processed", f"{root}/raw_data/processed", manifest,
                              f"{root}/history", f"{root}/_checkpoint")


# Documents and items in SQL: the same rules, written with DuckDB's JSON
# functions (a strict whole-text parse decides what is a document).
_ITEMS_CTE = """
docs AS (
  SELECT path, landed_at, body, json_extract_string(body, '$.id') AS playlist_id FROM playlist_files
  WHERE path LIKE '%.json' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
doc_items AS (
  SELECT path, landed_at, playlist_id, json_extract(body, '$.tracks.items') AS arr FROM docs
),
numbered AS (
  SELECT path, landed_at, playlist_id, arr,
         unnest(range(CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i
  FROM doc_items
),
items AS (
  SELECT path, landed_at, playlist_id, CAST(i AS INTEGER) AS position, json_extract(arr, '$[' || i || ']') AS item
  FROM numbered
),
album_rows AS (
  SELECT landed_at, path, position,
    json_extract_string(item, '$.track.album.id') AS album_id,
    json_extract_string(item, '$.track.album.name') AS album_name,
    json_extract_string(item, '$.track.album.release_date') AS album_release_date,
    TRY_CAST(json_extract_string(item, '$.track.album.total_tracks') AS BIGINT) AS album_total_tracks,
    json_extract_string(item, '$.track.album.external_urls.web') AS album_url
  FROM items
),
albums AS (
  SELECT album_id, album_name, album_release_date, album_total_tracks, album_url FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY album_id ORDER BY landed_at, path, position) AS rn FROM album_rows
  ) WHERE rn = 1
),
song_rows AS (
  SELECT landed_at, path, position,
    json_extract_string(item, '$.track.id') AS song_id,
    json_extract_string(item, '$.track.name') AS song_name,
    TRY_CAST(json_extract_string(item, '$.track.duration_ms') AS BIGINT) AS song_duration,
    json_extract_string(item, '$.track.external_urls.web') AS song_url,
    TRY_CAST(json_extract_string(item, '$.track.popularity') AS BIGINT) AS song_popularity,
    json_extract_string(item, '$.added_at') AS song_added,
    json_extract_string(item, '$.track.album.id') AS album_id,
    json_extract_string(item, '$.track.album.artists[0].id') AS artist_id
  FROM items
),
songs AS (
  SELECT song_id, song_name, song_duration, song_url, song_popularity, song_added, album_id, artist_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY landed_at, path, position) AS rn FROM song_rows
  ) WHERE rn = 1
),
credit_index AS (
  SELECT landed_at, path, position, item,
         unnest(range(CASE WHEN json_type(item, '$.track.artists') = 'ARRAY'
                           THEN CAST(json_array_length(item, '$.track.artists') AS BIGINT) ELSE 0 END)) AS j
  FROM items WHERE json_type(item, '$.track') = 'OBJECT'
),
credits AS (
  SELECT landed_at, path, position, CAST(j AS INTEGER) AS artist_pos,
         json_extract_string(item, '$.track.id') AS track_id,
         json_extract_string(item, '$.track.artists[' || j || '].id') AS artist_id,
         json_extract_string(item, '$.track.artists[' || j || '].name') AS artist_name,
         json_extract_string(item, '$.track.artists[' || j || '].href') AS external_url
  FROM credit_index
),
artists AS (
  SELECT artist_id, artist_name, external_url FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY landed_at, path, position, artist_pos) AS rn
    FROM credits
  ) WHERE rn = 1
)
"""

PLAYLIST_ITEMS_SQL = ("WITH " + _ITEMS_CTE +
                      " SELECT path, position, json_extract_string(item, '$.added_at') AS added_at,"
                      " json_extract_string(item, '$.track.id') AS track_id FROM items")

PLAYLIST_ALBUMS_SQL = "WITH " + _ITEMS_CTE + " SELECT * FROM albums"

PLAYLIST_SONGS_SQL = "WITH " + _ITEMS_CTE + " SELECT * FROM songs"

PLAYLIST_ARTISTS_SQL = "WITH " + _ITEMS_CTE + " SELECT * FROM artists"

WAREHOUSE_LOAD_NEW_FILES_SQL = PLAYLIST_SONGS_SQL

SONG_OCCURRENCES_SQL = ("WITH " + _ITEMS_CTE +
                        " SELECT path, position, song_id, song_name, song_duration, song_url, song_popularity,"
                        " song_added, album_id, artist_id FROM song_rows")

ALBUM_RELEASE_DATES_SQL = "WITH " + _ITEMS_CTE + """
, parsed AS (
  SELECT album_id, album_release_date AS release_date_raw, TRY_CAST(CASE
      WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN album_release_date || '-01-01'
      WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN album_release_date || '-01'
      WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN album_release_date
    END AS DATE) AS d
  FROM albums WHERE album_id IS NOT NULL
)
SELECT album_id, release_date_raw, CASE WHEN year(d) > 0 THEN d END AS release_date FROM parsed
"""

SONG_ADDED_TIMES_SQL = ("WITH " + _ITEMS_CTE +
                        " SELECT song_id, try_strptime(song_added, '%Y-%m-%dT%H:%M:%SZ') AS added_at"
                        " FROM songs WHERE song_id IS NOT NULL")

LANDING_FILE_IDS_SQL = """
SELECT path, string_split(path, '/')[-1] AS file_name,
  CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
       THEN string_split(json_extract_string(body, '$.external_urls.web'), '/')[-1] END AS playlist_id
FROM playlist_files
"""

PLAYLIST_BAD_FILES_SQL = """
SELECT path, landed_at, CASE
    WHEN path NOT LIKE '%.json' THEN 'not_json_file'
    WHEN NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'not_json_object'
  END AS reason
FROM playlist_files
WHERE path NOT LIKE '%.json' OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""

SONGS_MISSING_ARTIST_SQL = "WITH " + _ITEMS_CTE + """
SELECT song_id, artist_id FROM songs
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
  AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
"""

PLAYLIST_DAILY_CHANGES_SQL = "WITH " + _ITEMS_CTE + """,
fetches AS (
  SELECT playlist_id, path, landed_at, LAG(path) OVER (PARTITION BY playlist_id ORDER BY landed_at, path) AS prev_path
  FROM docs WHERE playlist_id IS NOT NULL
),
tracks AS (
  SELECT DISTINCT path, json_extract_string(item, '$.track.id') AS track_id FROM items
  WHERE json_extract_string(item, '$.track.id') IS NOT NULL
)
SELECT f.playlist_id, f.path, f.landed_at, t.track_id, 'added' AS change
FROM fetches AS f JOIN tracks AS t ON t.path = f.path
WHERE f.prev_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracks AS p WHERE p.path = f.prev_path AND p.track_id = t.track_id)
UNION ALL
SELECT f.playlist_id, f.path, f.landed_at, p.track_id, 'removed' AS change
FROM fetches AS f JOIN tracks AS p ON p.path = f.prev_path
WHERE NOT EXISTS (SELECT 1 FROM tracks AS t WHERE t.path = f.path AND t.track_id = p.track_id)
"""

SONG_FIRST_ADDED_SQL = "WITH " + _ITEMS_CTE + """
SELECT json_extract_string(item, '$.track.id') AS song_id,
       MIN(try_strptime(json_extract_string(item, '$.added_at'), '%Y-%m-%dT%H:%M:%SZ')) AS first_added,
       COUNT(DISTINCT playlist_id) AS playlists
FROM items WHERE json_extract_string(item, '$.track.id') IS NOT NULL GROUP BY 1
"""

ARTIST_TRACK_COUNTS_SQL = "WITH " + _ITEMS_CTE + """
SELECT artist_id, COUNT(DISTINCT track_id) AS songs FROM credits
WHERE track_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id
"""

ALBUM_COVERAGE_SQL = "WITH " + _ITEMS_CTE + """,
seen AS (
  SELECT json_extract_string(item, '$.track.album.id') AS album_id,
         COUNT(DISTINCT json_extract_string(item, '$.track.id')) AS songs_seen
  FROM items WHERE json_extract_string(item, '$.track.album.id') IS NOT NULL GROUP BY 1
)
SELECT a.album_id, COALESCE(s.songs_seen, 0) AS songs_seen, a.album_total_tracks AS total_tracks
FROM albums AS a LEFT JOIN seen AS s USING (album_id) WHERE a.album_id IS NOT NULL
"""

PLAYLIST_TRACK_TENURE_SQL = "WITH " + _ITEMS_CTE + """,
fetches AS (
  SELECT playlist_id, path, ROW_NUMBER() OVER (PARTITION BY playlist_id ORDER BY landed_at, path) AS nth,
         COUNT(*) OVER (PARTITION BY playlist_id) AS latest
  FROM docs WHERE playlist_id IS NOT NULL
),
held AS (
  SELECT DISTINCT f.playlist_id, json_extract_string(i.item, '$.track.id') AS track_id, nth, latest
  FROM items AS i JOIN fetches AS f USING (path) WHERE json_extract_string(i.item, '$.track.id') IS NOT NULL
),
runs AS (
  SELECT *, nth - ROW_NUMBER() OVER (PARTITION BY playlist_id, track_id ORDER BY nth) AS run FROM held
),
stays AS (
  SELECT playlist_id, track_id, COUNT(*) AS n, MAX(nth) = MAX(latest) AS current FROM runs GROUP BY playlist_id, track_id, run
)
SELECT playlist_id, track_id, COUNT(*) AS stays, MAX(n) AS longest_stay, MAX(CASE WHEN current THEN n ELSE 0 END) AS current_stay
FROM stays GROUP BY playlist_id, track_id
"""

SONG_POPULARITY_HISTORY_SQL = "WITH " + _ITEMS_CTE + """,
ordered AS (
  SELECT song_id, song_popularity AS p, landed_at, path, position, LAG(song_popularity) OVER w AS prev, ROW_NUMBER() OVER w AS rn
  FROM song_rows WHERE song_id IS NOT NULL WINDOW w AS (PARTITION BY song_id ORDER BY landed_at, path, position)
),
begun AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY landed_at, path, position) AS version
  FROM ordered WHERE rn = 1 OR p IS DISTINCT FROM prev
)
SELECT song_id, version, p AS popularity, landed_at AS valid_from,
       LEAD(landed_at) OVER (PARTITION BY song_id ORDER BY version) AS valid_to
FROM begun
"""


def playlist_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every playlist and day, whether it was fetched and whether that was whole."""
    return plan.load_monitor(_docs(spark, data_dir))


PLAYLIST_LOAD_MONITOR_SQL = "WITH " + _ITEMS_CTE + """,
fetches AS (
  SELECT playlist_id, CAST(f.landed_at AS DATE) AS date, f.landed_at, path,
    CASE WHEN json_type(f.body, '$.tracks.items') = 'ARRAY' THEN json_array_length(f.body, '$.tracks.items') ELSE 0 END AS items,
    CAST(json_extract(f.body, '$.tracks.total') AS BIGINT) AS total,
    (SELECT COUNT(*) FROM items AS i WHERE i.path = f.path AND json_extract_string(i.item, '$.track.id') IS NULL) AS null_tracks
  FROM docs JOIN playlist_files AS f USING (path) WHERE playlist_id IS NOT NULL
),
last AS (
  SELECT *, COUNT(*) OVER (PARTITION BY playlist_id, date) AS fetches FROM fetches
  QUALIFY ROW_NUMBER() OVER (PARTITION BY playlist_id, date ORDER BY landed_at DESC, path DESC) = 1
),
calendar AS (
  SELECT playlist_id, CAST(unnest(generate_series(MIN(date), (SELECT MAX(date) FROM last), INTERVAL 1 DAY)) AS DATE) AS date
  FROM last GROUP BY playlist_id
)
SELECT playlist_id, date, COALESCE(fetches, 0) AS fetches, items, total, null_tracks,
  CASE WHEN fetches IS NULL THEN 'missed' WHEN items = 0 THEN 'empty' WHEN total > items THEN 'cut' ELSE 'ok' END AS status
FROM calendar LEFT JOIN last USING (playlist_id, date)
"""
