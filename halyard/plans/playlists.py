"""Playlist workload: landed documents -> items -> album, song and artist
tables, plus change tracking, graph and model jobs.

Items are ordered by (landed_at, path, position); "the first" row of an id
is the smallest under that order. De-duplication is a partially aggregated
``min_by`` per id, so a track present in a third of all items still reaches
the final aggregation as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.dedup import first_by_key
from halyard.operators.filters import keep_rows
from halyard.operators.graph import bfs_hops, connected_components
from halyard.operators.models import fit_and_score
from halyard.operators.prefix import number_in_order, previous_in_order, unbroken_runs
from halyard.operators.ranking import top_k
from halyard.functions.json_checks import STRING_TYPE, is_single_json_object, member_type
from halyard.runtime import shared_root
from halyard.sources.documents import bad_file_reason

ITEM_ORDER = ["landed_at", "path", "position"]

ALBUM_COLUMNS = ["album_id", "album_name", "album_release_date", "album_total_tracks", "album_url"]
SONG_COLUMNS = ["song_id", "song_name", "song_duration", "song_url", "song_popularity", "song_added",
                "album_id", "artist_id"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "external_url"]
SONG_DDL = ("song_id string, song_name string, song_duration bigint, song_url string, song_popularity bigint, "
            "song_added string, album_id string, artist_id string")
ALBUM_DDL = ("album_id string, album_name string, album_release_date string, album_total_tracks bigint, "
             "album_url string")
ARTIST_DDL = "artist_id string, artist_name string, external_url string"

# Shapes of a release date by precision: year, year-month, full date.
YEAR_TEXT = r"^[0-9]{4}\z"
MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}\z"
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def playlist_items(items: DataFrame) -> DataFrame:
    return items.select("path", "position", F.col("item.added_at").alias("added_at"),
                        F.col("item.track.id").alias("track_id"))


def _album_fields(items: DataFrame) -> DataFrame:
    album = F.col("item.track.album")
    return items.select(*ITEM_ORDER, album["id"].alias("album_id"), album["name"].alias("album_name"),
                        album["release_date"].alias("album_release_date"),
                        album["total_tracks"].alias("album_total_tracks"),
                        album["external_urls"]["web"].alias("album_url"))


def _song_fields(items: DataFrame) -> DataFrame:
    track = F.col("item.track")
    return items.select(
        *ITEM_ORDER,
        track["id"].alias("song_id"), track["name"].alias("song_name"),
        track["duration_ms"].alias("song_duration"), track["external_urls"]["web"].alias("song_url"),
        track["popularity"].alias("song_popularity"), F.col("item.added_at").alias("song_added"),
        track["album"]["id"].alias("album_id"),
        F.get(track["album"]["artists"], 0)["id"].alias("artist_id"),
    )


def albums(items: DataFrame) -> DataFrame:
    """One row per album id, from its first item; NULL ids form one row."""
    return first_by_key(_album_fields(items), "album_id", ITEM_ORDER, ALBUM_COLUMNS).select(*ALBUM_COLUMNS)


def songs(items: DataFrame) -> DataFrame:
    """One row per song id, from its first item; ``artist_id`` is the first
    artist of the track's album."""
    return first_by_key(_song_fields(items), "song_id", ITEM_ORDER, SONG_COLUMNS).select(*SONG_COLUMNS)


def song_occurrences(items: DataFrame) -> DataFrame:
    return _song_fields(items).select("path", "position", *SONG_COLUMNS)


def _credits(items: DataFrame) -> DataFrame:
    """Each element of a track's own artist list, after its item."""
    with_track = items.where(F.col("item.track").isNotNull())
    return with_track.select(*ITEM_ORDER, F.col("item.track.id").alias("track_id"),
                             F.posexplode("item.track.artists").alias("artist_pos", "artist"))


def artists(items: DataFrame) -> DataFrame:
    """One row per artist id of the tracks' artist lists, from its first credit."""
    credits = _credits(items).select(*ITEM_ORDER, "artist_pos", F.col("artist.id").alias("artist_id"),
                                     F.col("artist.name").alias("artist_name"),
                                     F.col("artist.href").alias("external_url"))
    return first_by_key(credits, "artist_id", [*ITEM_ORDER, "artist_pos"], ARTIST_COLUMNS).select(*ARTIST_COLUMNS)


def parse_release_date(text: Column) -> Column:
    """Date of a release of year, month or day precision; NULL for year 0000,
    impossible dates and other shapes."""
    full = (F.when(text.rlike(YEAR_TEXT), F.concat(text, F.lit("-01-01")))
            .when(text.rlike(MONTH_TEXT), F.concat(text, F.lit("-01")))
            .when(text.rlike(DAY_TEXT), text))
    day = F.try_to_date(full, "yyyy-MM-dd")
    return F.when(F.year(day) > 0, day)


def album_release_dates(album_rows: DataFrame) -> DataFrame:
    return album_rows.where(F.col("album_id").isNotNull()).select(
        "album_id", F.col("album_release_date").alias("release_date_raw"),
        parse_release_date(F.col("album_release_date")).alias("release_date"))


def parse_instant(text: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC instant; NULL if malformed."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def song_added_times(song_rows: DataFrame) -> DataFrame:
    return song_rows.where(F.col("song_id").isNotNull()).select(
        "song_id", parse_instant(F.col("song_added")).alias("added_at"))


def landing_file_ids(files: DataFrame) -> DataFrame:
    urls = F.try_parse_json(F.get_json_object("body", "$.external_urls"))
    web = F.when(member_type(urls, "web") == STRING_TYPE, F.try_variant_get(urls, "$.web", "string"))
    is_doc = is_single_json_object(F.col("body"))
    return files.select("path", F.substring_index("path", "/", -1).alias("file_name"),
                        F.when(is_doc, F.substring_index(web, "/", -1)).alias("playlist_id"))


def bad_files(files: DataFrame) -> DataFrame:
    checked = files.select("path", "landed_at", bad_file_reason(F.col("path"), F.col("body")).alias("reason"))
    return keep_rows(checked, F.col("reason").isNotNull())


def songs_missing_artist(song_rows: DataFrame, artist_rows: DataFrame) -> DataFrame:
    candidates = song_rows.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    known = artist_rows.where(F.col("artist_id").isNotNull()).select("artist_id")
    return candidates.join(known, "artist_id", "left_anti").select("song_id", "artist_id")


def daily_changes(docs: DataFrame) -> DataFrame:
    """Track ids added and removed between consecutive fetches of a playlist.

    Each document's track set is stored once, so that no document is parsed
    again. Each document is then paired with the previous fetch of its playlist
    (ordered within days, linked across days, so a playlist fetched very often
    is not ordered in one task), and a track id that only one of the two holds
    is a change."""
    shared_root(docs.sparkSession)
    ids = F.filter(F.transform("doc.tracks.items", lambda i: i["track"]["id"]), lambda x: x.isNotNull())
    fetches = docs.select("playlist_id", "path", "landed_at", F.array_distinct(ids).alias("tracks")).checkpoint()
    days = (fetches.where(F.col("playlist_id").isNotNull()).select("playlist_id", "path", "landed_at")
            .withColumn("_day", F.to_date("landed_at")))
    paired = previous_in_order(days, ["playlist_id"], "_day", ["landed_at", "path"], "path", "prev_path").where(
        F.col("prev_path").isNotNull())
    change = ["playlist_id", "path", "landed_at"]
    both = paired.select(*change, F.explode(F.array(
        F.struct(F.col("path").alias("at"), F.lit("added").alias("change")),
        F.struct(F.col("prev_path").alias("at"), F.lit("removed").alias("change")))).alias("side"))
    held = fetches.select(F.col("path").alias("at"), F.explode("tracks").alias("track_id"))
    return (both.select(*change, "side.*").join(held, "at").groupBy(*change, "track_id")
            .agg(F.min("change").alias("change"), F.max("change").alias("_last"))
            .where(F.col("change") == F.col("_last")).drop("_last"))


def song_first_added(items: DataFrame) -> DataFrame:
    with_id = items.where(F.col("item.track.id").isNotNull())
    return with_id.groupBy(F.col("item.track.id").alias("song_id")).agg(
        F.min(parse_instant(F.col("item.added_at"))).alias("first_added"),
        F.count_distinct("playlist_id").alias("playlists"))


def artist_track_counts(items: DataFrame) -> DataFrame:
    credits = _credits(items).where(F.col("track_id").isNotNull() & F.col("artist.id").isNotNull())
    return credits.groupBy(F.col("artist.id").alias("artist_id")).agg(F.count_distinct("track_id").alias("songs"))


def album_coverage(album_rows: DataFrame, items: DataFrame) -> DataFrame:
    seen = (items.where(F.col("item.track.album.id").isNotNull())
            .groupBy(F.col("item.track.album.id").alias("album_id"))
            .agg(F.count_distinct("item.track.id").alias("songs_seen")))
    named = album_rows.where(F.col("album_id").isNotNull())
    return named.join(seen, "album_id", "left").select(
        "album_id", F.coalesce("songs_seen", F.lit(0)).alias("songs_seen"),
        F.col("album_total_tracks").alias("total_tracks"))


def approx_distinct_songs(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (items.where(F.col("playlist_id").isNotNull())
            .groupBy("playlist_id").agg(F.approx_count_distinct("item.track.id", rsd).alias("songs")))


def _artist_lists(items: DataFrame) -> DataFrame:
    """Non-NULL artist ids of each item's track, one row per item."""
    ids = F.filter(F.transform("item.track.artists", lambda a: a["id"]), lambda x: x.isNotNull())
    return (items.where(F.col("item.track").isNotNull())
            .select("path", "position", ids.alias("ids")).where(F.size("ids") > 0))


def collaboration_components(items: DataFrame) -> DataFrame:
    """Connected components of artists credited together on a track.

    A track's artists are linked to the track's smallest artist id (a star)
    instead of to each other, which keeps the edge count linear in the
    credits while preserving connectivity."""
    lists = _artist_lists(items)
    nodes = lists.select(F.explode("ids").alias("id")).distinct()
    edges = lists.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where(
        F.col("a") != F.col("b"))
    labelled = connected_components(nodes, edges)
    return labelled.select(F.col("id").alias("artist_id"), "component_id")


def degrees_of_separation(items: DataFrame) -> DataFrame:
    """Hops from the most credited artist (ties: smallest id) to every artist
    reachable through shared tracks (breadth-first over artist -> item -> artist)."""
    counts = artist_track_counts(items)
    source = top_k(counts, [F.col("songs").desc(), F.col("artist_id").asc()]).select(F.col("artist_id").alias("id"))
    groups = _artist_lists(items).select(F.array_sort(F.array_distinct("ids")).alias("group")).distinct()
    membership = groups.select(F.explode("group").alias("id"), "group")
    hops = bfs_hops(source, membership)
    return hops.select(F.col("id").alias("artist_id"), F.col("hops").cast("int"))


def song_features(items: DataFrame) -> DataFrame:
    """Per song id, its first item's popularity and attributes."""
    track = F.col("item.track")
    rows = items.select(
        *ITEM_ORDER, track["id"].alias("song_id"), track["popularity"].alias("popularity"),
        track["duration_ms"].alias("duration_ms"), track["explicit"].cast("int").alias("explicit"),
        F.size(track["artists"]).alias("artist_count"), track["album"]["total_tracks"].alias("album_tracks"),
        F.year(parse_release_date(track["album"]["release_date"])).alias("release_year"))
    cols = ["song_id", "popularity", "duration_ms", "explicit", "artist_count", "album_tracks", "release_year"]
    return first_by_key(rows, "song_id", ITEM_ORDER, cols)


def popularity_model(items: DataFrame) -> DataFrame:
    """Predict a song's popularity from its attributes; songs whose id ends
    in a digit are held out of training."""
    examples = song_features(items).where(F.col("song_id").isNotNull() & F.col("popularity").isNotNull())
    examples = examples.withColumn("_holdout", F.col("song_id").rlike("[0-9]$")).withColumn(
        "popularity", F.col("popularity").cast("double"))
    features = ["duration_ms", "explicit", "artist_count", "album_tracks", "release_year"]
    scored = fit_and_score(examples, features, "popularity", "_holdout", "song_id", 0.0, 100.0)
    return scored.select("song_id", F.col("prediction").alias("predicted_popularity"))


def track_tenure(docs: DataFrame) -> DataFrame:
    """How long tracks stay in playlists, counted in consecutive fetches.

    Fetches are numbered per playlist; a stay is a run of numbers whose fetches
    all hold the track."""
    shared_root(docs.sparkSession)
    ids = F.filter(F.transform("doc.tracks.items", lambda i: i["track"]["id"]), lambda x: x.isNotNull())
    fetches = (docs.where(F.col("playlist_id").isNotNull())
               .select("playlist_id", "path", "landed_at", F.array_distinct(ids).alias("tracks"), F.to_date("landed_at").alias("_day")).checkpoint())
    numbered = number_in_order(fetches.drop("tracks"), ["playlist_id"], "_day", ["landed_at", "path"], "fetch")
    latest = numbered.groupBy("playlist_id").agg(F.max("fetch").alias("latest"))
    held = numbered.select("path", "playlist_id", "fetch").join(fetches.select("path", F.explode("tracks").alias("track_id")), "path")
    stays = unbroken_runs(held, ["playlist_id", "track_id"], "fetch").join(latest, "playlist_id")
    length = F.col("last") - F.col("first") + 1
    return stays.groupBy("playlist_id", "track_id").agg(
        F.count(F.lit(1)).alias("stays"), F.max(length).alias("longest_stay"),
        F.max(F.when(F.col("last") == F.col("latest"), length).otherwise(0)).alias("current_stay"))


VERSION_DDL = "song_id string, version bigint, popularity bigint, valid_from timestamp"
LATEST_DDL = "song_id string, value struct<popularity: bigint>, versions bigint"


def song_values(items: DataFrame) -> DataFrame:
    """Each item's song and popularity. A struct holds the value, so that an
    unknown popularity differs from no earlier item."""
    track = F.col("item.track")
    return items.select(*ITEM_ORDER, track["id"].alias("song_id"), F.struct(track["popularity"].alias("popularity")).alias("value"),
                        F.to_date("landed_at").alias("_day")).where(F.col("song_id").isNotNull())


def new_versions(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The versions that begin in ``rows``: where a song's value differs from the
    one before, which for its first row is the one in ``latest``."""
    known = latest.select("song_id", F.col("value").alias("_last"), "versions")
    linked = previous_in_order(rows, ["song_id"], "_day", ITEM_ORDER, "value", "_previous").join(known, "song_id", "left")
    begun = linked.where(~F.coalesce("_previous", "_last").eqNullSafe(F.col("value")))
    number = F.row_number().over(Window.partitionBy("song_id").orderBy(*ITEM_ORDER)) + F.coalesce("versions", F.lit(0))
    return begun.select("song_id", number.cast("bigint").alias("version"), F.col("value.popularity").alias("popularity"),
                        F.col("landed_at").alias("valid_from"))


def latest_values(rows: DataFrame, begun: DataFrame, latest: DataFrame) -> DataFrame:
    """Each song's last value and number of versions after ``rows``."""
    last = rows.groupBy("song_id").agg(F.max_by("value", F.struct(*ITEM_ORDER)).alias("_new"))
    count = begun.groupBy("song_id").agg(F.max("version").alias("_versions"))
    return latest.join(last, "song_id", "full").join(count, "song_id", "left").select(
        "song_id", F.coalesce("_new", "value").alias("value"), F.coalesce("_versions", "versions").alias("versions"))


def closed_versions(versions: DataFrame) -> DataFrame:
    next_one = Window.partitionBy("song_id").orderBy("version")
    return versions.select("song_id", "version", "popularity", "valid_from", F.lead("valid_from").over(next_one).alias("valid_to"))


def load_monitor(docs: DataFrame) -> DataFrame:
    """Whether each playlist was fetched on each day, and whether the day's last
    fetch was whole. Days run from a playlist's first fetch to the last of all."""
    entries = F.col("doc.tracks.items")
    days = docs.where(F.col("playlist_id").isNotNull()).select(
        "playlist_id", F.to_date("landed_at").alias("date"),
        F.struct("landed_at", "path", F.coalesce(F.array_size(entries), F.lit(0)).cast("bigint").alias("items"),
                 F.col("doc.tracks.total").alias("total"),
                 F.coalesce(F.array_size(F.filter(entries, lambda i: i["track"]["id"].isNull())), F.lit(0)).cast("bigint").alias("null_tracks")).alias("fetch"))
    shared_root(docs.sparkSession)
    fetched = days.groupBy("playlist_id", "date").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("fetch").alias("last")).checkpoint()
    latest = fetched.agg(F.max("date")).scalar()
    calendar = fetched.groupBy("playlist_id").agg(F.min("date").alias("first")).select(
        "playlist_id", F.explode(F.sequence("first", latest)).alias("date"))
    status = (F.when(F.col("fetches").isNull(), "missed").when(F.col("last.items") == 0, "empty")
              .when(F.col("last.total") > F.col("last.items"), "cut").otherwise("ok"))
    return calendar.join(fetched, ["playlist_id", "date"], "left").select(
        "playlist_id", "date", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last.items", "last.total", "last.null_tracks", status.alias("status"))
