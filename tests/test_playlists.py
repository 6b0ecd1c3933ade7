"""Playlist jobs against SQL, brute-force graph answers, held-out model
error, and the landing / ETL / warehouse round trips."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from halyard.jobs import agents as agent_jobs
from halyard.jobs import playlists as jobs
from halyard.operators.graph import bfs_hops, connected_components
from halyard.operators.prefix import unbroken_runs
from halyard.plans import playlists as plan
from halyard.sources.documents import documents, items

from halyard.streaming.files import popularity_history

from conftest import assert_same_rows, duck, normalized

ORACLE_CASES = [
    ("song_popularity_history", jobs.SONG_POPULARITY_HISTORY_SQL),
    ("playlist_track_tenure", jobs.PLAYLIST_TRACK_TENURE_SQL),
    ("playlist_items", jobs.PLAYLIST_ITEMS_SQL),
    ("playlist_albums", jobs.PLAYLIST_ALBUMS_SQL),
    ("playlist_songs", jobs.PLAYLIST_SONGS_SQL),
    ("playlist_artists", jobs.PLAYLIST_ARTISTS_SQL),
    ("song_occurrences", jobs.SONG_OCCURRENCES_SQL),
    ("album_release_dates", jobs.ALBUM_RELEASE_DATES_SQL),
    ("song_added_times", jobs.SONG_ADDED_TIMES_SQL),
    ("landing_file_ids", jobs.LANDING_FILE_IDS_SQL),
    ("playlist_bad_files", jobs.PLAYLIST_BAD_FILES_SQL),
    ("songs_missing_artist", jobs.SONGS_MISSING_ARTIST_SQL),
    ("playlist_daily_changes", jobs.PLAYLIST_DAILY_CHANGES_SQL),
    ("song_first_added", jobs.SONG_FIRST_ADDED_SQL),
    ("artist_track_counts", jobs.ARTIST_TRACK_COUNTS_SQL),
    ("album_coverage", jobs.ALBUM_COVERAGE_SQL),
    ("playlist_load_monitor", jobs.PLAYLIST_LOAD_MONITOR_SQL),
    ("warehouse_load_new_files", jobs.WAREHOUSE_LOAD_NEW_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def _doc(pid, tracks):
    return json.dumps({"id": pid, "external_urls": {"web": f"https://example.test/playlist/{pid}"},
                       "tracks": {"items": tracks}})


def _track(tid, artists, album="al1", album_artists=("x",), release="2020", popularity=50):
    return {"added_at": "2024-01-02T03:04:05Z", "track": {
        "id": tid, "name": f"n{tid}", "duration_ms": 1000, "popularity": popularity, "explicit": False,
        "external_urls": {"web": f"u/{tid}"},
        "artists": [{"id": a, "name": f"A {a}", "href": f"h/{a}"} for a in artists],
        "album": {"id": album, "name": "Al", "release_date": release, "total_tracks": 3,
                  "external_urls": {"web": "u/al"}, "artists": [{"id": a} for a in album_artists]}}}


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, landed_at timestamp, body string")


def test_documents_edge_cases(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # made-up landing zone: a document, a truncated one, two objects in one
    # file, an array, a manifest and a document with a NULL track
    rows = [
        ("a/p1.json", t, _doc("p", [_track("t1", ["b", "a"], album_artists=()), {"added_at": "x", "track": None}])),
        ("a/p2.json", t, _doc("p", [])[:-5]),
        ("a/p3.json", t, '{"id": "q"} {"id": "r"}'),
        ("a/p4.json", t, "[1, 2]"),
        ("a/_manifest_1.txt", t, "files=4\n"),
        ("a/p5.json", t + dt.timedelta(days=1), _doc("p", [_track("t1", ["c"], popularity=10)])),
    ]
    files = _files(spark, rows)
    reasons = {r["path"]: r["reason"] for r in plan.bad_files(files).collect()}
    assert reasons == {"a/p2.json": "not_json_object", "a/p3.json": "not_json_object",
                       "a/p4.json": "not_json_object", "a/_manifest_1.txt": "not_json_file"}
    its = items(documents(files))
    songs = {r["song_id"]: r for r in plan.songs(its).collect()}
    # the first fetch wins, an empty album artist list gives a NULL artist_id
    assert songs["t1"]["song_popularity"] == 50 and songs["t1"]["artist_id"] is None
    assert None in songs and songs[None]["song_added"] == "x"
    artists = {r["artist_id"] for r in plan.artists(its).collect()}
    assert artists == {"a", "b", "c"}


def _brute_components(pairs_by_track):
    adj = collections.defaultdict(set)
    for artists in pairs_by_track:
        for a in artists:
            adj[a] |= set(artists)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, pending = {start}, [start]
        while pending:
            n = pending.pop()
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    pending.append(m)
        for n in seen:
            comp[n] = min(seen)
    return comp, adj


def _artist_lists(con):
    sql = "WITH " + jobs._ITEMS_CTE + """
    SELECT path, position, list(artist_id) FROM credits WHERE artist_id IS NOT NULL GROUP BY 1, 2"""
    return [set(r[2]) for r in con.execute(sql).fetchall()]


def test_components_and_hops_match_brute_force(spark, sf01):
    con = duck(sf01)
    lists = _artist_lists(con)
    comp, adj = _brute_components(lists)
    got = {r["artist_id"]: r["component_id"] for r in jobs.artist_collaboration_components(spark, sf01).collect()}
    assert got == comp
    counts = dict(con.execute(jobs.ARTIST_TRACK_COUNTS_SQL).fetchall())
    source = sorted(counts, key=lambda a: (-counts[a], a))[0]
    hops, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for n in frontier:
            for m in adj[n]:
                if m not in hops:
                    hops[m] = hops[n] + 1
                    nxt.append(m)
        frontier = nxt
    got_hops = {r["artist_id"]: r["hops"] for r in jobs.artist_degrees_of_separation(spark, sf01).collect()}
    assert got_hops == hops


def test_components_on_a_long_chain(spark):
    # a path graph needs many propagation steps; star rounds must still converge
    n = 60
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("solo",)], "id string")
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1)], "a string, b string")
    got = {r["id"]: r["component_id"] for r in connected_components(nodes, edges).collect()}
    assert got["solo"] == "solo"
    assert {v for k, v in got.items() if k != "solo"} == {"n000"}
    members = spark.createDataFrame([(f"n{i:03d}", f"g{i}") for i in range(n - 1)] +
                                    [(f"n{i + 1:03d}", f"g{i}") for i in range(n - 1)], "id string, group string")
    hops = {r["id"]: r["hops"] for r in bfs_hops(nodes.where("id = 'n000'"), members).collect()}
    assert hops == {f"n{i:03d}": i for i in range(n)}


def _mae(pairs):
    return sum(abs(a - b) for a, b in pairs) / len(pairs)


def test_rating_model_beats_mean_on_held_out_rows(spark, sf01):
    con = duck(sf01)
    rows = con.execute("SELECT slno, rating FROM agent_performance_raw WHERE rating IS NOT NULL AND slno IS NOT NULL"
                       ).fetchall()
    train = [r for s, r in rows if s % 10 != 0]
    mean = sum(train) / len(train)
    preds = agent_jobs.agent_rating_model(spark, sf01).collect()
    assert len(preds) == len(rows)
    assert all(1 <= p["prediction"] <= 5 for p in preds)
    by_slno = collections.defaultdict(list)
    for p in preds:
        by_slno[p["slno"]].append(p["prediction"])
    held = [(r, by_slno[s][0]) for s, r in rows if s % 10 == 0]
    assert _mae(held) <= _mae([(r, mean) for r, _p in held])


def test_popularity_model_beats_mean_on_held_out_songs(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    con = duck(data_dir)
    truth = dict(con.execute("WITH " + jobs._ITEMS_CTE +
                             " SELECT song_id, song_popularity FROM songs"
                             " WHERE song_id IS NOT NULL AND song_popularity IS NOT NULL").fetchall())
    preds = {r["song_id"]: r["predicted_popularity"] for r in jobs.song_popularity_model(spark, data_dir).collect()}
    assert set(preds) == set(truth)
    assert all(0 <= p <= 100 for p in preds.values())
    train = [v for k, v in truth.items() if not k[-1].isdigit()]
    mean = sum(train) / len(train)
    held = [(v, preds[k]) for k, v in truth.items() if k[-1].isdigit()]
    assert _mae(held) <= _mae([(v, mean) for v, _p in held])


def test_raw_landing_is_byte_exact(spark, sf01):
    got = {r["path"]: r for r in jobs.playlist_raw_landing(spark, sf01).collect()}
    want = dict(duck(sf01).execute("SELECT path, body FROM playlist_files WHERE path LIKE '%.json'").fetchall())
    assert set(got) == set(want)
    names = [r["file_name"] for r in got.values()]
    assert len(set(names)) == len(names)
    for path, r in got.items():
        assert r["body"] == want[path]
        assert r["file_name"].startswith("playlist_raw_") and r["file_name"].endswith(".json")
        assert ":" not in r["file_name"] and " " not in r["file_name"]


def test_etl_writes_dated_entities_once(spark, sf01):
    got = jobs.playlist_etl(spark, sf01, run_date="2025-04-01")
    con = duck(sf01)
    want = con.execute("WITH " + jobs._ITEMS_CTE + """
        SELECT 'album', album_id, DATE '2025-04-01' FROM albums
        UNION ALL SELECT 'song', song_id, DATE '2025-04-01' FROM songs
        UNION ALL SELECT 'artist', artist_id, DATE '2025-04-01' FROM artists""").fetchall()
    assert_same_rows(got, con, "SELECT * FROM (VALUES " + ",".join(
        "('{}', {}, DATE '2025-04-01')".format(e, "NULL" if i is None else f"'{i}'") for e, i, _d in want) + ")")


def test_file_streams_resume_without_repeats(spark, sf01):
    from halyard.streaming.files import load_new_csv_files, run_playlist_etl, written_entities

    root = tempfile.mkdtemp(prefix="etl-")
    files = spark.read.parquet(f"{sf01}/playlist_files.parquet")
    first_half = files.orderBy("landed_at", "path").limit(10)
    manifest = jobs.land_for_etl(spark, files, f"{root}/all")
    # land only the first files, run, then land the rest and run again
    landing = f"{root}/landing"
    os.makedirs(landing)
    early = {r["file_name"] for r in manifest.join(first_half.select("path"), "path").where("is_doc").collect()}
    docs_dir = f"{root}/all/to_processed"
    for name in early:
        os.link(f"{docs_dir}/{name}", f"{landing}/{name}")
    args = (landing, f"{root}/processed", manifest, f"{root}/out", f"{root}/ck", "2025-04-01")
    run_playlist_etl(spark, *args)
    for name in os.listdir(docs_dir):
        if name not in early:
            os.link(f"{docs_dir}/{name}", f"{landing}/{name}")
    run_playlist_etl(spark, *args)
    run_playlist_etl(spark, *args)
    batches = os.listdir(f"{root}/out/song/song_transformed_2025-04-01")
    assert sorted(b for b in batches if b.startswith("batch=")) == ["batch=0", "batch=1"]
    assert not [n for n in os.listdir(landing) if n.endswith(".json")]
    assert {n for n in os.listdir(f"{root}/processed") if n.endswith(".json")} == {n for n in os.listdir(docs_dir) if n.endswith(".json")}
    both_runs = written_entities(spark, f"{root}/out", "2025-04-01")
    at_once = jobs.playlist_etl(spark, sf01, run_date="2025-04-01")
    assert normalized(both_runs.collect()) == normalized(at_once.collect())
    table = load_new_csv_files(spark, f"{root}/out/song", plan.SONG_DDL, "songs_resume_test",
                               f"{root}/wh", f"{root}/wh_ck")
    n = table.count()
    again = load_new_csv_files(spark, f"{root}/out/song", plan.SONG_DDL, "songs_resume_test",
                               f"{root}/wh", f"{root}/wh_ck")
    assert again.count() == n
    written = spark.read.schema(plan.SONG_DDL).option("header", "true").option("recursiveFileLookup", "true").csv(
        f"{root}/out/song")
    assert n == written.count() and n > 0
    assert table.where(F.col("song_id").isNotNull()).count() > 0


def test_approx_songs_within_bounds(spark, sf01):
    sql = "WITH " + jobs._ITEMS_CTE + """
    SELECT playlist_id, COUNT(DISTINCT json_extract_string(item, '$.track.id')) FROM items
    WHERE playlist_id IS NOT NULL GROUP BY 1"""
    exact = dict(duck(sf01).execute(sql).fetchall())
    got = {r["playlist_id"]: r["songs"] for r in jobs.approx_distinct_songs_per_playlist(spark, sf01).collect()}
    assert set(got) >= set(exact)
    for pid, e in exact.items():
        assert abs(got[pid] - e) <= (2 if e < 40 else 0.05 * e)


def test_landed_documents_come_back_unchanged(spark, tmp_path):
    # Made-up bodies: line breaks inside and at the end, and no text at all.
    bodies = ["{}\n", '{"a":\n 1}\r\n\n', "", "\n", "é"]
    rows = [(f"raw/{i}.json", dt.datetime(2025, 1, 1), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "path string, landed_at timestamp, body string").write.parquet(f"{tmp_path}/playlist_files.parquet")
    got = {r.path: r.body for r in jobs.playlist_raw_landing(spark, str(tmp_path)).collect()}
    assert got == {path: body for path, _, body in rows}


def test_playlist_id_is_a_string_only(spark):
    bodies = ['{"external_urls": {"web": "https://x/y"}}', '{"external_urls": {"web": 5}}', '{"external_urls": 7}', '{"external_urls": {"web": null}}']
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    assert {r.path: r.playlist_id for r in plan.landing_file_ids(files).collect()} == {"0": "y", "1": None, "2": None, "3": None}


def test_stays_in_blocks_equal_stays_in_one_piece(spark):
    draw = random.Random(3)
    rows = [(g, n) for g in range(4) for n in range(90) if draw.random() < 0.8]
    df = spark.createDataFrame(rows, "g int, n long")
    whole = sorted(map(tuple, unbroken_runs(df, ["g"], "n").collect()))
    assert sorted(map(tuple, unbroken_runs(df, ["g"], "n", block=7).collect())) == whole
    assert sum(b - a + 1 for _, a, b in whole) == len(rows)
    assert all((g, a - 1) not in rows and (g, b + 1) not in rows for g, a, b in whole)


def test_history_does_not_depend_on_the_number_of_loads(spark, sf01, tmp_path):
    files = spark.read.parquet(f"{sf01}/playlist_files.parquet")
    times = sorted(r.landed_at for r in files.select("landed_at").collect())
    cuts = [times[len(times) * i // 4] for i in range(1, 4)]
    for i, (start, end) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = files.where((F.lit(start).isNull() | (F.col("landed_at") >= F.lit(start))) & (F.lit(end).isNull() | (F.col("landed_at") < F.lit(end))))
        jobs.load_song_popularity(spark, part, str(tmp_path))
        assert not [f for f in os.listdir(f"{tmp_path}/raw_data/to_processed") if f.endswith(".json")]
    assert_same_rows(popularity_history(spark, f"{tmp_path}/history"), duck(sf01), jobs.SONG_POPULARITY_HISTORY_SQL)
    stored = sorted(os.listdir(f"{tmp_path}/history/versions"))
    assert len(stored) >= 4
    jobs.load_song_popularity(spark, files.limit(0), str(tmp_path))
    assert sorted(os.listdir(f"{tmp_path}/history/versions")) == stored


def test_load_monitor_tells_missed_empty_and_cut_fetches(spark):
    """Made-up fetches of one playlist over four days, and of another on the last."""
    body = lambda i, tracks: '{"id": "%s", "tracks": %s}' % (i, tracks)
    whole, cut = '{"total": 1, "items": [{"track": {"id": "t"}}]}', '{"total": 3, "items": [{"track": null}, {"track": {"id": "t"}}]}'
    rows = [("a.json", "2024-01-01 10:00:00", body("p", cut)), ("b.json", "2024-01-01 10:00:00", body("p", whole)), ("c.json", "2024-01-03 00:00:00", body("p", cut)),
            ("d.json", "2024-01-04 00:00:00", body("p", '{"total": 3}')), ("e.json", "2024-01-04 00:00:00", body("q", whole))]
    files = spark.createDataFrame(rows, "path string, landed_at string, body string").withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = {(r.playlist_id, r.date.day): tuple(r)[2:] for r in plan.load_monitor(documents(files)).collect()}
    assert got == {("p", 1): (2, 1, 1, 0, "ok"), ("p", 2): (0, None, None, None, "missed"), ("p", 3): (1, 2, 3, 1, "cut"),
                   ("p", 4): (1, 0, 3, 0, "empty"), ("q", 4): (1, 1, 1, 0, "ok")}
