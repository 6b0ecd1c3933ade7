"""Unit checks of the generic operators on small hand-built frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from halyard.operators.dedup import count_copies, first_by_key
from halyard.operators.filters import keep_rows
from halyard.operators.graph import bfs_hops
from halyard.operators.models import fit_and_score
from halyard.operators.prefix import previous_in_order
from halyard.operators.ranking import dense_rank_desc, keep_group_max, top_k


def test_keep_rows_drops_false_and_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, ok boolean")
    assert [r["id"] for r in keep_rows(df, F.col("ok")).collect()] == [1]
    assert keep_rows(df, F.col("ok")).columns == ["id", "ok"]


def test_keep_rows_does_not_copy_the_condition_below_the_projection(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("x",)], "t string")
    parsed = df.select(F.try_parse_json("t").alias("v"))
    kept = keep_rows(parsed, F.col("v").isNotNull())
    text = kept._jdf.queryExecution().executedPlan().toString()
    assert text.count("parseJson") == 1
    assert kept.count() == 1


def test_forest_follows_a_clear_signal(spark):
    rows = spark.range(600).select("id", (F.col("id") % 40).alias("chats"), (F.xxhash64("id") % 9).alias("noise"))
    rows = rows.withColumn("rating", 1 + F.col("chats") / 10).withColumn("held", F.col("id") % 5 == 0)
    got = fit_and_score(rows, ["chats", "noise"], "rating", "held", "id", 1.0, 5.0).where("held")
    errors = got.agg(F.avg(F.abs(F.col("prediction") - F.col("rating"))), F.avg(F.abs(F.col("rating") - 2.95))).first()
    assert errors[0] < 0.25 * errors[1]


def test_hops_follow_a_long_chain(spark):
    chain = [(str(i), g) for i in range(6) for g in (i, i + 1)]
    source = spark.createDataFrame([("0",)], "id string")
    got = bfs_hops(source, spark.createDataFrame([*chain, ("x", 99)], "id string, group int"))
    assert {r.id: r.hops for r in got.collect()} == {str(i): i for i in range(6)}


def test_first_by_key_follows_the_order_and_groups_null_keys(spark):
    rows = [("k", 2, "late"), ("k", 1, "early"), (None, 5, "n5"), (None, 3, "n3"), ("j", None, "null-order")]
    df = spark.createDataFrame(rows, "key string, pos int, val string")
    got = {r["key"]: r["val"] for r in first_by_key(df, "key", ["pos"], ["key", "val"]).collect()}
    assert got == {"k": "early", None: "n3", "j": "null-order"}


def test_count_copies_sums_to_the_input(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")]
    df = spark.createDataFrame(rows, "id int, v string")
    got = {r["id"]: r["copies"] for r in count_copies(df, ["id"], ["id", "v"]).collect()}
    assert got == {1: 2, 2: 1, None: 2}
    assert sum(got.values()) == len(rows)


def test_ranking_operators(spark):
    df = spark.createDataFrame([("y1", "a", 5), ("y1", "b", 5), ("y1", "c", 3), ("y2", "d", None)],
                               "g string, k string, v int")
    assert [tuple(r) for r in top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 2).collect()] == [
        ("y1", "a", 5), ("y1", "b", 5)]
    assert {r["k"] for r in keep_group_max(df, ["g"], "v").collect()} == {"a", "b"}
    ranks = {r["k"]: r["rank"] for r in dense_rank_desc(df, ["g"], "v").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2, "d": 1}


def test_previous_in_order_links_across_buckets(spark):
    rows = [("p", 1, 10, "a"), ("p", 1, 11, "b"), ("p", 3, 30, "c"), ("p", 3, 30, "d"), ("q", 2, 20, "e")]
    df = spark.createDataFrame(rows, "g string, day int, t int, v string")
    got = {r["v"]: r["prev"] for r in previous_in_order(df, ["g"], "day", ["t", "v"], "v", "prev").collect()}
    assert got == {"a": None, "b": "a", "c": "b", "d": "c", "e": None}
