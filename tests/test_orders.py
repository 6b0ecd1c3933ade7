"""Order-message jobs against SQL, hand-built messages, and stream restarts."""

from __future__ import annotations

import json
import struct
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from halyard.jobs import orders as jobs
from halyard.plans import orders as plan

from conftest import assert_same_rows, duck, normalized

ORACLE_CASES = [
    ("dishes_ordered_together", jobs.DISHES_ORDERED_TOGETHER_SQL),
    ("order_partition_counts", jobs.ORDER_PARTITION_COUNTS_SQL),
    ("order_message_dedup", jobs.ORDER_MESSAGE_DEDUP_SQL),
    ("late_order_messages", jobs.LATE_ORDER_MESSAGES_SQL),
    ("validate_order_messages", jobs.VALIDATE_ORDER_MESSAGES_SQL),
    ("decode_order_messages", jobs.DECODE_ORDER_MESSAGES_SQL),
    ("order_consume_count", jobs.ORDER_CONSUME_COUNT_SQL),
    ("order_fanout_counts", jobs.ORDER_FANOUT_COUNTS_SQL),
    ("order_revenue_by_item", jobs.ORDER_REVENUE_BY_ITEM_SQL),
    ("orders_per_hour_stream", jobs.ORDERS_PER_HOUR_STREAM_SQL),
    ("order_basket_sizes", jobs.ORDER_BASKET_SIZES_SQL),
    ("order_stream_to_csv", jobs.ORDER_STREAM_TO_CSV_SQL),
    ("order_assembly", jobs.ORDER_ASSEMBLY_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


SCHEMA = plan.parse_value_schema(100003, json.dumps({
    "type": "object", "additionalProperties": False,
    "properties": {m: {"type": "number" if t == "double" else "string"} for m, _c, t in plan.ORDER_FIELDS},
}))


def _framed(text: bytes, schema_id: int = 100003) -> bytes:
    return b"\x00" + struct.pack(">i", schema_id) + text


# made-up messages, one per validation rule
CASES = [
    (_framed(b'{"Order Number": 1, "Item Name": "Tea", "Quantity": 1.5}'), None),
    (_framed(b"  {}  "), None),
    (_framed(b'{"Quantity": "2"}'), "wrong_type"),
    (_framed(b'{"Item Name": 5}'), "wrong_type"),
    (_framed(b'{"Item Name": null}'), "wrong_type"),
    (_framed(b'{"Tip": 1}'), "extra_field"),
    (_framed(b"[1]"), "not_json_object"),
    (_framed(b"not json"), "not_json_object"),
    (_framed(b'{"Quantity": 1} {"Quantity": 2}'), "not_json_object"),
    (_framed(b'{"Quantity": 1}}'), "not_json_object"),
    (_framed(b"\xff\xfe{}"), "not_json_object"),
    (b"\x01\x00\x00\x00\x01{}", "bad_frame"),
    (b"\x00\x00", "bad_frame"),
]


def _messages(spark, values):
    rows = [(f"k{i}".encode(), v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def test_every_reason(spark):
    df = _messages(spark, [v for v, _ in CASES] + [None])
    got = {r["offset"]: r["reason"] for r in plan.check_messages(df, SCHEMA).collect()}
    assert len(got) == len(CASES)
    assert got == {i: reason for i, (_v, reason) in enumerate(CASES)}
    decoded = {r["offset"]: r for r in plan.decode_valid(plan.check_messages(df, SCHEMA)).collect()}
    assert sorted(decoded) == [0, 1]
    assert decoded[0]["quantity"] == 1.5 and decoded[0]["item_name"] == "Tea" and decoded[0]["order_date"] is None


def test_publish_round_trip(spark, sf01):
    sent = jobs.order_publish(spark, sf01)
    con = duck(sf01)
    n = con.execute("SELECT COUNT(*) FROM restaurant_orders").fetchall()[0][0]
    rows = sent.collect()
    assert len(rows) == n
    assert len({r["key"] for r in rows}) == n
    assert {r["partition"] for r in rows} <= {0, 1, 2}
    # every published value passes the checks and decodes back to the file's rows
    msgs = sent.select(F.col("key").cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                       "partition", F.monotonically_increasing_id().alias("offset"))
    schema = plan.latest_value_schema(spark.read.parquet(f"{sf01}/schema_versions.parquet"))
    checked = plan.check_messages(msgs, schema)
    assert checked.where(F.col("status") != "valid").count() == 0
    decoded = plan.decode_valid(checked).select("order_number", "order_date", "item_name", "quantity",
                                                "product_price", "total_products")
    assert_same_rows(decoded, con, "SELECT * FROM restaurant_orders")
    first = rows[0]["value"]
    assert first[:5] == b"\x00" + struct.pack(">i", schema.schema_id)


def test_daily_distinct_items_within_bounds(spark, sf01):
    got = {r["day"]: r["items"] for r in jobs.approx_distinct_items_per_day_stream(spark, sf01).collect()}
    sql = "WITH " + jobs._CHECKED_CTE + """
    , items AS (
      SELECT CAST(o."timestamp" AS DATE) AS day,
             CASE WHEN c.reason IS NULL THEN json_extract_string(c.txt, '$."Item Name"') END AS item
      FROM checked AS c JOIN order_messages AS o USING (topic, "partition", "offset")
    )
    SELECT day, COUNT(DISTINCT item) FROM items WHERE item IS NOT NULL GROUP BY 1"""
    exact = dict(duck(sf01).execute(sql).fetchall())
    assert set(got) == set(exact)
    for day, e in exact.items():
        assert abs(got[day] - e) <= (2 if e < 40 else 0.05 * e)


def test_late_messages_block_boundaries(spark):
    # offsets spanning several small blocks; the running max must cross them
    from halyard.operators.prefix import max_of_earlier
    rows = [("t", 0, o, ts) for o, ts in enumerate([5, 1, 9, 2, 8, 3, 10, 1])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v bigint")
    got = {r["offset"]: r["m"] for r in max_of_earlier(df, ["topic", "partition"], "offset", "v", "m", block=3).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 9, 7: 10}


def test_publish_routes_records_failing_an_older_schema(spark, sf01):
    # version 1 of the subject lacks 'Total products', so records carrying it are rejected
    versions = spark.read.parquet(f"{sf01}/schema_versions.parquet")
    row = versions.where("subject = 'takeaway-orders-value' AND version = 1").first()
    old = plan.parse_value_schema(row["schema_id"], row["schema_text"])
    orders = spark.read.parquet(f"{sf01}/restaurant_orders.parquet").toDF(*plan.ORDER_FILE_COLUMNS)
    checked = plan.publish_frame(orders.withColumn("_id", F.monotonically_increasing_id().cast("string")),
                                 old, F.col("_id"))
    counts = {r["reason"]: r["n"] for r in checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    with_total = orders.where(F.col("total_products").isNotNull()).count()
    assert counts.get("extra_field") == with_total
    assert counts.get(None, 0) == orders.count() - with_total


def test_streams_read_a_folder_of_part_files(spark, sf001):
    """The topic stored as several part files gives the same counts as one file."""
    folder = tempfile.mkdtemp(prefix="halyard-parts-")
    for name, parts in (("order_messages", 3), ("schema_versions", 1)):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.order_consume_count, jobs.order_fanout_counts, jobs.orders_per_hour_stream):
        want = sorted(map(tuple, job(spark, sf001).collect()))
        assert want and sorted(map(tuple, job(spark, folder).collect())) == want


def test_repeated_member_is_checked_and_decoded(spark, sf001):
    """Made-up messages that name one member twice: the last value counts."""
    schema = jobs._schema(spark, sf001)
    rows = [(b"k", _framed(text), "t", 0, i) for i, text in enumerate([b'{"Quantity": "x", "Quantity": 2}', b'{"Quantity": 1, "Quantity": "x"}'])]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    checked = plan.check_messages(messages, schema)
    assert [r.reason for r in checked.orderBy("offset").collect()] == [None, "wrong_type"]
    assert plan.decode_valid(checked).first().quantity == 2


def test_large_orders_are_paired_in_parts(spark):
    lines = spark.createDataFrame([(o, f"dish{i}") for o, n in ((1, 40), (2, 3), (3, 1)) for i in range(n)], "order_number long, item_name string")
    whole = normalized(map(tuple, plan.dishes_together(lines).collect()))
    assert len(whole) == 40 * 39 // 2 and normalized(map(tuple, plan.dishes_together(lines, basket_part=7).collect())) == whole


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_as_good_as_the_mean_and_sees_no_later_day(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/restaurant_orders.parquet")
    found = {r.item_name: r for r in plan.demand_forecast(lines).collect()}
    dated = lines.toPandas().dropna(subset=["item_name"])
    dated["day"] = pd.to_datetime(dated.order_date, format="%d/%m/%Y %H:%M", errors="coerce").dt.normalize()
    dated = dated.dropna(subset=["day"])
    start = dated.day.max() - pd.Timedelta(days=27)
    trained, tested = dated[dated.day < start], dated[dated.day >= start]
    mean = trained.groupby("item_name").quantity.sum() / (start - dated.day.min()).days * 28
    actual = tested.groupby("item_name").quantity.sum().reindex(mean.index, fill_value=0)
    assert {k: r.actual_units for k, r in found.items()} == actual.astype(int).to_dict()
    miss = sum((r.forecast_units - r.actual_units) ** 2 for r in found.values())
    assert miss <= 1.1 * ((mean - actual) ** 2).sum()
    later = F.to_timestamp("order_date", "dd/MM/yyyy HH:mm") >= F.lit(start)
    changed = lines.where("order_date IS NOT NULL").withColumn("quantity", F.when(later, 1000).otherwise(F.col("quantity")))
    assert all(abs(r.forecast_units - found[r.item_name].forecast_units) < 1e-9 for r in plan.demand_forecast(changed).collect())


def test_order_files_reach_the_output_once(spark, sf01, tmp_path):
    """Made-up dish names with everything that CSV files trip over, and a second delivery to the same topic."""
    names = ['a\nb', 'a\r\nb', 'a\rb', '"q", x', ' outer ', "\\N", "back\\slash\\", "é", None, "#1", "a,b", '""']
    rows = [(2**53 + 1 + i, "01/02/2024 10:00", n, i, i / 3, None if i % 2 else 1) for i, n in enumerate(names * 2)] + [(1, None, "nan", 1, float("nan"), 1)]
    table = spark.createDataFrame(rows, plan.ORDER_FILE_DDL)
    versions, files, folder = spark.read.parquet(f"{sf01}/schema_versions.parquet"), f"{tmp_path}/files", str(tmp_path)
    with_quotes = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table.repartition(4).write.options(**with_quotes).csv(files)
    for times in (1, 2):
        got = jobs.deliver_order_files(spark, files, versions, folder).collect()
        assert normalized(tuple(r)[2:] for r in got) == normalized(rows[:-1] * times)
        assert spark.read.parquet(f"{folder}/rejects").count() == times
        for p in range(3):
            offsets = sorted(r.offset for r in got if r.partition == p)
            assert offsets == list(range(len(offsets)))
    schema = plan.latest_value_schema(versions)
    assert len(jobs.consume_orders(spark, schema, folder).collect()) == len(got)
