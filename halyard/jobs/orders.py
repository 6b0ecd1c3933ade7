"""Order-topic jobs: publish orders, validate and decode messages, count and
aggregate them in batch and as streams.

The value schema is always the latest registered version read from the
``schema_versions`` table at start, never a constant. Stream jobs read the
topic from the earliest offsets with a checkpoint of their own; here the
topic's messages are Parquet files in the data folder, read by the file
stream source (a Kafka source takes the same code path, see
:mod:`halyard.sources.messages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans import orders as plan
from halyard.runtime import run_folder, table_path, use_utc
from halyard.sinks.topic import append_numbered, publish
from halyard.sources.delimited import read_by_position
from halyard.sources.messages import message_stream, read_messages
from halyard.sources.tables import read_table
from halyard.streaming import orders as streams

MESSAGES = "order_messages"


def _schema(spark: SparkSession, data_dir: str) -> plan.ValueSchema:
    use_utc(spark)
    # A message may repeat a member; its last value counts, as in most JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return plan.latest_value_schema(read_table(spark, data_dir, "schema_versions"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, table_path(data_dir, MESSAGES))


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern, so that the topic may be one file or a folder of part files.
    return message_stream(spark, fmt="parquet", folder=f"{table_path(data_dir, MESSAGES)[:-1]}[t]")


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.check_messages(_messages(spark, data_dir), _schema(spark, data_dir))


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order file (six columns named by position), check every
    record against the latest schema, send rejects to a reject folder and
    publish the rest as framed JSON messages on a 3-partition topic."""
    schema = _schema(spark, data_dir)
    raw = spark.read.parquet(table_path(data_dir, "restaurant_orders"))
    identity = F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    orders = raw.select(*[raw[c].alias(n) for c, n in zip(raw.columns, plan.ORDER_FILE_COLUMNS)],
                        identity.alias("_row_id"))
    checked = plan.publish_frame(orders, schema, F.col("_row_id")).persist()
    folder = run_folder(spark, "order_publish")
    plan.rejected_messages(checked).select("key", "value", "reason").write.mode("append").parquet(
        f"{folder}/rejects")
    publish(plan.valid_messages(checked), plan.TOPIC, folder=folder)
    checked.unpersist()
    sent = spark.read.parquet(f"{folder}/topic={plan.TOPIC}")
    return sent.select(F.col("key").cast("string").alias("key"), "value", "partition")


def validate_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every message; rejects (with reason) are written to a reject
    folder, and the returned report lists the status of every message."""
    checked = _checked(spark, data_dir)
    folder = run_folder(spark, "validate_order_messages")
    (plan.rejected_messages(checked).select("topic", "partition", "offset", "key", "value", "reason")
     .write.mode("append").parquet(f"{folder}/rejects"))
    return plan.validation_report(checked)


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six typed order fields of every valid message."""
    return plan.decode_valid(_checked(spark, data_dir))


def order_consume_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of decoded records, consumed as a stream from the earliest offset."""
    folder = run_folder(spark, "order_consume_count")
    return streams.consume_and_count(spark, _stream(spark, data_dir), _schema(spark, data_dir),
                                     f"{folder}/checkpoint", f"{folder}/out")


def order_fanout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two consumers, each with its own checkpoint, each counting everything."""
    schema = _schema(spark, data_dir)
    folder = run_folder(spark, "order_fanout_counts")
    counts = []
    for consumer in ("consumer_1", "consumer_2"):
        total = streams.consume_and_count(spark, _stream(spark, data_dir), schema,
                                          f"{folder}/{consumer}/checkpoint", f"{folder}/{consumer}/out")
        counts.append(total.select(F.lit(consumer).alias("consumer"), "records"))
    return counts[0].unionByName(counts[1])


def order_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and offset range of non-NULL messages per topic partition."""
    return plan.partition_counts(_messages(spark, data_dir))


def order_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message key: first copy's position and the copy count."""
    return plan.message_dedup(_messages(spark, data_dir))


def late_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour behind the latest earlier timestamp of their partition."""
    return plan.late_messages(_messages(spark, data_dir))


def order_revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per dish, each retried message once."""
    return plan.revenue_by_item(plan.decode_valid(_checked(spark, data_dir)))


def orders_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages and units per one-hour event-time window, from the stream."""
    folder = run_folder(spark, "orders_per_hour_stream")
    return streams.hourly_order_counts(spark, _stream(spark, data_dir), _schema(spark, data_dir),
                                       f"{folder}/checkpoint", f"{folder}/updates")


def approx_distinct_items_per_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dishes per UTC day, from the stream."""
    folder = run_folder(spark, "approx_distinct_items_per_day_stream")
    return streams.daily_distinct_items(spark, _stream(spark, data_dir), _schema(spark, data_dir),
                                        f"{folder}/checkpoint", f"{folder}/updates")


ORDER_PARTITION_COUNTS_SQL = """
SELECT topic, "partition", COUNT(*) AS records, MIN("offset") AS min_offset, MAX("offset") AS max_offset
FROM order_messages WHERE value IS NOT NULL GROUP BY topic, "partition"
"""

ORDER_MESSAGE_DEDUP_SQL = """
SELECT decode(key) AS key, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset", COUNT(*) AS copies
FROM order_messages WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

LATE_ORDER_MESSAGES_SQL = """
WITH w AS (
  SELECT topic, "partition", "offset", "timestamp",
         MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM order_messages
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(latest_before) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE epoch_us(latest_before) - epoch_us("timestamp") > 3600000000
"""

# Message checks in SQL: the frame, a strict whole-text JSON parse, member
# names against the schema's properties and each member's JSON type.
_CHECKED_CTE = """
latest AS (
  SELECT schema_text FROM schema_versions WHERE subject = 'takeaway-orders-value'
  ORDER BY version DESC LIMIT 1
),
props AS (
  SELECT unnest(json_keys(schema_text, '$.properties')) AS name FROM latest
),
prop_types AS (
  SELECT name, json_extract_string(schema_text, '$.properties."' || name || '".type') AS t FROM props, latest
),
framed AS (
  SELECT topic, "partition", "offset", key, value,
         octet_length(value) >= 5 AND left(hex(value), 2) = '00' AS frame_ok,
         TRY(decode(unhex(substr(hex(value), 11)))) AS txt
  FROM order_messages WHERE value IS NOT NULL
),
objects AS (
  SELECT *, CASE WHEN frame_ok AND txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END
    AS is_obj FROM framed
),
members AS (
  SELECT o.topic, o."partition", o."offset", m.k,
         json_type(o.txt, '$."' || replace(m.k, '"', '\\"') || '"') AS jt
  FROM objects AS o, (SELECT unnest(CASE WHEN o.is_obj THEN json_keys(o.txt) ELSE [] END) AS k) AS m
  WHERE o.is_obj
),
member_flags AS (
  SELECT m.topic, m."partition", m."offset",
         bool_or(p.name IS NULL) AS extra,
         bool_or(p.name IS NOT NULL AND NOT (
             (p.t = 'string' AND m.jt = 'VARCHAR') OR
             (p.t = 'number' AND m.jt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')))) AS wrong
  FROM members AS m LEFT JOIN prop_types AS p ON p.name = m.k
  GROUP BY 1, 2, 3
),
checked AS (
  SELECT o.*, CASE
      WHEN NOT o.frame_ok THEN 'bad_frame'
      WHEN NOT o.is_obj THEN 'not_json_object'
      WHEN COALESCE(f.extra, false) THEN 'extra_field'
      WHEN COALESCE(f.wrong, false) THEN 'wrong_type' END AS reason
  FROM objects AS o LEFT JOIN member_flags AS f USING (topic, "partition", "offset")
)
"""

VALIDATE_ORDER_MESSAGES_SQL = ("WITH " + _CHECKED_CTE +
                               """ SELECT topic, "partition", "offset",
                                   CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
                                   FROM checked""")

DECODE_ORDER_MESSAGES_SQL = "WITH " + _CHECKED_CTE + """
SELECT topic, "partition", "offset", decode(key) AS key,
  CAST(json_extract(txt, '$."Order Number"') AS DOUBLE) AS order_number,
  json_extract_string(txt, '$."Order Date"') AS order_date,
  json_extract_string(txt, '$."Item Name"') AS item_name,
  CAST(json_extract(txt, '$."Quantity"') AS DOUBLE) AS quantity,
  CAST(json_extract(txt, '$."Product Price"') AS DOUBLE) AS product_price,
  CAST(json_extract(txt, '$."Total products"') AS DOUBLE) AS total_products
FROM checked WHERE reason IS NULL
"""

ORDER_CONSUME_COUNT_SQL = "WITH " + _CHECKED_CTE + " SELECT COUNT(*) AS records FROM checked WHERE reason IS NULL"

ORDER_FANOUT_COUNTS_SQL = ("WITH " + _CHECKED_CTE +
                           """, n AS (SELECT COUNT(*) AS records FROM checked WHERE reason IS NULL)
                           SELECT 'consumer_1' AS consumer, records FROM n
                           UNION ALL SELECT 'consumer_2', records FROM n""")

ORDER_REVENUE_BY_ITEM_SQL = "WITH " + _CHECKED_CTE + """,
decoded AS (
  SELECT key, "partition", "offset",
    json_extract_string(txt, '$."Item Name"') AS item_name,
    CAST(json_extract(txt, '$."Quantity"') AS DOUBLE) AS quantity,
    CAST(json_extract(txt, '$."Product Price"') AS DOUBLE) AS product_price
  FROM checked WHERE reason IS NULL
),
once AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY "partition", "offset") AS rn FROM decoded)
  WHERE rn = 1
)
SELECT item_name, COUNT(*) AS lines, SUM(quantity) AS quantity, SUM(quantity * product_price) AS revenue
FROM once WHERE item_name IS NOT NULL GROUP BY item_name
"""

ORDERS_PER_HOUR_STREAM_SQL = "WITH " + _CHECKED_CTE + """,
decoded AS (
  SELECT o."timestamp", CAST(json_extract(c.txt, '$."Quantity"') AS DOUBLE) AS quantity
  FROM checked AS c JOIN order_messages AS o USING (topic, "partition", "offset")
  WHERE c.reason IS NULL
)
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS messages, SUM(quantity) AS quantity
FROM decoded GROUP BY 1, 2
"""


def order_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders by count of distinct dishes, each retried message once."""
    return plan.basket_sizes(plan.decode_valid(_checked(spark, data_dir)))


ORDER_BASKET_SIZES_SQL = "WITH " + _CHECKED_CTE + """,
decoded AS (
  SELECT key, "partition", "offset",
    CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$."Order Number"') AS DOUBLE) END AS order_number,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$."Item Name"') END AS item_name
  FROM checked WHERE reason IS NULL
),
once AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY "partition", "offset") AS rn FROM decoded)
  WHERE rn = 1
),
per_order AS (
  SELECT order_number, COUNT(DISTINCT item_name) AS dishes FROM once WHERE order_number IS NOT NULL GROUP BY 1
)
SELECT dishes, COUNT(*) AS orders FROM per_order GROUP BY dishes
"""


def order_stream_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of the topic appended to headed CSV files as a stream."""
    folder = run_folder(spark, "order_stream_to_csv")
    return streams.decoded_to_csv(spark, _stream(spark, data_dir), _schema(spark, data_dir),
                                  f"{folder}/csv", f"{folder}/checkpoint")


ORDER_STREAM_TO_CSV_SQL = DECODE_ORDER_MESSAGES_SQL


def _order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "restaurant_orders")


def dishes_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of dishes that share orders, with support and lift."""
    return plan.dishes_together(_order_lines(spark, data_dir))


DISHES_ORDERED_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_number, item_name FROM restaurant_orders
  WHERE order_number IS NOT NULL AND item_name IS NOT NULL
),
n AS (SELECT COUNT(DISTINCT order_number) AS n FROM baskets),
dish AS (SELECT item_name, COUNT(*) AS n FROM baskets GROUP BY item_name),
pairs AS (
  SELECT a.item_name AS dish_a, b.item_name AS dish_b, COUNT(*) AS orders
  FROM baskets AS a JOIN baskets AS b ON a.order_number = b.order_number AND a.item_name < b.item_name GROUP BY 1, 2
)
SELECT dish_a, dish_b, orders, orders / n.n AS support, orders / n.n / ((x.n / n.n) * (y.n / n.n)) AS lift
FROM pairs JOIN dish AS x ON x.item_name = dish_a JOIN dish AS y ON y.item_name = dish_b, n
"""


def dish_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each dish over the last 28 days beside what the days before let expect."""
    return plan.demand_forecast(_order_lines(spark, data_dir))


def deliver_order_files(spark: SparkSession, files: str, schema_versions: DataFrame, folder: str) -> DataFrame:
    """Take order CSV files through the topic to CSV output, which is returned.

    Each record is checked against the latest value schema. Those that fail go
    to ``<folder>/rejects`` with the reason, the others to the topic, from where
    a stream appends them to ``<folder>/delivered``."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = plan.latest_value_schema(schema_versions)
    # Stored with the row numbers that make keys: a record that is read again keeps its key.
    staged = run_folder(spark, "order_records")
    read_by_position(spark, files, plan.ORDER_FILE_COLUMNS, plan.ORDER_FILE_DDL).write.parquet(staged)
    identity = F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    orders = spark.read.parquet(staged).select("*", identity.alias("_row_id"))
    checked = plan.publish_frame(orders, schema, F.col("_row_id")).persist()
    plan.rejected_messages(checked).select("key", "value", "reason").write.mode("append").parquet(f"{folder}/rejects")
    append_numbered(plan.valid_messages(checked), f"{folder}/topic")
    checked.unpersist()
    return consume_orders(spark, schema, folder)


def consume_orders(spark: SparkSession, schema: plan.ValueSchema, folder: str) -> DataFrame:
    """Append the orders that the topic holds and the output lacks."""
    stream = message_stream(spark, fmt="parquet", folder=f"{folder}/topic")
    return streams.delivered_orders(stream, schema, f"{folder}/delivered", f"{folder}/checkpoint")


def order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders put together from the topic's line messages, with what they still lack."""
    folder = run_folder(spark, "order_assembly")
    lines = streams.collect_order_lines(_stream(spark, data_dir), _schema(spark, data_dir), f"{folder}/checkpoint", folder)
    return plan.assembled_orders(lines)


ORDER_ASSEMBLY_SQL = "WITH " + _CHECKED_CTE + """,
times AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS sent FROM order_messages),
decoded AS (
  SELECT key, "partition", "offset", sent,
    CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$."Order Number"') AS DOUBLE) END AS order_number,
    CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$."Quantity"') AS DOUBLE) END AS quantity,
    CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$."Product Price"') AS DOUBLE) END AS price,
    CASE WHEN reason IS NULL THEN CAST(json_extract(txt, '$."Total products"') AS DOUBLE) END AS total
  FROM checked JOIN times USING (topic, "partition", "offset") WHERE reason IS NULL
),
once AS (
  SELECT * FROM decoded WHERE order_number IS NOT NULL
  QUALIFY key IS NULL OR ROW_NUMBER() OVER (PARTITION BY key ORDER BY "partition", "offset") = 1
)
SELECT order_number, COUNT(*) AS lines, MAX(total) AS lines_expected,
  CASE WHEN MAX(total) IS NULL THEN 'unknown' WHEN COUNT(*) = MAX(total) THEN 'complete'
       WHEN COUNT(*) < MAX(total) THEN 'incomplete' ELSE 'surplus' END AS status,
  SUM(quantity * price) AS amount, MIN(sent) AS first_at, MAX(sent) AS last_at
FROM once GROUP BY order_number
"""
