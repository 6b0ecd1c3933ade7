"""Order-message workload: take-away orders <-> framed JSON messages.

Messages carry a 5-byte frame (a zero byte, then the 4-byte big-endian id of
the registered schema) before a UTF-8 JSON object. The schema is read from
the registry table at start; everything after that is column expressions, so
the same functions serve batch DataFrames and streaming micro-batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions.json_checks import is_json_type, is_single_json_object, member_path, member_type
from halyard.operators.dedup import first_by_key
from halyard.operators.filters import keep_rows
from halyard.operators.prefix import max_of_earlier
from halyard.runtime import shared_root

VALUE_SUBJECT = "takeaway-orders-value"
TOPIC = "takeaway-orders"
TOPIC_PARTITIONS = 3
FRAME_BYTES = 5

# Order fields: JSON member name, column name and column type, in record order.
ORDER_FIELDS = [
    ("Order Number", "order_number", "double"),
    ("Order Date", "order_date", "string"),
    ("Item Name", "item_name", "string"),
    ("Quantity", "quantity", "double"),
    ("Product Price", "product_price", "double"),
    ("Total products", "total_products", "double"),
]
ORDER_FILE_COLUMNS = ["order_number", "order_date", "item_name", "quantity", "product_price", "total_products"]

ORDER_FILE_DDL = ("order_number bigint, order_date string, item_name string, quantity bigint, product_price double, "
                  "total_products bigint")

MESSAGE_DDL = ("key binary, value binary, topic string, partition int, offset bigint, "
               "timestamp timestamp, timestampType int")


@dataclass(frozen=True)
class ValueSchema:
    """The parts of a registered JSON Schema the checks use."""

    schema_id: int
    properties: dict[str, str]
    closed: bool


def parse_value_schema(schema_id: int, text: str) -> ValueSchema:
    """Read an object JSON Schema; only ``type`` per property and
    ``additionalProperties`` are used, other constraints are refused."""
    doc = json.loads(text)
    if doc.get("type") != "object":
        raise ValueError("the value schema must describe an object")
    if doc.get("required"):
        raise ValueError("required properties are not supported")
    props = {name: spec.get("type") for name, spec in doc.get("properties", {}).items()}
    for name, t in props.items():
        if t not in ("string", "number"):
            raise ValueError(f"property {name!r} has unsupported type {t!r}")
    return ValueSchema(int(schema_id), props, doc.get("additionalProperties", True) is False)


def latest_value_schema(schema_versions: DataFrame, subject: str = VALUE_SUBJECT) -> ValueSchema:
    """The highest registered version of ``subject``. Only that one small
    registry row reaches the driver; it configures the checks below."""
    row = (schema_versions.where(F.col("subject") == subject)
           .orderBy(F.col("version").desc()).select("schema_id", "schema_text").first())
    if row is None:
        raise ValueError(f"no schema registered for {subject!r}")
    return parse_value_schema(row["schema_id"], row["schema_text"])


def _payload(value: Column, header_bytes: int) -> Column:
    return F.substr(value, F.lit(header_bytes + 1)) if header_bytes else value


def check_messages(messages: DataFrame, schema: ValueSchema, header_bytes: int = FRAME_BYTES) -> DataFrame:
    """Add ``status`` ('valid' / 'rejected'), ``reason`` (first failing check:
    bad_frame, not_json_object, extra_field, wrong_type) and ``_parsed``
    (the value as a variant) to messages with a non-NULL value.

    The text, its parse and its member names are computed once as columns;
    the checks then only read those columns."""
    payload = _payload(F.col("value"), header_bytes)
    staged = (messages.where(F.col("value").isNotNull())
              .withColumn("_text", payload.cast("string"))
              .withColumn("_keys", F.json_object_keys("_text"))
              .withColumn("_parsed", F.try_parse_json("_text")))
    if header_bytes:
        bad_frame = (F.octet_length("value") < header_bytes) | (F.substring("value", 1, 1) != F.unhex(F.lit("00")))
    else:
        bad_frame = F.lit(False)
    text = F.col("_text")
    not_object = ~(F.is_valid_utf8(text) & F.col("_keys").isNotNull() & is_single_json_object(text))
    names = F.array(*[F.lit(n) for n in schema.properties])
    extra = F.exists("_keys", lambda k: ~F.array_contains(names, k)) if schema.closed else F.lit(False)
    wrong = F.lit(False)
    for name, json_type in schema.properties.items():
        t = member_type(F.col("_parsed"), name)
        wrong = wrong | (t.isNotNull() & ~is_json_type(t, json_type))
    reason = (F.when(bad_frame, F.lit("bad_frame"))
              .when(not_object, F.lit("not_json_object"))
              .when(extra, F.lit("extra_field"))
              .when(wrong, F.lit("wrong_type")))
    checked = staged.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    return checked.drop("_text", "_keys")


def valid_messages(checked: DataFrame) -> DataFrame:
    return keep_rows(checked, F.col("status") == "valid")


def rejected_messages(checked: DataFrame) -> DataFrame:
    return keep_rows(checked, F.col("status") == "rejected")


def validation_report(checked: DataFrame) -> DataFrame:
    return checked.select("topic", "partition", "offset", "status", "reason")


def decode_valid(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six typed order fields of every valid message."""
    fields = [F.variant_get("_parsed", member_path(member), sql_type).alias(col)
              for member, col, sql_type in ORDER_FIELDS]
    return (valid_messages(checked)
            .select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), *fields, *keep))


def decode_orders(checked: DataFrame) -> DataFrame:
    """Valid messages as lines of the order file, with their place in the topic."""
    types = dict(part.split() for part in ORDER_FILE_DDL.split(", "))
    fields = [F.variant_get("_parsed", member_path(member), types[col]).alias(col) for member, col, _ in ORDER_FIELDS]
    return valid_messages(checked).select("partition", "offset", *fields)


def order_records(orders: DataFrame) -> Column:
    """Each order row as a JSON object; NULL columns are left out."""
    members = [F.col(col).alias(member) for (member, col, _t) in ORDER_FIELDS]
    return F.to_json(F.struct(*members))


def name_based_uuid(identity: Column) -> Column:
    """A UUID text derived from a row's identity (same row, same key), so a
    retried task or a rerun publishes the same keys."""
    h = F.sha2(identity, 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def frame(schema_id: int, payload: Column) -> Column:
    """Prefix a UTF-8 payload with the zero byte and the 4-byte schema id."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, F.encode(payload, "UTF-8"))


def publish_frame(orders: DataFrame, schema: ValueSchema, identity: Column,
                  partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Messages ready for the topic: key, framed value and partition, plus
    the check columns so rejected records can be routed apart."""
    framed = orders.select(
        name_based_uuid(identity).alias("key_text"),
        frame(schema.schema_id, order_records(orders)).alias("value"),
    ).select(
        F.col("key_text").cast("binary").alias("key"), "value",
        F.lit(TOPIC).alias("topic"),
        F.pmod(F.xxhash64("key_text"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    return check_messages(framed, schema).drop("_parsed")


def message_dedup(messages: DataFrame) -> DataFrame:
    """One row per key: where its first copy sits and how many copies exist."""
    live = messages.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    grouped = live.groupBy("key").agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("key").cast("string").alias("key"), F.col("first.partition").alias("partition"),
                          F.col("first.offset").alias("offset"), "copies")


def partition_counts(messages: DataFrame) -> DataFrame:
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset")))


def late_messages(messages: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages whose timestamp lags the latest earlier timestamp of their
    partition by more than ``max_lag_seconds``."""
    with_prev = max_of_earlier(messages.select("topic", "partition", "offset", "timestamp"),
                               ["topic", "partition"], "offset", "timestamp", "_latest_before")
    lag_micros = F.unix_micros("_latest_before") - F.unix_micros("timestamp")
    return (with_prev.where(lag_micros > max_lag_seconds * 1_000_000)
            .select("topic", "partition", "offset", "timestamp",
                    F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds")))


def revenue_by_item(decoded: DataFrame) -> DataFrame:
    """Units and revenue per dish, each retried message counted once."""
    once = first_by_key(decoded, "key", ["partition", "offset"], ["key", "item_name", "quantity", "product_price"])
    return (once.where(F.col("item_name").isNotNull())
            .groupBy("item_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("product_price")).alias("revenue")))


def basket_sizes(decoded: DataFrame) -> DataFrame:
    """How many orders hold 1, 2, 3, ... distinct dishes, each retried
    message counted once; orders are grouped by their order number."""
    once = first_by_key(decoded, "key", ["partition", "offset"], ["key", "order_number", "item_name"])
    per_order = (once.where(F.col("order_number").isNotNull())
                 .groupBy("order_number").agg(F.count_distinct("item_name").alias("dishes")))
    return per_order.groupBy("dishes").agg(F.count(F.lit(1)).alias("orders"))


def dishes_together(orders: DataFrame, basket_part: int = 256) -> DataFrame:
    """Pairs of dishes in the same order, how often, and how much more often
    than by chance. An order with more than ``basket_part`` dishes is paired
    part by part, so that its pairs are spread over several tasks."""
    shared_root(orders.sparkSession)
    baskets = orders.select("order_number", "item_name").dropna().distinct().checkpoint()
    per_dish = baskets.groupBy("item_name").agg(F.count(F.lit(1)).alias("n"))
    sizes = baskets.groupBy("order_number").agg(F.count(F.lit(1)).alias("dishes"))
    n = sizes.count()
    parts = F.ceil(F.col("dishes") / basket_part).cast("int")
    sized = baskets.join(sizes, "order_number").withColumn("parts", parts)
    a = sized.select("order_number", F.col("item_name").alias("dish_a"), F.pmod(F.xxhash64("item_name"), "parts").cast("int").alias("part"))
    b = sized.select("order_number", F.col("item_name").alias("dish_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, ["order_number", "part"]).where("dish_a < dish_b").groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("orders"))
    both = (pairs.join(per_dish.select(F.col("item_name").alias("dish_a"), F.col("n").alias("n_a")), "dish_a")
            .join(per_dish.select(F.col("item_name").alias("dish_b"), F.col("n").alias("n_b")), "dish_b"))
    support = F.col("orders") / F.lit(float(max(n, 1)))
    return both.select("dish_a", "dish_b", "orders", support.alias("support"),
                       (support / (F.col("n_a") / float(max(n, 1)) * (F.col("n_b") / float(max(n, 1))))).alias("lift"))


def demand_forecast(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Units of each dish over the last ``horizon`` days, forecast from the days before.

    The forecast lies between the dish's mean over all training days and its
    latest ``horizon`` days of them. How far it leans to the latter is learnt by
    least squares from every earlier period of that length, each forecast from
    the days before it, so no day is used before it has passed."""
    shared_root(orders.sparkSession)
    day = F.to_date(F.try_to_timestamp("order_date", F.lit("dd/MM/yyyy HH:mm")))
    rows = orders.where(F.col("item_name").isNotNull()).select("item_name", day.alias("day"), F.coalesce("quantity", F.lit(0)).alias("units"))
    daily = rows.where(F.col("day").isNotNull()).groupBy("item_name", "day").agg(F.sum("units").alias("units")).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 - horizon if last else 0
    # Period 0 is the one to forecast, period 1 the latest before it, and so on.
    period = F.expr(f"date_diff(date'{last or '1970-01-01'}', day) div {horizon}")
    sums = daily.groupBy("item_name", period.alias("period")).agg(F.sum("units").alias("units"))
    dishes = sums.groupBy("item_name").agg(F.max("period").alias("oldest")).where("oldest >= 1").select(
        "item_name", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(days, 0) // horizon + 1).cast("bigint"))).alias("period"))
    older = Window.partitionBy("item_name").orderBy(F.col("period").desc())
    known = dishes.join(sums, ["item_name", "period"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    before = F.lit(days) - F.col("period") * horizon
    seen = known.select(
        "item_name", "period", "units", F.lag("units").over(older).alias("latest"),
        (F.sum("units").over(older.rowsBetween(Window.unboundedPreceding, -1)) * horizon / F.greatest(before, F.lit(1))).alias("mean"),
        before.alias("before")).checkpoint()
    drift = F.col("latest") - F.col("mean")
    top, bottom = seen.where((F.col("period") > 0) & (F.col("before") >= horizon)).agg(
        F.sum((F.col("units") - F.col("mean")) * drift), F.sum(drift * drift)).first()
    lean = min(max(top / bottom, 0.0), 1.0) if bottom else 0.0
    return seen.where("period = 0").select("item_name", F.col("units").cast("bigint").alias("actual_units"),
                                           (F.col("mean") + drift * lean).cast("double").alias("forecast_units"))


def assembled_orders(decoded: DataFrame) -> DataFrame:
    """Whole orders from their line messages, and which still lack lines.

    A retried message (same key) counts once, where it lies first; messages
    without a key all count. The largest total that a line names is the number
    of lines to expect."""
    own = F.when(F.col("key").isNull(), F.struct("partition", "offset"))
    fields = ["order_number", "quantity", "product_price", "total_products", "timestamp"]
    lines = first_by_key(decoded.where(F.col("order_number").isNotNull()).withColumn("own", own), ["key", "own"],
                         ["partition", "offset"], fields)
    orders = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.max("total_products").alias("lines_expected"),
        F.sum(F.col("quantity") * F.col("product_price")).alias("amount"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    status = (F.when(F.col("lines_expected").isNull(), "unknown").when(F.col("lines") < F.col("lines_expected"), "incomplete")
              .when(F.col("lines") > F.col("lines_expected"), "surplus").otherwise("complete"))
    return orders.select("order_number", "lines", "lines_expected", status.alias("status"), "amount", "first_at", "last_at")
