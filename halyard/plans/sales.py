"""Sales workload: typed sales lines -> revenue roll-ups, extremes, rankings.

Every function takes the typed sales table (one row per order line, money as
``decimal(12,2)`` so sums are exact and independent of partitioning) and
returns a DataFrame. Aggregations are two-phase hash aggregates; rankings
and top-k run over the aggregated groups, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.functions.numbers import is_bad_integer, is_bad_money, parse_integer, parse_money
from halyard.operators.dedup import count_copies
from halyard.operators.filters import keep_rows
from halyard.operators.ranking import dense_rank_desc, keep_group_max, rows_not_larger, top_k
from halyard.runtime import shared_root
from halyard.sources.csv_lines import data_lines, field_count, split_fields

# The 21 sales columns in file order (the last header, DEALSIZE, loads as
# ``dealsiz``), with their typed SQL types.
SALES_COLUMNS = [
    ("ordernumber", "bigint"),
    ("quantityordered", "int"),
    ("priceeach", "decimal(12,2)"),
    ("orderlinenumber", "int"),
    ("sales", "decimal(12,2)"),
    ("status", "string"),
    ("qtr_id", "int"),
    ("month_id", "int"),
    ("year_id", "int"),
    ("productline", "string"),
    ("msrp", "int"),
    ("productcode", "string"),
    ("phone", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postalcode", "int"),
    ("country", "string"),
    ("territory", "string"),
    ("contactlastname", "string"),
    ("contactfirstname", "string"),
    ("dealsiz", "string"),
]
SALES_NAMES = [n for n, _ in SALES_COLUMNS]
# Numeric fields whose malformed text makes a line a reject; a postal code
# may legitimately be alphanumeric, so it only loads as NULL.
CHECKED_NUMBERS = ["ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales",
                   "qtr_id", "month_id", "year_id", "msrp"]


def _typed_field(name: str, sql_type: str):
    raw = F.col("f")[name]
    if sql_type.startswith("decimal"):
        return parse_money(raw, sql_type).alias(name)
    if sql_type in ("int", "bigint"):
        return parse_integer(raw, sql_type).alias(name)
    return F.nullif(raw, F.lit("")).alias(name)


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales rows, one per data line of the landed files, identified by
    ``source_file`` and ``line_no``."""
    body = data_lines(lines).withColumn("f", split_fields(F.col("text"), SALES_NAMES))
    return body.select("source_file", "line_no", *[_typed_field(n, t) for n, t in SALES_COLUMNS])


def _reject_reason() -> Column:
    types = dict(SALES_COLUMNS)
    bad_number = F.lit(False)
    for name in CHECKED_NUMBERS:
        raw = F.col("f")[name]
        check = is_bad_money(raw, types[name]) if types[name].startswith("decimal") else is_bad_integer(raw, types[name])
        bad_number = bad_number | check
    return (F.when(field_count(F.col("text")) != len(SALES_NAMES), F.lit("field_count"))
            .when(bad_number, F.lit("bad_number")))


def reject_sales_lines(lines: DataFrame) -> DataFrame:
    """Data lines that are malformed, with the first reason that applies:
    ``field_count`` (not exactly 21 fields) or ``bad_number``."""
    body = data_lines(lines).withColumn("f", split_fields(F.col("text"), SALES_NAMES))
    checked = body.select("source_file", "line_no", "line", _reject_reason().alias("reason"))
    return keep_rows(checked, F.col("reason").isNotNull())


def check_sales_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and why it cannot be taken over:
    a reason of :func:`reject_sales_lines`, ``no_key`` without an order or line
    number, or NULL."""
    body = data_lines(lines).withColumn("f", split_fields(F.col("text"), SALES_NAMES))
    typed = body.select("source_file", "line_no", "line", _reject_reason().alias("reason"), *[_typed_field(n, t) for n, t in SALES_COLUMNS])
    no_key = F.col("ordernumber").isNull() | F.col("orderlinenumber").isNull()
    return typed.withColumn("reason", F.coalesce("reason", F.when(no_key, F.lit("no_key"))))


def newest_lines(checked: DataFrame) -> DataFrame:
    """The line that stands for each order line: the last one of the last file."""
    row = F.struct(*SALES_NAMES, "source_file", "line_no")
    good = checked.where(F.col("reason").isNull()).groupBy("ordernumber", "orderlinenumber")
    return good.agg(F.max_by(row, F.struct("source_file", "line_no")).alias("_row")).select("_row.*")


def sales_by_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year_id").agg(F.sum("sales").alias("sales"))


def sales_by_quarter(sales: DataFrame) -> DataFrame:
    return sales.groupBy("qtr_id", "year_id").agg(F.sum("sales").alias("sales"))


def sales_by_city_quarter(sales: DataFrame) -> DataFrame:
    return sales.groupBy("city", "qtr_id").agg(F.sum("sales").alias("sales"))


def monthly_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year_id", "month_id").agg(F.sum("quantityordered").cast("bigint").alias("total_order"))


def peak_month_per_year(sales: DataFrame) -> DataFrame:
    """Every month whose units equal its year's maximum; ties all kept."""
    return keep_group_max(monthly_units(sales), ["year_id"], "total_order")


def top_product_by_quantity(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("productcode").agg(F.sum("quantityordered").cast("bigint").alias("total_order"))
    return top_k(totals, [F.col("total_order").desc_nulls_last(), F.col("productcode").asc_nulls_first()])


def top_product_by_orders(sales: DataFrame) -> DataFrame:
    """Product on the most distinct orders. Spark plans the distinct count as
    a distinct over (product, order) followed by a count, both partially
    aggregated on the map side."""
    counts = sales.groupBy("productcode").agg(F.count_distinct("ordernumber").alias("orders"))
    return top_k(counts, [F.col("orders").desc(), F.col("productcode").asc_nulls_first()])


def lowest_quarter(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("qtr_id").agg(F.sum("sales").alias("sales"))
    return top_k(totals, [F.col("sales").asc_nulls_first(), F.col("qtr_id").asc_nulls_first()])


def top_country(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("country").agg(F.sum("sales").alias("max_sales"))
    return top_k(totals, [F.col("max_sales").desc_nulls_last(), F.col("country").asc_nulls_first()])


def bottom_country(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("country").agg(F.sum("sales").alias("min_sales"))
    return top_k(totals, [F.col("min_sales").asc_nulls_first(), F.col("country").asc_nulls_first()])


def country_rank_per_year(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("year_id", "country").agg(F.sum("sales").alias("sales"))
    return dense_rank_desc(totals, ["year_id"], "sales")


def sales_running_total_by_month(sales: DataFrame) -> DataFrame:
    months = (sales.where(F.col("year_id").isNotNull() & F.col("month_id").isNotNull())
              .groupBy("year_id", "month_id")
              .agg(F.coalesce(F.sum("sales"), F.lit(0).cast("decimal(22,2)")).alias("month_sales")))
    w = Window.partitionBy("year_id").orderBy("month_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_sales", F.sum("month_sales").over(w).cast("decimal(22,2)"))


def sales_order_dedup(sales: DataFrame) -> DataFrame:
    """One row per (ordernumber, orderlinenumber) with its number of copies."""
    return count_copies(sales, ["ordernumber", "orderlinenumber"], SALES_NAMES)


def approx_distinct_customers_per_country(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phone numbers per country: a
    fixed-size sketch per group, merged across tasks, whatever the data size."""
    return sales.groupBy("country").agg(F.approx_count_distinct("phone", rsd).alias("customers"))


def approx_top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent product codes with their row counts.

    Counts per code are combined map-side, so the shuffle carries one row per
    code per task; the counts are therefore exact, which is within any error
    bound an approximate answer would need."""
    counts = (sales.where(F.col("productcode").isNotNull())
              .groupBy("productcode").agg(F.count(F.lit(1)).alias("rows")))
    return top_k(counts, [F.col("rows").desc(), F.col("productcode").asc()], k)


def sales_yoy_growth_by_productline(sales: DataFrame) -> DataFrame:
    """Revenue per product line and year next to the previous calendar
    year's revenue. The yearly totals are joined to themselves on
    ``year_id + 1`` (after aggregation, so both sides are tiny); a missing
    previous year gives NULL rather than the nearest earlier year."""
    yearly = sales.groupBy("productline", "year_id").agg(F.sum("sales").alias("sales"))
    prev = yearly.select(F.col("productline").alias("p_line"), (F.col("year_id") + 1).alias("p_year"),
                         F.col("sales").alias("prev_sales"))
    joined = yearly.join(prev, yearly["productline"].eqNullSafe(prev["p_line"])
                         & (yearly["year_id"] == prev["p_year"]), "left")
    growth = F.when(F.col("prev_sales") != 0, F.col("sales").cast("double") / F.col("prev_sales").cast("double") - 1)
    return joined.select("productline", "year_id", "sales", "prev_sales", growth.alias("growth"))


def customer_scores(lines: DataFrame) -> DataFrame:
    """Rate each customer (phone) from 1 to 5 by the month of the last order,
    the number of orders and the revenue, from sales lines without copies.

    A score is five times the share of customers that do not do better, rounded
    up, so equal customers score alike and the best score 5."""
    shared_root(lines.sparkSession)
    month = F.when(F.col("year_id").isNotNull() & F.col("month_id").isNotNull(), F.struct("year_id", "month_id"))
    customers = lines.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.max(month).alias("last"), F.count_distinct("ordernumber").alias("orders"),
        F.sum("sales").cast("decimal(22,2)").alias("revenue")).checkpoint()
    n = customers.count()
    scored = customers
    for value, score in (("last", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        ranks = rows_not_larger(customers, value, "_rows").select(F.col(value).alias("_value"), "_rows")
        scored = scored.join(ranks, F.col(value).eqNullSafe(F.col("_value"))).withColumn(
            score, F.expr(f"(5 * _rows + {n - 1}) div {max(n, 1)}").cast("int")).drop("_value", "_rows")
    return scored.select("phone", F.col("last.year_id").alias("last_year"), F.col("last.month_id").alias("last_month"),
                         "orders", "revenue", "recency_score", "frequency_score", "monetary_score")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """How many of each month's new customers (phones) buy again in each later
    month, months in which none does included."""
    shared_root(sales.sparkSession)
    month = (F.col("year_id") * 12 + F.col("month_id") - 1).alias("month")
    bought = sales.where("phone IS NOT NULL AND year_id IS NOT NULL AND month_id BETWEEN 1 AND 12").select("phone", month)
    # A customer has at most one entry per calendar month.
    active = (bought.groupBy("phone").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers")).checkpoint())
    latest = active.agg(F.max("month")).scalar()
    cohorts = active.where("cohort = month").select(
        "cohort", F.col("customers").alias("cohort_customers"), F.explode(F.sequence("cohort", latest)).alias("month"))
    customers = F.coalesce("customers", F.lit(0))
    return cohorts.join(active, ["cohort", "month"], "left").select(
        F.expr("int(floor(cohort / 12))").alias("cohort_year"), (F.pmod("cohort", F.lit(12)) + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"), "cohort_customers", customers.alias("customers"),
        (customers / F.col("cohort_customers")).alias("retention"))
