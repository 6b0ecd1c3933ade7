"""Sales jobs: each function reads the tables of a data folder and returns the
query's DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the tests compare the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.plans import sales as plan
from halyard.runtime import run_folder, use_utc
from halyard.sinks.tables import load_table
from halyard.sinks.upsert import SLICE, read_sliced, upsert, write_sliced
from halyard.sources.tables import read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "sales_order")


def load_landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed sales CSV lines, append them to the managed sales table
    and to its columnar (ORC) copy; returns this load's rows from the copy."""
    use_utc(spark)
    typed = plan.parse_sales_lines(read_table(spark, data_dir, "sales_order_text"))
    return load_table(load_table(typed, "sales_order"), "sales_order_orc", "orc")


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales lines loaded into the managed table; returns the ORC copy."""
    return load_landed_sales(spark, data_dir)


def sales_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed landed sales lines, written to their own quarantine table."""
    use_utc(spark)
    rejects = plan.reject_sales_lines(read_table(spark, data_dir, "sales_order_text"))
    return load_table(rejects, "sales_order_rejects")


def landed_sales_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: load the landed files, then answer from the ORC copy."""
    return plan.peak_month_per_year(load_landed_sales(spark, data_dir))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per year; NULL years form one group."""
    return plan.sales_by_year(_sales(spark, data_dir))


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per (quarter, year)."""
    return plan.sales_by_quarter(_sales(spark, data_dir))


def sales_by_city_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per (city, quarter) with the years pooled."""
    return plan.sales_by_city_quarter(_sales(spark, data_dir))


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's month(s) with the most units sold, ties kept."""
    return plan.peak_month_per_year(_sales(spark, data_dir))


def top_product_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code with the most units; ties to the smallest code."""
    return plan.top_product_by_quantity(_sales(spark, data_dir))


def top_product_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code on the most distinct orders; ties to the smallest code."""
    return plan.top_product_by_orders(_sales(spark, data_dir))


def lowest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter with the least revenue over all years; a NULL total counts as least."""
    return plan.lowest_quarter(_sales(spark, data_dir))


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country with the most revenue; ties to the smallest name."""
    return plan.top_country(_sales(spark, data_dir))


def bottom_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country with the least revenue; a NULL total counts as least."""
    return plan.bottom_country(_sales(spark, data_dir))


def country_rank_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of countries by revenue within each year, NULL totals last."""
    return plan.country_rank_per_year(_sales(spark, data_dir))


def sales_running_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and its running total within the year."""
    return plan.sales_running_total_by_month(_sales(spark, data_dir))


def sales_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with the number of copies loaded."""
    return plan.sales_order_dedup(_sales(spark, data_dir))


def approx_distinct_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct phone numbers per country."""
    return plan.approx_distinct_customers_per_country(_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent product codes with their row counts."""
    return plan.approx_top_products(_sales(spark, data_dir))


SALES_BY_YEAR_SQL = """
SELECT year_id, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
FROM sales_order GROUP BY year_id
"""

SALES_BY_QUARTER_SQL = """
SELECT qtr_id, year_id, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
FROM sales_order GROUP BY qtr_id, year_id
"""

SALES_BY_CITY_QUARTER_SQL = """
SELECT city, qtr_id, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
FROM sales_order GROUP BY city, qtr_id
"""

PEAK_MONTH_PER_YEAR_SQL = """
WITH m AS (
  SELECT year_id, month_id, CAST(SUM(quantityordered) AS BIGINT) AS total_order
  FROM sales_order GROUP BY year_id, month_id
)
SELECT year_id, month_id, total_order FROM m
WHERE total_order = (SELECT MAX(total_order) FROM m AS y WHERE y.year_id IS NOT DISTINCT FROM m.year_id)
"""

TOP_PRODUCT_BY_QUANTITY_SQL = """
SELECT productcode, CAST(SUM(quantityordered) AS BIGINT) AS total_order
FROM sales_order GROUP BY productcode
ORDER BY total_order DESC NULLS LAST, productcode ASC NULLS FIRST LIMIT 1
"""

TOP_PRODUCT_BY_ORDERS_SQL = """
SELECT productcode, CAST(COUNT(DISTINCT ordernumber) AS BIGINT) AS orders
FROM sales_order GROUP BY productcode
ORDER BY orders DESC, productcode ASC NULLS FIRST LIMIT 1
"""

LOWEST_QUARTER_SQL = """
SELECT qtr_id, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
FROM sales_order GROUP BY qtr_id
ORDER BY sales ASC NULLS FIRST, qtr_id ASC NULLS FIRST LIMIT 1
"""

TOP_COUNTRY_SQL = """
SELECT country, CAST(SUM(sales) AS DECIMAL(22,2)) AS max_sales
FROM sales_order GROUP BY country
ORDER BY max_sales DESC NULLS LAST, country ASC NULLS FIRST LIMIT 1
"""

BOTTOM_COUNTRY_SQL = """
SELECT country, CAST(SUM(sales) AS DECIMAL(22,2)) AS min_sales
FROM sales_order GROUP BY country
ORDER BY min_sales ASC NULLS FIRST, country ASC NULLS FIRST LIMIT 1
"""

COUNTRY_RANK_PER_YEAR_SQL = """
WITH t AS (
  SELECT year_id, country, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
  FROM sales_order GROUP BY year_id, country
)
SELECT year_id, country, sales,
       CAST(DENSE_RANK() OVER (PARTITION BY year_id ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank
FROM t
"""

SALES_RUNNING_TOTAL_BY_MONTH_SQL = """
WITH m AS (
  SELECT year_id, month_id, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(22,2)) AS month_sales
  FROM sales_order WHERE year_id IS NOT NULL AND month_id IS NOT NULL
  GROUP BY year_id, month_id
)
SELECT year_id, month_id, month_sales,
       CAST(SUM(month_sales) OVER (PARTITION BY year_id ORDER BY month_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_sales
FROM m
"""

SALES_ORDER_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, COUNT(*) OVER w AS copies, ROW_NUMBER() OVER w AS rn
  FROM sales_order AS s
  WINDOW w AS (PARTITION BY ordernumber, orderlinenumber)
) WHERE rn = 1
"""


def sales_yoy_growth_by_productline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product line and year against the previous calendar year."""
    return plan.sales_yoy_growth_by_productline(_sales(spark, data_dir))


SALES_YOY_GROWTH_BY_PRODUCTLINE_SQL = """
WITH y AS (
  SELECT productline, year_id, CAST(SUM(sales) AS DECIMAL(22,2)) AS sales
  FROM sales_order GROUP BY productline, year_id
)
SELECT y.productline, y.year_id, y.sales, p.sales AS prev_sales,
       CASE WHEN p.sales <> 0 THEN CAST(y.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) - 1 END AS growth
FROM y LEFT JOIN y AS p ON p.productline IS NOT DISTINCT FROM y.productline AND p.year_id + 1 = y.year_id
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    return plan.customer_scores(plan.sales_order_dedup(_sales(spark, data_dir)))


CUSTOMER_RFM_SCORES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (ordernumber, orderlinenumber) * FROM sales_order
),
customers AS (
  SELECT phone, COUNT(DISTINCT ordernumber) AS orders, CAST(SUM(sales) AS DECIMAL(22,2)) AS revenue,
    MAX(CASE WHEN year_id IS NOT NULL AND month_id IS NOT NULL THEN year_id * 100 + month_id END) AS ym
  FROM lines WHERE phone IS NOT NULL GROUP BY phone
)
SELECT phone, CAST(ym // 100 AS INT) AS last_year, CAST(ym % 100 AS INT) AS last_month, orders, revenue,
  CAST(ceil(5 * CAST(SUM(1) OVER (ORDER BY ym NULLS FIRST RANGE UNBOUNDED PRECEDING) AS BIGINT) / COUNT(*) OVER ()) AS INT),
  CAST(ceil(5 * CAST(SUM(1) OVER (ORDER BY orders RANGE UNBOUNDED PRECEDING) AS BIGINT) / COUNT(*) OVER ()) AS INT),
  CAST(ceil(5 * CAST(SUM(1) OVER (ORDER BY revenue NULLS FIRST RANGE UNBOUNDED PRECEDING) AS BIGINT) / COUNT(*) OVER ()) AS INT)
FROM customers
"""


SALES_TABLE_DDL = ", ".join(f"{n} {t}" for n, t in plan.SALES_COLUMNS) + ", source_file string, line_no int"
QUARANTINE_DDL = "source_file string, line_no int, line string, reason string"
#: New orders have high numbers, so their lines fall into few slices of the table.
ORDERS_PER_SLICE = 50_000


def _order_slice():
    return F.expr(f"ordernumber div {ORDERS_PER_SLICE}")


def make_sales_table(sales: DataFrame, path: str) -> None:
    """Store typed sales rows, one per order line, as a table that can be refreshed."""
    rows = plan.sales_order_dedup(sales).drop("copies")
    write_sliced(rows.withColumn("source_file", F.lit(None).cast("string")).withColumn("line_no", F.lit(None).cast("int")), path, _order_slice())


def refresh_sales_table(spark: SparkSession, path: str, lines: DataFrame, quarantine: str) -> DataFrame:
    """Take landed CSV lines over into the sales table at ``path`` and return it.

    Lines that are not taken over go to the table at ``quarantine`` with the
    reason: malformed ones, ones without a key, and ones that a later line of
    the same order line replaces. The same lines again change neither table."""
    staged = run_folder(spark, "landed_sales")
    plan.check_sales_lines(lines).write.parquet(staged)
    checked = spark.read.parquet(staged)
    newest = plan.newest_lines(checked)
    replaced = checked.where(F.col("reason").isNull()).join(newest, ["source_file", "line_no"], "left_anti")
    left_out = checked.where(F.col("reason").isNotNull()).unionByName(replaced.withColumn("reason", F.lit("replaced")))
    upsert(spark, quarantine, QUARANTINE_DDL, left_out, ["source_file", "line_no"], F.crc32(F.col("source_file").cast("binary")) % 64)
    upsert(spark, path, SALES_TABLE_DDL, newest, ["ordernumber", "orderlinenumber"], _order_slice())
    return read_sliced(spark, path, SALES_TABLE_DDL).drop(SLICE)


def sales_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after the landed CSV files have been taken over, each order line once."""
    folder = run_folder(spark, "sales_table_refresh")
    make_sales_table(_sales(spark, data_dir), f"{folder}/sales_order")
    return refresh_sales_table(spark, f"{folder}/sales_order", read_table(spark, data_dir, "sales_order_text"), f"{folder}/quarantine")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers that buy again in each later month."""
    return plan.cohort_retention(_sales(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT phone, year_id * 12 + month_id - 1 AS m FROM sales_order
  WHERE phone IS NOT NULL AND year_id IS NOT NULL AND month_id BETWEEN 1 AND 12
),
cohort AS (SELECT phone, MIN(m) AS c FROM bought GROUP BY phone),
sizes AS (SELECT c, COUNT(*) AS n, unnest(generate_series(c, (SELECT MAX(m) FROM bought))) AS m FROM cohort GROUP BY c)
SELECT c // 12 AS cohort_year, c % 12 + 1 AS cohort_month, m - c AS months_later, n AS cohort_customers,
  (SELECT COUNT(*) FROM bought JOIN cohort USING (phone) WHERE cohort.c = sizes.c AND bought.m = sizes.m) AS customers,
  (SELECT COUNT(*) FROM bought JOIN cohort USING (phone) WHERE cohort.c = sizes.c AND bought.m = sizes.m) / n AS retention
FROM sizes
"""
