"""Sales queries against SQL over the same tables, plus hand-built edge rows."""

from __future__ import annotations

import csv
import decimal
import io
import os

import pytest
from pyspark.sql import functions as F

from halyard.jobs import sales as jobs
from halyard.plans import sales as plan
from halyard.sinks.upsert import fingerprint, read_sliced, upsert, write_sliced

from conftest import assert_same_rows, duck, normalized

ORACLE_CASES = [
    ("customer_rfm_scores", jobs.CUSTOMER_RFM_SCORES_SQL),
    ("customer_cohort_retention", jobs.CUSTOMER_COHORT_RETENTION_SQL),
    ("sales_by_year", jobs.SALES_BY_YEAR_SQL),
    ("sales_by_quarter", jobs.SALES_BY_QUARTER_SQL),
    ("sales_by_city_quarter", jobs.SALES_BY_CITY_QUARTER_SQL),
    ("peak_month_per_year", jobs.PEAK_MONTH_PER_YEAR_SQL),
    ("top_product_by_quantity", jobs.TOP_PRODUCT_BY_QUANTITY_SQL),
    ("top_product_by_orders", jobs.TOP_PRODUCT_BY_ORDERS_SQL),
    ("lowest_quarter", jobs.LOWEST_QUARTER_SQL),
    ("top_country", jobs.TOP_COUNTRY_SQL),
    ("bottom_country", jobs.BOTTOM_COUNTRY_SQL),
    ("country_rank_per_year", jobs.COUNTRY_RANK_PER_YEAR_SQL),
    ("sales_running_total_by_month", jobs.SALES_RUNNING_TOTAL_BY_MONTH_SQL),
    ("sales_order_dedup", jobs.SALES_ORDER_DEDUP_SQL),
    ("sales_yoy_growth_by_productline", jobs.SALES_YOY_GROWTH_BY_PRODUCTLINE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


SALES_DDL = ", ".join(f"{n} {t}" for n, t in plan.SALES_COLUMNS)


def _sales_rows(spark, rows):
    return spark.createDataFrame(rows, SALES_DDL)


def _row(**kw):
    base = {n: None for n in plan.SALES_NAMES}
    base.update(kw)
    return tuple(base[n] for n in plan.SALES_NAMES)


def test_peak_month_keeps_ties_and_skips_null_totals(spark):
    rows = [
        _row(year_id=2024, month_id=1, quantityordered=5),
        _row(year_id=2024, month_id=2, quantityordered=5),
        _row(year_id=2024, month_id=3, quantityordered=4),
        _row(year_id=2025, month_id=1, quantityordered=None),
        _row(year_id=None, month_id=7, quantityordered=2),
    ]
    got = {tuple(r) for r in plan.peak_month_per_year(_sales_rows(spark, rows)).collect()}
    # both tied months survive, the NULL year is its own year, 2025 has no winner
    assert got == {(2024, 1, 5), (2024, 2, 5), (None, 7, 2)}


def test_top_k_ties_break_by_key_and_null_total_never_wins(spark):
    d = decimal.Decimal
    rows = [
        _row(productcode="S2", quantityordered=3, country="B", sales=d("5.00")),
        _row(productcode="S1", quantityordered=3, country="A", sales=d("5.00")),
        _row(productcode=None, quantityordered=None, country=None, sales=None),
    ]
    df = _sales_rows(spark, rows)
    assert tuple(plan.top_product_by_quantity(df).first()) == ("S1", 3)
    assert tuple(plan.top_country(df).first()) == ("A", d("5.00"))
    # a NULL total counts as the smallest
    assert tuple(plan.bottom_country(df).first()) == (None, None)


def test_csv_lines_match_python_csv_reader(spark):
    header = ",".join(n.upper() for n in plan.SALES_NAMES[:-1]) + ",DEALSIZE"
    # made-up landed lines: quoted comma, short, long, spaces, letter O, CRLF, empty
    lines = [
        header,
        '10,5,1.50,1,7.50,Shipped,1,2,2024,Cars,9,S1,555,"Oslo, Sentrum",,K4 3ZZ,Norway,EMEA,"Dø ""Jr""",Ann,Small',
        "11, 7 ,2.00,2,14.00,Shipped,1,2,2024,Cars,9,S1,555,Oslo,,123,Norway,EMEA,Lee,Bo,Small\r",
        "12,1O,2.00,2,14.00,Shipped,1,2,2024",
        "13,1,2.001,2,14.00,Shipped,1,2,2024,Cars,9,S1,555,Oslo,,123,Norway,EMEA,Lee,Bo,Small,extra",
        "\r",
        "",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "source_file string, line_no int, line string")
    typed = {r["line_no"]: r for r in plan.parse_sales_lines(df).collect()}
    assert sorted(typed) == [2, 3, 4, 5]
    assert typed[2]["city"] == "Oslo, Sentrum" and typed[2]["contactlastname"] == 'Dø "Jr"'
    assert typed[2]["postalcode"] is None and typed[2]["state"] is None
    assert typed[3]["quantityordered"] == 7 and typed[3]["dealsiz"] == "Small"
    assert typed[4]["quantityordered"] is None and typed[4]["productline"] is None
    assert typed[5]["priceeach"] is None and typed[5]["dealsiz"] == "Small"
    for no in (2, 3):
        want = next(csv.reader(io.StringIO(lines[no - 1].rstrip("\r"))))
        assert typed[no]["status"] == want[5]
    rejects = {r["line_no"]: r["reason"] for r in plan.reject_sales_lines(df).collect()}
    assert rejects == {4: "field_count", 5: "field_count"}
    bad = spark.createDataFrame([("g.csv", 2, lines[4].rsplit(",", 1)[0])], "source_file string, line_no int, line string")
    assert [r["reason"] for r in plan.reject_sales_lines(bad).collect()] == ["bad_number"]


def test_landed_sales_round_trip(spark, sf01):
    loaded = jobs.sales_csv_load(spark, sf01)
    con = duck(sf01)
    n_data = con.execute(
        "SELECT COUNT(*) FROM sales_order_text WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''"
    ).fetchall()[0][0]
    assert loaded.count() == n_data
    assert loaded.select("source_file", "line_no").distinct().count() == n_data
    peak = jobs.landed_sales_peak_month(spark, sf01)
    assert peak.count() >= 1


def test_approximations_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(
        "SELECT country, COUNT(DISTINCT phone) FROM sales_order GROUP BY country").fetchall())
    for r in jobs.approx_distinct_customers_per_country(spark, sf01).collect():
        e = exact[r["country"]]
        assert abs(r["customers"] - e) <= (2 if e < 40 else 0.05 * e)
    n = con.execute("SELECT COUNT(*) FROM sales_order").fetchall()[0][0]
    true = dict(con.execute(
        "SELECT productcode, COUNT(*) FROM sales_order WHERE productcode IS NOT NULL GROUP BY 1").fetchall())
    tenth = sorted(true.values(), reverse=True)[9]
    top = jobs.approx_top_products(spark, sf01).collect()
    assert len(top) == 10
    for r in top:
        assert abs(r["rows"] - true[r["productcode"]]) <= 0.005 * n
        assert true[r["productcode"]] >= tenth - 0.01 * n
    shown = {r["productcode"] for r in top}
    assert all(c in shown for c, v in true.items() if v > tenth + 0.01 * n)


def test_scan_prunes_columns(spark, sf01):
    plan_text = jobs.sales_by_year(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sales:decimal(12,2),year_id:int>" in plan_text
    assert "PythonUDF" not in plan_text and F is not None


def test_delimited_files_read_like_the_landed_lines(spark, sf01):
    import os
    import tempfile

    from halyard.sources.delimited import read_by_position, read_delimited

    # rebuild the landed files from their lines, then read them as a directory
    folder = tempfile.mkdtemp(prefix="landed-")
    con = duck(sf01)
    files = {}
    for source, _no, line in con.execute(
            "SELECT source_file, line_no, line FROM sales_order_text ORDER BY source_file, line_no").fetchall():
        files.setdefault(source, []).append(line)
    for i, (source, lines) in enumerate(sorted(files.items())):
        with open(os.path.join(folder, f"part{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n")
    ddl = ", ".join(f"{n} {t}" for n, t in plan.SALES_COLUMNS)
    rows = read_delimited(spark, folder, ddl)
    typed = plan.parse_sales_lines(spark.read.parquet(f"{sf01}/sales_order_text.parquet"))
    assert rows.count() == typed.count()
    # the only differences: numbers padded with spaces, which the line parser
    # trims and the typed file reader leaves unparsed (NULL)
    differing = rows.drop("source_file").exceptAll(typed.drop("source_file", "line_no")).collect()
    numeric = [n for n, t in plan.SALES_COLUMNS if t != "string"]
    assert all(any(r[c] is None for c in numeric) for r in differing)
    assert len(differing) < rows.count()
    renamed = read_by_position(spark, folder, plan.SALES_NAMES, ddl)
    assert renamed.columns == plan.SALES_NAMES


def _table_files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_takes_each_order_line_once(spark, data_root, folder, tmp_path):
    """Against a merge in pandas, with landed lines that replace stored ones, twice."""
    data_dir = f"{data_root}/{folder}"
    sales, lines = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("sales_order", "sales_order_text"))
    # Made-up newer lines for orders that the table holds already.
    known = sales.where("ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL").orderBy("ordernumber", "orderlinenumber").limit(40)
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) if c != "status" else F.lit("Returned") for c in plan.SALES_NAMES])
    newer = known.distinct().select(F.lit("zz.csv").alias("source_file"), (F.monotonically_increasing_id() + 2).cast("int").alias("line_no"), text.alias("line"))
    lines = lines.select("source_file", "line_no", "line").unionByName(newer).checkpoint()
    table, quarantine = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    jobs.make_sales_table(sales, table)
    before = _table_files(table)
    rows = normalized(map(tuple, jobs.refresh_sales_table(spark, table, lines, quarantine).collect()))

    want = {(r.ordernumber, r.orderlinenumber): (*r[:21], None, None) for r in plan.sales_order_dedup(sales).collect()}
    rejected = {(r.source_file, r.line_no) for r in plan.reject_sales_lines(lines).collect()}
    landed = sorted(plan.parse_sales_lines(lines).collect(), key=lambda r: (r.source_file, r.line_no))
    taken = [r for r in landed if (r.source_file, r.line_no) not in rejected and r.ordernumber is not None and r.orderlinenumber is not None]
    want |= {(r.ordernumber, r.orderlinenumber): (*r[2:], r.source_file, r.line_no) for r in taken}
    assert rows == normalized(want.values())
    assert any(r.source_file == "zz.csv" for r in taken)
    left_out = spark.read.parquet(quarantine)
    assert left_out.count() == len(landed) - sum(r[-1] is not None for r in want.values())

    after = _table_files(table) | _table_files(quarantine)
    again = jobs.refresh_sales_table(spark, table, lines, quarantine)
    assert normalized(map(tuple, again.collect())) == rows
    assert _table_files(table) | _table_files(quarantine) == after


def test_refresh_leaves_other_slices_alone(spark, tmp_path):
    ddl, by = "k long, v string", F.expr("k div 10")
    write_sliced(spark.createDataFrame([(i, "a") for i in range(40)] + [(None, "n")], "k long, v string"), f"{tmp_path}/t", by)
    before = _table_files(f"{tmp_path}/t")
    upsert(spark, f"{tmp_path}/t", ddl, spark.createDataFrame([(13, "b"), (25, "a"), (99, "c")], ddl), ["k"], by)
    after = _table_files(f"{tmp_path}/t")
    assert {f.split("slice=")[1].split("/")[0] for f in before ^ after} == {"1", "9"}
    got = {(r.k, r.v) for r in read_sliced(spark, f"{tmp_path}/t", ddl).collect()}
    assert got == {(i, "b" if i == 13 else "a") for i in range(40)} | {(None, "n"), (99, "c")}


def test_upsert_compares_rows_by_fingerprints_that_tell_null_places_apart(spark, tmp_path):
    ddl, by = "k int, a string, b string", F.expr("k div 10")
    write_sliced(spark.createDataFrame([(1, "x", None), (11, "y", None)], ddl), f"{tmp_path}/t", by)
    upsert(spark, f"{tmp_path}/t", ddl, spark.createDataFrame([(1, None, "x"), (11, "y", None)], ddl), ["k"], by)
    assert {(r.k, r.a, r.b) for r in read_sliced(spark, f"{tmp_path}/t", ddl).collect()} == {(1, None, "x"), (11, "y", None)}
    prints = spark.createDataFrame([("x", None), (None, "x"), ("x", None), (None, None)], "a string, b string").select(fingerprint(["a", "b"]).alias("f"))
    assert prints.distinct().count() == 3
