"""Values with line breaks and quotes, and absurd numbers, survive each step."""

import datetime as dt
import tempfile
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halyard.functions.temporal import at_seconds
from halyard.jobs import agents, sales
from halyard.operators.dedup import count_copies
from halyard.plans import agents as plan
from halyard.sinks import tables
from halyard.sinks.files import arrow_uri, write_named_files
from halyard.sinks.tables import delimited_fields, export_delimited, load_table, read_delimited, write_partitioned
from halyard.sources.csv_lines import field_count

from conftest import normalized


def test_text_export_keeps_line_breaks_and_quotes(spark):
    rows = [("a\nb", 1), ('say "hi", then\r\nleave', 2), ("", 3), (None, 4), ("back\\slash", 5), ("\\N", 6), ("\\\\N", 7)]
    path = tempfile.mkdtemp(prefix="halyard-export-")
    export_delimited(spark.createDataFrame(rows, "t string, n int"), path)
    got = {r.n: r.t for r in read_delimited(spark, path, "t string, n int").collect()}
    assert got == {n: t for t, n in rows}


def test_text_export_reads_back_odd_values_and_long_fields(spark, tmp_path):
    """Line breaks go on over several batches of lines; years past 9999 and lone carriage returns are read as well."""
    odd = ["a\rb", "\n" * 25_000 + '"', "x,y", "", None, "ü\\"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(odd * 3)], "n long, t string").coalesce(1).selectExpr(
        "n", "t", "if(n % 4 = 0, NULL, timestampadd(DAY, n * 500000, timestamp_ntz'2024-02-29 10:00:01.5')) at", "date_add(date'2024-02-29', int(n)) d",
        "if(n = 3, double('NaN'), if(n = 5, double('-Infinity'), n / 3e9D)) x")
    export_delimited(df, str(tmp_path / "out"))
    got = read_delimited(spark, str(tmp_path / "out"), "n long, t string, at timestamp_ntz, d date, x double")
    assert "MapInArrow" in got._jdf.queryExecution().executedPlan().toString()
    as_text = ["n", "t", "string(at)", "string(d)", "string(x)"]
    assert sorted(got.selectExpr(*as_text).collect()) == sorted(df.selectExpr(*as_text).collect())


def test_absurd_duration_is_null(spark):
    df = spark.createDataFrame([(60,), (99999999999 * 3600,)], "s long")
    got = df.select(at_seconds(F.lit("2024-01-01").cast("date"), F.col("s")).alias("t")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 1, 1, 0, 1), None]


def test_partition_values_read_back_unchanged(spark):
    texts = ["", None, "\\", "\\x", "a/b=c", " ", "__HIVE_DEFAULT_PARTITION__", "007", "line\nbreak"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, agent string")
    path = tempfile.mkdtemp(prefix="halyard-partitions-") + "/table"
    got = write_partitioned(rows, "partition_round_trip", path, "agent")
    assert {r.n: r.agent for r in got.collect()} == dict(enumerate(texts))
    assert "PartitionFilters: []" not in got.where("agent = 'a/b=c'")._jdf.queryExecution().executedPlan().toString()


def test_bucketed_login_table_spends_no_dictionary_on_its_small_files(spark, sf001):
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing)
    files = agents.agent_login_bucketed(spark, sf001).inputFiles()
    row_group = pq.ParquetFile(unquote(urlparse(unquote(files[0])).path)).metadata.row_group(0)
    columns = [row_group.column(i) for i in range(row_group.num_columns)]
    assert not any(c.has_dictionary_page for c in columns) and {c.compression for c in columns} == {"UNCOMPRESSED"}
    assert spark.conf.get(listing) == before


def test_loads_append_to_one_table_and_return_their_own_rows(spark, sf001):
    def tables():
        return {t.name: spark.table(t.name).count() for t in spark.catalog.listTables() if not t.isTemporary}

    for job, label in ((agents.agent_login_load, "agent_login_local"), (agents.agent_performance_load, "agent_performance_local"),
                       (sales.sales_csv_load, "sales_order_local"), (sales.sales_csv_load, "sales_order_orc_local")):
        first = job(spark, sf001).count()
        name, = (n for n in tables() if n.startswith(label))
        before = spark.table(name).count()
        assert job(spark, sf001).count() == first > 0
        assert spark.table(name).count() == before + first
        assert spark.catalog.getTable(name).tableType == "MANAGED"


def test_quotes_inside_a_field_do_not_wrap_it(spark):
    lines = {'Pipe 12" x,S1 5" y,3': 3, '"a,b",c': 2, 'a,"b ""c"", d",e': 3, "": 1, '"",","': 2}
    got = spark.createDataFrame([(t,) for t in lines], "t string").select("t", field_count(F.col("t")).alias("n"))
    assert {r.t: r.n for r in got.collect()} == lines


def test_landing_folders_resolve_as_spark_resolves_them(spark):
    assert arrow_uri(spark, "/some/folder").startswith("file:/")
    with pytest.raises(ValueError, match="viewfs"):
        spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.here.link./data", "file:///tmp")
        arrow_uri(spark, "viewfs://here/data/x")


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_joined_rows_exported_from_ready_parts_read_back_as_the_typed_pairs(spark, tmp_path, how):
    """Made-up names with a comma, quotes, a line break, a backslash and the NULL mark."""
    names = ['a, "b"\nc', "\\N", "back\\slash", "", None]
    stamp = "timestamp_ntz'2024-09-01 10:00:01'"
    login = spark.createDataFrame(list(enumerate([*names, "left"])), "slno long, agent string").selectExpr(
        "slno", "agent", "date'2024-09-01' date", f"{stamp} login_time", f"if(slno = 1, NULL, {stamp}) logout_time", f"{stamp} duration")
    perf = spark.createDataFrame(list(enumerate([*names, names[0], "right"])), "slno long, agent string").selectExpr(
        "slno", "date'2024-09-02' date", "agent", "3 total_chats", f"{stamp} response_time", f"{stamp} resolution_time", "4.25D rating", "NULL::int feedback")
    export_delimited(plan.joined_rows(login, perf, how, as_text=delimited_fields), str(tmp_path / "out"), ready={"l_row": 6, "p_row": 8})
    got = read_delimited(spark, str(tmp_path / "out"), plan.JOINED_DDL)
    assert normalized(got.collect()) == normalized(plan.joined_rows(login, perf, how).select(*got.columns).collect())


def test_joined_rows_are_written_in_blocks_of_lines_that_begin_alike(spark, tmp_path):
    """Made-up names; one has a comma, quotes and a line break."""
    agent = "if(id % 2 = 0, 'busy', 'a, \"b\"\\nc') agent"
    stamp = "timestamp_ntz'2024-09-01 10:00:01' + make_dt_interval(0, 0, 0, id)"
    login = spark.range(200).selectExpr("id slno", agent, "date'2024-09-01' date", f"{stamp} login_time", f"{stamp} logout_time", "NULL::timestamp_ntz duration")
    perf = spark.range(300).selectExpr("id slno", "date'2024-09-02' date", agent, "3 total_chats", f"{stamp} response_time", f"{stamp} resolution_time", "id / 8 rating", "NULL::int feedback")
    blocks = plan.joined_rows(login, perf, "inner", as_text=delimited_fields)
    assert blocks.count() <= 200 * 3
    export_delimited(blocks, str(tmp_path / "out"), ready={"l_row": 6, "p_row": 8})
    got = read_delimited(spark, str(tmp_path / "out"), plan.JOINED_DDL, first=6).collect()
    assert len(got) == 200 * 150
    assert normalized(got) == normalized(plan.joined_rows(login, perf, "inner").collect())


@pytest.mark.parametrize("portion", [1, 7, 30, 1 << 20])
@pytest.mark.parametrize("first", [None, 1, 2])
def test_exported_text_is_parsed_in_portions_that_end_with_a_row(monkeypatch, portion, first):
    """Made-up rows with line breaks, commas and quotes inside fields."""
    monkeypatch.setattr(tables, "PARSED_BYTES", portion)
    text = '1,"a\n,""b""\n",x\n1,"a\n,""b""\n",y\n\\N,\\N,"\\N"\n2,back\\\\slash,""\n1,"a\n,""b""\n",x'
    schema = pa.schema([("n", pa.int64()), ("s", pa.string()), ("t", pa.string())])
    file = pa.record_batch([pa.array(["out/part.csv"]), pa.array([text.encode()])], ["path", "content"])
    rows = [tuple(r.values()) for b in tables._parsed(schema, "record", first)(iter([file])) for r in b.to_pylist()]
    odd = 'a\n,"b"\n'
    assert rows == [(1, odd, "x", None), (1, odd, "y", None), (None, None, "\\N", None), (2, "back\\slash", "", None), (1, odd, "x", None)]


def test_named_files_are_written_a_hundred_rows_at_a_time(spark, tmp_path):
    """Documents are large, so thousands of them must not be in a worker's memory at once."""
    rows = spark.createDataFrame([(f"{k}.json", "é" * k) for k in range(250)], "file_name string, body string").coalesce(1)
    written = write_named_files(rows, str(tmp_path / "zone"))
    text = written._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in text and "InPandas" not in text
    assert written.count() == 250
    assert {p.name: p.read_text("utf-8") for p in (tmp_path / "zone").glob("*.json")} == {f"{k}.json": "é" * k for k in range(250)}


def test_copies_are_counted_without_sorting_the_input_before_the_shuffle(spark):
    rows = [(1, 1, "b"), (1, 1, "a"), (2, None, "c"), (2, None, "c"), (None, None, "d"), (3, 1, None)]
    found = count_copies(spark.createDataFrame(rows, "k int, l int, t string"), ["k", "l"], ["k", "l", "t"])
    assert {tuple(r) for r in found.collect()} == {(1, 1, "a", 2), (2, None, "c", 2), (None, None, "d", 1), (3, 1, None, 1)}
    text = found._jdf.queryExecution().sparkPlan().toString()
    whole = text[text.index("REPARTITION_BY_COL"):]
    assert "Aggregate" not in whole[:whole.index("LocalTableScan") if "LocalTableScan" in whole else whole.index("Scan")]
