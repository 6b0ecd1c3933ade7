"""Physical-plan checks: pruning reaches the scan, top-k stays a top-k,
filters push into Parquet, and no query runs row-at-a-time Python."""

from __future__ import annotations

import re

import pytest

from halyard.jobs import agents, orders, playlists, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(text: str) -> set[str]:
    schema = re.search(r"ReadSchema: struct<(.*?)>\n", text).group(1)
    return {field.split(":")[0] for field in re.split(r",(?![^(]*\))", schema)}


def test_top_k_is_take_ordered(spark, sf01):
    for job in (sales.top_product_by_quantity, sales.top_country, sales.approx_top_products):
        assert "TakeOrderedAndProject" in _plan(job(spark, sf01))


def test_aggregates_are_two_phase_and_pruned(spark, sf01):
    text = _plan(sales.sales_by_city_quarter(spark, sf01))
    assert text.count("HashAggregate") >= 2
    assert _read_columns(text) == {"qtr_id", "sales", "city"}


def test_filters_reach_the_scan(spark, sf01):
    text = _plan(agents.ratings_below(spark, sf01))
    assert "PushedFilters: [IsNotNull(rating), LessThan(rating,3.5)]" in text
    assert _read_columns(text) == {"agent", "rating"}


def test_document_scan_reads_only_used_columns(spark, sf01):
    assert _read_columns(_plan(playlists.playlist_items(spark, sf01))) == {"path", "body"}
    assert _read_columns(_plan(playlists.playlist_albums(spark, sf01))) == {"path", "landed_at", "body"}


@pytest.mark.parametrize("job", [
    sales.sales_csv_rejects, agents.agent_login_bad_rows, orders.decode_order_messages,
    playlists.playlist_songs, agents.joined_rows_inner,
])
def test_no_python_udfs(spark, sf01, job):
    text = _plan(job(spark, sf01))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_expensive_parse_is_evaluated_once(spark, sf01):
    # the CSV parse must not be copied into a pushed-down filter
    from halyard.plans import sales as plan

    lines = spark.read.parquet(f"{sf01}/sales_order_text.parquet")
    text = _plan(plan.reject_sales_lines(lines))
    assert text.count("from_csv") <= 2
    checked = _plan(orders.decode_order_messages(spark, sf01))
    assert checked.count("parseJson") == 1


def test_each_document_is_parsed_once(spark, sf01):
    for job in (playlists.playlist_items, playlists.song_occurrences, playlists.playlist_songs):
        assert _plan(job(spark, sf01)).count("from_json(") == 1
    assert "from_json(" not in _plan(playlists.playlist_daily_changes(spark, sf01))


def test_dedup_aggregates_partially(spark, sf01):
    text = _plan(playlists.playlist_albums(spark, sf01))
    assert "partial_min_by" in text or "min_by" in text
    assert text.count("Aggregate") >= 2
