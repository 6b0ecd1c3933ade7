"""Support-desk queries against SQL over the same tables, and layout checks."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from halyard.jobs import agents as jobs
from halyard.plans import agents as plan

from conftest import assert_same_rows, duck, normalized

ORACLE_CASES = [
    ("agent_staffing_per_hour", jobs.AGENT_STAFFING_PER_HOUR_SQL),
    ("agent_login_load", jobs.AGENT_LOGIN_LOAD_SQL),
    ("agent_performance_load", jobs.AGENT_PERFORMANCE_LOAD_SQL),
    ("agent_login_bad_rows", jobs.AGENT_LOGIN_BAD_ROWS_SQL),
    ("agent_login_partitioned", jobs.AGENT_LOGIN_PARTITIONED_SQL),
    ("agent_login_bucketed", jobs.AGENT_LOGIN_PARTITIONED_SQL),
    ("agent_session_spans", jobs.AGENT_SESSION_SPANS_SQL),
    ("agent_names", jobs.AGENT_NAMES_SQL),
    ("agent_roster", jobs.AGENT_ROSTER_SQL),
    ("ratings_below", jobs.RATINGS_BELOW_SQL),
    ("ratings_above", jobs.RATINGS_ABOVE_SQL),
    ("session_hour", jobs.SESSION_HOUR_SQL),
    ("overall_avg_rating", jobs.OVERALL_AVG_RATING_SQL),
    ("avg_rating_per_agent", jobs.AVG_RATING_PER_AGENT_SQL),
    ("sessions_per_agent", jobs.SESSIONS_PER_AGENT_SQL),
    ("working_days_per_agent", jobs.WORKING_DAYS_PER_AGENT_SQL),
    ("chats_per_agent", jobs.CHATS_PER_AGENT_SQL),
    ("feedback_per_agent", jobs.FEEDBACK_PER_AGENT_SQL),
    ("total_feedback", jobs.TOTAL_FEEDBACK_SQL),
    ("agents_in_rating_band", jobs.AGENTS_IN_RATING_BAND_SQL),
    ("high_rated_row_counts", jobs.HIGH_RATED_ROW_COUNTS_SQL),
    ("high_rated_feedback", jobs.HIGH_RATED_FEEDBACK_SQL),
    ("response_epoch_over_7", jobs.RESPONSE_EPOCH_OVER_7_SQL),
    ("resolution_epoch_over_7", jobs.RESOLUTION_EPOCH_OVER_7_SQL),
    ("weekly_response_time", jobs.WEEKLY_RESPONSE_TIME_SQL),
    ("weekly_resolution_time", jobs.WEEKLY_RESOLUTION_TIME_SQL),
    ("weekly_contribution_hours", jobs.WEEKLY_CONTRIBUTION_HOURS_SQL),
    ("agent_weekly_scorecard", jobs.AGENT_WEEKLY_SCORECARD_SQL),
    ("agent_day_reconcile", jobs.AGENT_DAY_RECONCILE_SQL),
    ("agents_inner_join", jobs.AGENTS_INNER_JOIN_SQL),
    ("agents_left_join", jobs.AGENTS_LEFT_JOIN_SQL),
    ("agents_right_join", jobs.AGENTS_RIGHT_JOIN_SQL),
    ("joined_rows_inner", jobs.JOINED_ROWS_INNER_SQL),
    ("joined_rows_left", jobs.JOINED_ROWS_LEFT_SQL),
    ("joined_rows_right", jobs.JOINED_ROWS_RIGHT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_typing_edge_cases(spark):
    # made-up staged rows covering each parsing rule
    rows = [
        (1, "a", "2-JUL-24", "23:59:59", "00:10:00", "26:03:04"),
        (2, "b", "31-Sep-24", "10:00:00", "11:00:00", "01:00:00"),
        (3, "c", "2024-07-03", "10:00:00", "11:00:00", "01:00:00"),
        (4, "d", "3-Jul-24", "24:00:00", "", "-"),
        (5, None, "", None, None, None),
    ]
    raw = spark.createDataFrame(rows, plan.LOGIN_STAGED_DDL)
    typed = {r["slno"]: r for r in plan.type_login(raw).collect()}
    assert str(typed[1]["date"]) == "2024-07-02"
    assert typed[1]["duration_s"] == 26 * 3600 + 3 * 60 + 4
    assert str(typed[1]["duration"]) == "2024-07-03 02:03:04"
    assert typed[1]["logout_time"] < typed[1]["login_time"]
    assert typed[2]["date"] is None and typed[3]["date"] is None
    assert typed[4]["login_time"] is None and typed[4]["duration_s"] is None
    bad = {r["slno"]: r["reason"] for r in plan.login_bad_rows(raw).collect()}
    assert bad == {2: "bad_date", 3: "bad_date", 4: "bad_login_time", 5: "bad_date"}
    spans = {r["slno"]: r for r in plan.session_spans(plan.type_login(raw)).collect()}
    assert spans[1]["session_s"] == 10 * 60 + 1
    hours = {r["agent"]: r["session_hour"] for r in plan.session_hour(plan.type_login(raw)).collect()}
    assert hours["a"] == 2


def test_rating_band_uses_exact_means(spark):
    # 3.4 and 3.6 average to exactly 3.5, which floating point misses
    raw = spark.createDataFrame(
        [(1, "1/1/2024", "x", 1, "0:00:01", "0:00:01", 3.4, 1),
         (2, "1/2/2024", "x", 1, "0:00:01", "0:00:01", 3.6, 1),
         (3, "1/3/2024", "y", 1, "0:00:01", "0:00:01", None, 1)],
        plan.PERFORMANCE_STAGED_DDL)
    assert [r["agent"] for r in plan.agents_in_rating_band(raw).collect()] == ["x"]


def test_partition_filter_prunes(spark, sf01):
    table = jobs.agent_login_partitioned(spark, sf01)
    agent = table.where(F.col("agent").isNotNull()).select("agent").first()["agent"]
    text = table.where(F.col("agent") == agent)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*agent#", text)


def test_staffing_counts_covered_time_once(spark):
    day = "2-Jul-24"
    rows = [(1, "a", day, "09:30:00", "11:15:00"), (2, "a", day, "10:00:00", "10:30:00"), (3, "a", day, "10:45:00", "11:30:00"),
            (3, "a", day, "10:45:00", "11:30:00"), (4, "b", day, "10:00:00", "10:00:00"), (5, "b", day, "23:30:00", "00:15:00"),
            (6, None, day, "09:00:00", "12:00:00"), (7, "c", "x", "09:00:00", "12:00:00")]
    raw = spark.createDataFrame([(*r, "-") for r in rows], plan.LOGIN_STAGED_DDL)
    got = sorted((r.hour_start.day, r.hour_start.hour, r.agents, r.agent_hours)
                 for r in plan.staffing_per_hour(plan.session_spans(plan.type_login(raw))).collect())
    assert got == [(2, 9, 1, 0.5), (2, 10, 1, 1.0), (2, 11, 1, 0.5), (2, 23, 1, 0.5), (3, 0, 1, 0.25)]


def test_dates_and_times_take_no_other_text(spark):
    logins = ["7-Sep-24", "07-Sep-24", "007-Sep-24", "7-Sep-24\n", "7-Sep-024"]
    raw = spark.createDataFrame([(i, "a", d, t, t, t) for i, d in enumerate(logins) for t in ("01:02:03", "01:02:03\n")], plan.LOGIN_STAGED_DDL)
    typed = plan.type_login(raw).collect()
    assert sorted(r.slno for r in typed if r.date) == [0, 0, 1, 1]
    assert sorted(r.slno for r in typed if r.login_time) == [0, 1] and sum(r.duration_s is not None for r in typed) == 5
    days = ["1/2/2024", "01/02/2024", "001/2/2024", "1/2/+12024", "1/2/24"]
    raw = spark.createDataFrame([(i, d, "a", 1, "0:00:01", "0:00:01", 3.0, 1) for i, d in enumerate(days)], plan.PERFORMANCE_STAGED_DDL)
    assert [r.slno for r in plan.type_performance(raw).collect() if r.date] == [0, 1]


def test_response_quantiles_within_rank_bounds(spark, sf01):
    con = duck(sf01)
    values = {}
    sql = "WITH " + jobs._PERF_CTE + " SELECT agent, response_time_s FROM perf WHERE agent IS NOT NULL AND response_time_s IS NOT NULL"
    for agent, v in con.execute(sql).fetchall():
        values.setdefault(agent, []).append(v)
    got = {r["agent"]: r for r in jobs.approx_response_time_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for agent, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            allowed = set(vs[max(0, exact_rank - 1 - slack): exact_rank + slack])
            assert got[agent][col] in allowed


def test_chat_load_divides_the_weekly_sums(spark, sf001):
    load = {(r.agent, r.week_start): r for r in jobs.agent_chat_load_per_hour(spark, sf001).collect()}
    card = jobs.agent_weekly_scorecard(spark, sf001).collect()
    assert len(card) == len(load) > 0
    for r in card:
        want = r.total_chats / r.hours if r.hours and r.total_chats is not None else None
        got = load[r.agent, r.week_start].chats_per_hour
        assert got == want or abs(got - want) < 1e-9


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_pairs_of_one_busy_agent_are_made_by_many_tasks(spark, how):
    def sheet(ddl, agents):
        rows = spark.createDataFrame(list(enumerate(agents)), "slno long, agent string")
        columns = [c.split() for c in ddl.split(", ")]
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns])

    login = sheet("slno long, agent string, date date, login_time timestamp_ntz, logout_time timestamp_ntz, duration timestamp_ntz",
                  ["busy"] * 90 + ["calm", "left only", None])
    perf = sheet("slno long, date date, agent string, total_chats int, response_time timestamp_ntz, resolution_time timestamp_ntz, "
                 "rating double, feedback int", ["busy"] * 70 + ["calm", "right only", None, None])
    pairs = plan.joined_rows(login, perf, how, piece=10)
    plain = login.alias("l").join(perf.alias("p"), F.col("l.agent") == F.col("p.agent"), how)
    want = plain.select("l.slno", "l.agent", "p.slno", "p.agent").collect()
    assert normalized(pairs.select("l_slno", "l_agent", "p_slno", "p_agent").collect()) == normalized(want)
    per_task = pairs.where("l_agent = 'busy'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= 6 and max(r["count"] for r in per_task) < 0.5 * 90 * 70


def test_support_desk_report_reads_staged_sheets(spark, tmp_path):
    """Made-up sheets with quotes, a line break and outer spaces in names, in two files."""
    login, perf = tmp_path / "login", tmp_path / "perf"
    login.mkdir(), perf.mkdir()
    head = "SL No,Agent,Date,Login Time,Logout Time,Duration\n"
    (login / "a.csv").write_text(head + '1,"An ""A"" Roe",1-Sep-24,09:00:00,10:00:00,1:00:00\n2,"An ""A"" Roe",1-Sep-24,11:00:00,11:30:00,0:30:00\n')
    (login / "b.csv").write_text(head + '3,"two\nlines ",x,09:00:00,10:00:00,1:00:00\n4,,1-Sep-24,09:00:00,10:00:00,1:00:00\n')
    (perf / "a.csv").write_text("SL No,Date,Agent,Chats,Response,Resolution,Rating,Feedback\n"
                                '1,9/1/2024,"An ""A"" Roe",5,0:00:10,0:01:00,4.5,2\n2,9/2/2024,"An ""A"" Roe",7,0:00:20,,,\n3,9/1/2024,Bo,,,,,\n')
    got = {tuple(r) for r in jobs.report_support_desk(spark, str(login), str(perf), str(tmp_path / "out")).collect()}
    assert got == {('An "A" Roe', 2, 1, 1.5, 12, 2, 4.5, 15.0, 60.0), ("two\nlines ", 1, 0, 1.0, None, None, None, None, None),
                   ("Bo", 0, 0, None, None, None, None, None, None)}


def test_one_sided_days_match_names_spelled_differently(spark):
    login = spark.createDataFrame([("Ana Roe ", "2024-09-01"), ("ana roe", "2024-09-02"), ("Bo", "2024-09-01"), (" ", "2024-09-01"), (None, "2024-09-01"), ("Bo", None)], "agent string, date string")
    perf = spark.createDataFrame([(" ANA ROE", "2024-09-01"), ("ana  roe", "2024-09-01")], "agent string, date string")
    got = {tuple(r) for r in plan.one_sided_days(login, perf).collect()}
    assert got == {("ana roe", "2024-09-02", "performance", True), ("bo", "2024-09-01", "performance", False), ("ana  roe", "2024-09-01", "login", False)}
