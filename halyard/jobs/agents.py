"""Support-desk jobs over the staged login and performance sheets.

Load jobs append typed rows to catalog tables (a rerun appends again), the
join jobs export headerless comma text with NULL as ``\\N`` to a directory
of their own, and the layout jobs write partitioned and bucketed tables by
column name. The ``*_SQL`` constants restate each result in plain SQL over
the raw tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halyard.plans import agents as plan
from halyard.runtime import run_folder, table_name, table_path, use_utc
from halyard.sinks.tables import SMALL_FILES, columns_last, delimited_fields, export_delimited, load_table, read_delimited, write_partitioned
from halyard.sources.delimited import read_delimited as read_staged


def _login_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(plan.LOGIN_STAGED_DDL).parquet(table_path(data_dir, "agent_login_raw"))


def _perf_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(plan.PERFORMANCE_STAGED_DDL).parquet(table_path(data_dir, "agent_performance_raw"))


def _login(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.type_login(_login_raw(spark, data_dir))


def _perf(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.type_performance(_perf_raw(spark, data_dir))


def agent_login_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed login rows to the typed login table."""
    return load_table(_login(spark, data_dir), "agent_login")


def agent_performance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed performance rows to the typed performance table."""
    return load_table(_perf(spark, data_dir), "agent_performance")


def agent_login_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable login rows in a table apart from typed rows."""
    return load_table(plan.login_bad_rows(_login_raw(spark, data_dir)), "agent_login_quarantine")


def agent_login_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login rows in a table partitioned by agent (agent last)."""
    folder = run_folder(spark, "agent_login_partitioned")
    rows = columns_last(_login(spark, data_dir), ["agent"])
    return write_partitioned(rows, table_name("agent_login_by_agent"), f"{folder}/table", "agent", options=SMALL_FILES)


def agent_login_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the partitioned table, with 4 buckets on date in each partition."""
    folder = run_folder(spark, "agent_login_bucketed")
    rows = columns_last(_login(spark, data_dir), ["agent"])
    return write_partitioned(rows, table_name("agent_login_bucketed"), f"{folder}/table", "agent",
                             bucket_by="date", buckets=4, options=SMALL_FILES)


def agent_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's start, end (overnight logouts moved to the next day) and length."""
    return plan.session_spans(_login(spark, data_dir))


def agent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent of every login row, as stored."""
    return plan.agent_names(_login_raw(spark, data_dir))


def agent_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-NULL agent of the login sheet."""
    return plan.agent_roster(_login_raw(spark, data_dir))


def ratings_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows rated strictly below 3.5."""
    return plan.ratings_below(_perf_raw(spark, data_dir))


def ratings_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows rated strictly above 4.5."""
    return plan.ratings_above(_perf_raw(spark, data_dir))


def session_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour field of each session's duration timestamp (26:03:04 gives 2)."""
    return plan.session_hour(_login(spark, data_dir))


def overall_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean of all non-NULL ratings."""
    return plan.overall_avg_rating(_perf_raw(spark, data_dir))


def avg_rating_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-NULL rating per agent."""
    return plan.avg_rating_per_agent(_perf_raw(spark, data_dir))


def sessions_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login rows per agent, unparseable rows included."""
    return plan.sessions_per_agent(_login_raw(spark, data_dir))


def working_days_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed login days per agent."""
    return plan.working_days_per_agent(_login(spark, data_dir))


def chats_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats handled per agent."""
    return plan.chats_per_agent(_perf_raw(spark, data_dir))


def feedback_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback received per agent."""
    return plan.feedback_per_agent(_perf_raw(spark, data_dir))


def total_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback over all performance rows."""
    return plan.total_feedback(_perf_raw(spark, data_dir))


def agents_in_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents whose exact mean rating lies in [3.5, 4]."""
    return plan.agents_in_rating_band(_perf_raw(spark, data_dir))


def high_rated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of agents whose exact mean rating exceeds 4.5 (agent not shown)."""
    return plan.high_rated_row_counts(_perf_raw(spark, data_dir))


def high_rated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback of agents whose exact mean rating exceeds 4.5."""
    return plan.high_rated_feedback(_perf_raw(spark, data_dir))


def response_epoch_over_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response timestamp in epoch seconds per agent, divided by 7."""
    return plan.epoch_over_7(_perf(spark, data_dir), "response_time", "weekly_response_time")


def resolution_epoch_over_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolution timestamp in epoch seconds per agent, divided by 7."""
    return plan.epoch_over_7(_perf(spark, data_dir), "resolution_time", "weekly_resolution_time")


def weekly_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response seconds per agent and Monday-started week."""
    return plan.weekly_mean_seconds(_perf(spark, data_dir), "response_time_s")


def weekly_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolution seconds per agent and Monday-started week."""
    return plan.weekly_mean_seconds(_perf(spark, data_dir), "resolution_time_s")


def weekly_contribution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours logged per agent and Monday-started week."""
    return plan.weekly_contribution_hours(_login(spark, data_dir))


def agent_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, hours, chats, mean rating and feedback per agent and week."""
    return plan.agent_weekly_scorecard(_login(spark, data_dir), _perf(spark, data_dir))


def agent_chat_load_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats handled per logged hour for each agent and week."""
    return plan.chat_load_per_hour(_login(spark, data_dir), _perf(spark, data_dir))


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily response seconds per agent."""
    return plan.response_time_quantiles(_perf(spark, data_dir))


def agent_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rated day's rating from its workload; every tenth slno is
    held out of training."""
    return plan.rating_model(_perf(spark, data_dir))


def _export_agents(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    folder = run_folder(spark, f"agents_{how}_join")
    export_delimited(plan.agents_join(_login_raw(spark, data_dir), _perf_raw(spark, data_dir), how), folder)
    return read_delimited(spark, folder, "agent string")


def agents_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents present in both sheets, exported as text."""
    return _export_agents(spark, data_dir, "inner")


def agents_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login-sheet agent (NULL included), exported as text."""
    return _export_agents(spark, data_dir, "left")


def agents_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login-side agents of a right join: matches plus one NULL for unmatched rows."""
    return _export_agents(spark, data_dir, "right")


def _export_joined_rows(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    folder = run_folder(spark, f"joined_rows_{how}")
    pairs = plan.joined_rows(_login(spark, data_dir), _perf(spark, data_dir), how, as_text=delimited_fields)
    export_delimited(pairs, folder, ready={"l_row": len(plan.JOINED_LOGIN), "p_row": len(plan.JOINED_PERFORMANCE)})
    return read_delimited(spark, folder, plan.JOINED_DDL, first=len(plan.JOINED_LOGIN))


def joined_rows_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching (login, performance) row pair, exported as text."""
    return _export_joined_rows(spark, data_dir, "inner")


def joined_rows_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login row with its matching performance rows, or NULLs, exported as text."""
    return _export_joined_rows(spark, data_dir, "left")


def joined_rows_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every performance row with its matching login rows, or NULLs, exported as text."""
    return _export_joined_rows(spark, data_dir, "right")


# Typed sheets in SQL: the same parsing rules, written independently.
_LOGIN_CTE = r"""
login_parts AS (
  SELECT slno, agent, date AS date_text, CAST(try_strptime(date, '%d-%b-%y') AS DATE) AS d,
    CASE WHEN regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(login_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(login_time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(login_time, ':', 3) AS BIGINT) END AS login_s,
    CASE WHEN regexp_full_match(logout_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(logout_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(logout_time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(logout_time, ':', 3) AS BIGINT) END AS logout_s,
    CASE WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600 + CAST(split_part(duration, ':', 2) AS BIGINT) * 60
           + CAST(split_part(duration, ':', 3) AS BIGINT) END AS duration_s
  FROM agent_login_raw
),
login AS (
  SELECT slno, agent, d AS date,
    CAST(d AS TIMESTAMP) + to_seconds(login_s) AS login_time,
    CAST(d AS TIMESTAMP) + to_seconds(logout_s) AS logout_time,
    CAST(d AS TIMESTAMP) + to_seconds(duration_s) AS duration,
    duration_s
  FROM login_parts
)
"""

_PERF_CTE = r"""
perf_parts AS (
  SELECT slno, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d, agent, total_chats, rating, feedback,
    CASE WHEN regexp_full_match(response_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(response_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(response_time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(response_time, ':', 3) AS BIGINT) END AS response_time_s,
    CASE WHEN regexp_full_match(resolution_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(resolution_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(resolution_time, ':', 2) AS BIGINT) * 60
           + CAST(split_part(resolution_time, ':', 3) AS BIGINT) END AS resolution_time_s
  FROM agent_performance_raw
),
perf AS (
  SELECT slno, d AS date, agent, total_chats,
    CAST(d AS TIMESTAMP) + to_seconds(response_time_s) AS response_time,
    CAST(d AS TIMESTAMP) + to_seconds(resolution_time_s) AS resolution_time,
    rating, feedback, response_time_s, resolution_time_s
  FROM perf_parts
)
"""

AGENT_LOGIN_LOAD_SQL = "WITH " + _LOGIN_CTE + " SELECT * FROM login"

AGENT_PERFORMANCE_LOAD_SQL = "WITH " + _PERF_CTE + " SELECT * FROM perf"

AGENT_LOGIN_PARTITIONED_SQL = ("WITH " + _LOGIN_CTE +
                               " SELECT slno, date, login_time, logout_time, duration, duration_s, agent FROM login")

AGENT_LOGIN_BAD_ROWS_SQL = "WITH " + _LOGIN_CTE + """
SELECT slno, agent, date_text AS date, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN login_s IS NULL THEN 'bad_login_time'
    WHEN logout_s IS NULL THEN 'bad_logout_time'
    WHEN duration_s IS NULL THEN 'bad_duration' END AS reason
FROM login_parts
WHERE d IS NULL OR login_s IS NULL OR logout_s IS NULL OR duration_s IS NULL
"""

AGENT_SESSION_SPANS_SQL = "WITH " + _LOGIN_CTE + """,
spans AS (
  SELECT slno, agent, login_time AS session_start,
    CASE WHEN logout_time < login_time THEN logout_time + INTERVAL 1 DAY ELSE logout_time END AS session_end
  FROM login
)
SELECT slno, agent, session_start, session_end,
  CAST(epoch(session_end) - epoch(session_start) AS BIGINT) AS session_s
FROM spans
"""

AGENT_NAMES_SQL = "SELECT agent FROM agent_login_raw"

AGENT_ROSTER_SQL = "SELECT DISTINCT agent FROM agent_login_raw WHERE agent IS NOT NULL"

RATINGS_BELOW_SQL = "SELECT agent, rating FROM agent_performance_raw WHERE rating < 3.5"

RATINGS_ABOVE_SQL = "SELECT agent, rating FROM agent_performance_raw WHERE rating > 4.5"

SESSION_HOUR_SQL = "WITH " + _LOGIN_CTE + " SELECT agent, CAST(hour(duration) AS INTEGER) AS session_hour FROM login"

OVERALL_AVG_RATING_SQL = "SELECT AVG(rating) AS average_rating FROM agent_performance_raw"

AVG_RATING_PER_AGENT_SQL = "SELECT agent, AVG(rating) AS avg_rating FROM agent_performance_raw GROUP BY agent"

SESSIONS_PER_AGENT_SQL = "SELECT agent, COUNT(*) AS count FROM agent_login_raw GROUP BY agent"

WORKING_DAYS_PER_AGENT_SQL = ("WITH " + _LOGIN_CTE +
                              " SELECT agent, COUNT(DISTINCT date) AS working_days FROM login"
                              " WHERE agent IS NOT NULL GROUP BY agent")

CHATS_PER_AGENT_SQL = ("SELECT agent, CAST(SUM(total_chats) AS BIGINT) AS total_chats"
                       " FROM agent_performance_raw GROUP BY agent")

FEEDBACK_PER_AGENT_SQL = ("SELECT agent, CAST(SUM(feedback) AS BIGINT) AS total_feedback"
                          " FROM agent_performance_raw GROUP BY agent")

TOTAL_FEEDBACK_SQL = "SELECT CAST(SUM(feedback) AS BIGINT) AS total_feedback FROM agent_performance_raw"

_RATING_STATS = """
stats AS (
  SELECT agent, AVG(rating) AS avg_rating, SUM(CAST(rating AS DECIMAL(12,2))) AS s, COUNT(rating) AS c,
         COUNT(*) AS n, CAST(SUM(feedback) AS BIGINT) AS feedback
  FROM agent_performance_raw GROUP BY agent
)
"""

AGENTS_IN_RATING_BAND_SQL = ("WITH " + _RATING_STATS +
                             " SELECT agent, avg_rating FROM stats WHERE c > 0 AND s >= 3.5 * c AND s <= 4 * c")

HIGH_RATED_ROW_COUNTS_SQL = "WITH " + _RATING_STATS + " SELECT n FROM stats WHERE c > 0 AND s > 4.5 * c"

HIGH_RATED_FEEDBACK_SQL = "WITH " + _RATING_STATS + " SELECT agent, feedback FROM stats WHERE c > 0 AND s > 4.5 * c"

RESPONSE_EPOCH_OVER_7_SQL = ("WITH " + _PERF_CTE +
                             " SELECT agent, AVG(epoch(response_time)) / 7 AS weekly_response_time"
                             " FROM perf GROUP BY agent")

RESOLUTION_EPOCH_OVER_7_SQL = ("WITH " + _PERF_CTE +
                               " SELECT agent, AVG(epoch(resolution_time)) / 7 AS weekly_resolution_time"
                               " FROM perf GROUP BY agent")

WEEKLY_RESPONSE_TIME_SQL = ("WITH " + _PERF_CTE +
                            " SELECT agent, CAST(date_trunc('week', date) AS DATE) AS week_start,"
                            " AVG(response_time_s) AS avg_seconds FROM perf"
                            " WHERE agent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2")

WEEKLY_RESOLUTION_TIME_SQL = ("WITH " + _PERF_CTE +
                              " SELECT agent, CAST(date_trunc('week', date) AS DATE) AS week_start,"
                              " AVG(resolution_time_s) AS avg_seconds FROM perf"
                              " WHERE agent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2")

WEEKLY_CONTRIBUTION_HOURS_SQL = ("WITH " + _LOGIN_CTE +
                                 " SELECT agent, CAST(date_trunc('week', date) AS DATE) AS week_start,"
                                 " SUM(duration_s) / 3600 AS hours FROM login"
                                 " WHERE agent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2")

AGENT_WEEKLY_SCORECARD_SQL = "WITH " + _LOGIN_CTE + "," + _PERF_CTE + """,
lw AS (
  SELECT agent, CAST(date_trunc('week', date) AS DATE) AS week_start, COUNT(*) AS sessions,
         SUM(duration_s) / 3600 AS hours
  FROM login WHERE agent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
pw AS (
  SELECT agent, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(SUM(total_chats) AS BIGINT) AS total_chats,
         AVG(rating) AS avg_rating, CAST(SUM(feedback) AS BIGINT) AS feedback
  FROM perf WHERE agent IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(lw.agent, pw.agent) AS agent, COALESCE(lw.week_start, pw.week_start) AS week_start,
       sessions, hours, total_chats, avg_rating, feedback
FROM lw FULL OUTER JOIN pw ON lw.agent = pw.agent AND lw.week_start = pw.week_start
"""

AGENTS_INNER_JOIN_SQL = """
SELECT DISTINCT l.agent FROM agent_login_raw AS l JOIN agent_performance_raw AS p ON l.agent = p.agent
"""

AGENTS_LEFT_JOIN_SQL = """
SELECT DISTINCT l.agent FROM agent_login_raw AS l LEFT JOIN agent_performance_raw AS p ON l.agent = p.agent
"""

AGENTS_RIGHT_JOIN_SQL = """
SELECT DISTINCT l.agent FROM agent_login_raw AS l RIGHT JOIN agent_performance_raw AS p ON l.agent = p.agent
"""

_JOINED_SELECT = """
SELECT l.slno AS l_slno, l.agent AS l_agent, l.date AS l_date, l.login_time AS l_login_time,
       l.logout_time AS l_logout_time, l.duration AS l_duration,
       p.slno AS p_slno, p.date AS p_date, p.agent AS p_agent, p.total_chats AS p_total_chats,
       p.response_time AS p_response_time, p.resolution_time AS p_resolution_time,
       p.rating AS p_rating, p.feedback AS p_feedback
"""

JOINED_ROWS_INNER_SQL = ("WITH " + _LOGIN_CTE + "," + _PERF_CTE + _JOINED_SELECT +
                         " FROM login AS l JOIN perf AS p ON l.agent = p.agent")

JOINED_ROWS_LEFT_SQL = ("WITH " + _LOGIN_CTE + "," + _PERF_CTE + _JOINED_SELECT +
                        " FROM login AS l LEFT JOIN perf AS p ON l.agent = p.agent")

JOINED_ROWS_RIGHT_SQL = ("WITH " + _LOGIN_CTE + "," + _PERF_CTE + _JOINED_SELECT +
                         " FROM login AS l RIGHT JOIN perf AS p ON l.agent = p.agent")


def agent_staffing_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agents logged in during each clock hour, and their hours together."""
    return plan.staffing_per_hour(plan.session_spans(_login(spark, data_dir)))


# Every covered second of every agent, counted once.
AGENT_STAFFING_PER_HOUR_SQL = "WITH " + _LOGIN_CTE + """,
spans AS (
  SELECT agent, CAST(epoch(login_time) AS BIGINT) AS s,
    CAST(epoch(CASE WHEN logout_time < login_time THEN logout_time + INTERVAL 1 DAY ELSE logout_time END) AS BIGINT) AS e
  FROM login WHERE agent IS NOT NULL AND login_time IS NOT NULL AND logout_time IS NOT NULL
),
seconds AS (SELECT DISTINCT agent, unnest(range(s, e)) AS second FROM spans)
SELECT make_timestamp(second // 3600 * 3600000000) AS hour_start, COUNT(DISTINCT agent) AS agents,
       COUNT(*) / 3600.0 AS agent_hours
FROM seconds GROUP BY second // 3600
"""


def report_support_desk(spark: SparkSession, login_files: str, performance_files: str, export: str) -> DataFrame:
    """From staged CSV sheets to the support desk's figures per agent.

    Both folders hold headed CSV files in the sheets' column order. Their rows
    are appended to the typed login and performance tables, the figures come
    from what this load appended, and are written to ``export`` as comma text,
    which is returned."""
    use_utc(spark)
    login = plan.type_login(read_staged(spark, login_files, plan.LOGIN_STAGED_DDL, line_breaks=True))
    perf = plan.type_performance(read_staged(spark, performance_files, plan.PERFORMANCE_STAGED_DDL, line_breaks=True))
    report = plan.support_desk_report(load_table(login, "agent_login"), load_table(perf, "agent_performance"))
    export_delimited(report, export)
    return read_delimited(spark, export, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields))



def agent_day_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent days that stand in only one of the two sheets."""
    return plan.one_sided_days(_login(spark, data_dir), _perf(spark, data_dir))


AGENT_DAY_RECONCILE_SQL = "WITH " + _LOGIN_CTE + "," + _PERF_CTE + """,
l AS (SELECT DISTINCT trim(lower(agent), ' ') AS agent, date FROM login WHERE trim(agent, ' ') <> '' AND date IS NOT NULL),
p AS (SELECT DISTINCT trim(lower(agent), ' ') AS agent, date FROM perf WHERE trim(agent, ' ') <> '' AND date IS NOT NULL)
SELECT agent, date, 'performance' AS missing_in, agent IN (SELECT agent FROM p) AS known_there FROM (FROM l EXCEPT FROM p)
UNION ALL
SELECT agent, date, 'login', agent IN (SELECT agent FROM l) FROM (FROM p EXCEPT FROM l)
"""
