"""Support-desk workload: staged login and performance sheets -> typed rows,
per-agent KPIs, weekly figures and agent-level joins.

Agents are compared exactly as stored (case and surrounding spaces matter);
a NULL agent forms its own group in aggregates and matches nothing in joins.
Every aggregate is a two-phase hash aggregate on the agent (and week), so a
hot agent is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.filters import keep_rows
from halyard.operators.models import fit_and_score
from halyard.functions.temporal import (
    LOGIN_DATE_FORMAT,
    PERFORMANCE_DATE_FORMAT,
    at_seconds,
    clock_seconds,
    duration_seconds,
    epoch_seconds,
    parse_date,
    week_start,
)

LOGIN_STAGED_DDL = "slno bigint, agent string, date string, login_time string, logout_time string, duration string"
PERFORMANCE_STAGED_DDL = ("slno bigint, date string, agent string, total_chats int, response_time string, "
                          "resolution_time string, rating double, feedback int")

LOGIN_COLUMNS = ["slno", "agent", "date", "login_time", "logout_time", "duration", "duration_s"]
PERFORMANCE_COLUMNS = ["slno", "date", "agent", "total_chats", "response_time", "resolution_time",
                       "rating", "feedback", "response_time_s", "resolution_time_s"]
LOGIN_TYPED_DDL = ("slno bigint, agent string, date date, login_time timestamp_ntz, logout_time timestamp_ntz, "
                   "duration timestamp_ntz, duration_s bigint")


def type_login(raw: DataFrame, date_format: str = LOGIN_DATE_FORMAT) -> DataFrame:
    """Typed login rows: a date, login and logout clock times on that date,
    and the session duration as seconds and as midnight plus the duration."""
    day = parse_date(F.col("date"), date_format)
    secs = duration_seconds(F.col("duration"))
    return raw.select(
        "slno",
        "agent",
        day.alias("date"),
        at_seconds(day, clock_seconds(F.col("login_time"))).alias("login_time"),
        at_seconds(day, clock_seconds(F.col("logout_time"))).alias("logout_time"),
        at_seconds(day, secs).alias("duration"),
        secs.alias("duration_s"),
    )


def type_performance(raw: DataFrame, date_format: str = PERFORMANCE_DATE_FORMAT) -> DataFrame:
    """Typed performance rows: a date, response and resolution durations as
    seconds and as midnight plus the duration."""
    day = parse_date(F.col("date"), date_format)
    response = duration_seconds(F.col("response_time"))
    resolution = duration_seconds(F.col("resolution_time"))
    return raw.select(
        "slno",
        day.alias("date"),
        "agent",
        "total_chats",
        at_seconds(day, response).alias("response_time"),
        at_seconds(day, resolution).alias("resolution_time"),
        "rating",
        "feedback",
        response.alias("response_time_s"),
        resolution.alias("resolution_time_s"),
    )


def login_bad_rows(raw: DataFrame, date_format: str = LOGIN_DATE_FORMAT) -> DataFrame:
    """Staged login rows that do not parse, with the first failing field."""
    reason = (
        F.when(parse_date(F.col("date"), date_format).isNull(), F.lit("bad_date"))
        .when(clock_seconds(F.col("login_time")).isNull(), F.lit("bad_login_time"))
        .when(clock_seconds(F.col("logout_time")).isNull(), F.lit("bad_logout_time"))
        .when(duration_seconds(F.col("duration")).isNull(), F.lit("bad_duration"))
    )
    return keep_rows(raw.select("slno", "agent", "date", reason.alias("reason")), F.col("reason").isNotNull())


def session_spans(login: DataFrame) -> DataFrame:
    """Each session's true end: an overnight logout moves to the next day."""
    end = F.when(F.col("logout_time") < F.col("login_time"), F.timestamp_add("DAY", F.lit(1), F.col("logout_time"))) \
        .otherwise(F.col("logout_time"))
    spans = login.select("slno", "agent", F.col("login_time").alias("session_start"), end.alias("session_end"))
    return spans.withColumn("session_s", F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")))


def agent_names(login_raw: DataFrame) -> DataFrame:
    return login_raw.select("agent")


def agent_roster(login_raw: DataFrame) -> DataFrame:
    return login_raw.select("agent").where(F.col("agent").isNotNull()).distinct()


def ratings_below(perf_raw: DataFrame, limit: float = 3.5) -> DataFrame:
    return perf_raw.where(F.col("rating") < limit).select("agent", "rating")


def ratings_above(perf_raw: DataFrame, limit: float = 4.5) -> DataFrame:
    return perf_raw.where(F.col("rating") > limit).select("agent", "rating")


def session_hour(login: DataFrame) -> DataFrame:
    return login.select("agent", F.hour("duration").cast("int").alias("session_hour"))


def overall_avg_rating(perf: DataFrame) -> DataFrame:
    return perf.agg(F.avg("rating").alias("average_rating"))


def avg_rating_per_agent(perf: DataFrame) -> DataFrame:
    return perf.groupBy("agent").agg(F.avg("rating").alias("avg_rating"))


def sessions_per_agent(login: DataFrame) -> DataFrame:
    return login.groupBy("agent").agg(F.count(F.lit(1)).alias("count"))


def working_days_per_agent(login: DataFrame) -> DataFrame:
    return (login.where(F.col("agent").isNotNull())
            .groupBy("agent").agg(F.count_distinct("date").alias("working_days")))


def chats_per_agent(perf: DataFrame) -> DataFrame:
    return perf.groupBy("agent").agg(F.sum("total_chats").cast("bigint").alias("total_chats"))


def feedback_per_agent(perf: DataFrame) -> DataFrame:
    return perf.groupBy("agent").agg(F.sum("feedback").cast("bigint").alias("total_feedback"))


def total_feedback(perf: DataFrame) -> DataFrame:
    return perf.agg(F.sum("feedback").cast("bigint").alias("total_feedback"))


def _exact_rating(col: str = "rating") -> Column:
    # with all the digits that a double holds, sums of decimals are exact
    return F.col(col).cast("decimal(18,15)")


def _rating_stats(perf: DataFrame) -> DataFrame:
    return perf.groupBy("agent").agg(
        F.avg("rating").alias("avg_rating"),
        F.sum(_exact_rating()).alias("_rating_sum"),
        F.count("rating").alias("_rated"),
        F.count(F.lit(1)).alias("n"),
        F.sum("feedback").cast("bigint").alias("feedback"),
    )


def _mean_at_least(x: float) -> Column:
    return F.col("_rating_sum") >= F.col("_rated").cast("decimal(19,0)") * F.lit(x).cast("decimal(5,2)")


def _mean_at_most(x: float) -> Column:
    return F.col("_rating_sum") <= F.col("_rated").cast("decimal(19,0)") * F.lit(x).cast("decimal(5,2)")


def _mean_above(x: float) -> Column:
    return F.col("_rating_sum") > F.col("_rated").cast("decimal(19,0)") * F.lit(x).cast("decimal(5,2)")


def agents_in_rating_band(perf: DataFrame, low: float = 3.5, high: float = 4.0) -> DataFrame:
    """Agents whose exact mean rating lies in [low, high], ends included."""
    stats = _rating_stats(perf).where((F.col("_rated") > 0) & _mean_at_least(low) & _mean_at_most(high))
    return stats.select("agent", "avg_rating")


def high_rated_row_counts(perf: DataFrame, limit: float = 4.5) -> DataFrame:
    stats = _rating_stats(perf).where((F.col("_rated") > 0) & _mean_above(limit))
    return stats.select("n")


def high_rated_feedback(perf: DataFrame, limit: float = 4.5) -> DataFrame:
    stats = _rating_stats(perf).where((F.col("_rated") > 0) & _mean_above(limit))
    return stats.select("agent", "feedback")


def epoch_over_7(perf: DataFrame, column: str, name: str) -> DataFrame:
    """Mean epoch seconds of a timestamp column per agent, divided by 7."""
    return perf.groupBy("agent").agg((F.avg(epoch_seconds(F.col(column))) / 7).alias(name))


def _weekly(df: DataFrame) -> DataFrame:
    return (df.where(F.col("agent").isNotNull() & F.col("date").isNotNull())
            .withColumn("week_start", week_start(F.col("date"))))


def weekly_mean_seconds(perf: DataFrame, column: str) -> DataFrame:
    return _weekly(perf).groupBy("agent", "week_start").agg(F.avg(column).alias("avg_seconds"))


def weekly_contribution_hours(login: DataFrame) -> DataFrame:
    return _weekly(login).groupBy("agent", "week_start").agg((F.sum("duration_s") / 3600).alias("hours"))


def agent_weekly_scorecard(login: DataFrame, perf: DataFrame) -> DataFrame:
    """Per agent and week, login figures and performance figures side by side
    (a full outer join of two weekly aggregates, so each side is reduced to
    one row per agent-week before the join)."""
    lw = _weekly(login).groupBy("agent", "week_start").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("duration_s") / 3600).alias("hours"))
    pw = _weekly(perf).groupBy("agent", "week_start").agg(
        F.sum("total_chats").cast("bigint").alias("total_chats"),
        F.avg("rating").alias("avg_rating"),
        F.sum("feedback").cast("bigint").alias("feedback"))
    joined = lw.join(pw, ["agent", "week_start"], "full_outer")
    return joined.select("agent", "week_start", "sessions", "hours", "total_chats", "avg_rating", "feedback")


def chat_load_per_hour(login: DataFrame, perf: DataFrame) -> DataFrame:
    """Chats handled per logged hour, per agent and week, from the scorecard's
    weekly sums; NULL where either side is missing or no time was logged."""
    week = agent_weekly_scorecard(login, perf).select("agent", "week_start", "total_chats", "hours")
    return week.withColumn("chats_per_hour", F.try_divide("total_chats", "hours"))


def response_time_quantiles(perf: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily response seconds per
    agent (Greenwald-Khanna summaries, merged across tasks; rank error is at
    most n / accuracy)."""
    q = F.percentile_approx("response_time_s", [0.5, 0.9], accuracy)
    return (perf.where(F.col("agent").isNotNull() & F.col("response_time_s").isNotNull())
            .groupBy("agent").agg(q.alias("q"))
            .select("agent", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")))


def _agent_keys(df: DataFrame, keep_null: bool) -> DataFrame:
    keys = df.select("agent")
    if not keep_null:
        keys = keys.where(F.col("agent").isNotNull())
    return keys.distinct()


def agents_join(login_raw: DataFrame, perf_raw: DataFrame, how: str) -> DataFrame:
    """Distinct login-side agent of an inner, left or right join on agent.

    Both sides are first reduced to their distinct agents, so the join is
    between two key sets instead of a many-to-many join of raw rows; the
    answer is the same because only the distinct login-side key is kept.
    """
    left = _agent_keys(login_raw, keep_null=how == "left").alias("l")
    right = _agent_keys(perf_raw, keep_null=how == "right").alias("p")
    joined = left.join(right, F.col("l.agent") == F.col("p.agent"), how)
    return joined.select(F.col("l.agent").alias("agent")).distinct()


JOINED_LOGIN = ["slno", "agent", "date", "login_time", "logout_time", "duration"]
JOINED_PERFORMANCE = ["slno", "date", "agent", "total_chats", "response_time", "resolution_time", "rating", "feedback"]
JOINED_DDL = ("l_slno bigint, l_agent string, l_date date, l_login_time timestamp_ntz, l_logout_time timestamp_ntz, "
              "l_duration timestamp_ntz, p_slno bigint, p_date date, p_agent string, p_total_chats int, "
              "p_response_time timestamp_ntz, p_resolution_time timestamp_ntz, p_rating double, p_feedback int")
#: Each login row repeats so many performance rows in turn: few enough for gzip, which looks 32 KB back, to see them again.
REPEATED_ROWS = 120


def joined_rows(login: DataFrame, perf: DataFrame, how: str, piece: int = 1_000,
                as_text: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Whole typed rows of both sheets paired on equal agent, columns prefixed
    ``l_`` and ``p_``. Pairs multiply per agent by design.

    An agent's rows on each side are dealt into pieces of about ``piece`` rows,
    and each piece meets each piece of the other side in a group of its own, so
    that the pairs of one busy agent are made by many tasks. The number of
    groups per task is fixed beforehand: the output is far larger than the
    input, by whose size adaptive execution would merge them again or send one
    side whole to the few tasks of the other.

    The rows of a performance piece travel together as one array, and each login
    row of the group meets that array once.

    With ``as_text``, which makes one text of a side's columns, the result has
    only the text ``l_row`` and the array ``p_row``, which holds the texts of up to
    a piece of the performance rows that the login row meets. A row stands in many
    pairs, but its text is made once."""
    left = login.select(*[F.col(c).alias(f"l_{c}") for c in JOINED_LOGIN])
    right = perf.select(*[F.col(c).alias(f"p_{c}") for c in JOINED_PERFORMANCE])
    matched = right.columns
    left = left.select("l_agent", as_text(left).alias("l_row")) if as_text else left
    right = right.select("p_agent", (as_text(right) if as_text else F.struct(*matched)).alias("p_row"))
    sizes = [side.groupBy(F.col(agent).alias("_agent")).agg(F.ceil(F.count(F.lit(1)) / rows).alias(name))
             for side, agent, rows, name in ((left, "l_agent", piece, "_left"), (right, "p_agent", min(piece, REPEATED_ROWS), "_right"))]
    pieces = sizes[0].join(sizes[1], "_agent")

    def dealt(side: DataFrame, agent: str, own: str) -> DataFrame:
        numbered = side.withColumn("_row", F.xxhash64(F.monotonically_increasing_id()))
        return numbered.join(pieces, F.col(agent) == F.col("_agent")).withColumn(f"{own}_piece", F.pmod("_row", own))

    def meeting(side: DataFrame, other: str) -> DataFrame:
        return side.withColumn(f"{other}_piece", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_row", "_left", "_right")

    group = ["_agent", "_left_piece", "_right_piece"]
    tasks = int(login.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = dealt(right, "p_agent", "_right").groupBy("_agent", "_left", "_right_piece").agg(F.collect_list("p_row").alias("p_row"))
    pairs = (meeting(dealt(left, "l_agent", "_left"), "_right").repartition(tasks, *group)
             .join(meeting(together, "_left").hint("merge"), group).drop(*group))
    if how != "inner":
        kept, other = (left, right.withColumn("p_row", F.array("p_row")))[::1 if how == "left" else -1]
        alone = kept.join(other, F.col("l_agent") == F.col("p_agent"), "left_anti")
        pairs = pairs.unionByName(alone, allowMissingColumns=True)
    if as_text:
        return pairs.select("l_row", "p_row")
    return pairs.select(*left.columns, F.explode_outer("p_row").alias("p_row")).select(*left.columns, *[F.col("p_row")[c].alias(c) for c in matched])


def rating_model(perf: DataFrame) -> DataFrame:
    """Predict each rated row's rating from the same day's workload; rows
    with slno divisible by 10 are held out of training."""
    examples = perf.where(F.col("rating").isNotNull() & F.col("slno").isNotNull()).withColumn(
        "_holdout", F.col("slno") % 10 == 0)
    features = ["total_chats", "response_time_s", "resolution_time_s", "feedback"]
    scored = fit_and_score(examples, features, "rating", "_holdout", "slno", 1.0, 5.0)
    return scored.select("slno", "prediction")


def staffing_per_hour(spans: DataFrame) -> DataFrame:
    """Agents logged in during each clock hour, and their hours together.

    A session is cut at the full hours. In an agent's hour, sessions that start
    in the same second count as the longest of them, which leaves at most 3,600
    to be ordered; each then adds what earlier ones do not cover."""
    known = spans.where(F.col("agent").isNotNull()).select(
        "agent", epoch_seconds(F.col("session_start")).alias("start"), epoch_seconds(F.col("session_end")).alias("end"))
    hour_of = lambda seconds: F.floor(seconds / 3600).cast("bigint")
    cut = known.where("start < end").select("agent", "start", "end", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1))).alias("hour"))
    parts = cut.groupBy("agent", "hour", F.greatest("start", F.col("hour") * 3600).alias("start")).agg(
        F.max(F.least("end", (F.col("hour") + 1) * 3600)).alias("end"))
    earlier = Window.partitionBy("agent", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.max("end").over(earlier)), F.lit(0))
    per_agent = parts.withColumn("fresh", fresh).groupBy("hour", "agent").agg(F.sum("fresh").alias("seconds"))
    hours = per_agent.groupBy("hour").agg(F.count(F.lit(1)).alias("agents"), (F.sum("seconds") / 3600).alias("agent_hours"))
    return hours.select(at_seconds(F.lit("1970-01-01").cast("date"), F.col("hour") * 3600).alias("hour_start"), "agents", "agent_hours")


def support_desk_report(login: DataFrame, perf: DataFrame) -> DataFrame:
    """Each agent's sessions, days, hours, chats, feedback and mean figures.

    Each sheet is reduced to one row per agent before the two are joined, so
    rows of one never multiply figures of the other."""
    named = F.col("agent").isNotNull() & (F.col("agent") != "")
    sessions = login.where(named).groupBy("agent").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("date").alias("working_days"),
        (F.sum("duration_s") / 3600).alias("hours"))
    figures = perf.where(named).groupBy("agent").agg(
        F.sum("total_chats").cast("bigint").alias("total_chats"), F.sum("feedback").cast("bigint").alias("feedback"),
        F.avg("rating").alias("avg_rating"), F.avg("response_time_s").alias("avg_response_s"),
        F.avg("resolution_time_s").alias("avg_resolution_s"))
    return sessions.join(figures, "agent", "full_outer").fillna(0, ["sessions", "working_days"])


def one_sided_days(login: DataFrame, perf: DataFrame) -> DataFrame:
    """Agent days that only one sheet has, names compared without case and outer
    spaces, and whether the other sheet knows the agent at all."""
    def days(sheet: DataFrame, logged: bool) -> DataFrame:
        return sheet.select(F.trim(F.lower("agent")).alias("agent"), "date", F.lit(logged).alias("in_login"),
                            F.lit(not logged).alias("in_performance"))

    both = days(login, True).unionByName(days(perf, False)).where("agent != '' AND date IS NOT NULL")
    per_day = both.groupBy("agent", "date").agg(F.max("in_login").alias("in_login"), F.max("in_performance").alias("in_performance"))
    agent = Window.partitionBy("agent")  # at most one row per calendar day
    known = F.when(F.col("in_login"), F.max("in_performance").over(agent)).otherwise(F.max("in_login").over(agent))
    missing = F.when(F.col("in_login"), F.lit("performance")).otherwise(F.lit("login"))
    return (per_day.withColumn("known_there", known).where("in_login != in_performance")
            .select("agent", "date", missing.alias("missing_in"), "known_there"))
