"""Date, clock-time and duration parsing as column expressions.

The staged sheets keep dates, clock times and durations as text. These
builders turn them into ``date``, ``timestamp_ntz`` and seconds without any
Python per row: dates go through Spark's strict datetime parser (impossible
calendar dates give NULL) and times through anchored regular expressions.
Formats are parameters; the defaults are the sheets' formats.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGIN_DATE_FORMAT = "d-MMM-yy"
PERFORMANCE_DATE_FORMAT = "M/d/yyyy"

# A clock time HH:mm:ss with hours 0-23, and a duration H:mm:ss whose hours
# may be any number of digits.
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
DURATION_TEXT = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"

_EPOCH_TEXT = "1970-01-01 00:00:00"


# Text that each part of a date format takes.
_PART_TEXT = {"d": "[0-9]{1,2}", "M": "[0-9]{1,2}", "dd": "[0-9]{2}", "MM": "[0-9]{2}", "MMM": "[A-Za-z]{3}",
              "yy": "[0-9]{2}", "yyyy": "[0-9]{4}"}


def parse_date(text: Column, fmt: str) -> Column:
    """Date from text in ``fmt``; NULL for other shapes or impossible dates.
    Spark's parser alone also takes more digits and a sign."""
    shape = re.sub("[A-Za-z]+", lambda part: _PART_TEXT[part[0]], fmt)
    return F.when(text.rlike(rf"^{shape}\z"), F.try_to_date(text, fmt))


def _hms_seconds(text: Column, pattern: str) -> Column:
    h = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    m = F.regexp_extract(text, pattern, 2).cast("bigint")
    s = F.regexp_extract(text, pattern, 3).cast("bigint")
    return F.when(text.rlike(pattern), F.try_add(F.try_multiply(h, F.lit(3600)), m * 60 + s))


def clock_seconds(text: Column) -> Column:
    """Seconds after midnight of an ``HH:mm:ss`` clock time, else NULL."""
    return _hms_seconds(text, CLOCK_TEXT)


def duration_seconds(text: Column) -> Column:
    """Length in seconds of an ``H:mm:ss`` duration, else NULL."""
    return _hms_seconds(text, DURATION_TEXT)


def at_seconds(day: Column, seconds: Column) -> Column:
    """``timestamp_ntz`` at midnight of ``day`` plus ``seconds`` (may run past
    the day); NULL if either part is NULL or the sum lies past the last
    timestamp."""
    fits = F.abs(seconds) < 9_000_000_000_000
    return F.when(fits, F.timestamp_add("SECOND", F.when(fits, seconds), day.cast("timestamp_ntz")))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, read as UTC."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), ts)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")
