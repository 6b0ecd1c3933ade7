"""Split landed CSV text lines into fields with Spark's own CSV parser.

Landed files arrive as a table of physical lines (file, line number, text).
``from_csv`` parses each line inside the JVM with the same parser the CSV
data source uses (quoted fields, doubled quotes), so no Python touches a row
and the work is spread over however many tasks scan the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quoted field, with doubled quotes inside: removing these leaves only the
# delimiting commas, which gives the field count. A quote further inside a
# field is plain text.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return (files written with CRLF)."""
    return F.regexp_replace(text, r"\r\z", "")


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes excluded."""
    bare = F.regexp_replace(text, _QUOTED_FIELD, "")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1).cast("int")


def split_fields(text: Column, names: Sequence[str]) -> Column:
    """A struct of string fields named ``names``, mapped by position; missing
    trailing fields are NULL and extra ones are ignored."""
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(text, ddl, CSV_OPTIONS)


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Data lines of headed files: drop each file's line 1 and lines that are
    empty once a trailing carriage return is removed. Adds ``text``."""
    return (
        lines.where(F.col(line_no) != 1)
        .withColumn("text", strip_one_cr(F.col(line)))
        .where(F.col("text") != "")
    )
