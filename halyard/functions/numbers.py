"""Strict text-to-number parsing: a field either is a valid number of the
target type or becomes NULL. Everything stays a JVM-side expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming spaces: optional sign, digits, and for money
# at most two decimal places.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Integer of ``sql_type`` from text; NULL when it is not an integer or
    does not fit the type."""
    t = _trimmed(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(sql_type))


def parse_money(text: Column, sql_type: str = "decimal(12,2)") -> Column:
    """Decimal with at most two places from text; NULL otherwise."""
    t = _trimmed(text)
    return F.when(t.rlike(MONEY_TEXT), t.try_cast(sql_type))


def is_bad_integer(text: Column, sql_type: str = "int") -> Column:
    """True when a non-empty field is not a valid integer of the type."""
    return text.isNotNull() & (text != "") & parse_integer(text, sql_type).isNull()


def is_bad_money(text: Column, sql_type: str = "decimal(12,2)") -> Column:
    """True when a non-empty field is not a valid two-place decimal."""
    return text.isNotNull() & (text != "") & parse_money(text, sql_type).isNull()
