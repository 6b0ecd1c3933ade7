"""Filtering on columns that are expensive to compute.

Catalyst pushes a ``Filter`` below the ``Project`` that defines the columns
it tests, substituting their defining expressions. For a column derived from
a parsed document or CSV line, that re-parses the input once for every
reference in the condition and once more in the projection. Keeping rows
through a generator instead (``explode`` of a zero- or one-element array)
leaves the projection in place, so each expensive expression is evaluated
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (NULL counts as false)."""
    marker = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", marker).drop("_keep")
