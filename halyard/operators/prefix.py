"""Running aggregates over ordered sequences that stay parallel at scale.

A window ``partitionBy(group).orderBy(seq)`` runs each group in one task; a
message topic has few partitions, so that would funnel a whole topic through
a handful of tasks. Instead the sequence is cut into fixed-size blocks:

1. the maximum of each block is aggregated (one row per block);
2. a window over those block rows gives the maximum of all earlier blocks;
3. within each block a window gives the maximum of earlier rows;
4. the larger of the two is the maximum over all earlier rows.

Steps 1 and 3 parallelise over blocks; step 2 sees one row per block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def max_of_earlier(
    df: DataFrame,
    group: Sequence[str],
    seq: str,
    value: str,
    name: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same ``group``
    with a smaller ``seq`` (NULL for the first row of a group)."""
    # integral division: exact for any bigint sequence number (offsets are >= 0)
    keyed = df.withColumn("_block", F.expr(f"`{seq}` div {int(block)}"))
    blocks = keyed.groupBy(*group, "_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*group, "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    earlier_rows = Window.partitionBy(*group, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_before_row", F.max(value).over(earlier_rows))
    joined = within.join(prefix, [*group, "_block"], "left")
    return joined.withColumn(name, F.greatest("_before_block", "_before_row")).drop(
        "_block", "_before_block", "_before_row")


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same ``group`` under
    ``order`` (NULL for the first). ``bucket`` must be non-decreasing along
    ``order`` (for example the day of a timestamp that leads the order).

    Rows are ordered inside each (group, bucket) only; the last row of every
    bucket is found by an aggregate, and a window over those per-bucket rows
    links each bucket to the one before. A group holding a large share of
    the rows is thus spread over its buckets instead of one task."""
    rank = F.struct(*[F.col(c) for c in order])
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    with_prev = df.withColumn("_prev_inside", F.lag(value).over(inside))
    last = df.groupBy(*group, bucket).agg(F.max_by(F.col(value), rank).alias("_last"))
    across = Window.partitionBy(*group).orderBy(bucket)
    linked = last.select(*group, bucket, F.lag("_last").over(across).alias("_prev_bucket"))
    joined = with_prev.join(linked, [*group, bucket], "left")
    return joined.withColumn(name, F.coalesce("_prev_inside", "_prev_bucket")).drop("_prev_inside", "_prev_bucket")


def number_in_order(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the 0-based place of each row in its ``group`` under
    ``order``, without gaps. ``bucket`` is as in :func:`previous_in_order`: rows
    are numbered inside buckets, and the sizes of earlier buckets are added."""
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*group, bucket, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    numbered = df.withColumn("_inside", F.row_number().over(inside) - 1).join(before, [*group, bucket])
    return numbered.withColumn(name, F.col("_inside") + F.col("_before")).drop("_inside", "_before")


def unbroken_runs(df: DataFrame, group: Sequence[str], seq: str, block: int = 4096) -> DataFrame:
    """The runs of consecutive ``seq`` numbers in each ``group``: its columns,
    ``first`` and ``last``. Numbers must not repeat within a group. Runs are
    found inside blocks of numbers, and those that touch are then joined."""
    blocks = df.select(*group, seq, F.expr(f"`{seq}` div {int(block)}").alias("_block"))
    inside = Window.partitionBy(*group, "_block").orderBy(seq)
    pieces = (blocks.withColumn("_run", F.col(seq) - F.row_number().over(inside))
              .groupBy(*group, "_block", "_run").agg(F.min(seq).alias("first"), F.max(seq).alias("last")))
    across = Window.partitionBy(*group).orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(across) + 1, F.lit(True))
    return (pieces.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(across))
            .groupBy(*group, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run"))
