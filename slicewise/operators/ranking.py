"""Positions in a global order without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def count_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """For every value of the column, the number of rows with a smaller value.

    Equal values meet first. Their counts are sorted by ranges and written to the
    checkpoint folder, which fixes the ranges; each range then adds up its own
    counts on top of those of the ranges before it.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = counts.orderBy(column).withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _ROW_BITS)).checkpoint()
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.sum("_rows").alias("_sum"))
    offsets = parts.select("_part", F.sum("_sum").over(earlier(Window.orderBy("_part"))).alias("_offset"))
    within = F.sum("_rows").over(earlier(Window.partitionBy("_part").orderBy(column)))
    below = F.coalesce("_offset", F.lit(0)) + F.coalesce("_within", F.lit(0))
    # One row per range, so the broadcast is as small as the number of partitions.
    return ordered.withColumn("_within", within).join(F.broadcast(offsets), "_part").select(column, below.alias(name))
