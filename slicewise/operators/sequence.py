"""Row-to-row lookups along a key without one window task per key.

A window partitioned by a key alone sorts every row of that key in one task,
so one busy key (an ingredient with a third of the purchase log) becomes one
huge task. Here the rows are cut into segments (the key plus, say, the day):
the window runs within each segment, and the value that crosses a segment
boundary comes from a small table with one row per (key, segment), whose own
window is bounded by the number of segments, not of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame, key: list[str], order: list[str], value: str, out: str, segment: Column
) -> DataFrame:
    """Adds ``out``: ``value`` on the previous row of the same ``key`` in
    ``order`` order, null on a key's first row (``lag(value)`` over the key).

    ``order`` must sort rows within a key totally, and ``segment`` must not
    decrease along that order (for example the date when ``order`` starts with
    it).
    """
    seg = "_segment"
    df = df.withColumn(seg, segment)
    within = Window.partitionBy(*key, seg).orderBy(*order)
    df = df.withColumn("_prev_in_segment", F.lag(value).over(within))
    df = df.withColumn("_first_in_segment", F.row_number().over(within) == 1)
    last = df.groupBy(*key, seg).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_segment_last")
    )
    carried = last.select(
        *key, seg, F.lag("_segment_last").over(Window.partitionBy(*key).orderBy(seg)).alias("_carried")
    )
    joined = df.join(carried, [*key, seg], "left")
    prev = F.when(F.col("_first_in_segment"), F.col("_carried")).otherwise(F.col("_prev_in_segment"))
    return joined.withColumn(out, prev).drop(seg, "_prev_in_segment", "_first_in_segment", "_carried")


def later_min(df: DataFrame, key: list[str], order: list[str], value: str, out: str, segment: Column) -> DataFrame:
    """Adds ``out``: the least ``value`` over the rows after this one within
    ``key`` in ``order`` order (nulls ignored; null when there is none).

    The least over later rows of the same segment and the least over later
    segments, taken from the per-segment table, combine into the answer.
    ``order`` and ``segment`` follow the rules of ``previous_value``.
    """
    seg = "_segment"
    df = df.withColumn(seg, segment)
    # Later rows come first in falling order: a frame that starts at the first row
    # grows with each row, one that ends at the last row is computed anew for each.
    after = Window.partitionBy(*key, seg).orderBy(*[F.desc(c) for c in order])
    after = after.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_later_in_segment", F.min(value).over(after))
    per_segment = df.groupBy(*key, seg).agg(F.min(value).alias("_segment_min"))
    later_segments = Window.partitionBy(*key).orderBy(F.desc(seg)).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_segment.select(*key, seg, F.min("_segment_min").over(later_segments).alias("_carried"))
    joined = df.join(carried, [*key, seg], "left")
    return joined.withColumn(out, F.least("_later_in_segment", "_carried")).drop(seg, "_later_in_segment", "_carried")
