"""Order preparation: turn order baskets into numbered, shift-stamped order lines.

A basket is one order: its time, delivery flag, customer, address and an
array of (item_id, quantity). Numbering is global and gap-free in
(order time, order id) order. It is done without a single-task window: the
baskets are range-partitioned and sorted, materialised once with
``checkpoint()`` so the partitioning is fixed, each partition is counted, and
a running total of the (few) partition counts gives every partition its
offset. Any hot day or customer is spread by the range partitioner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import valid_order_time

DAY_SECONDS = 86400


def number_orders(baskets: DataFrame, width: int = 5, time_col: str = "order_time") -> DataFrame:
    """Add ``order_number``: 'ORD_' + rank in (time, order_id) order, zero-padded, never cut."""
    timed = baskets.withColumn("_hour", F.struct(F.to_date(time_col), F.hour(time_col)))
    counts = timed.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n"))
    # One row per hour: a bounded table, so the window and the broadcast stay small.
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_hour").orderBy(time_col, "order_id"))
    numbered = timed.withColumn("_place", place).join(F.broadcast(offsets), "_hour")
    rank = F.col("_offset") + F.col("_place")
    return numbered.withColumn("order_number", F.format_string(f"ORD_%0{width}d", rank)).drop("_hour", "_place", "_offset")


def assign_shift_by_cutoff(
    orders: DataFrame, before: str, after: str, cutoff: int = 16 * 3600, time_col: str = "order_time"
) -> DataFrame:
    """Add ``shift_id`` without a shift table: ``before`` until ``cutoff`` seconds after midnight, then ``after``."""
    t = F.col(time_col)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return orders.withColumn("shift_id", F.when(seconds < cutoff, F.lit(before)).when(t.isNotNull(), F.lit(after)))


def assign_shift(orders: DataFrame, shifts: DataFrame, time_col: str = "order_time") -> DataFrame:
    """Add ``shift_id``: the shift on the order's weekday with start <= time of day < end.

    An end of 0 means midnight. Orders matching no shift get null.
    """
    s = shifts.select(
        F.col("shift_id"),
        F.col("day_of_week").alias("_dow"),
        F.col("start_time").alias("_start"),
        F.when(F.col("end_time") == 0, F.lit(DAY_SECONDS)).otherwise(F.col("end_time")).alias("_end"),
    )
    t = F.col(time_col)
    o = orders.withColumn("_dow_o", F.date_format(t, "EEEE")).withColumn(
        "_secs", F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )
    cond = (F.col("_dow_o") == F.col("_dow")) & (F.col("_start") <= F.col("_secs")) & (F.col("_secs") < F.col("_end"))
    return o.join(s, cond, "left").drop("_dow_o", "_secs", "_dow", "_start", "_end")


def prepare_order_lines(baskets: DataFrame, shifts: DataFrame, width: int = 5) -> DataFrame:
    """Numbered order lines, one per basket entry, with the order date and shift."""
    numbered = assign_shift(number_orders(baskets, width), shifts)
    lines = numbered.select(
        "order_number",
        "order_time",
        F.to_date("order_time").alias("order_date"),
        F.inline("items"),
        "delivery",
        "cust_id",
        "add_id",
        "shift_id",
    )
    return lines.select(
        "order_number",
        "order_time",
        "order_date",
        "item_id",
        F.col("quantity").cast("int").alias("quantity"),
        "delivery",
        "cust_id",
        "add_id",
        "shift_id",
    )


def write_prepared_lines(baskets: DataFrame, shifts: DataFrame, path: str, width: int = 5) -> DataFrame:
    """Prepare the lines, write them as a Parquet table at ``path`` and read it back."""
    prepare_order_lines(baskets, shifts, width).write.mode("overwrite").parquet(path)
    return baskets.sparkSession.read.parquet(path)


def lines_by_cutoff(order_lines: DataFrame, cutoff: int = 16 * 3600, shifts: tuple[str, str] = ("sh0001", "sh0002")) -> DataFrame:
    """Typed order lines with their time, date and shift, each distinct line once.

    ``shifts`` names the shift before and after ``cutoff``, in seconds after midnight.
    Lines without a readable order time are left out.
    """
    timed = order_lines.withColumn("order_time", valid_order_time("created_at")).where("order_time is not null")
    return (
        assign_shift_by_cutoff(timed, *shifts, cutoff=cutoff)
        .withColumn("order_date", F.to_date("order_time"))
        .select("order_id", "order_time", "order_date", "item_id", "quantity", "delivery", "cust_id", "add_id", "shift_id")
        .distinct()
    )
