"""Payroll from the rota: paid hours per worked shift, per ISO week, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.exprs import iso_year_week

DAY_SECONDS = 86400


def daily_payroll(rota: DataFrame, shifts: DataFrame, staff: DataFrame, overnight: bool = False) -> DataFrame:
    """One row per rota row with shift times, paid hours and wages.

    A shift ending at 0 ends at midnight. A shift that ends before it starts
    is paid nothing unless ``overnight`` wraps it past midnight. Whole
    quarter-hours are paid, plus one more when over 10 minutes remain.
    """
    joined = rota.join(shifts.select("shift_id", "start_time", "end_time"), "shift_id").join(
        staff.select("staff_id", "first_name", "last_name", "hourly_rate"), "staff_id"
    )
    start, end = F.col("start_time"), F.col("end_time")
    otherwise = end + DAY_SECONDS - start if overnight else F.lit(0)
    seconds = F.when(start < end, end - start).when(end == 0, DAY_SECONDS - start).otherwise(otherwise)
    minutes = F.floor(seconds / 60).cast("int")
    quarters = F.floor(F.col("minutes") / 15) + F.when(F.col("minutes") % 15 > 10, 1).otherwise(0)
    out = joined.withColumn("minutes", minutes).withColumn(
        "total_hours", (quarters.cast("decimal(10,0)") * F.lit(0.25).cast("decimal(3,2)")).cast("decimal(10,2)")
    )
    return out.select(
        "row_id",
        "date",
        "shift_id",
        "staff_id",
        "first_name",
        "last_name",
        "start_time",
        "end_time",
        "hourly_rate",
        "minutes",
        "total_hours",
        F.round(F.col("total_hours") * F.col("hourly_rate"), 2).cast("decimal(20,2)").alias("wages"),
    )


WEEK_KEYS = ["year_week", "staff_id", "first_name", "last_name"]


def weekly_payroll(payroll: DataFrame) -> DataFrame:
    """Paid hours and wages per employee per ISO week."""
    return (
        payroll.withColumn("year_week", iso_year_week("date"))
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("total_hours").cast("decimal(20,2)").alias("total_hours"),
            F.sum("wages").cast("decimal(30,2)").alias("wages"),
        )
    )


def latest_week_payroll(payroll: DataFrame) -> DataFrame:
    """``weekly_payroll`` for the greatest ISO week worked."""
    latest = payroll.agg(F.max(iso_year_week("date")).alias("_latest_week"))
    weekly = weekly_payroll(payroll)
    return weekly.join(F.broadcast(latest), weekly["year_week"] == latest["_latest_week"]).drop("_latest_week")


def daily_wages(payroll: DataFrame) -> DataFrame:
    """Wages per calendar date (one row per day with payroll)."""
    return payroll.groupBy(F.col("date").alias("order_date")).agg(
        F.sum("wages").cast("decimal(30,2)").alias("day_wages")
    )


def latest_payroll_year(payroll: DataFrame) -> DataFrame:
    """One row: the greatest calendar year with payroll (null when none)."""
    return payroll.agg(F.max(F.year("date")).cast("int").alias("year"))
