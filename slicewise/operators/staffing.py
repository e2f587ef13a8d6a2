"""The rota checked before payroll, and staff on duty against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import iso_weekday
from slicewise.operators.lines import readable_lines
from slicewise.operators.payroll import DAY_SECONDS, daily_payroll

ENTRY = ["date", "shift_id", "staff_id"]


def rota_audit(rota: DataFrame, shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Rota entries paid twice (REPEATED), on the wrong weekday (WRONG_DAY) or beyond a week's hours (OVER_HOURS)."""
    entries = (
        daily_payroll(rota, shifts, staff)
        .groupBy(*ENTRY)
        .agg(F.max("total_hours").alias("paid"), F.count(F.lit(1)).alias("copies"))
    )
    rule = lambda name, wrong, hours: F.when(wrong, F.struct(F.lit(name).alias("rule"), hours.cast("decimal(20,2)").alias("hours")))
    wrong_day = F.upper(F.trim("day_of_week")) != F.upper(F.date_format("date", "EEEE"))
    found = F.array_compact(
        F.array(
            rule("REPEATED", F.col("copies") > 1, F.col("paid") * (F.col("copies") - 1)),
            rule("WRONG_DAY", wrong_day, F.col("paid")),
        )
    )
    single = entries.join(shifts.select("shift_id", "day_of_week"), "shift_id").select(*ENTRY, F.inline(found))

    monday = F.trunc("date", "week").alias("date")
    weeks = entries.groupBy(monday, "staff_id").agg(F.sum("paid").alias("total"))
    excess = (F.col("total") - F.col("max_hours_per_week")).cast("decimal(20,2)")
    over = weeks.join(staff.select("staff_id", "max_hours_per_week"), "staff_id").select(
        "date", F.lit(None).cast("string").alias("shift_id"), "staff_id", F.lit("OVER_HOURS").alias("rule"), excess.alias("hours")
    )
    return single.unionByName(over.where("hours > 0")).select("rule", *ENTRY, "hours")


def hourly_staffing(order_lines: DataFrame, rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """Orders and staff hours for every hour of the week, over the dates that have both.

    An order counts once, at its first readable time. Time on duty is split at full
    hours, after the entries of a shift are counted.
    """
    orders = readable_lines(order_lines).groupBy("order_id").agg(F.min("order_ts").alias("at"))
    orders = orders.groupBy(F.to_date("at").alias("date"), F.hour("at").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))

    end = F.when(F.col("end_time") == 0, DAY_SECONDS).otherwise(F.col("end_time"))
    on_duty = rota.select(*ENTRY).distinct().groupBy("date", "shift_id").agg(F.count(F.lit(1)).alias("people"))
    on_duty = on_duty.join(shifts.select("shift_id", F.col("start_time").alias("start"), end.alias("end")), "shift_id")
    # A shift without hours still says that the date has a rota; its row has no hour.
    hours = F.when(F.col("start") < F.col("end"), F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("end") - 1) / 3600)))
    parts = on_duty.select("*", F.explode_outer(hours).alias("hour"))
    seconds = F.least("end", (F.col("hour") + 1) * 3600) - F.greatest("start", F.col("hour") * 3600)
    duty = parts.groupBy("date", F.col("hour").cast("int").alias("hour")).agg(
        F.coalesce(F.sum(seconds * F.col("people")), F.lit(0)).alias("seconds")
    )

    nothing = F.lit(None).cast("bigint")
    both = orders.withColumn("seconds", nothing).unionByName(duty.withColumn("orders", nothing))
    cells = both.groupBy("date", "hour").agg(F.sum("orders").alias("orders"), F.sum("seconds").alias("seconds"))
    day = Window.partitionBy("date")
    cells = cells.select(
        "*",
        (F.max("orders").over(day).isNotNull() & F.max("seconds").over(day).isNotNull()).alias("complete"),
        (F.row_number().over(day.orderBy("hour")) == 1).cast("int").alias("first"),
    ).where("complete")
    week = cells.groupBy(iso_weekday("date").alias("weekday"), "hour").agg(
        F.sum("first").alias("first"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds")
    )
    week = week.withColumn("days", F.sum("first").over(Window.partitionBy("weekday")))
    staff_hours = F.col("seconds") / 3600
    return week.where("hour is not null and (orders > 0 or seconds > 0)").select(
        "weekday",
        "hour",
        "days",
        "orders",
        staff_hours.alias("staff_hours"),
        F.when(F.col("seconds") > 0, F.col("orders") / staff_hours).alias("orders_per_staff_hour"),
    )
