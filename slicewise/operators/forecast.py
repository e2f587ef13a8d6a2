"""Forecasts of item demand and of customers coming back, tested on the latest four weeks.

The forecasts use nothing from those weeks, so their rows show forecast and outcome
side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEST_DAYS = 28
TEST_WEEKS = TEST_DAYS // 7
# Weeks of history that a forecast may look back on. One week repeats the last one.
LOOK_BACK = (1, 2, 4, 8, 13, 26)


def _look_back_forecasts(weeks: Column, age: Column) -> list[Column]:
    """Mean and median of the latest weeks, for each look-back; no further than the item's first sale."""
    found = []
    for n in LOOK_BACK:
        recent = F.slice(weeks, 1, F.greatest(F.least(F.lit(n), age), F.lit(1)))
        size = F.size(recent)
        ordered = F.array_sort(recent)
        middle = (F.element_at(ordered, ((size + 1) / 2).cast("int")) + F.element_at(ordered, (size / 2).cast("int") + 1)) / 2
        found += [F.aggregate(recent, F.lit(0.0), lambda a, b: a + b) / size, middle]
    return found


def item_demand_forecast(lines: DataFrame) -> DataFrame:
    """Daily units of every item over the latest four weeks, forecast from the time before.

    Demand repeats by weekday. Each forecast is the mean or the median of the same
    weekday over some of the latest weeks; which of them is chosen once for all items,
    by the smallest total error on the four weeks before the test. Only one row per
    item and day leaves the order lines.
    """
    daily = lines.groupBy("item_id", "order_date").agg(F.sum("quantity").alias("units"))
    start = F.date_sub(F.max("order_date").over(Window.partitionBy()), TEST_DAYS - 1)
    daily = daily.select("item_id", "units", start.alias("start"), F.datediff("order_date", start).alias("day"))
    length = max(LOOK_BACK) + TEST_WEEKS
    kept = F.when(F.col("day") >= -7 * length, F.struct("day", "units"))
    items = daily.groupBy("item_id", "start").agg(F.min("day").alias("first"), F.map_from_entries(F.collect_list(kept)).alias("sold"))
    items = items.where("first < 0").withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))

    sold_on = lambda day: F.coalesce(F.element_at("sold", day), F.lit(0))
    # Weeks count backwards from the start of the test; the age counts the weekdays since the item's first sale.
    items = items.select(
        "item_id",
        "start",
        "weekday",
        F.floor((F.col("weekday") - F.col("first")) / 7).cast("int").alias("age"),
        F.transform(F.sequence(F.lit(1), F.lit(length)), lambda w: sold_on((F.col("weekday") - 7 * w).cast("int"))).alias("past"),
        F.transform(F.sequence(F.lit(0), F.lit(TEST_WEEKS - 1)), lambda w: sold_on((F.col("weekday") + 7 * w).cast("int"))).alias("units"),
    )
    earlier = F.slice("past", TEST_WEEKS + 1, length)
    recent = F.slice("past", 1, TEST_WEEKS)
    items = items.select(
        "*",
        F.array(*_look_back_forecasts(F.col("past"), F.col("age"))).alias("forecasts"),
        F.array(*_look_back_forecasts(earlier, F.col("age") - TEST_WEEKS)).alias("trials"),
    )

    def error(trial: Column) -> Column:
        return F.aggregate(recent, F.lit(0.0), lambda total, units: total + F.abs(units - trial))

    # Seven rows per item, so the totals over all of them are a small window.
    errors = [F.sum(error(F.col("trials")[i])).over(Window.partitionBy()) for i in range(2 * len(LOOK_BACK))]
    items = items.withColumn("errors", F.array(*errors))
    best = F.array_position("errors", F.array_min("errors")).cast("int")
    return items.select("item_id", "start", "weekday", F.element_at("forecasts", best).alias("forecast"), F.posexplode("units")).select(
        F.date_add("start", F.col("weekday") + 7 * F.col("pos")).alias("order_date"),
        "item_id",
        F.col("col").cast("bigint").alias("units"),
        "forecast",
    )


def _band(n: Column) -> Column:
    """A whole number by powers of two: 0, 1, 2-3, 4-7 and so on."""
    return F.when(n > 0, F.floor(F.log2(n)) + 1).otherwise(0).cast("int")


def customer_return_forecast(lines: DataFrame, smoothing: int = 20) -> DataFrame:
    """Every customer's chance of ordering again within four weeks, beside whether they did.

    Customers are alike who ordered on about as many days and last ordered about as
    long ago. Their chance is the share of such customers who came back in the four
    weeks before the test, drawn towards the share of all customers as if ``smoothing``
    average customers were among them.
    """
    days = lines.select("cust_id", "order_date").distinct()
    # A customer has at most one entry per day of the calendar.
    customers = days.groupBy("cust_id").agg(F.collect_list("order_date").alias("days")).checkpoint()
    start = customers.agg(F.date_sub(F.max(F.array_max("days")), TEST_DAYS - 1).alias("start"))
    customers = customers.join(F.broadcast(start))

    def seen(begin: Column, name: str) -> list[Column]:
        """The group of a customer at a date, and whether the four weeks after it have an order."""
        before = F.filter("days", lambda day: day < begin)
        after = F.exists("days", lambda day: (day >= begin) & (day < F.date_add(begin, TEST_DAYS)))
        gap = F.datediff(begin, F.array_max(before))
        group = F.when(F.size(before) > 0, F.struct(_band(F.size(before)).alias("often"), _band(gap).alias("gap")))
        return [group.alias(f"{name}_group"), after.alias(f"{name}_back")]

    begin = F.col("start")
    customers = customers.select("cust_id", *seen(begin, "test"), *seen(F.date_sub(begin, TEST_DAYS), "past"))
    back = F.col("past_back").cast("int")
    groups = customers.where("past_group is not null").groupBy(F.col("past_group").alias("test_group")).agg(
        F.sum(back).alias("back"), F.count(F.lit(1)).alias("customers")
    )
    # One row per group, a few dozen in all.
    everyone = Window.partitionBy()
    groups = groups.withColumn("rate", F.sum("back").over(everyone) / F.sum("customers").over(everyone))
    chance = (F.col("back") + smoothing * F.col("rate")) / (F.col("customers") + smoothing)
    rate = groups.agg(F.coalesce(F.max("rate"), F.lit(0.0)).alias("overall"))
    known = customers.where("test_group is not null").join(F.broadcast(groups.select("test_group", chance.alias("chance"))), "test_group", "left")
    return known.join(F.broadcast(rate)).select("cust_id", F.col("test_back").alias("returned"), F.coalesce("chance", "overall").alias("chance"))
