"""Customer cohorts by month of first order.

The shared house account can carry a large share of all lines, so nothing is
partitioned by customer over raw lines. Lines are first summed to one row per
(customer, month) with map-side combining; the cohort window then runs over
at most one row per month for each customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import month_index, round_div


def customer_months(lines: DataFrame, value: Column | None = None) -> DataFrame:
    """(cust_id, month) sums of ``value`` (units by default) as ``_value``, with
    the customer's cohort and the month's age."""
    total = F.sum("quantity").cast("bigint") if value is None else F.sum(value)
    cm = lines.groupBy("cust_id", month_index("order_date").alias("_mi")).agg(total.alias("_value"))
    cm = cm.withColumn("_cohort_mi", F.min("_mi").over(Window.partitionBy("cust_id")))
    cohort = F.format_string(
        "%04d-%02d", F.floor((F.col("_cohort_mi") - 1) / 12).cast("int"), ((F.col("_cohort_mi") - 1) % 12 + 1)
    )
    return cm.withColumn("cohort", cohort).withColumn("_age", F.col("_mi") - F.col("_cohort_mi"))


def cohort_value(lines: DataFrame, horizons=(0, 12, 24)) -> DataFrame:
    """Units bought per cohort within each horizon of months, in total and per customer."""
    cm = customer_months(lines)
    # Each customer has exactly one row at age 0, in its own cohort.
    aggs = [F.count_if(F.col("_age") == 0).cast("bigint").alias("customers")]
    for h in horizons:
        in_range = (F.col("_age") >= 0) & (F.col("_age") <= h)
        aggs.append(F.coalesce(F.sum(F.when(in_range, F.col("_value"))), F.lit(0)).cast("bigint").alias(f"units_m{h}"))
    agg = cm.groupBy("cohort").agg(*aggs)
    per = [round_div(f"units_m{h}", "customers", 1).cast("double").alias(f"per_customer_m{h}") for h in horizons]
    return agg.select("cohort", "customers", *[f"units_m{h}" for h in horizons], *per)


def cohort_retention(lines: DataFrame, offsets=(12, 24)) -> DataFrame:
    """Share of each cohort active exactly ``k`` months after its first month."""
    cm = customer_months(lines)
    # Each customer has exactly one row at age 0, in its own cohort.
    aggs = [F.count_if(F.col("_age") == 0).cast("bigint").alias("customers")]
    for k in (0, *offsets):
        aggs.append(F.count_if(F.col("_age") == k).cast("bigint").alias(f"active_m{k}"))
    agg = cm.groupBy("cohort").agg(*aggs)
    ret = [
        round_div(F.col(f"active_m{k}") * F.lit(100), "customers", 0).cast("bigint").alias(f"retention_m{k}")
        for k in offsets
    ]
    return agg.select("cohort", "customers", "active_m0", *[f"active_m{k}" for k in offsets], *ret)


def cohort_revenue(lines: DataFrame, menu_items: DataFrame, horizons=(0, 12, 24)) -> DataFrame:
    """Sales value at list prices per cohort within each horizon of months, in
    total and per customer (rounded to cents, half away from zero).

    Cohorts and customers are those of ``cohort_value``: every clean line
    counts towards a customer's first month, and a line whose item is not on
    the menu adds no revenue.
    """
    menu = menu_items.select("item_id", "item_price")
    priced = lines.join(menu, "item_id", "left").withColumn(
        "_revenue", (F.col("quantity") * F.col("item_price")).cast("decimal(38,2)")
    )
    cm = customer_months(priced, F.col("_revenue"))
    aggs = [F.count_if(F.col("_age") == 0).cast("bigint").alias("customers")]
    for h in horizons:
        in_range = (F.col("_age") >= 0) & (F.col("_age") <= h)
        total = F.coalesce(F.sum(F.when(in_range, F.col("_value"))), F.lit(0))
        aggs.append(total.cast("decimal(38,2)").alias(f"revenue_m{h}"))
    agg = cm.groupBy("cohort").agg(*aggs)
    per = [
        round_div(f"revenue_m{h}", "customers", 2, scale=2).cast("decimal(38,2)").alias(f"per_customer_m{h}")
        for h in horizons
    ]
    return agg.select("cohort", "customers", *[f"revenue_m{h}" for h in horizons], *per)
