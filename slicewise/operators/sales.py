"""Headline sales KPIs at list prices.

All functions take clean lines (``lines.valid_lines``) and the menu, and
return small report DataFrames. Aggregations run map-side first, so a hot
item or location only shrinks the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.exprs import round_div
from slicewise.operators.lines import priced_lines


def total_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))


def total_sales(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Total of quantity x list price, rounded to a whole number."""
    sales = priced_lines(lines, menu_items)
    return sales.agg(F.round(F.sum("revenue"), 0).cast("bigint").alias("total_sales"))


def total_items_sold(lines: DataFrame) -> DataFrame:
    """Units sold over all lines, items off the menu included."""
    return lines.agg(F.sum("quantity").cast("bigint").alias("total_items_sold"))


def average_order_value(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Distinct orders, exact revenue and revenue per order (whole number)."""
    sales = priced_lines(lines, menu_items)
    agg = sales.agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
    )
    return agg.select(
        "total_orders",
        "total_revenue",
        round_div("total_revenue", "total_orders", 0, scale=2).cast("bigint").alias("aov"),
    )


def sales_by_category(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Sales per menu category, rounded to a whole number."""
    sales = priced_lines(lines, menu_items)
    return sales.groupBy("item_cat").agg(F.round(F.sum("revenue"), 0).cast("bigint").alias("sales"))


def top_selling_items(lines: DataFrame, menu_items: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` items with the highest rounded revenue; ties by item id."""
    sales = priced_lines(lines, menu_items)
    per_item = sales.groupBy("item_id", "item_name").agg(
        F.round(F.sum("revenue"), 0).cast("bigint").alias("revenue")
    )
    return per_item.orderBy(F.desc("revenue"), "item_id").limit(n)


def _located(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    addr = addresses.select(
        "add_id",
        "latitude",
        "longitude",
        F.substring(F.trim("delivery_zipcode"), 1, 3).alias("postal_fsa"),
        F.col("delivery_city").alias("city"),
    )
    return lines.where(F.col("add_id").isNotNull()).join(addr, "add_id")


LOCATION = ["latitude", "longitude", "postal_fsa", "city"]


def regional_sales(lines: DataFrame, menu_items: DataFrame, addresses: DataFrame) -> DataFrame:
    """Exact sales per delivery location and postal area.

    Sales are summed per address before the address join, so the join sees
    one row per address however many lines a busy address carries.
    """
    per_address = (
        priced_lines(lines, menu_items)
        .groupBy("add_id")
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("_revenue"))
    )
    sales = _located(per_address, addresses)
    return sales.groupBy(*LOCATION).agg(F.sum("_revenue").cast("decimal(38,2)").alias("sales"))


def regional_fulfilment(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct orders per location, split into delivery and pick-up.

    Lines are first reduced to distinct (address, fulfilment, order) rows, so
    only those cross the address join; an address maps to one location, so
    counting distinct orders afterwards gives the same answer.
    """
    fulfilment = F.when(F.col("delivered"), F.lit("DELIVERY")).otherwise(F.lit("PICKUP"))
    orders = lines.select("add_id", fulfilment.alias("fulfilment"), "order_id").distinct()
    return (
        _located(orders, addresses)
        .groupBy(*LOCATION, "fulfilment")
        .agg(F.count_distinct("order_id").cast("bigint").alias("orders"))
    )
