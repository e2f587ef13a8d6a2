"""What customers order together, and how they order over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.lines import readable_lines
from slicewise.operators.ranking import count_below


def item_affinity(order_lines: DataFrame) -> DataFrame:
    """Every pair of items ordered together: support, confidence both ways, and lift.

    A basket is the set of items of one order, so reloaded copies don't count. Pairs
    are formed within baskets, and each basket also counts its items and itself; the
    counts are combined before they are shuffled. What remains has a row per pair of
    items, where item and basket totals are looked up without a second pass.
    """
    baskets = readable_lines(order_lines).groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    size = F.size("items")
    # Each item with itself and every later one: the pair (x, x) counts the baskets with x.
    pairs = F.transform(
        "items",
        lambda a, i: F.transform(F.slice("items", i + 1, size), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))),
    )
    nothing = F.lit(None).cast("string")
    basket = F.array(F.struct(nothing.alias("item_a"), nothing.alias("item_b")))
    counts = baskets.select(F.inline(F.concat(basket, F.flatten(pairs)))).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    both = F.col("orders_both")
    alone = F.when(F.col("item_a") == F.col("item_b"), both)
    totals = counts.select(
        "*",
        F.max(alone).over(Window.partitionBy("item_a")).alias("orders_a"),
        F.max(alone).over(Window.partitionBy("item_b")).alias("orders_b"),
        F.max(F.when(F.col("item_a").isNull(), both)).over(Window.partitionBy()).alias("_baskets"),
    )
    return totals.where("item_a < item_b").select(
        "item_a",
        "item_b",
        "orders_a",
        "orders_b",
        "orders_both",
        (both / F.col("_baskets")).alias("support"),
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both.cast("double") * F.col("_baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def customer_scores(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer, each with a score from 1 to 5.

    A score tells which fifth of all customers does worse; equal values score alike.
    """
    sales = F.coalesce(F.col("quantity") * F.col("item_price"), F.lit(0))
    priced = lines.join(menu_items.select("item_id", "item_price"), "item_id", "left")
    # Orders meet first, so a customer with a large share of all lines is summed in parts.
    orders = priced.groupBy("cust_id", "order_id").agg(F.max("order_date").alias("last_order"), F.sum(sales).alias("sales"))
    customers = orders.groupBy("cust_id").agg(
        F.max("last_order").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast("decimal(38,2)").alias("sales"),
    )
    customers = customers.checkpoint()
    latest = customers.agg(F.max("last_order").alias("_latest"), F.count(F.lit(1)).alias("_all"))
    scored = customers.join(F.broadcast(latest))
    for value, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("sales", "value_score")):
        scored = scored.join(count_below(customers, value, "_worse"), value)
        scored = scored.withColumn(name, (F.lit(1) + F.floor(F.col("_worse") * 5 / F.col("_all"))).cast("int")).drop("_worse")
    return scored.select(
        "cust_id",
        "last_order",
        F.datediff("_latest", "last_order").alias("days_since"),
        "orders",
        "sales",
        "recency_score",
        "frequency_score",
        "value_score",
    )
