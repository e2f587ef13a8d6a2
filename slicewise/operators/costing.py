"""Recipe cost, ingredient demand and stock position.

Demand is aggregated to one row per item before it meets the recipe: the
fact table never fans out by the bill of materials. The recipe, menu and
ingredient tables are small dimensions that the planner broadcasts while
their size stays under the broadcast threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.exprs import norm_flag, round_div, unit_cost_9


def units_per_item(lines: DataFrame) -> DataFrame:
    """Units sold per item_id (a partial aggregate that shrinks the fact table)."""
    return lines.groupBy("item_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def ingredient_consumption(lines: DataFrame, menu_items: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Amount of each ingredient used by each item's sales (recipe units)."""
    units = units_per_item(lines).join(menu_items.select("item_id", "sku"), "item_id")
    used = units.join(recipe_lines.select("sku", "ing_id", "quantity_value"), "sku")
    return used.groupBy("item_id", "sku", "ing_id").agg(
        F.sum(F.col("units") * F.col("quantity_value")).cast("bigint").alias("consumed")
    )


def procurement_demand_cost(
    lines: DataFrame, menu_items: DataFrame, recipe_lines: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Whole packages to buy per item and ingredient, and their cost.

    Packages are rounded up per item, not pooled across items.
    """
    units = units_per_item(lines).join(menu_items.select("item_id", "sku"), "item_id")
    used = units.join(recipe_lines.select("sku", "ing_id", "quantity_value"), "sku").join(
        ingredients.select("ing_id", "ing_weight", "ing_price"), "ing_id"
    )
    keys = ["item_id", "ing_id", "quantity_value", "ing_weight", "ing_price"]
    agg = used.groupBy(*keys).agg(F.sum(F.col("units") * F.col("quantity_value")).cast("bigint").alias("consumed"))
    w = F.col("ing_weight").cast("bigint")
    rem = F.pmod(F.col("consumed"), w)
    packages = ((F.col("consumed") - rem) / w).cast("bigint") + F.when(rem != 0, 1).otherwise(0)
    return agg.select(
        *keys,
        "consumed",
        round_div("ing_price", "ing_weight", 4, scale=2).cast("decimal(16,4)").alias("unit_cost"),
        F.when(w != 0, packages * F.col("ing_price")).cast("decimal(38,2)").alias("cost"),
    )


def sku_unit_cost(recipe_lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient cost of one unit of each sku, from unit costs truncated to 9 places."""
    parts = recipe_lines.select("sku", "ing_id", "quantity_value").join(
        ingredients.select("ing_id", "ing_price", "ing_weight"), "ing_id"
    )
    part_cost = unit_cost_9("ing_price", "ing_weight") * F.col("quantity_value")
    # decimal(27,9) leaves room to multiply by a quantity without Spark cutting the scale.
    return parts.groupBy("sku").agg(F.sum(part_cost).cast("decimal(27,9)").alias("unit_cost"))


def recipe_cost(menu_items: DataFrame, recipe_lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Cost of one unit of every menu item, per ingredient, to 4 places."""
    parts = (
        menu_items.select("item_id", "sku", "item_cat")
        .join(recipe_lines.select("sku", "ing_id", "quantity_value"), "sku")
        .join(ingredients.select("ing_id", "ing_price", "ing_weight"), "ing_id")
    )
    part_cost = unit_cost_9("ing_price", "ing_weight") * F.col("quantity_value")
    return parts.groupBy("item_id", "sku", "item_cat", "ing_id").agg(
        F.round(F.sum(part_cost), 4).cast("decimal(20,4)").alias("cost")
    )


def _pct(part: str, whole: str) -> F.Column:
    return round_div(F.col(part) * F.lit(100), whole, 2).cast("double")


def stock_remaining(stock_snapshots: DataFrame, ingredients: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """Remaining stock and daily use as a percentage of full stock, per snapshot."""
    snaps = stock_snapshots.drop("ing_name").join(ingredients.select("ing_id", "ing_name"), "ing_id")
    snaps = snaps.join(stock_levels.select("ing_id", "stock_levels"), "ing_id")
    return snaps.select(
        "snap_id",
        "snapshot_date",
        "ing_id",
        "ing_name",
        "closing_stock",
        "consumed_packages",
        "stock_levels",
        "pending_order",
        _pct("closing_stock", "stock_levels").alias("pct_remaining"),
        _pct("consumed_packages", "stock_levels").alias("utilization"),
    )


def reorder_status(pct: F.Column, pending: F.Column, threshold=60) -> F.Column:
    """OK / REORDER / IN_TRANSIT from the rounded percentage left and the open-order flag."""
    low = pct <= F.lit(Decimal(str(threshold)))
    flag = norm_flag(pending)
    return (
        F.when(low & (flag == "Y"), F.lit("IN_TRANSIT"))
        .when(low & (flag == "N"), F.lit("REORDER"))
        .otherwise(F.lit("OK"))
    )


def reorder_flags(stock_snapshots: DataFrame, stock_levels: DataFrame, threshold=60) -> DataFrame:
    """Label every snapshot OK, REORDER or IN_TRANSIT."""
    snaps = stock_snapshots.join(stock_levels.select("ing_id", "stock_levels"), "ing_id")
    pct = round_div(F.col("closing_stock") * F.lit(100), "stock_levels", 2)
    return snaps.select(
        "snap_id",
        "snapshot_date",
        "ing_id",
        "closing_stock",
        "stock_levels",
        pct.cast("double").alias("pct_remaining"),
        "pending_order",
        reorder_status(pct, F.col("pending_order"), threshold).alias("status"),
    )
