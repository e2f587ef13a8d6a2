"""What-if scenarios on ingredient demand: a demand shock and price inflation.

Both start from yearly consumption per ingredient. Lines are first summed to
(item, year) units, so the recipe join multiplies a small table, not the
fact table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import round_div, unit_cost_9


def yearly_consumption(lines: DataFrame, menu_items: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Recipe units of each ingredient consumed per calendar year."""
    units = lines.groupBy("item_id", F.year("order_date").alias("year")).agg(
        F.sum("quantity").cast("bigint").alias("_units")
    )
    used = units.join(menu_items.select("item_id", "sku"), "item_id").join(
        recipe_lines.select("sku", "ing_id", "quantity_value"), "sku"
    )
    return used.groupBy("ing_id", "year").agg(
        F.sum(F.col("_units") * F.col("quantity_value")).cast("bigint").alias("consumption")
    )


def _latest_year_only(consumption: DataFrame) -> DataFrame:
    """Rows of the latest year present. The maximum is a window over the
    (ingredient, year) table, so the lines behind it are aggregated once."""
    latest = F.max("year").over(Window.partitionBy())
    return consumption.withColumn("_latest_year", latest).where(F.col("year") == F.col("_latest_year")).drop(
        "_latest_year"
    )


def demand_shock(lines: DataFrame, menu_items: DataFrame, recipe_lines: DataFrame) -> DataFrame:
    """Latest-year consumption grown by the ingredient's best past yearly growth."""
    yearly = yearly_consumption(lines, menu_items, recipe_lines)
    prev = F.lag("consumption").over(Window.partitionBy("ing_id").orderBy("year"))
    yearly = yearly.withColumn("_growth", round_div(F.col("consumption") - prev, prev, 4))
    yearly = yearly.withColumn("growth", F.max("_growth").over(Window.partitionBy("ing_id")).cast("decimal(12,4)"))
    latest = _latest_year_only(yearly)
    predicted = F.round(F.col("consumption") * (F.lit(1) + F.col("growth")), 0).cast("bigint")
    return latest.select(
        F.col("year").cast("int").alias("year"),
        "ing_id",
        "consumption",
        "growth",
        predicted.alias("predicted"),
        (predicted - F.col("consumption")).alias("buffer"),
    )


def price_inflation_impact(
    lines: DataFrame,
    menu_items: DataFrame,
    recipe_lines: DataFrame,
    ingredients: DataFrame,
    factor=Decimal("1.15"),
) -> DataFrame:
    """Extra ingredient cost of the latest year if every price rose by ``factor``."""
    factor = Decimal(str(factor))
    latest = _latest_year_only(yearly_consumption(lines, menu_items, recipe_lines))
    joined = latest.join(ingredients.select("ing_id", "ing_price", "ing_weight"), "ing_id")
    # Operand widths are chosen so that no product exceeds 38 digits: Spark would
    # otherwise cut the scale of the result.
    u9 = unit_cost_9("ing_price", "ing_weight").cast("decimal(18,9)")
    c = F.col("consumption").cast("decimal(19,0)")
    base = c * u9
    inflated_num = (c * F.col("ing_price") * F.lit(factor)).cast("decimal(38,4)")
    # inflated - base = (c * price * factor - c * weight * u9) / weight. Both sides are
    # whole billionths before they are subtracted, since Spark cuts decimal places there.
    billion = F.lit(Decimal(10**9))
    c_w = (c * F.col("ing_weight")).cast("decimal(19,0)")
    inflated_units = (inflated_num.cast("decimal(27,4)") * billion).cast("decimal(38,0)")
    base_units = (c_w * (u9 * billion).cast("decimal(18,0)")).cast("decimal(38,0)")
    increase_units = (inflated_units - base_units).cast("decimal(38,0)")
    weight_units = F.col("ing_weight").cast("decimal(10,0)") * billion
    out = joined.select(
        F.col("year").cast("int").alias("year"),
        "ing_id",
        F.round(u9, 4).cast("decimal(20,4)").alias("unit_cost"),
        "consumption",
        F.round(base, 4).cast("decimal(38,4)").alias("base_cost"),
        round_div(inflated_num, "ing_weight", 6, scale=4).cast("decimal(38,6)").alias("inflated_cost"),
        round_div(increase_units, weight_units, 6).cast("decimal(38,6)").alias("cost_increase"),
    )
    return out.orderBy(F.desc("cost_increase"), "ing_id")
