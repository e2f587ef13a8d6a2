"""Executive KPIs: growth, throughput, concentration and momentum.

Windows here run over one row per day or per month, never over raw lines:
the lines are aggregated first, so an unpartitioned ``lag`` sees a few
thousand rows at most. Totals are one-row aggregates joined back by broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import month_key, round_div
from slicewise.operators.lines import priced_lines
from slicewise.operators.procurement import purchase_orders

PRICE_SCENARIO = Decimal("1.70")


def revenue_growth(lines: DataFrame, menu_items: DataFrame, m=PRICE_SCENARIO) -> DataFrame:
    """Revenue per order date with the change against the previous trading day."""
    daily = priced_lines(lines, menu_items, m).groupBy("order_date").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    prev = F.lag("revenue").over(Window.orderBy("order_date"))
    out = daily.withColumn("previous_revenue", prev.cast("decimal(38,4)"))
    out = out.withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(38,4)"))
    return out.withColumn(
        "growth", round_div("change", "previous_revenue", 8, scale=4).cast("double")
    )


def order_throughput(lines: DataFrame) -> DataFrame:
    """Orders, lines and lines per order for every order date."""
    daily = lines.groupBy("order_date").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return daily.select(
        "order_date",
        "orders",
        "lines",
        round_div("lines", "orders", 2).cast("double").alias("lines_per_order"),
        F.col("orders").alias("order_velocity"),
    )


def _item_revenue(lines: DataFrame, menu_items: DataFrame, m) -> DataFrame:
    return priced_lines(lines, menu_items, m).groupBy("item_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )


def _as_units(c: str) -> F.Column:
    """A decimal(38,4) amount as an integral count of 1/10000 units."""
    return (F.col(c) * F.lit(10000)).cast("decimal(38,0)")


def product_risk_exposure(lines: DataFrame, menu_items: DataFrame, m=PRICE_SCENARIO) -> DataFrame:
    """Each item's share of all revenue and ``(100 x share)^2``."""
    items = _item_revenue(lines, menu_items, m)
    # The total is a window over one row per item: the lines are summed once.
    items = items.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    share = _as_units("revenue").cast("double") / _as_units("_total").cast("double")
    out = items.withColumn("share", F.when(F.col("_total") != 0, share))
    hundred = F.col("share") * F.lit(100.0)
    return out.select("item_id", "revenue", "share", (hundred * hundred).alias("risk_component"))


def product_hhi(lines: DataFrame, menu_items: DataFrame, m=PRICE_SCENARIO, bands=(1500, 2500)) -> DataFrame:
    """Revenue concentration over items, as ``10000 x sum(rev^2) / total^2``.

    Exact while the total has up to 15 digits in 1/10000 units. Larger revenue
    is counted in larger units, so that its square still fits a decimal.
    """
    items = _item_revenue(lines, menu_items, m).withColumn("_units", _as_units("revenue"))
    total = F.sum("_units").over(Window.partitionBy()).cast("decimal(38,0)")
    items = items.withColumn("_digits", F.length(total.cast("string")))
    unit = F.rpad(F.lit("1"), F.greatest(F.col("_digits") - 14, F.lit(1)), F.lit("0")).cast("decimal(38,0)")
    u = F.floor(F.col("_units") / unit).cast("decimal(17,0)")
    agg = items.agg(
        F.sum(u * u).cast("decimal(38,0)").alias("_sq"),
        F.sum(u).cast("decimal(38,0)").alias("_tot"),
    )
    num = (F.col("_sq") * F.lit(10000)).cast("decimal(38,0)")
    den = (F.col("_tot") * F.col("_tot")).cast("decimal(38,0)")
    low, high = bands
    band = (
        F.when(num < den * F.lit(low), F.lit("SAFE"))
        .when(num <= den * F.lit(high), F.lit("MODERATE"))
        .when(den.isNotNull() & (den != 0), F.lit("CRITICAL"))
    )
    return agg.select(round_div(num, den, 0).cast("bigint").alias("hhi"), band.alias("band"))


def supplier_risk_exposure(stock_moves: DataFrame) -> DataFrame:
    """Each supplier's share of all ordered quantity (4 places) and its exact square."""
    pos = purchase_orders(stock_moves)
    per = pos.groupBy("supplier_id").agg(F.sum("change_qty").cast("bigint").alias("volume"))
    total = per.agg(F.sum("volume").alias("_total"))
    out = per.crossJoin(F.broadcast(total))
    v = F.col("volume").cast("double")
    t = F.col("_total").cast("double")
    return out.select(
        "supplier_id",
        "volume",
        round_div("volume", "_total", 4).cast("double").alias("share"),
        F.when(F.col("_total") != 0, (v * v) / (t * t)).alias("share_squared"),
    )


def supplier_hhi(stock_moves: DataFrame) -> DataFrame:
    """``10000 x sum(share^2)`` over suppliers, exact, whole number; null without POs."""
    pos = purchase_orders(stock_moves)
    per = pos.groupBy("supplier_id").agg(F.sum("change_qty").cast("decimal(38,0)").alias("v"))
    agg = per.agg(
        F.sum(F.col("v") * F.col("v")).cast("decimal(38,0)").alias("_sq"),
        F.sum("v").cast("decimal(38,0)").alias("_tot"),
    )
    num = (F.col("_sq") * F.lit(10000)).cast("decimal(38,0)")
    den = (F.col("_tot") * F.col("_tot")).cast("decimal(38,0)")
    return agg.select(round_div(num, den, 0).cast("bigint").alias("hhi"))


def business_momentum(
    lines: DataFrame,
    menu_items: DataFrame,
    m=PRICE_SCENARIO,
    weights=(40, 60),
    base=50,
    grades=(Decimal("65"), Decimal("45"), Decimal("64.9")),
) -> DataFrame:
    """Monthly momentum ``base + w1 x sales growth + w2 x order growth``, graded A/B/F.

    The score is a ratio of exact integers, so both its rounding and its grade
    bounds are decided exactly.
    """
    monthly = priced_lines(lines, menu_items, m).groupBy(month_key("order_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("_sales"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    w = Window.orderBy("month")
    monthly = monthly.withColumn("_ps", F.lag("_sales").over(w)).withColumn("_po", F.lag("orders").over(w))
    s = _as_units("_sales")
    ps = _as_units("_ps")
    o = F.col("orders").cast("decimal(38,0)")
    po = F.col("_po").cast("decimal(38,0)")
    ws, wo = weights
    num = (ps * po * F.lit(base) + (s - ps) * po * F.lit(ws) + (o - po) * ps * F.lit(wo)).cast("decimal(38,0)")
    den = (ps * po).cast("decimal(38,0)")
    a_min, b_min, b_max = grades
    ok = den.isNotNull() & (den > 0)
    grade = (
        F.when(ok & (num >= den * F.lit(a_min)), F.lit("A"))
        .when(ok & (num >= den * F.lit(b_min)) & (num <= den * F.lit(b_max)), F.lit("B"))
        .otherwise(F.lit("F"))
    )
    return monthly.where(F.col("_ps").isNotNull()).select(
        "month",
        F.round("_sales", 2).cast("decimal(38,2)").alias("sales"),
        "orders",
        F.when(ok, round_div(num, den, 1)).cast("double").alias("score"),
        grade.alias("grade"),
    )
