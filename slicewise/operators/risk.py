"""Stock stability and stockout risk.

Means are exact decimal ratios; standard deviations come from exact integer
sums and sums of squares, with one square root at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import month_key, round_div, sunday_week_number, sunday_week_start
from slicewise.operators.procurement import PO, clean_moves
from slicewise.operators.recent import calendar_window_start, latest, rolling_window_start
from slicewise.operators.sequence import previous_value


def _by_ing() -> Window:
    """Rows of one ingredient in snapshot-date order."""
    return Window.partitionBy("ing_id").orderBy("snapshot_date")


def stock_volatility(stock_snapshots: DataFrame, bands=(Decimal("0.20"), Decimal("0.50"))) -> DataFrame:
    """Monthly mean, population spread and their ratio per ingredient, graded RED/YELLOW/GREEN."""
    yellow, red = (Decimal(str(b)) for b in bands)
    c = F.col("closing_stock").cast("bigint")
    agg = stock_snapshots.groupBy(month_key("snapshot_date").alias("month"), "ing_id").agg(
        F.count(c).alias("_n"), F.sum(c).alias("_s"), F.sum(c * c).alias("_ss")
    )
    n = F.col("_n").cast("double")
    spread_num = F.sqrt((F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double"))
    std = spread_num / n
    index = F.when(F.col("_s") != 0, F.round(spread_num / F.col("_s").cast("double"), 2))
    idx = index.cast("decimal(20,2)")
    tier = (
        F.when((idx < 0) | (idx > F.lit(red)), F.lit("RED"))
        .when((idx >= F.lit(yellow)) & (idx <= F.lit(red)), F.lit("YELLOW"))
        .otherwise(F.lit("GREEN"))
    )
    return agg.where(F.col("_n") > 0).select(
        "month",
        "ing_id",
        round_div("_s", "_n", 2).cast("double").alias("avg_stock"),
        F.round(std, 2).alias("std_stock"),
        index.alias("volatility_index"),
        tier.alias("tier"),
    )


def monthly_stock_range(stock_snapshots: DataFrame, months_back: int = 2) -> DataFrame:
    """Highest, lowest and spread of closing stock per month over the last calendar months."""
    start = calendar_window_start(stock_snapshots, "snapshot_date", months_back)
    recent = stock_snapshots.crossJoin(F.broadcast(start)).where(
        F.col("snapshot_date").between(F.col("_start"), F.col("_latest"))
    )
    agg = recent.groupBy(
        month_key("snapshot_date").alias("month"),
        F.date_format("snapshot_date", "MMMM yyyy").alias("month_label"),
        "ing_id",
    ).agg(F.max("closing_stock").alias("max_closing"), F.min("closing_stock").alias("min_closing"))
    return agg.withColumn("stock_range", (F.col("max_closing") - F.col("min_closing")).cast("int"))


def daily_drawdown(stock_snapshots: DataFrame, months_back: int = 2) -> DataFrame:
    """Gap between each recent day's closing stock and that month's peak."""
    month_w = Window.partitionBy("ing_id", month_key("snapshot_date"))
    with_peak = stock_snapshots.withColumn("peak_stock", F.max("closing_stock").over(month_w))
    start = rolling_window_start(stock_snapshots, "snapshot_date", months_back)
    recent = with_peak.crossJoin(F.broadcast(start)).where(F.col("snapshot_date") >= F.col("_start"))
    return recent.select(
        "snap_id",
        "snapshot_date",
        "ing_id",
        "closing_stock",
        "peak_stock",
        (F.col("peak_stock") - F.col("closing_stock")).cast("int").alias("drawdown"),
    )


def monthly_order_frequency(stock_moves: DataFrame, months_back: int = 1) -> DataFrame:
    """POs per ingredient per recent calendar month and the implied cycle in days."""
    moves = clean_moves(stock_moves)
    start = calendar_window_start(moves, "transaction_date", months_back)
    recent = (
        moves.where(F.col("move_type") == PO)
        .crossJoin(F.broadcast(start))
        .where(F.col("transaction_date").between(F.col("_start"), F.col("_latest")))
    )
    ym = (F.year("transaction_date") * 100 + F.month("transaction_date")).cast("int")
    agg = recent.groupBy(ym.alias("year_month"), "ing_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return agg.withColumn("cycle_days", round_div(F.lit(30), "orders", 1).cast("double"))


def reorder_instability(
    stock_moves: DataFrame,
    stock_snapshots: DataFrame,
    months_back: int = 1,
    min_orders=(6, 4),
    max_score=Decimal("0.35"),
    max_range=15,
) -> DataFrame:
    """Grade recent ordering regularity per ingredient and month."""
    moves = clean_moves(stock_moves)
    start = calendar_window_start(moves, "transaction_date", months_back)
    pos = moves.where(F.col("move_type") == PO)
    pos = previous_value(
        pos, ["ing_id"], ["transaction_date", "transaction_id"], "transaction_date", "_prev", F.col("transaction_date")
    )
    pos = pos.withColumn("_gap", F.datediff("transaction_date", "_prev"))
    recent = pos.crossJoin(F.broadcast(start)).where(
        F.col("transaction_date").between(F.col("_start"), F.col("_latest"))
    )
    g = F.col("_gap").cast("bigint")
    agg = recent.groupBy(month_key("transaction_date").alias("month"), "ing_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(g).alias("_n"),
        F.sum(g).alias("_s"),
        F.sum(g * g).alias("_ss"),
    )
    n = F.col("_n")
    var = (n * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double") / (n * (n - 1)).cast("double")
    mean = F.col("_s").cast("double") / n.cast("double")
    score = F.when((n > 1) & (F.col("_s") != 0), F.round(F.sqrt(var) / mean, 2))
    agg = agg.select(
        "month",
        "ing_id",
        "orders",
        F.when(n > 0, round_div("_s", "_n", 1)).cast("double").alias("mean_gap"),
        score.alias("score"),
    ).where(F.col("score").isNotNull())
    ranges = stock_snapshots.groupBy(month_key("snapshot_date").alias("month"), "ing_id").agg(
        (F.max("closing_stock") - F.min("closing_stock")).cast("int").alias("stock_range")
    )
    out = agg.join(ranges, ["month", "ing_id"])
    sc = F.col("score").cast("decimal(20,2)")
    consolidate, increase = min_orders
    action = (
        F.when(
            (F.col("orders") >= consolidate) & (sc <= F.lit(max_score)) & (F.col("stock_range") <= max_range),
            F.lit("CONSOLIDATE"),
        )
        .when((F.col("orders") >= increase) & (sc <= F.lit(max_score)), F.lit("INCREASE_SIZE"))
        .otherwise(F.lit("MAINTAIN"))
    )
    return out.select("month", "ing_id", "orders", "mean_gap", "score", "stock_range", action.alias("action"))


def stockout_risk_flags(stock_snapshots: DataFrame, days_in_year: int = 365) -> DataFrame:
    """Snapshots of the latest calendar year flagged OUT, URGENT or LOW."""
    year = latest(stock_snapshots, "snapshot_date").select(F.year("_latest").alias("_year"))
    rows = stock_snapshots.join(F.broadcast(year), F.year("snapshot_date") == F.col("_year"))
    burn_total = F.sum(F.col("consumed_packages").cast("bigint")).over(Window.partitionBy("ing_id"))
    rows = rows.withColumn("_burn", round_div(burn_total, F.lit(days_in_year), 2))
    rows = rows.withColumn("previous_closing", F.lag("closing_stock", 1, 999999).over(_by_ing()).cast("int"))
    cover = round_div("closing_stock", "_burn", 0, scale=2)
    twice = F.col("_burn") * F.lit(2)
    closing = F.col("closing_stock")
    flag = (
        F.when(closing < 0, F.lit("OUT"))
        .when((closing < twice) & (F.col("previous_closing") > twice), F.lit("URGENT"))
        .when(cover.between(2, 3), F.lit("LOW"))
    )
    return rows.select(
        "snap_id",
        "snapshot_date",
        "ing_id",
        "ing_name",
        "closing_stock",
        "previous_closing",
        F.col("_burn").cast("double").alias("burn_rate"),
        cover.cast("bigint").alias("days_of_cover"),
        flag.alias("risk_flag"),
    )


def ingredients_at_risk(risk_flags: DataFrame) -> DataFrame:
    """Flagged rows of the latest Sunday-to-Saturday week, lowest cover first."""
    week = latest(risk_flags, "snapshot_date").select(sunday_week_start("_latest").alias("_week"))
    flagged = risk_flags.where(F.col("risk_flag").isNotNull()).join(
        F.broadcast(week), sunday_week_start("snapshot_date") == F.col("_week")
    )
    label = F.concat(
        F.date_format("snapshot_date", "yyyy MMMM dd"),
        F.lit(" WEEK("),
        sunday_week_number("snapshot_date").cast("string"),
        F.lit(")"),
    )
    return flagged.select(
        label.alias("week_label"),
        "snapshot_date",
        "ing_id",
        "ing_name",
        "closing_stock",
        "days_of_cover",
        "risk_flag",
    ).orderBy(F.asc_nulls_last("days_of_cover"), "snapshot_date", "ing_id")


def historical_risk_score(risk_flags: DataFrame, weights=(3, 2, 1)) -> DataFrame:
    """Counts of OUT, URGENT and LOW flags per ingredient and their weighted score."""
    w_out, w_urgent, w_low = weights
    flag = F.col("risk_flag")
    agg = (
        risk_flags.where(flag.isNotNull())
        .groupBy("ing_id")
        .agg(
            F.count_if(flag == "OUT").cast("bigint").alias("out_days"),
            F.count_if(flag == "URGENT").cast("bigint").alias("urgent_days"),
            F.count_if(flag == "LOW").cast("bigint").alias("low_days"),
        )
    )
    return agg.select(
        "ing_id",
        "out_days",
        "urgent_days",
        "low_days",
        (F.col("out_days") + F.col("urgent_days") + F.col("low_days")).alias("flagged_days"),
        (F.col("out_days") * w_out + F.col("urgent_days") * w_urgent + F.col("low_days") * w_low)
        .cast("bigint")
        .alias("risk_score"),
    ).orderBy(F.desc("risk_score"), "ing_id")
