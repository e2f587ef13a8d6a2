"""Purchasing: lead times, supplier dependency, reliability and spend.

The purchase log has no link from a receipt to its order, so matches are
as-of lookups written as window frames over one ingredient (and supplier):
a running ``min``/``max`` over the rows on one side of the current row. The
log grows with the ingredient list and the calendar, not with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import norm_flag, round_div
from slicewise.operators.recent import calendar_window_start
from slicewise.operators.sequence import later_min, previous_value

PO = "PURCHASE_ORDER"
RECEIPT = "PURCHASE_RECEIPT"


def clean_moves(stock_moves: DataFrame) -> DataFrame:
    """Distinct purchase-log rows with ``move_type`` normalised (case, blanks)."""
    return stock_moves.distinct().withColumn("move_type", norm_flag("transaction_type"))


def purchase_orders(stock_moves: DataFrame) -> DataFrame:
    return clean_moves(stock_moves).where(F.col("move_type") == PO)


def purchase_lead_times(stock_moves: DataFrame) -> DataFrame:
    """Each PO with the date of the next receipt of the same ingredient and supplier.

    "Next" follows (transaction_date, transaction_id) order: the earliest
    receipt date among the later rows. It is found day by day (``later_min``),
    so a busy ingredient is not sorted in one task.
    """
    moves = clean_moves(stock_moves).where(F.col("move_type").isin(PO, RECEIPT))
    moves = moves.withColumn("_receipt", F.when(F.col("move_type") == RECEIPT, F.col("transaction_date")))
    matched = later_min(
        moves,
        ["ing_id", "supplier_id"],
        ["transaction_date", "transaction_id"],
        "_receipt",
        "receipt_date",
        F.col("transaction_date"),
    ).where(F.col("move_type") == PO)
    return matched.select(
        "transaction_id",
        "ing_id",
        "supplier_id",
        F.col("transaction_date").alias("order_date"),
        "receipt_date",
        F.datediff("receipt_date", "transaction_date").cast("int").alias("lead_time"),
    )


def _sample_std(n: str, s: str, ss: str) -> F.Column:
    """Sample standard deviation from count, sum and sum of squares (exact until the sqrt)."""
    var_num = (F.col(n) * F.col(ss) - F.col(s) * F.col(s)).cast("double")
    return F.when(F.col(n) > 1, F.sqrt(var_num / (F.col(n) * (F.col(n) - 1)).cast("double")))


def _moment_aggs(c: str) -> list:
    v = F.col(c).cast("bigint")
    return [
        F.count(v).alias("_n"),
        F.sum(v).alias("_s"),
        F.sum(v * v).alias("_ss"),
    ]


def supplier_reliability(lead_times: DataFrame) -> DataFrame:
    """Mean and spread of lead time per supplier and ingredient, as a 0-100 score."""
    agg = lead_times.groupBy("supplier_id", "ing_id").agg(*_moment_aggs("lead_time"))
    std = _sample_std("_n", "_s", "_ss")
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    ratio = F.when(F.col("_s") != 0, std / mean)
    instability = F.coalesce(F.round(ratio, 2).cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    return agg.select(
        "supplier_id",
        "ing_id",
        F.when(F.col("_n") > 0, round_div("_s", "_n", 2)).cast("double").alias("avg_lead"),
        F.round(std, 2).alias("std_lead"),
        instability.cast("double").alias("instability"),
        (F.lit(100) * (F.lit(1) - instability)).cast("double").alias("reliability"),
    )


def contract_slippage(reliability: DataFrame, supplier_contracts: DataFrame) -> DataFrame:
    """Reliability per pair next to its contracted lead time, and the slippage."""
    contracts = supplier_contracts.select(
        "ing_sup_id", "supplier_id", "ing_id", F.col("lead_time").alias("contract_lead")
    )
    joined = reliability.join(contracts, ["supplier_id", "ing_id"])
    slip = (F.col("avg_lead").cast("decimal(20,2)") - F.col("contract_lead")).cast("double")
    return joined.select(
        "ing_sup_id",
        "supplier_id",
        "ing_id",
        "avg_lead",
        "std_lead",
        "instability",
        "reliability",
        "contract_lead",
        slip.alias("slippage"),
    )


def purchase_order_bursts(stock_moves: DataFrame) -> DataFrame:
    """Each PO with the ingredient's latest receipt (any supplier) dated strictly before it.

    The log is first reduced to one row per (ingredient, day) saying whether a
    receipt arrived that day; the running ``max`` over earlier days runs on
    that table, whose size per ingredient is bounded by the calendar, and is
    joined back to the POs of each day.
    """
    moves = clean_moves(stock_moves).where(F.col("move_type").isin(PO, RECEIPT))
    days = moves.groupBy("ing_id", "transaction_date").agg(
        F.bool_or(F.col("move_type") == RECEIPT).alias("_has_receipt")
    )
    earlier_days = Window.partitionBy("ing_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_has_receipt"), F.col("transaction_date"))).over(earlier_days)
    days = days.select("ing_id", "transaction_date", last.alias("last_receipt_date"))
    pos = (
        moves.where(F.col("move_type") == PO)
        .join(days, ["ing_id", "transaction_date"])
        .where(F.col("last_receipt_date").isNotNull())
    )
    return pos.select(
        "transaction_id",
        "ing_id",
        "supplier_id",
        F.col("transaction_date").alias("order_date"),
        "last_receipt_date",
        F.datediff("transaction_date", "last_receipt_date").cast("int").alias("days_since_receipt"),
    )


def supplier_dependency(stock_moves: DataFrame) -> DataFrame:
    """Supplier share of each ingredient's ordered volume and the ingredient's HHI (0-1)."""
    pos = purchase_orders(stock_moves)
    per = pos.groupBy("ing_id", "supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("change_qty").cast("bigint").alias("supplier_volume"),
    )
    by_ing = Window.partitionBy("ing_id")
    per = per.withColumn("total_volume", F.sum("supplier_volume").over(by_ing).cast("bigint"))
    per = per.withColumn("_ratio", round_div("supplier_volume", "total_volume", 2))
    per = per.withColumn("_hhi", F.sum(F.col("_ratio") * F.col("_ratio")).over(by_ing))
    return per.select(
        "ing_id",
        "supplier_id",
        "orders",
        "supplier_volume",
        "total_volume",
        F.col("_ratio").cast("double").alias("ratio"),
        F.round("_hhi", 2).cast("double").alias("hhi"),
    )


def supplier_switches(stock_moves: DataFrame, months_back: int = 1) -> DataFrame:
    """Recent POs per ingredient and supplier, and how many changed supplier."""
    moves = clean_moves(stock_moves)
    start = calendar_window_start(moves, "transaction_date", months_back)
    pos = moves.where(F.col("move_type") == PO)
    pos = previous_value(
        pos, ["ing_id"], ["transaction_date", "transaction_id"], "supplier_id", "_prev", F.col("transaction_date")
    )
    prev = F.col("_prev")
    pos = pos.withColumn("_switch", prev.isNull() | (prev != F.col("supplier_id")))
    recent = pos.crossJoin(F.broadcast(start)).where(F.col("transaction_date") >= F.col("_start"))
    return recent.groupBy("ing_id", "supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("_switch").cast("bigint").alias("switches"),
    )


def supplier_spend_share(stock_moves: DataFrame, ingredients: DataFrame) -> DataFrame:
    """PO spend per supplier at ingredient list price and its percentage share."""
    pos = purchase_orders(stock_moves).join(ingredients.select("ing_id", "ing_price"), "ing_id")
    per = pos.groupBy("supplier_id").agg(
        F.sum(F.col("change_qty") * F.col("ing_price")).cast("decimal(38,2)").alias("spend")
    )
    total = per.agg(F.sum("spend").cast("decimal(38,2)").alias("total_spend"))
    out = per.crossJoin(F.broadcast(total))
    pct = round_div(F.col("spend") * F.lit(100), "total_spend", 2, scale=2)
    return out.select("supplier_id", "spend", "total_spend", pct.cast("double").alias("share_pct")).orderBy(
        F.desc("spend"), "supplier_id"
    )
