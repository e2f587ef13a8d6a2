"""Report bundles: run a set of reports in one job and export each as CSV.

Each bundle writes every report to its own CSV folder (header row, nulls as
empty fields, replaced on rerun) and returns one row per report with the
number of rows written. Row counts are taken with ``observe`` while writing,
so no report is computed twice. A report that others reuse is first written
once as a Parquet table and the others read it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slicewise.operators import cohorts, costing, executive, payroll, procurement, profit, risk, sales, whatif
from slicewise.operators.lines import valid_lines
from slicewise.plans import reports
from slicewise.sources.storage import job_dir
from slicewise.sources.tables import Tables

Report = Callable[[], DataFrame]


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with a header (replacing it); return the rows written.

    Text keeps its surrounding blanks and doubles embedded quotes, so
    ``sources.csv_files.load_csv`` reads the files back unchanged.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])


def keep_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a reusable intermediate table once and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _run(spark: SparkSession, out: str, plan: list[tuple[str, Report]]) -> DataFrame:
    counts = [(name, export_csv(build(), f"{out}/{name}")) for name, build in plan]
    return spark.createDataFrame(counts, "report string, rows bigint")


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else job_dir(spark, "exports", name)


def _clean_lines(spark: SparkSession, t: Tables, out: str, *columns: str) -> DataFrame:
    """Clean order lines, written once for a bundle and read back by each of its
    line reports, so the fact table is scanned and deduplicated once. Only the
    ``columns`` that the reports use are shuffled and written."""
    return keep_table(spark, valid_lines(t.order_lines, by_order="order_id" in columns).select(*columns), f"{out}/_tables/clean_lines")


def sales_overview_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Headline sales reports: orders, sales, units, order value, categories, top items, regions."""
    out = _out(spark, "sales_overview_reports", out)
    t = Tables(spark, root)
    lines = _clean_lines(spark, t, out, "order_id", "item_id", "quantity", "add_id", "delivered")
    menu, addresses = t.menu_items, t.addresses
    plan = [
        ("total_orders", lambda: sales.total_orders(lines)),
        ("total_sales", lambda: sales.total_sales(lines, menu)),
        ("total_items_sold", lambda: sales.total_items_sold(lines)),
        ("average_order_value", lambda: sales.average_order_value(lines, menu)),
        ("sales_by_category", lambda: sales.sales_by_category(lines, menu)),
        ("top_selling_items", lambda: sales.top_selling_items(lines, menu)),
        ("regional_sales", lambda: sales.regional_sales(lines, menu, addresses)),
        ("regional_fulfilment", lambda: sales.regional_fulfilment(lines, addresses)),
    ]
    return _run(spark, out, plan)


def cost_and_payroll_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recipe cost, ingredient demand, stock position and payroll reports."""
    out = _out(spark, "cost_and_payroll_reports", out)
    t = Tables(spark, root)
    lines = _clean_lines(spark, t, out, "item_id", "quantity", "order_date")
    pay = keep_table(spark, reports.daily_payroll(spark, root), f"{out}/_tables/daily_payroll")
    plan = [
        ("ingredient_consumption", lambda: costing.ingredient_consumption(lines, t.menu_items, t.recipe_lines)),
        (
            "procurement_demand_cost",
            lambda: costing.procurement_demand_cost(lines, t.menu_items, t.recipe_lines, t.ingredients),
        ),
    ]
    plan += [(n, lambda n=n: getattr(reports, n)(spark, root)) for n in ["recipe_cost", "stock_remaining", "reorder_flags"]]
    plan += [
        ("daily_payroll", lambda: pay),
        ("weekly_payroll", lambda: payroll.weekly_payroll(pay)),
        ("latest_week_payroll", lambda: payroll.latest_week_payroll(pay)),
    ]
    return _run(spark, out, plan)


def inventory_operations_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily inventory operations: consumption, velocity, alerts, lead times, stockouts, low days."""
    out = _out(spark, "inventory_operations_mart", out)
    leads = keep_table(spark, reports.purchase_lead_times(spark, root), f"{out}/_tables/purchase_lead_times")
    plan = [(n, lambda n=n: getattr(reports, n)(spark, root)) for n in [
        "cumulative_consumption", "depletion_velocity", "manual_reorder_alerts"]]
    plan.append(("purchase_lead_times", lambda: leads))
    plan += [(n, lambda n=n: getattr(reports, n)(spark, root)) for n in ["monthly_stockouts", "days_below_threshold"]]
    return _run(spark, out, plan)


def inventory_risk_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock stability and stockout risk reports."""
    out = _out(spark, "inventory_risk_mart", out)
    flags = keep_table(spark, reports.stockout_risk_flags(spark, root), f"{out}/_tables/stockout_risk_flags")
    plan = [(n, lambda n=n: getattr(reports, n)(spark, root)) for n in [
        "stock_volatility", "monthly_stock_range", "daily_drawdown", "monthly_order_frequency", "reorder_instability"]]
    plan += [
        ("stockout_risk_flags", lambda: flags),
        ("ingredients_at_risk", lambda: risk.ingredients_at_risk(flags)),
        ("historical_risk_score", lambda: risk.historical_risk_score(flags)),
    ]
    return _run(spark, out, plan)


def procurement_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Supplier dependency, reliability, slippage, bursts, switches and spend."""
    out = _out(spark, "procurement_mart", out)
    t = Tables(spark, root)
    leads = keep_table(spark, procurement.purchase_lead_times(t.stock_moves), f"{out}/_tables/purchase_lead_times")
    reliability = procurement.supplier_reliability(leads)
    plan = [
        ("supplier_dependency", lambda: procurement.supplier_dependency(t.stock_moves)),
        ("supplier_reliability", lambda: reliability),
        ("contract_slippage", lambda: procurement.contract_slippage(reliability, t.supplier_contracts)),
        ("purchase_order_bursts", lambda: procurement.purchase_order_bursts(t.stock_moves)),
        ("supplier_switches", lambda: procurement.supplier_switches(t.stock_moves)),
        ("supplier_spend_share", lambda: procurement.supplier_spend_share(t.stock_moves, t.ingredients)),
    ]
    return _run(spark, out, plan)


def what_if_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Demand shock and price inflation scenarios."""
    out = _out(spark, "what_if_mart", out)
    t = Tables(spark, root)
    lines = _clean_lines(spark, t, out, "item_id", "quantity", "order_date")
    plan = [
        ("demand_shock", lambda: whatif.demand_shock(lines, t.menu_items, t.recipe_lines)),
        (
            "price_inflation_impact",
            lambda: whatif.price_inflation_impact(lines, t.menu_items, t.recipe_lines, t.ingredients),
        ),
    ]
    return _run(spark, out, plan)


def profitability_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Margins, pricing, Pareto, scenarios, discount and cohort reports."""
    out = _out(spark, "profitability_mart", out)
    t = Tables(spark, root)
    lines = _clean_lines(spark, t, out, "item_id", "quantity", "cust_id", "order_date")
    pay = payroll.daily_payroll(t.rota, t.shifts, t.staff)
    # Lines that agree in day, item and quantity have the same revenue and cost: the margins need each once.
    alike = keep_table(spark, profit.count_alike_lines(lines), f"{out}/_tables/alike_lines")
    economics = lambda m: profit.order_line_economics(alike, t.menu_items, t.recipe_lines, t.ingredients, m, keep=("n_lines",))
    listed, each_repriced = profit.all_alike_lines(economics(1)), economics(profit.PRICE_SCENARIO)
    repriced = profit.all_alike_lines(each_repriced)
    abc = keep_table(spark, profit.activity_based_costing(repriced, pay), f"{out}/_tables/activity_based_costing")
    plan = [
        ("gross_margin", lambda: profit.gross_margin(listed)),
        ("monthly_net_margin", lambda: profit.monthly_net_margin(listed, pay)),
        ("repriced_net_margin", lambda: profit.monthly_net_margin(repriced, pay)),
        ("reprice_catalog", lambda: profit.reprice_catalog(t.menu_items)),
        ("profit_pareto", lambda: profit.profit_pareto(abc)),
        ("loss_making_items", lambda: profit.loss_making_items(abc)),
        ("profit_scenarios", lambda: profit.profit_scenarios(abc)),
        ("discount_sensitivity", lambda: profit.discount_sensitivity(each_repriced, pay, t.menu_items)),
        ("cohort_value", lambda: cohorts.cohort_value(lines)),
        ("cohort_retention", lambda: cohorts.cohort_retention(lines)),
    ]
    return _run(spark, out, plan)


def executive_scorecard_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Executive growth, throughput, concentration and momentum reports."""
    out = _out(spark, "executive_scorecard_mart", out)
    t = Tables(spark, root)
    lines = _clean_lines(spark, t, out, "order_id", "item_id", "quantity", "order_date")
    plan = [
        ("revenue_growth", lambda: executive.revenue_growth(lines, t.menu_items)),
        ("order_throughput", lambda: executive.order_throughput(lines)),
        ("product_hhi", lambda: executive.product_hhi(lines, t.menu_items)),
        ("supplier_hhi", lambda: executive.supplier_hhi(t.stock_moves)),
        ("business_momentum", lambda: executive.business_momentum(lines, t.menu_items)),
    ]
    return _run(spark, out, plan)
