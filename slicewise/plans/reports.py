"""Every report as a function of ``(spark, root)``.

``root`` is the folder holding the operational tables as Parquet. Each
function reads only the tables it needs, through the declared schemas, and
returns a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators import (
    baskets,
    cohorts,
    costing,
    executive,
    inventory,
    payroll,
    procurement,
    profit,
    quality,
    risk,
    sales,
    staffing,
    stock_checks,
    whatif,
)
from slicewise.operators.lines import lines_by_order, valid_lines
from slicewise.sources.tables import TABLE_NAMES, Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _lines(t: Tables) -> DataFrame:
    return valid_lines(t.order_lines)


def _all_tables(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in TABLE_NAMES}


# -- data quality -----------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_all_tables(_t(spark, root)))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_all_tables(_t(spark, root)))


def null_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_value_counts(_all_tables(_t(spark, root)))


def unreadable_order_times(spark: SparkSession, root: str) -> DataFrame:
    return quality.unreadable_order_times(_t(spark, root).order_lines)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_all_tables(_t(spark, root)))


def order_join_path_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.order_join_path_check(t.order_lines, t.menu_items, t.recipe_lines)


# -- sales KPIs -------------------------------------------------------------


def total_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.total_orders(_lines(_t(spark, root)))


def total_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.total_sales(_lines(t), t.menu_items)


def total_items_sold(spark: SparkSession, root: str) -> DataFrame:
    return sales.total_items_sold(_lines(_t(spark, root)))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.average_order_value(lines_by_order(t.order_lines), t.menu_items)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.sales_by_category(_lines(t), t.menu_items)


def top_selling_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.top_selling_items(_lines(t), t.menu_items)


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.regional_sales(_lines(t), t.menu_items, t.addresses)


def regional_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.regional_fulfilment(_lines(t), t.addresses)


# -- executive --------------------------------------------------------------


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return executive.revenue_growth(_lines(t), t.menu_items)


def order_throughput(spark: SparkSession, root: str) -> DataFrame:
    return executive.order_throughput(lines_by_order(_t(spark, root).order_lines))


def product_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return executive.product_risk_exposure(_lines(t), t.menu_items)


def product_hhi(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return executive.product_hhi(_lines(t), t.menu_items)


def supplier_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    return executive.supplier_risk_exposure(_t(spark, root).stock_moves)


def supplier_hhi(spark: SparkSession, root: str) -> DataFrame:
    return executive.supplier_hhi(_t(spark, root).stock_moves)


def business_momentum(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return executive.business_momentum(lines_by_order(t.order_lines), t.menu_items)


# -- cost, stock position and payroll ---------------------------------------


def ingredient_consumption(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costing.ingredient_consumption(_lines(t), t.menu_items, t.recipe_lines)


def procurement_demand_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costing.procurement_demand_cost(_lines(t), t.menu_items, t.recipe_lines, t.ingredients)


def recipe_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costing.recipe_cost(t.menu_items, t.recipe_lines, t.ingredients)


def stock_remaining(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costing.stock_remaining(t.stock_snapshots, t.ingredients, t.stock_levels)


def reorder_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return costing.reorder_flags(t.stock_snapshots, t.stock_levels)


def _payroll(t: Tables) -> DataFrame:
    return payroll.daily_payroll(t.rota, t.shifts, t.staff)


def daily_payroll(spark: SparkSession, root: str) -> DataFrame:
    return _payroll(_t(spark, root))


def weekly_payroll(spark: SparkSession, root: str) -> DataFrame:
    return payroll.weekly_payroll(_payroll(_t(spark, root)))


def latest_week_payroll(spark: SparkSession, root: str) -> DataFrame:
    return payroll.latest_week_payroll(_payroll(_t(spark, root)))


def latest_payroll_year(spark: SparkSession, root: str) -> DataFrame:
    return payroll.latest_payroll_year(_payroll(_t(spark, root)))


# -- inventory operations ---------------------------------------------------


def cumulative_consumption(spark: SparkSession, root: str) -> DataFrame:
    return inventory.cumulative_consumption(_t(spark, root).stock_snapshots)


def depletion_velocity(spark: SparkSession, root: str) -> DataFrame:
    return inventory.depletion_velocity(_t(spark, root).stock_snapshots)


def manual_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.manual_reorder_alerts(t.stock_snapshots, t.ingredients, t.stock_levels)


def purchase_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return procurement.purchase_lead_times(_t(spark, root).stock_moves)


def monthly_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.monthly_stockouts(_t(spark, root).stock_snapshots)


def days_below_threshold(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return inventory.days_below_threshold(t.stock_snapshots, t.stock_levels)


# -- stability and risk -----------------------------------------------------


def stock_volatility(spark: SparkSession, root: str) -> DataFrame:
    return risk.stock_volatility(_t(spark, root).stock_snapshots)


def monthly_stock_range(spark: SparkSession, root: str) -> DataFrame:
    return risk.monthly_stock_range(_t(spark, root).stock_snapshots)


def daily_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return risk.daily_drawdown(_t(spark, root).stock_snapshots)


def monthly_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    return risk.monthly_order_frequency(_t(spark, root).stock_moves)


def reorder_instability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return risk.reorder_instability(t.stock_moves, t.stock_snapshots)


def stockout_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return risk.stockout_risk_flags(_t(spark, root).stock_snapshots)


def ingredients_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.ingredients_at_risk(risk.stockout_risk_flags(_t(spark, root).stock_snapshots))


def historical_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return risk.historical_risk_score(risk.stockout_risk_flags(_t(spark, root).stock_snapshots))


# -- procurement ------------------------------------------------------------


def supplier_dependency(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_dependency(_t(spark, root).stock_moves)


def supplier_reliability(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_reliability(procurement.purchase_lead_times(_t(spark, root).stock_moves))


def contract_slippage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rel = procurement.supplier_reliability(procurement.purchase_lead_times(t.stock_moves))
    return procurement.contract_slippage(rel, t.supplier_contracts)


def purchase_order_bursts(spark: SparkSession, root: str) -> DataFrame:
    return procurement.purchase_order_bursts(_t(spark, root).stock_moves)


def supplier_switches(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_switches(_t(spark, root).stock_moves)


def supplier_spend_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return procurement.supplier_spend_share(t.stock_moves, t.ingredients)


# -- what-if ----------------------------------------------------------------


def demand_shock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return whatif.demand_shock(_lines(t), t.menu_items, t.recipe_lines)


def price_inflation_impact(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return whatif.price_inflation_impact(_lines(t), t.menu_items, t.recipe_lines, t.ingredients)


# -- profitability ----------------------------------------------------------


def _economics(t: Tables, m=1, first_year: DataFrame | None = None) -> DataFrame:
    return profit.order_line_economics(valid_lines(t.order_lines, first_year), t.menu_items, t.recipe_lines, t.ingredients, m)


def _abc(t: Tables) -> DataFrame:
    pay = _payroll(t)
    economics = _economics(t, profit.PRICE_SCENARIO, payroll.latest_payroll_year(pay))
    return profit.activity_based_costing(economics, pay)


def order_line_economics(spark: SparkSession, root: str) -> DataFrame:
    return _economics(_t(spark, root))


def gross_margin(spark: SparkSession, root: str) -> DataFrame:
    return profit.gross_margin(_economics(_t(spark, root)))


def monthly_net_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.monthly_net_margin(_economics(t), _payroll(t))


def repriced_net_margin(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.monthly_net_margin(_economics(t, profit.PRICE_SCENARIO), _payroll(t))


def reprice_catalog(spark: SparkSession, root: str) -> DataFrame:
    return profit.reprice_catalog(_t(spark, root).menu_items)


def activity_based_costing(spark: SparkSession, root: str) -> DataFrame:
    return _abc(_t(spark, root))


def profit_pareto(spark: SparkSession, root: str) -> DataFrame:
    return profit.profit_pareto(_abc(_t(spark, root)))


def loss_making_items(spark: SparkSession, root: str) -> DataFrame:
    return profit.loss_making_items(_abc(_t(spark, root)))


def profit_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return profit.profit_scenarios(_abc(_t(spark, root)))


def discount_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.discount_sensitivity(_economics(t, profit.PRICE_SCENARIO), _payroll(t), t.menu_items)


def target_price_multiplier(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.target_price_multiplier(profit.monthly_net_margin(_economics(t), _payroll(t)))


def weekday_profit(spark: SparkSession, root: str) -> DataFrame:
    return profit.weekday_profit(_abc(_t(spark, root)))


def food_cost_ratio(spark: SparkSession, root: str) -> DataFrame:
    return profit.food_cost_ratio(_abc(_t(spark, root)))


def cohort_value(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_value(_lines(_t(spark, root)))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cohorts.cohort_revenue(_lines(t), t.menu_items)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_retention(_lines(_t(spark, root)))


def shift_item_profit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    economics = profit.order_line_economics(
        _lines(t), t.menu_items, t.recipe_lines, t.ingredients, profit.PRICE_SCENARIO, keep=("shift_id",)
    )
    return profit.shift_item_profit(economics, _payroll(t))


def menu_engineering(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profit.menu_engineering(_lines(t), t.menu_items, costing.recipe_cost(t.menu_items, t.recipe_lines, t.ingredients))


# -- baskets and customers --------------------------------------------------


def item_affinity(spark: SparkSession, root: str) -> DataFrame:
    return baskets.item_affinity(_t(spark, root).order_lines)


def customer_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.customer_scores(_lines(t), t.menu_items)


# -- stock checks and staffing ----------------------------------------------


def stock_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock_checks.stock_discrepancies(t.stock_snapshots, t.stock_moves)


def food_usage_variance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock_checks.food_usage_variance(_lines(t), t.menu_items, t.recipe_lines, t.ingredients, t.stock_snapshots)


def purchase_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock_checks.purchase_plan(t.stock_snapshots, t.stock_levels, t.ingredients, t.supplier_contracts, t.stock_moves)


def rota_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return staffing.rota_audit(t.rota, t.shifts, t.staff)


def hourly_staffing(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return staffing.hourly_staffing(t.order_lines, t.rota, t.shifts)
