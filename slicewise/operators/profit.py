"""Profitability: line economics, margins, activity-based costing and scenarios.

``order_line_economics`` joins each line to one pre-summed cost per sku (a
many-to-one join against a small table), so the fact table is never expanded
by the recipe. Day-level windows run over (day, item) aggregates, whose size
is bounded by the menu, never over raw lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.exprs import iso_weekday, month_key, round_div
from slicewise.operators.costing import sku_unit_cost, units_per_item
from slicewise.operators.lines import priced_lines
from slicewise.operators.payroll import daily_wages, latest_payroll_year

PRICE_SCENARIO = Decimal("1.70")


def order_line_economics(
    lines: DataFrame,
    menu_items: DataFrame,
    recipe_lines: DataFrame,
    ingredients: DataFrame,
    m=1,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Revenue (``quantity x price x m``) and rounded ingredient cost of every line.

    ``keep`` names further columns of the lines to pass on.
    """
    priced = priced_lines(lines, menu_items, m)
    costed = priced.join(sku_unit_cost(recipe_lines, ingredients), "sku")
    cost = F.round(F.col("unit_cost") * F.col("quantity"), 2).cast("decimal(38,2)")
    order = [c for c in ("order_id",) if c in lines.columns]
    return costed.select("order_date", *order, "item_id", "quantity", "revenue", cost.alias("cost"), *keep)


def count_alike_lines(lines: DataFrame) -> DataFrame:
    """One row for the lines of a day that agree in item and quantity, with their number ``n_lines``.

    The result is bounded by the menu and the days, however many lines there are.
    """
    return lines.groupBy("order_date", "item_id", "quantity").agg(F.count(F.lit(1)).alias("n_lines"))


def all_alike_lines(economics: DataFrame) -> DataFrame:
    """Revenue and cost of all ``n_lines`` lines that a row stands for, for reports that sum them."""
    revenue = (F.col("revenue") * F.col("n_lines")).cast("decimal(38,4)")
    cost = (F.col("cost") * F.col("n_lines")).cast("decimal(38,2)")
    return economics.withColumns({"revenue": revenue, "cost": cost})


def gross_margin(economics: DataFrame) -> DataFrame:
    """Gross profit and margin per item."""
    agg = economics.groupBy("item_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("cost").cast("decimal(38,2)").alias("cost"),
    )
    agg = agg.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))
    return agg.withColumn("margin", round_div("profit", "revenue", 2, scale=4).cast("double"))


def monthly_net_margin(economics: DataFrame, payroll: DataFrame) -> DataFrame:
    """Monthly revenue, cost, wages, net and margin for months with sales and payroll."""
    sales = economics.groupBy(month_key("order_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("_rev"), F.sum("cost").cast("decimal(38,2)").alias("_cost")
    )
    wages = payroll.groupBy(month_key("date").alias("month")).agg(F.sum("wages").cast("decimal(38,2)").alias("_wages"))
    joined = sales.join(wages, "month")
    net = (F.col("_rev") - F.col("_cost") - F.col("_wages")).cast("decimal(38,4)")
    return joined.select(
        "month",
        F.round("_rev", 0).cast("bigint").alias("revenue"),
        F.round("_cost", 0).cast("bigint").alias("cost"),
        F.round("_wages", 0).cast("bigint").alias("wages"),
        F.round(net, 0).cast("bigint").alias("net"),
        round_div(net, "_rev", 4, scale=4).cast("double").alias("margin"),
    )


def reprice_catalog(menu_items: DataFrame, m=PRICE_SCENARIO) -> DataFrame:
    """The menu with ``new_item_price = round(item_price x m, 1)``."""
    new_price = F.round(F.col("item_price") * F.lit(Decimal(str(m))), 1).cast("decimal(12,2)")
    return menu_items.select(
        "item_id", "sku", "item_name", "item_cat", "item_size", "item_price", new_price.alias("new_item_price")
    )


def activity_based_costing(
    economics: DataFrame, payroll: DataFrame, from_year=None, weight_scale: int | None = 2
) -> DataFrame:
    """Daily profit per item after cost and a revenue-weighted share of the day's wages.

    ``economics`` is normally priced at the 1.70 scenario. ``from_year``
    defaults to the latest payroll year. Shares of revenue are rounded to
    ``weight_scale`` places; with ``None`` they keep 12, so that items with a
    tiny share still carry their part of the wages.
    """
    start = latest_payroll_year(payroll).scalar() if from_year is None else F.lit(int(from_year))
    day_item = (
        economics.where(F.year("order_date") >= start)
        .groupBy("order_date", "item_id")
        .agg(F.sum("revenue").cast("decimal(38,4)").alias("_rev"), F.sum("cost").cast("decimal(38,2)").alias("_cost"))
    )
    day_item = day_item.join(daily_wages(payroll), "order_date")
    day_rev = F.sum("_rev").over(Window.partitionBy("order_date"))
    places = 12 if weight_scale is None else weight_scale
    day_item = day_item.withColumn("weight", round_div("_rev", day_rev, places, scale=4).cast(f"decimal({places + 3},{places})"))
    revenue = F.round("_rev", 2).cast("decimal(38,2)")
    cost = F.round("_cost", 0).cast("bigint")
    labour = (F.col("weight") * F.round("day_wages", 0)).cast("decimal(38,2)")
    out = day_item.select(
        "order_date",
        "item_id",
        revenue.alias("revenue"),
        cost.alias("cost"),
        "weight",
        labour.alias("labour"),
    )
    return out.withColumn("net", (F.col("revenue") - F.col("cost") - F.col("labour")).cast("decimal(38,2)"))


def profit_pareto(abc: DataFrame, cutoff=Decimal("0.80")) -> DataFrame:
    """Items making up the first ``cutoff`` of cumulative profit from profitable days, per year."""
    cutoff = Decimal(str(cutoff))
    per = (
        abc.where(F.col("net") > 0)
        .groupBy(F.year("order_date").cast("int").alias("year"), "item_id")
        .agg(F.sum("net").cast("decimal(38,2)").alias("positive_day_profit"))
    )
    # Default RANGE frame: items with equal profit share one running value.
    running = F.sum("positive_day_profit").over(
        Window.partitionBy("year").orderBy(F.desc("positive_day_profit"))
    )
    per = per.withColumn("running_profit", running.cast("decimal(38,2)"))
    # The grand total and the first share past the cutoff are windows over the
    # whole (year, item) table, one row per item and year, so the day-level
    # input is aggregated once and never read again.
    everything = Window.partitionBy()
    per = per.withColumn("total_profit", F.sum("positive_day_profit").over(everything).cast("decimal(38,2)"))
    per = per.withColumn("_share", round_div("running_profit", "total_profit", 6, scale=2))
    past_cutoff = F.when(F.col("_share") > F.lit(cutoff), F.col("_share"))
    per = per.withColumn("_boundary", F.min(past_cutoff).over(everything))
    kept = per.where((F.col("_share") <= F.lit(cutoff)) | (F.col("_share") == F.col("_boundary")))
    return kept.select(
        "year",
        "item_id",
        "positive_day_profit",
        "running_profit",
        "total_profit",
        F.col("_share").cast("double").alias("share"),
    )


def loss_making_items(abc: DataFrame) -> DataFrame:
    """(year, item) whose net profit is negative, worst first."""
    per = abc.groupBy(F.year("order_date").cast("int").alias("year"), "item_id").agg(
        F.sum("net").cast("decimal(38,2)").alias("net_profit")
    )
    return per.where(F.col("net_profit") < 0).orderBy("net_profit", "item_id", "year")


DEFAULT_SCENARIOS = (
    (Decimal("0.88"), Decimal("0.35")),
    (Decimal("0.77"), Decimal("0.35")),
    (Decimal("0.77"), Decimal("0.30")),
)
EARLY_WEEK = (1, 2, 3)


def profit_scenarios(abc: DataFrame, scenarios=DEFAULT_SCENARIOS, weekdays=EARLY_WEEK) -> DataFrame:
    """Item profit at baseline and under each (labour factor, cost cap) scenario.

    On the listed weekdays labour is scaled by the factor; on any day a cost
    at or above ``cap x revenue`` is capped to it. One pass, one sum per scenario.
    """
    revenue, cost, labour = F.col("revenue"), F.col("cost").cast("decimal(38,2)"), F.col("labour")
    early = iso_weekday("order_date").isin(*weekdays)
    sums = [F.sum("net").cast("decimal(38,2)").alias("baseline_profit")]
    for i, (factor, cap) in enumerate(scenarios, start=1):
        factor, cap = Decimal(str(factor)), Decimal(str(cap))
        s_labour = F.when(early, F.round(labour * F.lit(factor), 2)).otherwise(labour)
        capped = F.when(revenue > 0, cost >= revenue * F.lit(cap)).when(revenue < 0, cost <= revenue * F.lit(cap))
        s_cost = F.when(F.coalesce(capped, F.lit(False)), F.round(revenue * F.lit(cap), 2)).otherwise(cost)
        sums.append(F.sum(revenue - s_cost - s_labour).cast("decimal(38,2)").alias(f"scenario_{i}"))
    return abc.groupBy("item_id").agg(*sums)


def discount_sensitivity(
    economics: DataFrame, payroll: DataFrame, menu_items: DataFrame, discount=Decimal("0.10")
) -> DataFrame:
    """Item revenue and profit before and after a uniform discount, volume and labour fixed.

    A line's labour is its share of the day's line revenue times the day's
    wages, rounded per line. Lines equal in (day, item, revenue, cost) get the
    same labour, so the lines are first counted per such cell: one pass over
    the fact table, map-side combined. Day totals are then a window over the
    cells of one day, whose number is bounded by menu size x distinct line
    amounts, never by the number of lines. Where ``economics`` has a column
    ``n_lines``, a row stands for that many lines.
    """
    discount = Decimal(str(discount))
    wages = daily_wages(payroll)
    n_lines = F.sum("n_lines") if "n_lines" in economics.columns else F.count(F.lit(1))
    cells = economics.groupBy("order_date", "item_id", "revenue", "cost").agg(n_lines.alias("_n"))
    cells = cells.join(wages, "order_date")
    n = F.col("_n")
    day_rev = F.sum(F.col("revenue") * n).over(Window.partitionBy("order_date")).cast("decimal(38,4)")
    cells = cells.withColumn("_day_rev", day_rev)
    share_of_wages = (F.col("revenue") * F.col("day_wages")).cast("decimal(38,6)")
    cells = cells.withColumn("_labour", round_div(share_of_wages, "_day_rev", 2, scale=6))
    keep = F.lit(1) - F.lit(discount)
    disc_rev = (F.col("revenue") * keep).cast("decimal(38,6)")
    agg = cells.groupBy("item_id").agg(
        F.sum(F.col("revenue") * n).cast("decimal(38,4)").alias("_rev"),
        F.sum((F.col("revenue") - F.col("cost") - F.col("_labour")) * n).cast("decimal(38,4)").alias("_profit"),
        F.sum(disc_rev * n).cast("decimal(38,6)").alias("_drev"),
        F.sum((disc_rev - F.col("cost") - F.col("_labour")) * n).cast("decimal(38,6)").alias("_dprofit"),
    )
    agg = agg.join(menu_items.select("item_id", "item_name"), "item_id")
    change = round_div((F.col("_dprofit") - F.col("_profit")) * F.lit(100), "_profit", 1, scale=6)
    out = agg.select(
        "item_id",
        "item_name",
        F.round("_rev", 2).cast("decimal(38,2)").alias("baseline_revenue"),
        F.round("_profit", 2).cast("decimal(38,2)").alias("baseline_profit"),
        F.round("_drev", 2).cast("decimal(38,2)").alias("discounted_revenue"),
        F.round("_dprofit", 2).cast("decimal(38,2)").alias("discounted_profit"),
        change.cast("double").alias("change_pct"),
    )
    return out.orderBy(F.desc("baseline_profit"), "item_id")


def target_price_multiplier(monthly: DataFrame, target=Decimal("0.15"), month: str | None = None) -> DataFrame:
    """Price multiplier that lifts one month's net margin to ``target``.

    By default the month with the best margin (earliest on ties).
    """
    target = Decimal(str(target))
    if month is None:
        chosen = monthly.orderBy(F.desc_nulls_last("margin"), "month").limit(1)
    else:
        chosen = monthly.where(F.col("month") == month)
    need = (F.col("cost") + F.col("wages")).cast("decimal(38,0)") * F.lit(100)
    base = (F.col("revenue").cast("decimal(38,0)") * F.lit(Decimal(1) - target)).cast("decimal(38,2)")
    return chosen.select(
        "month",
        "revenue",
        "cost",
        "wages",
        "margin",
        round_div(need.cast("decimal(38,0)"), (base * F.lit(100)).cast("decimal(38,0)"), 2).cast("double").alias(
            "multiplier"
        ),
    )


def weekday_profit(abc: DataFrame, item: str | None = None) -> DataFrame:
    """Net profit per weekday (Monday 1) for one item, by default the worst loss maker.

    The worst loss maker is the (year, item) with the lowest negative net
    profit, as in ``loss_making_items``. Day rows are summed once to
    (year, item, weekday); the choice of item is made on that small table.
    """
    weekday = iso_weekday("order_date").alias("weekday")
    if item is not None:
        rows = abc.where(F.col("item_id") == F.lit(item))
        return rows.groupBy("item_id", weekday).agg(F.sum("net").cast("decimal(38,2)").alias("net_profit"))
    cells = abc.groupBy(F.year("order_date").cast("int").alias("year"), "item_id", weekday).agg(
        F.sum("net").alias("_net")
    )
    yearly = F.sum("_net").over(Window.partitionBy("year", "item_id"))
    cells = cells.withColumn("_yearly", yearly)
    loss = F.when(F.col("_yearly") < 0, F.struct(F.col("_yearly"), F.col("item_id"), F.col("year")))
    cells = cells.withColumn("_worst", F.min(loss).over(Window.partitionBy()))
    rows = cells.where(F.col("item_id") == F.col("_worst.item_id"))
    return rows.groupBy("item_id", "weekday").agg(F.sum("_net").cast("decimal(38,2)").alias("net_profit"))


def food_cost_ratio(abc: DataFrame, threshold=Decimal("0.35")) -> DataFrame:
    """Items whose mean daily cost is at least ``threshold`` of their mean daily revenue."""
    threshold = Decimal(str(threshold))
    agg = abc.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("cost").cast("decimal(38,0)").alias("_cost"),
        F.sum("revenue").cast("decimal(38,2)").alias("_rev"),
    )
    ratio = round_div("_cost", "_rev", 2, scale=2)
    out = agg.select(
        "item_id",
        (F.col("_cost").cast("double") / F.col("_n").cast("double")).alias("avg_daily_cost"),
        ((F.col("_rev") * 100).cast("double") / (F.col("_n") * 100).cast("double")).alias("avg_daily_revenue"),
        ratio.alias("_ratio"),
    )
    return out.where(F.col("_ratio") >= F.lit(threshold)).select(
        "item_id", "avg_daily_cost", "avg_daily_revenue", F.col("_ratio").cast("double").alias("food_cost_ratio")
    )


def shift_item_profit(economics: DataFrame, payroll: DataFrame) -> DataFrame:
    """Profit of every item in each shift of the week, after its unrounded share of the shift's wages.

    ``economics`` carries the lines' ``shift_id``. Lines are summed per date, shift and
    item first, so the revenue of a worked shift is a window over the menu's items.
    """
    wages = payroll.groupBy(F.col("date").alias("order_date"), "shift_id").agg(F.sum("wages").cast("double").alias("wages"))
    items = economics.groupBy("order_date", "shift_id", "item_id").agg(
        *[F.sum(c).alias(c) for c in ("quantity", "revenue", "cost")]
    )
    total = F.sum("revenue").over(Window.partitionBy("order_date", "shift_id"))
    shared = items.join(wages, ["order_date", "shift_id"]).withColumn("total", total)
    share = F.col("revenue").cast("double") / F.col("total").cast("double")
    labour = F.when(F.col("total") != 0, F.col("wages") * share).otherwise(0.0)
    # Revenue and cost stay decimals until they are summed.
    summed = shared.groupBy("shift_id", "item_id").agg(
        F.sum("quantity").alias("units"), *[F.sum(c).cast("double").alias(c) for c in ("revenue", "cost")], F.sum(labour).alias("labour")
    )
    return summed.withColumn("net", F.col("revenue") - F.col("cost") - F.col("labour"))


def menu_engineering(lines: DataFrame, menu_items: DataFrame, item_costs: DataFrame, popular=Decimal("0.70")) -> DataFrame:
    """Class every item by popularity and unit margin within its category.

    ``item_costs`` holds the ingredient costs of one unit (``costing.recipe_cost``); items
    without any drop out. An item is popular from ``popular`` times the category's mean
    units on, and profitable from the category's margin per unit sold on. Both are
    compared as products, without a division.
    """
    costs = item_costs.groupBy("item_id").agg(F.sum("cost").alias("_cost"))
    items = menu_items.join(costs, "item_id").join(units_per_item(lines), "item_id", "left").select(
        "item_id",
        "item_name",
        "item_cat",
        F.coalesce("units", F.lit(0)).alias("units"),
        (F.col("item_price") - F.col("_cost")).cast("decimal(18,4)").alias("unit_margin"),
    )
    category = Window.partitionBy("item_cat")
    sold, size = F.sum("units").over(category), F.count(F.lit(1)).over(category)
    margin = F.sum(F.col("units") * F.col("unit_margin")).over(category)
    items = items.select("*", sold.alias("_sold"), size.alias("_size"), margin.alias("_margin"))
    is_popular = F.col("units") * F.col("_size") >= F.col("_sold") * F.lit(Decimal(str(popular)))
    is_profitable = F.col("unit_margin") * F.col("_sold") >= F.col("_margin")
    group = (
        F.when(F.col("_sold") == 0, None)
        .when(is_popular & is_profitable, "STAR")
        .when(is_popular, "PLOWHORSE")
        .when(is_profitable, "PUZZLE")
        .otherwise("DOG")
    )
    return items.select("item_id", "item_name", "item_cat", "units", F.col("unit_margin").cast("decimal(38,4)").alias("unit_margin"), group.alias("class"))
