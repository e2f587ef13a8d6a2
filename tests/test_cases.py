"""Hand-worked cases for the thresholds, rounding rules and calendar rules.

Every input is built here, row by row; expected values were worked out by
hand from the definitions in the docstrings.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from slicewise.functions.exprs import iso_year_week, order_time_ok, round_div, sunday_week_number
from slicewise.operators import cohorts, costing, executive, payroll, procurement, profit, risk
from slicewise.operators.lines import valid_lines
from slicewise.sources.tables import TABLE_SCHEMAS

d = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_order_time_validity(spark):
    texts = [
        ("2023-02-28 10:00:00", True),
        ("2024-02-29 23:59:59", True),
        ("2023-02-29 10:00:00", False),
        ("2023-02-30 19:15:00", False),
        ("2023-13-01 12:00:00", False),
        ("2023-01-01 24:00:00", False),
        (" 2023-01-01 10:00:00", False),
        ("2023-01-01 10:00:00 ", False),
        ("2023-01-01 10:00:00\r", False),
        ("2023-01-01 10:00:00\n", False),
        ("31/10/2023 18:40", False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame(texts, "t string, ok boolean")
    got = rows(df.select("ok", order_time_ok("t").alias("got")), "ok", "got")
    assert all(a == b for a, b in got)


def test_round_div_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(round_div("n", "d", 2)).collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.33"), D("0.67"), None, None]


def test_week_keys(spark):
    df = spark.createDataFrame([(d(2025, 1, 1),), (d(2023, 1, 1),)], "x date")
    got = rows(df.select(iso_year_week("x").alias("k"), sunday_week_number("x").alias("w")), "k", "w")
    assert got == [(202501, 0), (202252, 1)]


def _payroll(spark, shifts):
    rota = spark.createDataFrame(
        [(i, f"r{i}", d(2025, 1, 6), f"s{i}", "a") for i in range(len(shifts))], TABLE_SCHEMAS["rota"]
    )
    sh = spark.createDataFrame(
        [(f"s{i}", "Monday", a, b) for i, (a, b) in enumerate(shifts)], TABLE_SCHEMAS["shifts"]
    )
    staff = spark.createDataFrame([("a", "Ann", "Lee", "Cook", D("20.00"), "Full-Time", 40)], TABLE_SCHEMAS["staff"])
    return payroll.daily_payroll(rota, sh, staff)


def test_paid_quarter_hours_and_midnight(spark):
    h = 3600
    shifts = [(8 * h, 12 * h + 600), (8 * h, 12 * h + 660), (8 * h, 12 * h + 56 * 60), (16 * h, 0), (22 * h, 6 * h), (9 * h, 9 * h)]
    got = [r.total_hours for r in _payroll(spark, shifts).orderBy("row_id").collect()]
    assert got == [D("4.00"), D("4.25"), D("5.00"), D("8.00"), D("0.00"), D("0.00")]


def snaps(spark, closings, consumed=None, start=d(2025, 1, 1), ing="i1", pending="N"):
    consumed = consumed or [0] * len(closings)
    data = [
        (f"x{k}", start + dt.timedelta(days=k), ing, "Flour", c + u, u, c, pending)
        for k, (c, u) in enumerate(zip(closings, consumed))
    ]
    return spark.createDataFrame(data, TABLE_SCHEMAS["stock_snapshots"])


def moves(spark, data):
    return spark.createDataFrame(data, TABLE_SCHEMAS["stock_moves"])


LOG = [
    ("t1", "i1", d(2025, 1, 1), "PURCHASE_ORDER", 5, "A"),
    ("t2", "i1", d(2025, 1, 2), "purchase_order ", 5, "A"),
    ("t3", "i1", d(2025, 1, 5), "PURCHASE_RECEIPT", 10, "A"),
    ("t4", "i1", d(2025, 1, 5), "PURCHASE_ORDER", 5, "A"),
    ("t5", "i1", d(2025, 1, 8), "PURCHASE_ORDER", 5, "A"),
    ("t5", "i1", d(2025, 1, 8), "PURCHASE_ORDER", 5, "A"),  # reloaded copy
]


def test_lead_times_reliability_and_bursts(spark):
    m = moves(spark, LOG)
    leads = procurement.purchase_lead_times(m)
    assert rows(leads.orderBy("transaction_id"), "lead_time") == [(4,), (3,), (None,), (None,)]
    rel = procurement.supplier_reliability(leads).first()
    assert (rel.avg_lead, rel.std_lead, rel.instability, rel.reliability) == (3.5, 0.71, 0.2, 80.0)
    contracts = spark.createDataFrame([("c1", "i1", "Flour", "A", 3)], TABLE_SCHEMAS["supplier_contracts"])
    assert procurement.contract_slippage(procurement.supplier_reliability(leads), contracts).first().slippage == 0.5
    bursts = procurement.purchase_order_bursts(m)
    assert rows(bursts, "transaction_id", "days_since_receipt") == [("t5", 3)]


def test_volatility_tiers(spark):
    data = snaps(spark, [1, 3], ing="a").unionByName(snaps(spark, [-1, 1], ing="b")).unionByName(
        snaps(spark, [-1, -3], ing="c")
    )
    got = sorted(rows(risk.stock_volatility(data), "ing_id", "volatility_index", "tier"))
    assert got == [("a", 0.5, "YELLOW"), ("b", None, "GREEN"), ("c", -0.5, "RED")]


def test_drawdown_uses_the_whole_month_peak(spark):
    got = rows(risk.daily_drawdown(snaps(spark, [2, 9])).orderBy("snapshot_date"), "drawdown")
    assert got == [(7,), (0,)]


def test_risk_flags_and_score(spark):
    closings = [3, 10, 6, 4, 3, 0, -1]
    consumed = [730, 0, 0, 0, 0, 0, 0]
    flags = risk.stockout_risk_flags(snaps(spark, closings, consumed))
    assert [r[0] for r in rows(flags.orderBy("snapshot_date"), "risk_flag")] == [
        "URGENT", None, "LOW", "LOW", "LOW", None, "OUT"
    ]
    score = risk.historical_risk_score(flags).first()
    assert (score.out_days, score.urgent_days, score.low_days, score.risk_score) == (1, 1, 3, 8)


def test_reorder_instability_grades(spark):
    pos = [(f"p{k}", "i1", d(2025, 3, 1 + 5 * k), "PURCHASE_ORDER", 1, "A") for k in range(6)]
    s = snaps(spark, [20] + [5] * 20, start=d(2025, 3, 1))
    got = risk.reorder_instability(moves(spark, pos), s).first()
    assert (got.orders, got.stock_range, got.action) == (6, 15, "CONSOLIDATE")
    s2 = snaps(spark, [21] + [5] * 20, start=d(2025, 3, 1))
    assert risk.reorder_instability(moves(spark, pos), s2).first().action == "INCREASE_SIZE"


def test_supplier_dependency_uses_rounded_ratios(spark):
    m = moves(spark, [("a", "i1", d(2025, 1, 1), "PURCHASE_ORDER", 1, "A"), ("b", "i1", d(2025, 1, 2), "PURCHASE_ORDER", 7, "B")])
    got = sorted(rows(procurement.supplier_dependency(m), "supplier_id", "ratio", "hhi"))
    assert got == [("A", 0.13, 0.79), ("B", 0.88, 0.79)]


def test_first_purchase_order_counts_as_a_switch(spark):
    m = moves(spark, [(f"t{k}", "i1", d(2025, 1, 1 + k), "PURCHASE_ORDER", 1, s) for k, s in enumerate("AAB")])
    got = sorted(rows(procurement.supplier_switches(m), "supplier_id", "orders", "switches"))
    assert got == [("A", 2, 1), ("B", 1, 1)]


def test_reorder_flags_thresholds(spark):
    s = snaps(spark, [60, 60, 61]).withColumn(
        "pending_order", F.when(F.col("snap_id") == "x1", F.lit(" y")).otherwise(F.lit("N"))
    )
    lv = spark.createDataFrame([("v1", "i1", 100, 60)], TABLE_SCHEMAS["stock_levels"])
    got = rows(costing.reorder_flags(s, lv).orderBy("snap_id"), "status")
    assert got == [("REORDER",), ("IN_TRANSIT",), ("OK",)]


def line_table(spark, data):
    return spark.createDataFrame(data, TABLE_SCHEMAS["order_lines"])


def menu(spark, items):
    return spark.createDataFrame(
        [(i, f"S-{i}", f"Item {i}", "Pizza", "M", D(p)) for i, p in items], TABLE_SCHEMAS["menu_items"]
    )


def test_line_cost_margin_and_package_rounding(spark):
    lines = valid_lines(line_table(spark, [("o1", "2025-01-06 12:00:00", "a", 2, "Y", 5, 9, "s")] * 2))
    mi = menu(spark, [("a", "10.00")])
    ing = spark.createDataFrame(
        [("g1", "Dough", 2000, "g", D("5.00")), ("g2", "Oil", 1500, "ml", D("5.00"))], TABLE_SCHEMAS["ingredients"]
    )
    rec = spark.createDataFrame([(1, "S-a", "g1", 250, "g"), (2, "S-a", "g2", 50, "ml")], TABLE_SCHEMAS["recipe_lines"])
    econ = profit.order_line_economics(lines, mi, rec, ing)
    assert rows(econ, "revenue", "cost") == [(D("20.0000"), D("1.58"))]
    assert profit.gross_margin(econ).first().margin == 0.92
    # Two items each using 300 of a 1000 package: one package each.
    two = valid_lines(line_table(spark, [("o1", "2025-01-06 12:00:00", i, 1, "Y", 5, 9, "s") for i in "ab"]))
    rec2 = spark.createDataFrame([(1, "S-a", "g", 300, "g"), (2, "S-b", "g", 300, "g")], TABLE_SCHEMAS["recipe_lines"])
    ing2 = spark.createDataFrame([("g", "Cheese", 1000, "g", D("5.00"))], TABLE_SCHEMAS["ingredients"])
    demand = costing.procurement_demand_cost(two, menu(spark, [("a", "1"), ("b", "1")]), rec2, ing2)
    assert sorted(rows(demand, "item_id", "cost")) == [("a", D("5.00")), ("b", D("5.00"))]


def _abc_rows(spark, data):
    schema = "order_date date, item_id string, revenue decimal(38,2), cost bigint, weight decimal(5,2), labour decimal(38,2), net decimal(38,2)"
    return spark.createDataFrame(data, schema)


def test_labour_weights_round_per_item(spark):
    day = "2025-01-06 12:00:00"
    lines = valid_lines(line_table(spark, [(f"o{i}", day, i, 1, "Y", 5, 9, "s") for i in "abc"]))
    mi = menu(spark, [("a", "10.00"), ("b", "10.00"), ("c", "10.00")])
    ing = spark.createDataFrame([("g", "Dough", 1000, "g", D("1.00"))], TABLE_SCHEMAS["ingredients"])
    rec = spark.createDataFrame([(k, f"S-{i}", "g", 1, "g") for k, i in enumerate("abc")], TABLE_SCHEMAS["recipe_lines"])
    econ = profit.order_line_economics(lines, mi, rec, ing)
    pay = spark.createDataFrame(
        [(1, dt.date(2025, 1, 6), "s", "x", "A", "B", 0, 0, D("10.00"), 600, D("10.00"), D("100.00"))],
        "row_id bigint, date date, shift_id string, staff_id string, first_name string, last_name string, "
        "start_time int, end_time int, hourly_rate decimal(12,2), minutes int, total_hours decimal(10,2), wages decimal(20,2)",
    )
    abc = profit.activity_based_costing(econ, pay)
    assert sorted(rows(abc, "weight", "labour")) == [(D("0.33"), D("33.00"))] * 3


def test_pareto_boundary_row(spark):
    def keep(profits):
        abc = _abc_rows(spark, [(d(2025, 1, 6), f"i{k}", D(p), 0, D(0), D(0), D(p)) for k, p in enumerate(profits)])
        return profit.profit_pareto(abc).count()

    assert keep([50, 30, 15, 5]) == 3
    assert keep([50, 30, 10, 10]) == 4


def test_scenarios_cap_cost_and_cut_early_week_labour(spark):
    abc = _abc_rows(spark, [(d(2025, 1, 6), "a", D("100"), 40, D("0.5"), D("50"), D("10"))])  # a Monday
    r = profit.profit_scenarios(abc).first()
    assert (r.baseline_profit, r.scenario_1, r.scenario_2, r.scenario_3) == (D("10"), D("21"), D("26.50"), D("31.50"))


def test_discount_sensitivity_flips_sign_of_change(spark):
    econ = spark.createDataFrame(
        [(d(2025, 1, 6), "o1", "a", 1, D("100.0000"), D("30.00"))],
        "order_date date, order_id string, item_id string, quantity int, revenue decimal(38,4), cost decimal(38,2)",
    )
    pay = spark.createDataFrame([(d(2025, 1, 6), D("50.00"))], "date date, wages decimal(20,2)")
    r = profit.discount_sensitivity(econ, pay, menu(spark, [("a", "1")])).first()
    assert (r.baseline_profit, r.discounted_profit, r.change_pct) == (D("20.00"), D("10.00"), -50.0)


def test_cohort_value_and_retention(spark):
    buys = [("2023-01-31", 1), ("2023-02-01", 2), ("2024-01-01", 4), ("2024-02-01", 8)]
    lines = valid_lines(
        line_table(spark, [(f"o{k}", f"{t} 10:00:00", "a", q, "N", 7, None, "s") for k, (t, q) in enumerate(buys)])
    )
    v = cohorts.cohort_value(lines).first()
    assert (v.units_m0, v.units_m12, v.units_m24) == (1, 7, 15)
    r = cohorts.cohort_retention(lines).first()
    assert (r.retention_m12, r.retention_m24) == (100, 0)


def test_cohort_revenue_per_customer_rounds_half_away_from_zero(spark):
    # Two customers in the January 2023 cohort; item "b" is not on the menu.
    rows = [
        ("o1", "2023-01-05 10:00:00", "a", 1, "N", 1, None, "s"),
        ("o2", "2023-01-09 10:00:00", "a", 2, "N", 2, None, "s"),
        ("o3", "2023-01-09 11:00:00", "b", 5, "N", 2, None, "s"),
        ("o4", "2024-01-02 10:00:00", "a", 1, "N", 1, None, "s"),
    ]
    lines = valid_lines(line_table(spark, rows))
    r = cohorts.cohort_revenue(lines, menu(spark, [("a", "0.35")])).first()
    assert (r.cohort, r.customers) == ("2023-01", 2)
    assert (r.revenue_m0, r.revenue_m12, r.revenue_m24) == (D("1.05"), D("1.40"), D("1.40"))
    assert (r.per_customer_m0, r.per_customer_m12) == (D("0.53"), D("0.70"))


def test_product_hhi_band_at_the_edge(spark):
    lines = valid_lines(line_table(spark, [(f"o{i}", "2025-01-06 12:00:00", i, 1, "Y", 5, 9, "s") for i in "abcd"]))
    r = executive.product_hhi(lines, menu(spark, [(i, "10.00") for i in "abcd"])).first()
    assert (r.hhi, r.band) == (2500, "MODERATE")


def test_product_hhi_of_very_large_revenue(spark):
    data = [(f"o{i}{k}", "2025-01-06 12:00:00", i, 2_000_000_000, "Y", 5, 9, "s") for i in "abcd" for k in range(15)]
    lines = valid_lines(line_table(spark, data))
    r = executive.product_hhi(lines, menu(spark, [(i, "9999999.00") for i in "abcd"])).first()
    assert (r.hhi, r.band) == (2500, "MODERATE")


def test_price_inflation_keeps_the_last_digit_for_small_packages(spark):
    from slicewise.operators import whatif

    lines = valid_lines(line_table(spark, [("o1", "2025-01-06 12:00:00", "a", 4_153_464, "Y", 5, 9, "s")]))
    recipe = spark.createDataFrame([(1, "S-a", "g", 1, "g")], TABLE_SCHEMAS["recipe_lines"])
    foods = spark.createDataFrame([("g", "Made-up", 12, "g", D("10.81"))], TABLE_SCHEMAS["ingredients"])
    r = whatif.price_inflation_impact(lines, menu(spark, [("a", "1")]), recipe, foods).first()
    assert r.cost_increase == D("561236.824384")


def test_labour_weights_can_stay_unrounded(spark):
    economics = spark.createDataFrame(
        [(d(2025, 1, 6), "big", D("999"), D("0")), (d(2025, 1, 6), "tiny", D("1"), D("0"))],
        "order_date date, item_id string, revenue decimal(38,4), cost decimal(38,2)",
    )
    pay = _payroll(spark, [(9 * 3600, 17 * 3600)]).withColumn("date", F.lit(d(2025, 1, 6)))
    rounded = profit.activity_based_costing(economics, pay, from_year=2025).where("item_id = 'tiny'").first()
    exact = profit.activity_based_costing(economics, pay, 2025, weight_scale=None).where("item_id = 'tiny'").first()
    assert (rounded.weight, exact.weight) == (0, D("0.001"))


def test_momentum_just_below_the_a_grade(spark):
    data = [("o1", "2025-01-06 12:00:00", "a", 800, "Y", 5, 9, "s"), ("o2", "2025-02-06 12:00:00", "a", 1099, "Y", 5, 9, "s")]
    r = executive.business_momentum(valid_lines(line_table(spark, data)), menu(spark, [("a", "1.00")]), m=1).first()
    assert (r.score, r.grade) == (65.0, "F")


@pytest.mark.parametrize("seq,expected", [([100, 150, 120], (D("0.5000"), 180, 60))])
def test_demand_shock_uses_the_best_growth(spark, seq, expected):
    from slicewise.operators import whatif

    data = [(f"o{k}", f"{2022 + k}-05-01 12:00:00", "a", q, "Y", 5, 9, "s") for k, q in enumerate(seq)]
    rec = spark.createDataFrame([(1, "S-a", "g", 1, "g")], TABLE_SCHEMAS["recipe_lines"])
    r = whatif.demand_shock(valid_lines(line_table(spark, data)), menu(spark, [("a", "1")]), rec).first()
    assert (r.growth, r.predicted, r.buffer) == expected
