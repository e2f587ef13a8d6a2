"""Hand-worked cases of the basket, stock, staffing and forecast reports, on invented rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest

from slicewise.operators import baskets, forecast, profit, ranking, staffing
from slicewise.operators.lines import valid_lines
from slicewise.sources.tables import TABLE_SCHEMAS

d = dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def order_lines(spark, sold):
    """Lines from (order, item, quantity, day, customer)."""
    rows = [(order, f"{day} 12:00:00", item, n, "Y", cust, None, "s1") for order, item, n, day, cust in sold]
    return table(spark, "order_lines", rows)


def test_affinity_of_the_smallest_baskets(spark):
    sold = [("1", "x"), ("1", "y"), ("1", "y"), ("2", "x"), ("2", "y"), ("3", "x"), ("4", "z")]
    lines = order_lines(spark, [(order, item, 1, d(2025, 1, 1), 1) for order, item in sold])
    (row,) = baskets.item_affinity(lines).collect()
    assert tuple(row)[:6] == ("x", "y", 3, 2, 2, 0.5)
    assert [round(v, 4) for v in tuple(row)[6:]] == [0.6667, 1.0, 1.3333]


def test_affinity_equals_a_count_of_all_pairs(spark):
    pick = random.Random(1)
    chosen = {str(i): set(pick.choices("abcdefgh", k=pick.randint(1, 6))) for i in range(200)}
    lines = order_lines(spark, [(order, item, 1, d(2025, 1, 1), 1) for order, items in chosen.items() for item in items])
    pairs = Counter(pair for items in chosen.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.orders_both for r in baskets.item_affinity(lines).collect()} == pairs


def test_customer_scores_of_equal_and_unequal_customers(spark):
    orders = [1, 1, 3, 9]
    sold = [(f"{c}-{i}", "a", 1, d(2025, 1, 1 + c), c) for c, n in enumerate(orders) for i in range(n)]
    menu = table(spark, "menu_items", [("b", "k", "Bun", "Side", "S", D("1.00"))])
    got = baskets.customer_scores(valid_lines(order_lines(spark, sold)), menu).orderBy("cust_id").collect()
    assert [r.frequency_score for r in got] == [1, 1, 3, 4]
    assert [r.recency_score for r in got] == [1, 2, 3, 4]
    assert [r.days_since for r in got] == [3, 2, 1, 0]
    assert {(r.sales, r.value_score) for r in got} == {(D("0.00"), 1)}


def test_rows_below_each_value(spark):
    values = [random.Random(2).randint(0, 50) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    known = values[:-1]
    assert {r.v: r.below for r in ranking.count_below(df, "v", "below").collect()} == {v: sum(w < v for w in known) for v in known}


def rota_tables(spark, entries, shifts, hours=40):
    rota = table(spark, "rota", [(i, f"r{i}", day, shift, who) for i, (day, shift, who) in enumerate(entries)])
    staff = table(spark, "staff", [(who, "Ann", "Lee", "Cook", D("20.00"), "Full-Time", hours) for who in sorted({e[2] for e in entries})])
    return rota, table(spark, "shifts", shifts), staff


def test_rota_findings(spark):
    monday = d(2025, 1, 6)
    entries = [(monday, "s1", "a")] * 3 + [(d(2025, 1, 7), "s1", "b"), (d(2025, 1, 12), "s2", "a")]
    shifts = [("s1", " monday", 8 * 3600, 13 * 3600 + 1800), ("s2", "Sunday", 8 * 3600, 14 * 3600)]
    got = {tuple(r) for r in staffing.rota_audit(*rota_tables(spark, entries, shifts, hours=10)).collect()}
    assert got == {
        ("REPEATED", monday, "s1", "a", D("11.00")),
        ("WRONG_DAY", d(2025, 1, 7), "s1", "b", D("5.50")),
        ("OVER_HOURS", monday, None, "a", D("1.50")),
    }


def test_staff_hours_are_split_at_full_hours(spark):
    monday = d(2025, 1, 6)
    entries = [(monday, "s1", "a"), (monday, "s1", "b"), (monday, "s1", "b"), (d(2025, 1, 13), "s1", "a")]
    rota, shifts, _ = rota_tables(spark, entries, [("s1", "Monday", 15 * 3600, 16 * 3600 + 600)])
    lines = order_lines(spark, [("1", "a", 1, monday, 1), ("1", "b", 1, monday, 1), ("2", "a", 1, d(2025, 1, 20), 1)])
    got = staffing.hourly_staffing(lines, rota, shifts).orderBy("hour").collect()
    assert [(r.weekday, r.hour, r.days, r.orders, round(r.staff_hours, 4), r.orders_per_staff_hour) for r in got] == [
        (1, 12, 1, 1, 0.0, None),
        (1, 15, 1, 0, 2.0, 0.0),
        (1, 16, 1, 0, 0.3333, 0.0),
    ]


def test_wages_of_a_shift_follow_revenue(spark):
    day = d(2025, 1, 6)
    economics = spark.createDataFrame(
        [(day, "s1", "a", 3, D(30), D(1)), (day, "s1", "b", 1, D(10), D(2)), (day, "s2", "a", 1, D(0), D(1)), (day, "s3", "a", 1, D(5), D(1))],
        "order_date date, shift_id string, item_id string, quantity int, revenue decimal(12,2), cost decimal(12,2)",
    )
    paid = spark.createDataFrame([(day, "s1", D(60)), (day, "s1", D(40)), (day, "s2", D(10))], "date date, shift_id string, wages decimal(12,2)")
    got = profit.shift_item_profit(economics, paid).orderBy("shift_id", "item_id").collect()
    assert [tuple(r) for r in got] == [("s1", "a", 3, 30, 1, 75, -46), ("s1", "b", 1, 10, 2, 25, -17), ("s2", "a", 1, 0, 1, 0, -1)]


def test_menu_classes(spark):
    units, margins = {"a": 100, "b": 100, "c": 10}, {"a": 5, "b": 2, "c": 6}
    lines = valid_lines(order_lines(spark, [(i, i, n, d(2025, 1, 1), 1) for i, n in units.items()]))
    menu = table(spark, "menu_items", [(i, i, i, "Pizza", "S", D(10)) for i in margins] + [("e", "e", "e", "Side", "S", D(1)), ("f", "f", "f", "Side", "S", D(1))])
    costs = spark.createDataFrame([(i, D(10 - m)) for i, m in margins.items()] + [("e", D(1))], "item_id string, cost decimal(12,4)")
    got = {r.item_id: r["class"] for r in profit.menu_engineering(lines, menu, costs).collect()}
    assert got == {"a": "STAR", "b": "PLOWHORSE", "c": "PUZZLE", "e": None}


@pytest.fixture
def two_years(spark):
    """Two items with a weekly rhythm and noise, one that starts late, and sales in the test window alone."""
    pick, start = random.Random(4), d(2023, 1, 2)
    sold = []
    for day in range(600):
        for item, level in (("a", 20), ("b", 3), ("late", 8 if day > 560 else 0), ("new", 5 if day > 580 else 0)):
            n = level and max(0, level + (day % 7) * 2 + pick.randint(-3, 3))
            if n:
                sold.append((f"{item}{day}", item, n, start + dt.timedelta(days=day), day % 5))
    return sold, start + dt.timedelta(days=599 - 27)


def test_demand_forecast_beats_repeating_the_last_week(spark, two_years):
    sold, start = two_years
    units = {(item, day): n for _, item, n, day, _ in sold}
    got = forecast.item_demand_forecast(valid_lines(order_lines(spark, sold))).collect()
    assert {(r.item_id, r.order_date) for r in got} == {(i, start + dt.timedelta(days=k)) for i in ("a", "b", "late") for k in range(28)}
    assert all(r.units == units.get((r.item_id, r.order_date), 0) for r in got)
    repeat = lambda r: units.get((r.item_id, start - dt.timedelta(days=7 - (r.order_date - start).days % 7)), 0)
    assert sum(abs(r.forecast - r.units) for r in got) < sum(abs(repeat(r) - r.units) for r in got)


def test_forecasts_ignore_the_test_window(spark, two_years):
    sold, start = two_years
    changed = [(o, i, n * 9 if day >= start else n, day, c + 100 * (day >= start and day < d(2024, 8, 23))) for o, i, n, day, c in sold]
    before, after = (valid_lines(order_lines(spark, rows)) for rows in (sold, changed))
    demand = lambda lines: {(r.item_id, r.order_date): r.forecast for r in forecast.item_demand_forecast(lines).collect()}
    assert demand(before) == demand(after)
    chances = lambda lines: {r.cust_id: r.chance for r in forecast.customer_return_forecast(lines).collect()}
    assert chances(before) == chances(after)


def test_regular_customers_are_likelier_to_return(spark):
    start, sold = d(2024, 1, 1), []
    for cust in range(60):
        # Half the customers order every week, half only once, early on.
        days = range(cust % 7, 200, 7) if cust % 2 else [cust]
        sold += [(f"{cust}-{day}", "a", 1, start + dt.timedelta(days=day), cust) for day in days]
    got = forecast.customer_return_forecast(valid_lines(order_lines(spark, sold)), smoothing=1).collect()
    assert len(got) == 60 and all(r.returned == bool(r.cust_id % 2) for r in got)
    assert min(r.chance for r in got if r.returned) > 0.7 > 0.3 > max(r.chance for r in got if not r.returned)
