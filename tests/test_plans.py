"""Plan shape: every report reads the order lines at most once.

A report that needs a total, a latest year or a chosen item takes it from its
own aggregated table, not from a second pass over the fact table.
"""

import os
import re

import pytest

from slicewise.operators.sql import reference_sql_names
from slicewise.plans import reports


def _scans(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"/{table}\.parquet", plan))


@pytest.mark.parametrize("name", reference_sql_names())
def test_order_lines_read_at_most_once(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert _scans(df, "order_lines") <= 1


def test_each_child_table_read_once_for_orphans(spark, data_dir):
    df = reports.orphan_references(spark, os.path.join(data_dir, "sf0.001"))
    for child in ("order_lines", "recipe_lines", "rota"):
        assert _scans(df, child) == 1, child


@pytest.mark.parametrize(("name", "shuffles"), [("average_order_value", 1), ("order_throughput", 2), ("business_momentum", 2)])
def test_orders_are_counted_where_copies_are_removed(spark, data_dir, name, shuffles):
    """Order lines are shuffled once, by order; another shuffle has one row per task and day or month."""
    plan = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert found.count("order_id") == 1 and len(found) == shuffles


def test_fulfilment_is_counted_without_sorting(spark, data_dir):
    df = reports.regional_fulfilment(spark, os.path.join(data_dir, "sf0.001"))
    assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()
