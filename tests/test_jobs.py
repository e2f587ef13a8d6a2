"""Jobs that write: validated load, batch append, preparation, exports and streams."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from slicewise.operators.costing import reorder_flags
from slicewise.operators import profit
from slicewise.operators.executive import order_throughput
from slicewise.operators.lines import valid_lines
from slicewise.operators.prepare import assign_shift_by_cutoff, number_orders, prepare_order_lines
from slicewise.plans import marts, reports
from slicewise.sources.storage import numbered_folders
from slicewise.sources.tables import  TABLE_SCHEMAS, Tables, read_table
from slicewise.streaming import order_throughput as order_throughput_stream
from slicewise.streaming.order_throughput import current_throughput, run_order_throughput_stream
from slicewise.streaming.stock_alerts import current_alerts, run_stock_alert_stream
from slicewise.testing.compare import diff


def test_shift_by_cutoff(spark):
    times = spark.sql("select timestamp_ntz'2025-01-06 15:59:59' as order_time union all select timestamp_ntz'2025-01-06 16:00:00'")
    assert {r.shift_id for r in assign_shift_by_cutoff(times.limit(1), "early", "late").collect()} == {"early"}
    assert sorted(r.shift_id for r in assign_shift_by_cutoff(times, "early", "late").collect()) == ["early", "late"]


def test_margins_from_alike_lines(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    lines, rest = valid_lines(t.order_lines), (t.menu_items, t.recipe_lines, t.ingredients)
    alike = profit.order_line_economics(profit.count_alike_lines(lines), *rest, keep=("n_lines",))
    each = profit.order_line_economics(lines, *rest)
    pay = reports.daily_payroll(spark, root)
    for got, expected in [
        (profit.gross_margin(profit.all_alike_lines(alike)), profit.gross_margin(each)),
        (profit.discount_sensitivity(alike, pay, t.menu_items), profit.discount_sensitivity(each, pay, t.menu_items)),
    ]:
        problem = diff(got, expected.columns, [tuple(r) for r in expected.collect()])
        assert problem is None, problem


def test_bundles_keep_only_the_columns_they_use(spark, data_dir, scratch):
    marts.sales_overview_reports(spark, os.path.join(data_dir, "sf0.001"), scratch)
    kept = spark.read.parquet(f"{scratch}/_tables/clean_lines")
    assert kept.columns == ["order_id", "item_id", "quantity", "add_id", "delivered"]


def test_prepared_lines_are_numbered_gap_free_in_time_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    lines = valid_lines(read_table(spark, root, "order_lines"))
    baskets = lines.groupBy("order_id").agg(
        F.min("order_ts").alias("order_time"),
        F.first("delivery").alias("delivery"),
        F.first("cust_id").alias("cust_id"),
        F.first("add_id").alias("add_id"),
        F.collect_list(F.struct("item_id", "quantity")).alias("items"),
    ).repartition(7)
    prepared = prepare_order_lines(baskets, read_table(spark, root, "shifts"), width=2)
    got = prepared.select("order_number", "order_time").distinct().collect()
    expected = sorted(baskets.select("order_time", "order_id").collect())
    assert len(got) == len(expected)
    numbers = sorted(int(r.order_number[4:]) for r in got)
    assert numbers == list(range(1, len(expected) + 1))
    # Never cut: with width 2, order 100 is ORD_100 and order 7 is ORD_07.
    names = {r.order_number for r in got}
    assert "ORD_07" in names and (len(expected) < 100 or "ORD_100" in names)
    by_number = {int(r.order_number[4:]): r.order_time for r in got}
    assert [by_number[i + 1] for i in range(len(expected))] == [e.order_time for e in expected]
    assert prepared.count() == lines.count()


def test_numbering_runs_on_over_hours_and_days_without_a_written_copy(spark):
    baskets = spark.sql(
        "SELECT order_id, CAST(t AS timestamp_ntz) AS order_time FROM VALUES ('f', '2025-01-07 09:00:00'), "
        "('c', '2025-01-06 12:59:59'), ('e', '2025-01-06 13:00:00'), ('d', '2025-01-06 13:00:00'), "
        "('z', '2025-01-06 12:00:00'), ('b', NULL), ('a', NULL), ('g', '2025-01-07 09:00:00') AS v(order_id, t)"
    )
    numbered = number_orders(baskets, width=1)
    assert numbered.columns == ["order_id", "order_time", "order_number"]
    assert "ExistingRDD" not in numbered._jdf.queryExecution().executedPlan().toString()
    got = {r.order_number: r.order_id for r in numbered.collect()}
    assert got == {f"ORD_{i}": order for i, order in enumerate("abzcdefg", 1)}


def test_shift_matching_at_the_boundary(spark):
    shifts = spark.createDataFrame(
        [("sh1", "Monday", 0, 57600), ("sh2", "Monday", 57600, 0)], TABLE_SCHEMAS["shifts"]
    )
    baskets = spark.sql(
        "SELECT 'o1' AS order_id, TIMESTAMP_NTZ'2025-01-06 15:59:59' AS order_time, 'Y' AS delivery, "
        "1L AS cust_id, 1L AS add_id, array(named_struct('item_id', 'a', 'quantity', 1)) AS items "
        "UNION ALL SELECT 'o2', TIMESTAMP_NTZ'2025-01-06 16:00:00', 'N', 2L, CAST(NULL AS BIGINT), "
        "array(named_struct('item_id', 'b', 'quantity', 2))"
    )
    got = sorted((r.order_number, r.shift_id) for r in prepare_order_lines(baskets, shifts).collect())
    assert got == [("ORD_00001", "sh1"), ("ORD_00002", "sh2")]


def test_export_bundle_writes_csv_and_counts_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    result = {r.report: r.rows for r in marts.what_if_mart(spark, root, scratch).collect()}
    assert set(result) == {"demand_shock", "price_inflation_impact"}
    for name, n in result.items():
        csv = spark.read.option("header", True).csv(f"{scratch}/{name}")
        assert csv.count() == n
    again = {r.report: r.rows for r in marts.what_if_mart(spark, root, scratch).collect()}
    assert again == result
    assert spark.read.option("header", True).csv(f"{scratch}/demand_shock").count() == result["demand_shock"]


def _split(spark, df, folder, parts, key, shift=None):
    """Write ``df`` as ``parts`` files that mix days and ingredients, one folder per
    arrival; rows with ``shift`` set go to the next file (a later arrival)."""
    piece = F.abs(F.hash(*key))
    if shift is not None:
        piece = piece + F.col(shift)
    marked = df.withColumn("_piece", piece % parts)
    for i in range(parts):
        marked.where(F.col("_piece") == i).drop("_piece", *([shift] if shift else [])).coalesce(1).write.parquet(
            f"{folder}/arrival_{i}"
        )
    return sorted(glob.glob(f"{folder}/arrival_*/*.parquet"))


def _feed(files, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = f"{source}/part_{i:03d}.parquet"
        if not os.path.exists(target):
            os.link(f, target)


def test_throughput_stream_counts_late_and_repeated_lines_once(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "order_lines")
    # Send a copy of some lines again in a later file, as a reload would.
    again = lines.where(F.abs(F.hash("order_id")) % 20 == 0).withColumn("_again", F.lit(1))
    arriving = lines.withColumn("_again", F.lit(0)).unionByName(again)
    files = _split(spark, arriving, f"{scratch}/pieces", 6, ["order_id", "item_id"], shift="_again")
    source, out = f"{scratch}/source", f"{scratch}/out"
    _feed(files, source, 3)
    run_order_throughput_stream(spark, source, out, max_files_per_trigger=1)
    _feed(files, source, len(files))  # the rest arrives after a restart
    run_order_throughput_stream(spark, source, out, max_files_per_trigger=2)
    # Two versions of each run: the current one, and the one a replay would start from.
    assert len(numbered_folders(spark, f"{out}/result", "batch_id=")) <= 4
    expected = order_throughput(valid_lines(lines))
    problem = diff(current_throughput(spark, out), expected.columns, [tuple(r) for r in expected.collect()])
    assert problem is None, problem


def test_throughput_stream_keeps_its_keys_in_a_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_throughput_stream, "MERGE_EVERY", 2)
    source, out = f"{scratch}/source", f"{scratch}/out"
    days = [("o1", 1, "a"), ("o1", 1, "b"), ("o2", 2, "a"), ("o1", 1, "a"), ("o1", 1, "c"), ("o2", 2, "a"), ("o3", 2, "b")]
    for i, (order, day, item) in enumerate(days):
        row = (order, f"2025-0{day}-01 10:00:00", item, 1, "Y", 1, None, "s1")
        spark.createDataFrame([row], TABLE_SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(source)
        run_order_throughput_stream(spark, source, out)
        if i == 3:
            run_order_throughput_stream(spark, source, out)  # nothing new
    got = {r.order_date.month: (r.orders, r.lines) for r in current_throughput(spark, out).collect()}
    assert got == {1: (1, 3), 2: (2, 2)}
    assert spark.read.parquet(f"{out}/keys/batch_id=6").count() == 5
    # Nothing that grows with the stream is held in the executors' memory.
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_stock_alert_stream_appends_each_alert_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    snaps = read_table(spark, root, "stock_snapshots")
    levels = read_table(spark, root, "stock_levels")
    files = _split(spark, snaps, f"{scratch}/pieces", 4, ["snap_id"])
    source, out = f"{scratch}/source", f"{scratch}/out"
    _feed(files, source, 2)
    run_stock_alert_stream(spark, source, levels, out)
    _feed(files, source, len(files))
    run_stock_alert_stream(spark, source, levels, out)
    run_stock_alert_stream(spark, source, levels, out)  # nothing new: nothing repeated
    expected = reorder_flags(snaps, levels)
    problem = diff(current_alerts(spark, out), expected.columns, [tuple(r) for r in expected.collect()])
    assert problem is None, problem


def test_nulls_are_exported_as_empty_fields(spark, scratch):
    # Every part file has a header, so the row is kept in one part.
    marts.export_csv(spark.createDataFrame([(1, None, 2)], "a int, b string, c int").coalesce(1), scratch)
    assert [r.value for r in spark.read.text(scratch).collect()] == ["a,b,c", "1,,2"]


@pytest.mark.parametrize(
    "bundle",
    [
        "sales_overview_reports",
        "cost_and_payroll_reports",
        "inventory_operations_mart",
        "inventory_risk_mart",
        "procurement_mart",
        "what_if_mart",
        "executive_scorecard_mart",
        "profitability_mart",
    ],
)
def test_bundles_write_what_the_reports_return(spark, data_dir, scratch, bundle):
    root = os.path.join(data_dir, "odd")
    counts = {r.report: r.rows for r in getattr(marts, bundle)(spark, root, scratch).collect()}
    assert counts
    for name, rows in counts.items():
        assert rows == getattr(reports, name)(spark, root).count(), name
