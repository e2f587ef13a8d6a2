"""Clean order lines: the common start of every sales report.

Order lines arrive dirty: reloaded copies, unparseable order times. Every
sales report starts from the same clean view: lines whose order time is a
real ``yyyy-MM-dd HH:mm:ss`` time, each (order, item) once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.exprs import norm_flag, order_time_ok

LINE_KEY = ["order_id", "item_id"]


def readable_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with a readable order time, copies included.

    Replaces ``created_at`` by ``order_ts`` (timestamp_ntz). For reports that count
    distinct orders or items anyway, so that copies need no step of their own.
    """
    # Rows that pass the filter hold a valid time, so the cast below cannot
    # yield null; the check is not evaluated a second time.
    timed = order_lines.where(order_time_ok("created_at"))
    return timed.withColumn("order_ts", F.col("created_at").try_cast("timestamp_ntz")).drop("created_at")


def valid_lines(order_lines: DataFrame, first_year: DataFrame | None = None, by_order: bool = False) -> DataFrame:
    """Distinct order lines with a readable order time.

    Replaces ``created_at`` by ``order_ts`` (timestamp_ntz) and ``order_date``, and
    adds ``delivered``, whether the order was delivered rather than picked up.
    Rows that repeat a line key are copies of one line (the table guarantees
    it), so the key alone is deduplicated; only the columns a report uses travel
    through the shuffle. ``first_year``, a table with one row and column, drops
    the lines of earlier years before that shuffle. ``by_order`` leaves the lines of an
    order together, so that later counts of orders combine them before they shuffle.
    """
    # Time and delivery are parsed first: rows without text columns are
    # deduplicated by hash, others are sorted on both sides of the shuffle.
    delivered = F.coalesce(norm_flag("delivery") == "Y", F.lit(False))
    timed = readable_lines(order_lines)
    if "delivery" in timed.columns:
        timed = timed.withColumn("delivered", delivered)
    if first_year is not None:
        timed = timed.where(F.year("order_ts") >= first_year.scalar())
    if by_order:
        timed = timed.repartition("order_id")
    return timed.dropDuplicates(LINE_KEY).withColumn("order_date", F.to_date("order_ts"))


def lines_by_order(order_lines: DataFrame) -> DataFrame:
    """Valid lines with the lines of each order in one partition: order_id, item_id, quantity and times.

    For reports that count distinct orders: the shuffle that removes copies also
    brings orders together, so counting them needs none of its own. Copies are
    combined before it, however many there are.
    """
    line = F.struct("item_id", "quantity", "order_ts")
    orders = readable_lines(order_lines).groupBy("order_id").agg(F.collect_set(line).alias("lines"))
    return orders.select("order_id", F.inline("lines")).withColumn("order_date", F.to_date("order_ts"))


def priced_lines(lines: DataFrame, menu_items: DataFrame, m: Decimal | str | float = 1) -> DataFrame:
    """Valid lines joined to the menu, with ``revenue = quantity x item_price x m``.

    Lines whose item is not on the menu drop out. The menu is a small
    dimension; the planner broadcasts it while its size stays under the
    broadcast threshold and falls back to a sort-merge join beyond it.
    """
    menu = menu_items.select("item_id", "sku", "item_name", "item_cat", "item_price")
    revenue = F.col("quantity") * F.col("item_price")
    if Decimal(str(m)) != 1:
        revenue = revenue * F.lit(Decimal(str(m)))
    return lines.join(menu, "item_id").withColumn("revenue", revenue.cast("decimal(38,4)"))
