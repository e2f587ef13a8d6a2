"""Data-quality checks run before tables are promoted.

Each check returns findings as a DataFrame, one union over all tables, so a
whole load is checked in one job. Checks never collect rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.exprs import order_time_ok
from slicewise.operators.lines import valid_lines
from slicewise.sources.tables import REFERENCES, TABLE_KEYS

# Keys used to spot repeated rows; rota is checked on the worked shift, not its row id.
DUPLICATE_KEYS: dict[str, tuple[str, ...]] = {**TABLE_KEYS, "rota": ("date", "shift_id", "staff_id")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of every table, largest first."""
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(counts).orderBy(F.desc("row_count"), "table_name")


def _key_text(df: DataFrame, cols: tuple[str, ...]) -> F.Column:
    parts = []
    for c in cols:
        if dict(df.dtypes)[c] == "date":
            parts.append(F.date_format(c, "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = DUPLICATE_KEYS) -> DataFrame:
    """Key values held by two or more rows, per table, with their row count."""
    found = []
    for name, df in tables.items():
        cols = keys[name]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        per_key = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        found.append(
            per_key.where(F.col("copies") > 1).select(
                F.lit(name).alias("table_name"), _key_text(per_key, cols).alias("key_value"), "copies"
            )
        )
    return _union(found)


def null_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells per (table, column); columns without nulls are left out."""
    found = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        long = counts.select(F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_rows)"))
        found.append(long.where(F.col("null_rows") > 0).select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union(found)


def unreadable_order_times(order_lines: DataFrame) -> DataFrame:
    """Order lines (repeats included) whose order time is missing or not a real time."""
    return order_lines.where(~order_time_ok("created_at")).select("order_id", "item_id", "created_at")


def orphan_references(
    tables: dict[str, DataFrame], references: tuple[tuple[str, str, str, str], ...] = REFERENCES
) -> DataFrame:
    """Child values that name no parent row, per reference, with how many rows hold them.

    Each child table is read once, however many references it has: its
    referencing columns are unpivoted to (reference, value) pairs in the scan
    stage and counted with a map-side combine, so only distinct values reach
    the anti join against the parents' keys.
    """
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, ccol, parent, pcol in references:
        by_child.setdefault(child, []).append((ccol, parent, pcol))
    found = []
    for child, refs in by_child.items():
        pairs = F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_ref"), F.col(ccol).cast("string").alias("_value"))
                    for i, (ccol, _, _) in enumerate(refs)
                ]
            )
        )
        values = (
            tables[child]
            .select(pairs.alias("_pair"))
            .select("_pair._ref", "_pair._value")
            .where(F.col("_value").isNotNull())
            .groupBy("_ref", "_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        )
        parents = _union(
            [
                tables[parent].select(F.lit(i).alias("_ref"), F.col(pcol).cast("string").alias("_value"))
                for i, (_, parent, pcol) in enumerate(refs)
            ]
        )
        missing = values.join(parents, ["_ref", "_value"], "left_anti")
        column_name = F.element_at(F.array(*[F.lit(ccol) for ccol, _, _ in refs]), F.col("_ref") + 1)
        found.append(
            missing.select(
                F.lit(child).alias("child_table"),
                column_name.alias("child_column"),
                F.col("_value").alias("missing_value"),
                "rows",
            )
        )
    return _union(found)


def order_join_path_check(
    order_lines: DataFrame, menu_items: DataFrame, recipe_lines: DataFrame, limit: int = 1
) -> DataFrame:
    """The first ``limit`` (item, sku, ingredient) paths that clean order lines resolve to."""
    items = valid_lines(order_lines).select("item_id").distinct()
    paths = items.join(menu_items.select("item_id", "sku"), "item_id").join(
        recipe_lines.select("sku", "ing_id"), "sku"
    )
    return paths.select("item_id", "sku", "ing_id").distinct().orderBy("item_id", "ing_id").limit(limit)


def unknown_customers(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers that order lines name but the customer table doesn't hold, with their orders and lines.

    Lines are counted per customer first, so a busy customer adds one row to the comparison.
    """
    orders = order_lines.groupBy("cust_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    named = orders.groupBy("cust_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
    return named.join(customers.select("cust_id"), "cust_id", "left_anti")
