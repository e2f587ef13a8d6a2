"""Declared schemas of the operational tables and typed readers.

Each table is stored as Parquet under one root folder, one ``<name>.parquet``
per table. Reading always goes through the declared schema, so a report never
depends on what a file happens to infer, and Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Column order and types of every operational table.
TABLE_SCHEMAS: dict[str, str] = {
    "order_lines": (
        "order_id string, created_at string, item_id string, quantity int, delivery string, "
        "cust_id bigint, add_id bigint, shift_id string"
    ),
    "addresses": (
        "add_id bigint, delivery_address string, delivery_city string, delivery_zipcode string, "
        "latitude decimal(9,6), longitude decimal(9,6)"
    ),
    "menu_items": (
        "item_id string, sku string, item_name string, item_cat string, item_size string, "
        "item_price decimal(12,2)"
    ),
    "ingredients": (
        "ing_id string, ing_name string, ing_weight int, ing_meas string, ing_price decimal(12,2)"
    ),
    "recipe_lines": "row_id bigint, sku string, ing_id string, quantity_value int, quantity_unit string",
    "stock_levels": "inv_id string, ing_id string, stock_levels int, reorder_point_packages int",
    "shifts": "shift_id string, day_of_week string, start_time int, end_time int",
    "staff": (
        "staff_id string, first_name string, last_name string, position string, "
        "hourly_rate decimal(12,2), employment_type string, max_hours_per_week int"
    ),
    "rota": "row_id bigint, rota_id string, date date, shift_id string, staff_id string",
    "supplier_contracts": (
        "ing_sup_id string, ing_id string, ing_name string, supplier_id string, lead_time int"
    ),
    "stock_moves": (
        "transaction_id string, ing_id string, transaction_date date, transaction_type string, "
        "change_qty int, supplier_id string"
    ),
    "stock_snapshots": (
        "snap_id string, snapshot_date date, ing_id string, ing_name string, opening_stock int, "
        "consumed_packages int, closing_stock int, pending_order string"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Every table that export files can hold: names of customers and suppliers come only this way.
EXPORT_SCHEMAS: dict[str, str] = TABLE_SCHEMAS | {
    "customers": "cust_id bigint, cust_firstname string, cust_lastname string",
    "suppliers": "supplier_id string, supplier_name string, specialization string",
}

# Columns that identify a row of each table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "order_lines": ("order_id", "item_id"),
    "addresses": ("add_id",),
    "menu_items": ("item_id",),
    "ingredients": ("ing_id",),
    "recipe_lines": ("row_id",),
    "stock_levels": ("inv_id",),
    "shifts": ("shift_id",),
    "staff": ("staff_id",),
    "rota": ("row_id",),
    "supplier_contracts": ("ing_sup_id",),
    "stock_moves": ("transaction_id",),
    "stock_snapshots": ("snapshot_date", "ing_id"),
}

# References between tables: (child, child column, parent, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_lines", "item_id", "menu_items", "item_id"),
    ("order_lines", "add_id", "addresses", "add_id"),
    ("order_lines", "shift_id", "shifts", "shift_id"),
    ("recipe_lines", "sku", "menu_items", "sku"),
    ("recipe_lines", "ing_id", "ingredients", "ing_id"),
    ("rota", "shift_id", "shifts", "shift_id"),
    ("rota", "staff_id", "staff", "staff_id"),
    ("stock_levels", "ing_id", "ingredients", "ing_id"),
    ("stock_snapshots", "ing_id", "ingredients", "ing_id"),
    ("stock_moves", "ing_id", "ingredients", "ing_id"),
    ("supplier_contracts", "ing_id", "ingredients", "ing_id"),
)


def table_columns(name: str) -> list[str]:
    """Column names of a table in declared order."""
    fields = re.split(r",(?![^()]*\))", EXPORT_SCHEMAS[name])
    return [field.strip().split(" ")[0] for field in fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts for a table: its folder, or a
    one-file glob when the table is a single Parquet file."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(hpath):
        return path
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, cached access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
