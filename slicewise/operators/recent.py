""""Recent" windows measured from a table's own latest date, never the clock.

Each anchor is a one-row aggregate that the reports join by broadcast, so the
filter stays inside the plan instead of a value collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, date_col: str) -> DataFrame:
    """One row: ``_latest``, the greatest value of ``date_col``."""
    return df.agg(F.max(date_col).alias("_latest"))


def calendar_window_start(df: DataFrame, date_col: str, months_back: int) -> DataFrame:
    """One row: ``_start`` = first day of the month ``months_back`` months before
    the month of the latest date, and ``_latest`` itself."""
    return latest(df, date_col).select(
        F.trunc(F.add_months("_latest", -months_back), "month").alias("_start"), "_latest"
    )


def rolling_window_start(df: DataFrame, date_col: str, months_back: int) -> DataFrame:
    """One row: ``_start`` = latest date minus ``months_back`` calendar months
    (same day of month, clipped to the month end)."""
    return latest(df, date_col).select(F.add_months("_latest", -months_back).alias("_start"), "_latest")
