"""Compare a Spark report with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

from slicewise.sources.tables import TABLE_NAMES, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in (*TABLE_NAMES, "export_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("n", Decimal(repr(v)).normalize()) if math.isfinite(v) else ("f", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a: tuple, b: tuple, tolerance: float) -> bool:
    return all(
        math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance) if isinstance(x, float) and isinstance(y, float) else _norm(x) == _norm(y)
        for x, y in zip(a, b, strict=True)
    )


def diff_sums(df: DataFrame, cols: list[str], rows: list[tuple], keys: int, tolerance: float = 1e-9) -> str | None:
    """Like ``diff`` for sums of floating-point numbers, whose last digits depend on the order of the rows.

    The first ``keys`` columns tell the rows apart.
    """
    if df.columns != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = ({r[:keys]: tuple(r) for r in found} for found in (map(tuple, df.collect()), rows))
    apart = [k for k in a.keys() | b.keys() if k not in a or k not in b or not _close(a[k], b[k], tolerance)]
    return f"rows differ: {[(a.get(k), b.get(k)) for k in apart[:5]]}" if apart or len(b) != len(rows) else None


def diff(df: DataFrame, cols: list[str], rows: list[tuple], limit: int = 5) -> str | None:
    """None when the Spark result equals the DuckDB rows as a multiset, else a short report."""
    if df.columns != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    b = Counter(tuple(_norm(v) for v in r) for r in rows)
    if a == b:
        return None
    only_a = sorted((a - b).elements(), key=_key)[:limit]
    only_b = sorted((b - a).elements(), key=_key)[:limit]
    return (
        f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
        f"spark only {only_a}; sql only {only_b}"
    )
