"""Reference SQL for the reports, written independently for DuckDB.

Each ``<report>.sql`` states what the report of the same name returns, over
views named like the operational tables. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
