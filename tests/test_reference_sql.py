"""Every report equals its independently written DuckDB statement, on the
regular tables and on the small copy with nulls, repeated rows and keys."""

import os

import pytest

from slicewise.operators.sql import reference_sql, reference_sql_names
from slicewise.plans import reports
from slicewise.testing.compare import diff, diff_sums, duckdb_rows

NAMES = reference_sql_names()
# Reports that add up unrounded shares, with the number of their key columns.
FLOAT_SUMS = {"shift_item_profit": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    cols, rows = duckdb_rows(root, reference_sql(name))
    df = getattr(reports, name)(spark, root)
    problem = diff_sums(df, cols, rows, FLOAT_SUMS[name]) if name in FLOAT_SUMS else diff(df, cols, rows)
    assert problem is None, problem
