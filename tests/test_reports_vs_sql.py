"""Every report with reference SQL returns the rows DuckDB computes from the
same tables, on the regular tables and on the odd copy (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from voltext.plans import reports
from voltext.plans.reports_sql import REPORT_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = getattr(reports, name)(spark, tables)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(REPORT_SQL[name], tables)
    assert_same_rows(actual, expected)
