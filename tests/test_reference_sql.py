"""Every plan with reference SQL returns the same rows as DuckDB runs of that SQL."""

from __future__ import annotations

import pytest

from dockflow.catalog import PLANS
from dockflow.plans.reference_sql import available, reference_sql
from tests.helpers import duckdb_over, rows_of_duckdb, rows_of_spark, same_multiset


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plan_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duckdb_over(data_dir)
    cols, expected = rows_of_duckdb(con, reference_sql(name))
    df = PLANS[name](spark, data_dir)
    assert df.columns == cols
    ok, why = same_multiset(rows_of_spark(df), expected)
    assert ok, why
