"""Every job with stated SQL returns exactly the rows the SQL returns.

The SQL runs in DuckDB over the same feeds; rows are compared as multisets
(sorted outputs are checked in test_ordering.py).
"""

from __future__ import annotations

import pytest
from compare import duckdb_rows, diff

from shopflow.plans import retail, samples
from shopflow.plans.sql import load_all

SQL = load_all()
# The incremental refresh needs files landing over time; it is exercised in
# test_streaming.py with landings the test builds.
BATCH = sorted(n for n in SQL if n != "incremental_refresh_all")


def job(name):
    for module in (retail, samples):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    df = job(name)(spark, path)
    cols, expected = duckdb_rows(SQL[name], path)
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
