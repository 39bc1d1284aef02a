"""Every query with expected-result SQL returns the same rows as DuckDB does."""

import os

import pytest

from larder.plans import analysis, maintenance, questions, reports
from larder.plans.oracle import oracle_queries

from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOBS = {}
for module in (reports, maintenance, analysis, questions):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS[name] = fn

SQL = oracle_queries()
CASES = sorted(set(SQL) & set(JOBS))


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_dir, tables, name):
    root = os.path.join(data_dir, tables)
    df = JOBS[name](spark, root)
    cols, want = duckdb_rows(root, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(spark_rows(df), want)
