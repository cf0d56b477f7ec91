"""Every query with a reference SQL file returns the same rows as DuckDB over the same tables."""

import pytest

from ledgerflow.checks import diff_rows, reference_sql, run_sql
from ledgerflow.plans import jobs

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, expected = run_sql(folder, SQL[name])
    assert df.columns == cols
    only_spark, only_sql = diff_rows(got, expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, data_dir, name):
    """The same comparison on small tables with NULLs, repeated rows and repeated keys."""
    folder = f"{data_dir}/odd"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = run_sql(folder, SQL[name])
    only_spark, only_sql = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)
