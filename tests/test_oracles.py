"""Every catalog query with an exact SQL statement equals that statement's rows."""

import pytest

from lakemetrics.plans import catalog, catalog_sql
from tests.compare import diff, duckdb_connection

NAMES = sorted(catalog_sql.ORACLE_SQL)


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_connection(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small_dir, duck, name):
    df = getattr(catalog, name)(spark, small_dir)
    only_spark, only_sql, n_spark, n_sql = diff(df, duck, catalog_sql.ORACLE_SQL[name])
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
    assert n_spark == n_sql


@pytest.mark.parametrize("name", ["rfm_scores", "customer_360", "cdc_replay_runs", "product_metrics"])
def test_odd_tables_match_sql(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    df = getattr(catalog, name)(spark, odd)
    only_spark, only_sql, _, _ = diff(df, duckdb_connection(odd), catalog_sql.ORACLE_SQL[name])
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
