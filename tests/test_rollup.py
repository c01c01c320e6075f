"""Every level of the sales roll-up equals its own aggregation, and the buyer estimates stay close."""

import duckdb

from lakemetrics.plans import catalog
from tests.compare import duckdb_connection

LEVELS_SQL = """
WITH latest AS (SELECT c_customer_sk, min(c_birth_country) AS c_birth_country FROM current GROUP BY 1),
lines AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS DATE) AS m,
                 i_category AS c, c_birth_country AS b, ss_customer_sk, ss_net_paid
          FROM store_sales LEFT JOIN products ON i_item_sk = ss_item_sk LEFT JOIN latest ON c_customer_sk = ss_customer_sk)
SELECT GROUPING(m) = 0, GROUPING(c) = 0, GROUPING(b) = 0, m, c, b, count(*), sum(ss_net_paid), count(DISTINCT ss_customer_sk)
FROM lines GROUP BY CUBE (m, c, b)"""


def test_levels_match_separate_aggregations(spark, small_dir):
    con: duckdb.DuckDBPyConnection = duckdb_connection(small_dir)
    current = catalog.processed_customers_current(spark, small_dir).select("c_customer_sk", "c_birth_country").toArrow()
    con.register("current", current)
    want = {row[:6]: row[6:] for row in con.sql(LEVELS_SQL).fetchall()}
    rows = catalog.sales_rollup(spark, small_dir).collect()
    assert len(rows) == len(want)
    errors = []
    for row in rows:
        lines, revenue, customers = want[tuple(row)[:6]]
        assert (row.lines, row.revenue) == (lines, revenue)
        errors.append(abs(row.approx_customers - customers) / max(customers, 1))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
