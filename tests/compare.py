"""Compare a Spark result with a DuckDB query result as multisets of rows.

Values are normalised before comparison: decimals to exact text, floats
rounded to 9 places, timestamps to naive UTC, so that two engines' type
choices do not hide or fake a difference.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["store_sales", "products", "raw_customers", "customer_versions", "cdc_runs"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _fix_spark_timestamps(rows, df, columns):
    """Spark returns naive local datetimes; shift them to naive UTC."""
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    ts_idx = [i for i, c in enumerate(columns) if kinds.get(c) == "timestamp"]
    if not ts_idx:
        return rows
    out = []
    for r in rows:
        r = list(r)
        for i in ts_idx:
            if r[i] is not None:
                local = dt.datetime.fromisoformat(r[i])
                r[i] = local.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
        out.append(tuple(r))
    return out


def diff(df, con, sql, columns=None, limit=5):
    """Rows only in Spark and rows only in DuckDB, as two short lists."""
    columns = columns or df.columns
    left = Counter(_fix_spark_timestamps(spark_rows(df, columns), df, columns))
    right = Counter(duck_rows(con, sql, columns))
    only_left = list((left - right).elements())
    only_right = list((right - left).elements())
    return (sorted(only_left, key=_key)[:limit], sorted(only_right, key=_key)[:limit],
            sum(left.values()), sum(right.values()))
