"""Joins with a checked broadcast side.

A dimension is broadcast only after its row count and estimated size are
checked against bounds; a larger one falls back to a shuffle join, where
adaptive execution still splits skewed keys (such as one hot product) over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast to every task only within both bounds.
DEFAULT_BROADCAST_ROWS = 5_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_FIXED_WIDTHS = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
    T.TimestampNTZType: 8,
}
_ROW_OVERHEAD = 16


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """Row count and an estimate of the in-memory bytes of ``df``, from one aggregation.

    Strings and binaries count their actual lengths; other columns their
    fixed widths (decimals 8 or 16 bytes), plus a per-row overhead.
    """
    fixed = _ROW_OVERHEAD
    variable = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, T.DecimalType):
            fixed += 8 if f.dataType.precision <= 18 else 16
        else:
            fixed += _FIXED_WIDTHS.get(type(f.dataType), 8)
    width = sum(variable[1:], variable[0]) if variable else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("v")).first()
    rows = row["n"] or 0
    return rows, rows * fixed + (row["v"] or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is within ``max_rows`` and ``max_bytes``."""
    rows, size = estimated_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches no non-NULL key of ``right``.

    A NULL key on the left never matches, so it is kept.
    """
    right_key = right_key or left_key
    keys = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return left.join(keys, left[left_key] == keys["_k"], "left_anti")
