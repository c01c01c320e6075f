"""Interval lookup: for each timestamp, the surrounding pair of sorted boundaries.

Given a small set of boundary instants ``b1 < ... < bk`` (watermarks of a
control log, for example), :func:`locate_between` adds to every row the
greatest boundary strictly before its timestamp and the smallest boundary at
or after it. Spark has no as-of join, so this is the bucketed equi-join
form: each interval ``(b(i-1), b(i)]`` is exploded into the UTC days it
covers, both sides are joined on the day, and a range filter picks the one
interval that contains the timestamp. The exploded side has at most
``k + days spanned`` rows; its row count is checked before it is broadcast,
and a larger one is joined with a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions.columns import utc_wall_clock

# Exploded boundary tables up to this many rows are broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _day(ts) -> F.Column:
    return F.to_date(utc_wall_clock(ts))


def locate_between(df: DataFrame, ts_col: str, boundaries: DataFrame, boundary_col: str,
                   before_col: str, after_col: str,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``before_col`` (greatest boundary < ts) and ``after_col`` (least boundary >= ts).

    Either is NULL where no such boundary exists, and both are NULL when the
    timestamp is NULL. ``boundaries`` must hold distinct, non-NULL values and
    stay small (it is ranked in one ordered window).
    """
    b = boundaries.select(F.col(boundary_col).alias("_hi"))
    span = b.agg(_day(F.min("_hi")).alias("dmin"), _day(F.max("_hi")).alias("dmax")).first()
    if span is None or span["dmin"] is None:
        return (df.withColumn(before_col, F.lit(None).cast("timestamp"))
                  .withColumn(after_col, F.lit(None).cast("timestamp")))
    dmin, dmax = F.lit(span["dmin"]), F.lit(span["dmax"])
    # Each boundary closes the interval opened by its predecessor, and the
    # greatest one opens the last, unbounded interval.
    closed = b.withColumn("_lo", F.lag("_hi").over(Window.orderBy("_hi")))
    open_end = b.agg(F.max("_hi").alias("_lo")).withColumn("_hi", F.lit(None).cast("timestamp"))
    intervals = closed.unionByName(open_end)
    # Days covered by each interval, clamped to the boundaries' own span so
    # the unbounded ends do not explode over centuries.
    exploded = intervals.select(
        "_lo", "_hi",
        F.explode(F.sequence(F.coalesce(_day(F.col("_lo")), dmin),
                             F.coalesce(_day(F.col("_hi")), dmax))).alias("_bday"))
    side = F.broadcast(exploded) if exploded.count() <= broadcast_rows else exploded
    rows = df.withColumn("_rday", F.least(F.greatest(_day(F.col(ts_col)), dmin), dmax))
    ts = rows[ts_col]
    hit = ((F.col("_bday") == F.col("_rday"))
           & (F.col("_lo").isNull() | (ts > F.col("_lo")))
           & (F.col("_hi").isNull() | (ts <= F.col("_hi"))))
    joined = rows.join(side, hit, "left")
    return (joined.withColumnRenamed("_lo", before_col).withColumnRenamed("_hi", after_col)
            .drop("_rday", "_bday"))
