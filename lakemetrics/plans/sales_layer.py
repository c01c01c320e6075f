"""Loads sales lines as they land into the processed sales layer, stored by month of sale.

Every load writes folders of its own below the months that it brings lines
for, so other months, and the lines of earlier loads, are never rewritten. A
load is noted before it writes and again when it is done. One that was stopped
is repeated by the next call before anything else, and replaces what it had
written, so each line is stored exactly once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.functions.columns import day_of_key
from lakemetrics.schemas import STORE_SALES
from lakemetrics.sources.sinks import append_rows, replace_partitions
from lakemetrics.sources.tables import scan_or_empty

PARTITION_BY = ["year", "month", "load"]
LAYER_SCHEMA = T.StructType([
    *STORE_SALES.fields,
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("load", T.LongType()),      # time of the load, in microseconds since 1970
])
LOADS_SCHEMA = T.StructType([T.StructField("load", T.LongType()), T.StructField("done", T.BooleanType())])


def _micros(at: dt.datetime) -> int:
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """All stored lines with their month and the load that brought them."""
    return scan_or_empty(spark, os.path.join(path, "lines"), LAYER_SCHEMA)


def load_sales(spark: SparkSession, sales: DataFrame, path: str, at: dt.datetime) -> None:
    """Store the lines of ``sales`` that landed after the last load and no later than ``at``.

    ``sales`` only ever gains lines that land later. A line without a landing
    time is never loaded; one without a sale day is stored under a NULL month.
    """
    log = os.path.join(path, "loads")

    def note(load: int, done: bool) -> None:
        append_rows(spark.createDataFrame([(load, done)], LOADS_SCHEMA).coalesce(1), log)

    state = scan_or_empty(spark, log, LOADS_SCHEMA).agg(
        F.max("load").alias("started"), F.max(F.when(F.col("done"), F.col("load"))).alias("done")).first()
    last = state["done"]
    stopped = [state["started"]] if state["started"] != last else []
    for load in [*stopped, _micros(at)]:
        if last is not None and load <= last:
            continue
        landed = F.col("ss_loaded_at") <= F.timestamp_micros(F.lit(load))
        if last is not None:
            landed = landed & (F.col("ss_loaded_at") > F.timestamp_micros(F.lit(last)))
        day = day_of_key("ss_sold_date_sk")
        lines = sales.where(landed).select(*STORE_SALES.names).withColumns(
            {"year": F.year(day), "month": F.month(day), "load": F.lit(load).cast("long")})
        note(load, False)
        replace_partitions(lines, os.path.join(path, "lines"), PARTITION_BY)
        note(load, True)
        last = load


def stored_months(layer: DataFrame) -> DataFrame:
    """Per stored month: its lines and revenue, the loads that brought it lines, and the latest of them."""
    return layer.groupBy("year", "month", "load").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("revenue")).groupBy("year", "month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("loads"), F.timestamp_micros(F.max("load")).alias("last_load"))
