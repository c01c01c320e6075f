"""Stored intermediate tables and row numbering shared by the corpus operators."""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.sources.workspace import new_workspace

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def store(df: DataFrame, name: str, batch_rows: int = 256) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The stored copy cuts the lineage, survives lost executors and keeps
    generated values such as row ids fixed. ``batch_rows`` bounds how many
    texts a Python task holds at a time.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    with _setting(spark, BATCH_ROWS, str(batch_rows)):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def carried(rows: DataFrame, **more: str) -> T.StructType:
    """Schema of a Python step that hands on column ``id`` of ``rows`` and adds ``more`` (name=type)."""
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in more.items()]
    return T.StructType([rows.schema["id"], *added])


def number_within(df: DataFrame, key: str, row_id: str, out: str, group_rows: int = 20_000) -> DataFrame:
    """Add ``out``: a gapless number from 0 inside each value of ``key``.

    ``df`` must be stored, so that ``row_id`` is fixed. Rows of one key are
    numbered in groups of about ``group_rows``, which are then offset by the
    sizes of the groups before them, so a key that holds most rows is still
    numbered by many tasks.
    """
    groups = max(1, math.ceil(df.count() / group_rows))
    group = F.pmod(F.xxhash64(row_id), F.lit(groups)).alias("_group")
    before = Window.partitionBy("_key").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(F.col(key).alias("_key"), group).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_key", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(key, "_group").orderBy(row_id)
    return (df.withColumn("_group", group)
            .withColumn("_number", F.row_number().over(inside) - 1)
            .join(offsets.withColumnRenamed("_group", "_offset_group"),
                  (F.col(key) == F.col("_key")) & (F.col("_group") == F.col("_offset_group")))
            .withColumn(out, F.col("_number") + F.col("_before"))
            .drop("_group", "_number", "_key", "_offset_group", "_rows", "_before"))
