"""Erase the personal data of given customers from every stored layer of the lake.

A first pass reads only the key and partition columns of a layer and finds the
partitions that hold the keys. Only those are read whole, written without the
erased data to a staging folder, and published in place of the old ones, so a
run that stops can be repeated. What was staged is cleared afterwards: no file
in the layer's folder still holds an erased row.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.operators.joins import broadcast_if_small
from lakemetrics.sources import staged
from lakemetrics.sources.tables import scan_parquet


@dataclass(frozen=True)
class Layer:
    """A stored table and its customer key; ``keep_rows`` empties the key instead of removing the row."""
    name: str
    path: str
    schema: T.StructType
    partition_by: list[str]
    key: str
    keep_rows: bool = False


def _without(flagged: DataFrame, layer: Layer) -> DataFrame:
    if not layer.keep_rows:
        return flagged.where("_erased IS NULL").drop("_erased")
    erased = F.col("_erased").isNotNull()
    return flagged.withColumns({
        layer.key: F.when(~erased, F.col(layer.key)),
        "has_missing_customer": erased | F.col("has_missing_customer")}).drop("_erased")


def erase_from_layer(spark: SparkSession, layer: Layer, keys: DataFrame, broadcast: bool) -> tuple[int, int, int]:
    """Erase ``keys`` (distinct, in column ``_erased``) from one layer: rows before, erased and after.

    Keys that are ``broadcast`` leave the stored rows where they were read, so they are written without a shuffle.
    """
    staged.complete_pending(spark, layer.path, layer.schema, layer.partition_by)
    stored = scan_parquet(spark, layer.path, layer.schema)
    flagged = stored.join(keys, F.col(layer.key) == F.col("_erased"), "left")
    found = flagged.groupBy(*layer.partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_erased").alias("erased")).collect()
    before, erased = sum(r["rows"] for r in found), sum(r["erased"] for r in found)
    touched = [({c: r[c] for c in layer.partition_by}, layer.keep_rows or r["rows"] > r["erased"])
               for r in found if r["erased"]]
    if touched:
        content = _without(flagged.where(staged.in_partitions([values for values, _ in touched])), layer)
        entries = staged.stage(spark, layer.path, content.select(*stored.columns), layer.partition_by, touched,
                               in_place=broadcast)
        staged.publish(spark, layer.path, layer.schema, layer.partition_by, entries)
        staged.release(spark, entries, layer.schema)
    return before, erased, before if layer.keep_rows else before - erased


def erase_customers(spark: SparkSession, layers: list[Layer], customers: Iterable[int]) -> DataFrame:
    """Erase the data of ``customers`` from all ``layers``; return what each lost. Repeating it changes nothing."""
    wanted = spark.createDataFrame([(key,) for key in customers], "_erased long").where("_erased IS NOT NULL").distinct()
    keys = broadcast_if_small(wanted)
    return spark.createDataFrame([(layer.name, *erase_from_layer(spark, layer, keys, keys is not wanted)) for layer in layers],
                                 "layer string, rows_before bigint, rows_erased bigint, rows_after bigint")
