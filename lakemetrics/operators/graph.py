"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.sources.workspace import keep


def _to_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least b, or a itself if less, of each a."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("node")).select("a", "b", F.least("node", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(a, root) for each node that is not the least one of its component.

    ``links`` has columns ``a`` and ``b``; order and repeats don't matter.
    Every round first hangs each node's larger neighbours on its least one,
    then its smaller neighbours, until only stars are left. The rounds grow
    with the logarithm of the number of nodes.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.withColumnRenamed("b", "root")
        seen = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_least(larger)
        links = keep(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                     .unionAll(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
