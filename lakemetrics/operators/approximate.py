"""Approximate aggregates for dashboards that refresh often.

They trade a bounded error for the absence of exact distinct sets and
global sorts: HLL sketches for distinct counts, and a quantile sketch
(``percentile_approx``) for cut-offs and percentiles. Only the
sketch's few hundred cut-off values ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_config_k: int = 12) -> Column:
    """HLL sketch estimate of the distinct non-NULL values of ``col``, as a double.

    Uses the DataSketches HLL sketch: small groups stay in its coupon-list
    mode, where the count is practically exact (an item with four buyers
    gets 4), and large ones switch to a dense sketch of ``2**lg_config_k``
    buckets (relative standard error about ``1.04 / sqrt(2**lg_config_k)``,
    1.6% at the default). Sketches are mergeable, so per-period sketches
    can be kept and combined for cheap refreshes. An all-NULL group gives 0.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)),
                      F.lit(0)).cast("double")


def quantile_cutoffs(df: DataFrame, col: str, fractions: list[float],
                     accuracy: int = 10_000) -> list:
    """Sketch quantiles of ``col`` at ``fractions``; each is one of the input values."""
    row = df.agg(F.percentile_approx(col, fractions, accuracy).alias("q")).first()
    return [] if row is None or row["q"] is None else list(row["q"])


def approx_cdf(df: DataFrame, col: str, out: str, grid: int = 1000,
               accuracy: int = 10_000) -> DataFrame:
    """Add ``out``: an estimate of the fraction of non-NULL ``col`` values <= the row's value.

    The sketch gives the values at fractions ``j / grid``; a row's estimate is
    the midpoint between the last grid fraction whose value it reaches and the
    next one, found by binary search (``Bucketizer``) in the JVM. Equal values
    get equal estimates and the estimate never falls as the value rises.
    The error is at most ``1 / (2 * grid)`` plus the sketch's ``1 / accuracy``.
    NULL values give NULL.
    """
    fractions = [j / grid for j in range(1, grid)]
    cuts = quantile_cutoffs(df.where(F.col(col).isNotNull()), col, fractions, accuracy)
    if not cuts:
        return df.withColumn(out, F.lit(None).cast("double"))
    # For each distinct cut value keep the largest fraction that reaches it.
    reach: dict[float, float] = {}
    for frac, value in zip(fractions, cuts):
        reach[float(value)] = frac
    splits = sorted(reach)
    estimates = [0.5 / grid] + [reach[v] + 0.5 / grid for v in splits]
    bucketizer = Bucketizer(splits=[float("-inf")] + splits + [float("inf")],
                            inputCol="_v", outputCol="_bucket", handleInvalid="keep")
    bucketed = bucketizer.transform(df.withColumn("_v", F.col(col).cast("double")))
    lookup = F.array(*[F.lit(e) for e in estimates])
    est = F.when(F.col(col).isNotNull(),
                 F.least(F.lit(1.0), F.try_element_at(lookup, F.col("_bucket").cast("int") + 1)))
    return bucketed.withColumn(out, est).drop("_v", "_bucket")
