"""Sales totals at every level of month, category and customer country, from stored summaries.

A summary row holds the totals of one month, category and country, and a sketch
of its buyers. Sketches can be merged, so any range of months, and every
coarser level, follows from the summaries without reading those sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.functions.columns import day_of_key
from lakemetrics.plans.behaviour import CUSTOMER, DAY

LEVELS = {"by_month": "sold_month", "by_category": "i_category", "by_country": "c_birth_country"}
# Base-2 logarithm of the registers of a buyer sketch: a standard error of about 1.5%.
SKETCH_SIZE = 12


def sales_summaries(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines, revenue and a buyer sketch per month, category and country.

    ``customers`` may hold several rows of a customer; the smallest known
    country counts. Sales are summed per customer, month and category before
    they meet the customers, so the anonymous ones are few rows by then.
    """
    sums = enriched.groupBy(CUSTOMER, F.trunc(day_of_key(DAY), "month").alias("sold_month"), "i_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("revenue"))
    countries = customers.groupBy("c_customer_sk").agg(F.min("c_birth_country").alias("c_birth_country"))
    located = sums.join(countries, F.col(CUSTOMER) == F.col("c_customer_sk"), "left")
    return located.groupBy(*LEVELS.values()).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.hll_sketch_agg(CUSTOMER, SKETCH_SIZE).alias("buyers"))


def roll_up(summaries: DataFrame) -> DataFrame:
    """Totals for every way to break the summaries down by none, some or all of their levels."""
    return summaries.cube(*LEVELS.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in LEVELS.items()],
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_customers"),
    ).select(*LEVELS, *LEVELS.values(), "lines", "revenue", "approx_customers")
