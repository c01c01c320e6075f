"""Learned forecasts of what customers do next, always with a cut in time.

A model that speaks about the days after some date learns from the same
number of days before it: what was known at the start of those days describes
a customer, and what happened in them is the answer to learn.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.plans.behaviour import CUSTOMER, DAY, TICKET
from lakemetrics.sources.workspace import keep

# Days before the cut over which a customer's tickets are counted apart.
WINDOWS = (30, 90, 180, 365)


def _described(days: DataFrame, cut: int, horizon: int) -> DataFrame:
    """Each customer who bought by day ``cut``: features up to then, and whether it buys in the ``horizon`` days after."""
    past = F.col(DAY) <= cut

    def tickets(since: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(past & since, F.col("tickets"))), F.lit(0)))

    last = F.max(F.when(past, F.col(DAY)))
    first = F.min(F.when(past, F.col(DAY)))
    features = F.array(
        tickets(F.lit(True)), *[tickets(F.col(DAY) > cut - days_back) for days_back in WINDOWS],
        F.log1p(cut - last), F.log1p(cut - first), F.log1p(F.count_if(past)),
        F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(past, F.col("spend"))), F.lit(0)).cast("double"))))
    return days.where(F.col(DAY) <= cut + horizon).groupBy(CUSTOMER).agg(
        last.alias("last"), features.alias("features"), F.coalesce(F.max(~past), F.lit(False)).alias("bought_again"),
    ).where("last IS NOT NULL").select(CUSTOMER, array_to_vector("features").alias("features"), "bought_again")


def repeat_purchase_model(sales: DataFrame, cut: int, horizon: int) -> DataFrame:
    """Per customer known by day ``cut``: the learned probability of buying within ``horizon`` days, and whether it did.

    The model learns from the last ``horizon`` days up to ``cut`` and never
    reads a later line. If nobody, or everybody, bought in them, each
    customer gets that share.
    """
    days = keep(sales.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER, DAY).agg(
        F.count_distinct(TICKET).alias("tickets"), F.sum("ss_net_paid").alias("spend")), "customer_days")
    known = keep(_described(days, cut - horizon, horizon).withColumn("label", F.col("bought_again").cast("double")), "known")
    share = known.agg(F.avg("label")).first()[0]
    asked = _described(days, cut, horizon)
    if share in (None, 0.0, 1.0):
        return asked.select(CUSTOMER, F.lit(share or 0.0).alias("buy_probability"), "bought_again")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-3, maxIter=50).fit(known)
    return model.transform(asked).select(
        CUSTOMER, vector_to_array("probability")[1].alias("buy_probability"), "bought_again")
