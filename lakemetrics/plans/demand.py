"""Learned forecast of the units each product sells in the coming months.

A month is forecast from three estimates of it: the product's units in the
same month of the year before, and its level over the last twelve and the
last three months, each carried to the month by the season of all products
together. How much each estimate counts is learned by forecasting the months
before the cut from what was known at the time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.functions.columns import day_of_key
from lakemetrics.sources.workspace import keep

ITEM = "ss_item_sk"
YEAR = 12
RECENT = 3           # months of the short level
TRAINING_CUTS = 12   # past months from which forecasts are made in order to learn


def month_number(day: dt.date) -> int:
    """Months since year 0, so that months can be counted and subtracted."""
    return day.year * 12 + day.month - 1


def monthly_units(sales: DataFrame, first: int, cut: int) -> DataFrame:
    """Per product sold before month ``cut``: its units in each month from ``first`` up to ``cut``, as an array."""
    day = day_of_key("ss_sold_date_sk")
    month = F.year(day) * 12 + F.month(day) - 1
    sold = sales.where(F.col(ITEM).isNotNull()).select(ITEM, month.alias("month"), "ss_quantity").where(F.col("month") < cut)
    months = sold.groupBy(ITEM, F.greatest("month", F.lit(first - 1)).alias("month")).agg(
        F.coalesce(F.sum("ss_quantity"), F.lit(0)).cast("double").alias("units"))
    by_month = months.groupBy(ITEM).agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"))
    return by_month.select(ITEM, F.transform(
        F.sequence(F.lit(first), F.lit(cut - 1)),
        lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0))).alias("units"))


def _sum(units: Column) -> Column:
    return F.aggregate(units, F.lit(0.0), lambda total, n: total + n)


def demand_forecast(sales: DataFrame, first_month: dt.date, months: int) -> DataFrame:
    """Per product sold before ``first_month`` and month from it on: the units it is expected to sell.

    Lines without a quantity count as no units. With too short a past to
    learn from (under 16 months), a product's mean month is its forecast.
    """
    if not 1 <= months <= YEAR:
        raise ValueError(f"months must be between 1 and {YEAR}, not {months}")
    cut = month_number(first_month)
    first = cut - TRAINING_CUTS - YEAR - RECENT
    products = keep(monthly_units(sales, first, cut), "monthly_units")
    # One row per month of a window of fixed length.
    totals = dict(products.select(F.posexplode("units").alias("place", "units"))
                  .groupBy((F.col("place") + first).alias("month")).agg(F.sum("units")).collect())
    start = min((m for m, units in totals.items() if units > 0), default=cut)

    def season(month: int, usual: range) -> float:
        """Units of all products in the same month of the year before, as a share of those in ``usual``."""
        units = sum(totals.get(m, 0.0) for m in usual)
        return totals.get(month - YEAR, 0.0) / units if units > 0 else 0.0

    def described(pairs: list[tuple[int, int]]) -> DataFrame:
        """Each product with the estimates of every ``(known, month)``: of ``month``, from what was sold before ``known``."""
        asked = F.array(*[F.struct(
            F.lit(known).alias("known"), F.lit(month).alias("month"),
            F.lit(season(month, range(known - YEAR, known))).alias("of_year"),
            F.lit(season(month, range(known - YEAR - RECENT, known - YEAR))).alias("of_recent")) for known, month in pairs])

        def place(month: Column) -> Column:
            return month - first + 1

        estimates = F.array(
            F.element_at("units", place(F.col("month") - YEAR)),
            _sum(F.slice("units", place(F.col("known") - YEAR), YEAR)) * F.col("of_year"),
            _sum(F.slice("units", place(F.col("known") - RECENT), RECENT)) * F.col("of_recent"))
        return products.select("*", F.inline(asked)).select(
            ITEM, "month", array_to_vector(estimates).alias("features"),
            F.try_element_at("units", place(F.col("month"))).alias("label"))

    asked = range(cut, cut + months)
    learned = [(known, known + ahead) for known in range(cut - TRAINING_CUTS, cut) for ahead in range(months)
               if known + ahead < cut and known - YEAR - RECENT >= start]
    if learned:
        model = LinearRegression(fitIntercept=False, regParam=1e-6, predictionCol="forecast").fit(described(learned))
        forecast = model.transform(described([(cut, month) for month in asked]))
    else:
        past = min(YEAR, max(cut - start, 1))
        forecast = products.select(ITEM, F.explode(F.sequence(F.lit(cut), F.lit(cut + months - 1))).alias("month"),
                                   (_sum(F.slice("units", -past, past)) / past).alias("forecast"))
    sold_month = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return forecast.select(ITEM, sold_month.alias("sold_month"), F.greatest("forecast", F.lit(0.0)).alias("forecast_units"))
