"""Demand forecasts: against last year's months, on repeating seasons, and without knowledge of later sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemetrics.plans import catalog, demand

MONTH = dt.date(2024, 7, 1)


def _units(sales, first, months):
    """Units per product and month number over ``months`` from month number ``first`` on."""
    rows = demand.monthly_units(sales, first, first + months).collect()
    return {(r.ss_item_sk, first + i): n for r in rows for i, n in enumerate(r.units)}


def _lines(spark, rows):
    """Sales lines of (item, day, quantity)."""
    key = [(item, (day - dt.date(1970, 1, 1)).days + 2440588, units) for item, day, units in rows]
    return spark.createDataFrame(key, "ss_item_sk bigint, ss_sold_date_sk bigint, ss_quantity int")


def test_forecast_beats_repeating_last_year(spark, data_root):
    sales = catalog._sales(spark, f"{data_root}/sf0.1")
    first = demand.month_number(MONTH)
    sold, before = _units(sales, first, 3), _units(sales, first - 12, 3)
    rows = demand.demand_forecast(sales, MONTH, 3).collect()
    known = sales.where(F.col("ss_sold_date_sk") < 2440588 + (MONTH - dt.date(1970, 1, 1)).days).where("ss_item_sk IS NOT NULL")
    assert len(rows) == 3 * known.select("ss_item_sk").distinct().count()
    assert all(r.forecast_units >= 0 for r in rows)
    error = repeated = 0.0
    for r in rows:
        place = r.ss_item_sk, demand.month_number(r.sold_month)
        error += (sold.get(place, 0.0) - r.forecast_units) ** 2
        repeated += (sold.get(place, 0.0) - before.get(place, 0.0)) ** 2
    assert error <= 0.9 * repeated


@pytest.mark.parametrize("months", [3, 12])
def test_repeating_seasons_are_found(spark, months):
    # Made-up products, each with a season of its own.
    def units(item, month):
        return (item * 7 + month * month * (item % 5)) % 40

    lines = [(item, dt.date(year, month, 9), units(item, month)) for item in range(1, 41) for year in (2021, 2022, 2023)
             for month in range(1, 13)]
    rows = demand.demand_forecast(_lines(spark, lines), dt.date(2024, 1, 1), months).collect()
    assert len(rows) == 40 * months
    wrong = sum(abs(r.forecast_units - units(r.ss_item_sk, r.sold_month.month)) for r in rows)
    assert wrong <= 0.1 * sum(units(r.ss_item_sk, r.sold_month.month) for r in rows)


def test_later_sales_change_nothing(spark, small_dir):
    sales = catalog._sales(spark, small_dir)
    cut = 2440588 + (MONTH - dt.date(1970, 1, 1)).days
    whole = {(r[0], r[1]): r[2] for r in demand.demand_forecast(sales, MONTH, 3).collect()}
    early = {(r[0], r[1]): r[2] for r in demand.demand_forecast(sales.where(F.col("ss_sold_date_sk") < cut), MONTH, 3).collect()}
    assert whole.keys() == early.keys()
    assert all(abs(whole[k] - early[k]) < 1e-6 for k in whole)


def test_short_pasts_give_the_mean_month(spark):
    lines = [(1, dt.date(2024, 1, 5), 4), (1, dt.date(2024, 2, 5), 8), (2, dt.date(2024, 2, 7), None),
             (None, dt.date(2024, 2, 7), 3), (3, dt.date(2024, 3, 1), 9)]
    rows = demand.demand_forecast(_lines(spark, lines), dt.date(2024, 3, 1), 2).collect()
    april = dt.date(2024, 4, 1)
    assert sorted(map(tuple, rows)) == [(1, dt.date(2024, 3, 1), 6.0), (1, april, 6.0), (2, dt.date(2024, 3, 1), 0.0), (2, april, 0.0)]
    assert demand.demand_forecast(_lines(spark, []), dt.date(2024, 3, 1), 2).collect() == []
