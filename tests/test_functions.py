"""Column functions on small hand-built rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from lakemetrics.functions import columns as C

UTC = dt.timezone.utc


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_either_run_time_form(spark):
    got = one(spark, C.parse_utc_text("t"), "t string",
              ("2024-03-01-10:20:30",), ("2024-03-01 10:20:30",), ("not a time",), (None,))
    want = dt.datetime(2024, 3, 1, 10, 20, 30, tzinfo=UTC)
    assert [g.astimezone(UTC) if g else None for g in got] == [want, want, None, None]


def test_utc_year_month_text(spark):
    # 23:30 UTC on New Year's Eve is still December in UTC.
    ts = dt.datetime(2023, 12, 31, 23, 30, tzinfo=UTC)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        C.utc_year_text("t"), C.utc_month_text("t"), C.iso_text("t"), C.run_id_text("t")).first()
    assert tuple(row) == ("2023", "12", "2023-12-31T23:30:00.000000", "2023-12-31-23:30:00")


def test_margin_pct(spark):
    rows = [(D("2.01"), D("200.00")), (D("1.00"), D("0.00")), (None, D("5.00")),
            (D("-3.00"), D("7.00")), (D("16.00"), D("40.00")),
            (D("9041.83"), D("175399.24")), (D("-661968.42"), D("854869.79"))]
    got = one(spark, C.margin_pct("p", "r"), "p decimal(34,2), r decimal(22,2)", *rows)
    # 1.005 rounds half-up to 1.01; -42.857... to -42.86; zero revenue gives NULL.
    # 5.1549999... is 5.15: rounding it to more places first would give 5.16.
    assert got == [D("1.01"), None, None, D("-42.86"), D("40.00"), D("5.15"), D("-77.43")]


def test_dates_and_ages(spark):
    rows = [(1984, 6, 15), (2000, 2, 29), (1900, 2, 29), (1990, 13, 1), (1990, 4, 31), (None, 1, 1)]
    got = one(spark, C.date_from_parts("y", "m", "d"), "y int, m int, d int", *rows)
    assert got == [dt.date(1984, 6, 15), dt.date(2000, 2, 29), None, None, None, None]
    ages = one(spark, C.age_in_years(F.col("b"), dt.date(2024, 6, 10)), "b date",
               (dt.date(1984, 6, 15),), (dt.date(2024, 6, 10),), (None,))
    assert ages == [40, 0, None]


def test_flags_and_labels(spark):
    got = one(spark, C.is_equal_flag("s", "premium"), "s string",
              ("premium",), ("Premium",), (" premium",), (None,))
    assert got == [True, False, False, False]
    labels = one(spark, C.segment_label("x"), "x int", (15,), (13,), (12,), (7,), (5,), (4,), (None,))
    assert labels == ["champions", "champions", "loyal_customers", "potential_loyalists",
                      "at_risk", "lost", "lost"]
