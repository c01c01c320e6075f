"""Small hand-built cases for cleansing, the marts and their odd behaviours.

All names, emails and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lakemetrics.operators.quality import QualityGateError, gate_row_retention
from lakemetrics.plans import cleanse, curate
from lakemetrics.schemas import PRODUCTS, RAW_CUSTOMERS, STORE_SALES

AS_OF = dt.date(2024, 6, 10)
NOW = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)


def raw_row(key, first="Ann", last="Lee", day=15, month=6, year=1984, country="JAPAN",
            email=" Ann@Mail.TEST ", ym=("2024", "1")):
    return (key, f"ID{key}", 1, 2, 3, 4, 5, "Ms.", first, last, "Y", day, month, year, country,
            f"login{key}", email, 6, ym[0], ym[1])


@pytest.fixture(scope="module")
def cleansed(spark):
    rows = [
        raw_row(1),
        raw_row(2, day=29, month=2, year=2000),
        raw_row(3, day=30, month=2, year=1990),
        raw_row(4, year=None),
        raw_row(5, first=None),
        raw_row(6, email=" A@B.COM "),
        raw_row(7, email=None),
        raw_row(8, email="   "),
        raw_row(9, email="\tx@y.test"),
        raw_row(10, country="GUINEA-BISSAU"),
        raw_row(11, country="CÔTE D'IVOIRE"),
        raw_row(12, country=" united states"),
        raw_row(13, first=" Bo"),
    ]
    raw = spark.createDataFrame(rows, RAW_CUSTOMERS)
    out = cleanse.transform_customers(raw, AS_OF, NOW).collect()
    return {r["c_customer_sk"]: r for r in out}


def test_birth_dates_and_ages(cleansed):
    assert cleansed[1]["c_birth_date"] == dt.date(1984, 6, 15)
    assert cleansed[1]["c_age"] == 40  # days / 365 ignores leap days
    assert cleansed[2]["c_birth_date"] == dt.date(2000, 2, 29)
    assert cleansed[2]["c_age"] == 24
    assert cleansed[3]["c_birth_date"] is None and cleansed[3]["c_age"] is None
    assert cleansed[4]["c_birth_date"] is None and cleansed[4]["c_age"] is None


def test_names_emails_countries(cleansed):
    assert cleansed[1]["c_full_name"] == "Ann Lee"
    assert cleansed[5]["c_full_name"] is None
    assert cleansed[13]["c_full_name"] == " Bo Lee"
    assert cleansed[6]["c_email_address"] == "a@b.com" and not cleansed[6]["has_missing_email"]
    assert cleansed[7]["c_email_address"] is None and cleansed[7]["has_missing_email"]
    assert cleansed[8]["c_email_address"] == "" and cleansed[8]["has_missing_email"]
    assert cleansed[9]["c_email_address"] == "\tx@y.test" and not cleansed[9]["has_missing_email"]
    assert cleansed[10]["c_birth_country"] == "Guinea-bissau"
    assert cleansed[11]["c_birth_country"] == "Côte D'ivoire"
    assert cleansed[12]["c_birth_country"] == " United States"
    assert "c_login" not in cleansed[1].asDict()
    assert cleansed[1]["processed_at"].astimezone(dt.timezone.utc) == NOW


def test_gates():
    assert gate_row_retention(100, 95).passed
    assert not gate_row_retention(100, 94).retention_passed
    zero = gate_row_retention(0, 0)
    assert zero.retention_passed and not zero.non_empty_passed
    with pytest.raises(QualityGateError):
        gate_row_retention(100, 94).enforce()
    with pytest.raises(QualityGateError):
        zero.enforce()


def test_lossy_month_fails_before_write(spark, tmp_dir):
    rows = [raw_row(k, ym=("2024", "3")) for k in range(1, 21)]
    raw = spark.createDataFrame(rows, RAW_CUSTOMERS)
    processed = cleanse.transform_customers(raw, AS_OF, NOW).where(F.col("c_customer_sk") > 2)
    with pytest.raises(QualityGateError):
        cleanse.gate_month(raw, processed).enforce()


@pytest.fixture(scope="module")
def mart_inputs(spark):
    products = spark.createDataFrame(
        [(1, "I1", "P1", "Books", D("10.00"), D("6.00"), None, None, True),
         (2, "I2", "P2", "Music", D("20.00"), D("15.00"), None, None, True),
         (3, "I3", "P3", "Books", D("10.00"), D("4.00"), None, None, True),
         (4, "I4", "P4", "Music", D("5.00"), D("1.00"), None, None, True),
         (5, "I5", "P5", "Music", D("1.00"), D("3.00"), None, None, True)], PRODUCTS)
    loaded = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sales = spark.createDataFrame(
        [(100, 1, 1, 10, 2, D("10.00"), D("0.00"), D("20.00"), True, False, loaded),
         (100, 2, 1, 10, 1, D("20.00"), D("0.00"), D("20.00"), True, False, loaded),
         (101, 3, 2, 20, 4, D("10.00"), D("0.00"), D("40.00"), True, False, loaded),
         (102, 9, 3, 30, 1, D("5.00"), D("0.00"), D("5.00"), True, False, loaded),
         (103, 1, None, 40, 2, D("10.00"), D("0.00"), D("20.00"), True, True, loaded),
         (104, 5, 4, 50, 1, D("1.00"), D("100.00") / 2, D("0.00"), False, False, loaded)],
        STORE_SALES)
    return sales, products


@pytest.mark.parametrize("num_partitions", [None, 3])
def test_customer_scores(spark, mart_inputs, num_partitions):
    sales, products = mart_inputs
    stats = curate.customer_stats(curate.enrich_sales(sales, products))
    scored = {r["ss_customer_sk"]: r for r in curate.score_customers(
        stats, num_partitions=num_partitions).collect()}
    expected = {
        1: (2, D("40.00"), D("13.00"), 2, 5, 5, 4, "champions", 1, 0.0),
        2: (1, D("40.00"), D("24.00"), 1, 4, 2, 5, "loyal_customers", 1, 0.0),
        None: (1, D("20.00"), D("8.00"), 1, 2, 1, 3, "at_risk", 3, 0.5),
        3: (1, D("5.00"), None, 0, 3, 3, 2, "potential_loyalists", 4, 0.75),
        4: (1, D("0.00"), D("-3.00"), 1, 1, 4, 1, "at_risk", 5, 1.0),
    }
    for key, exp in expected.items():
        r = scored[key]
        got = (r["total_orders"], r["total_spend"], r["total_gross_profit"], r["unique_categories"],
               r["r_score"], r["f_score"], r["m_score"], r["rfm_segment"], r["revenue_rank"],
               r["revenue_percentile"])
        assert got == exp, key


def test_preferred_category_and_360(spark, mart_inputs):
    sales, products = mart_inputs
    enriched = curate.enrich_sales(sales, products)
    spend = curate.category_spend(enriched)
    ties = sorted((r[0] if r[0] is not None else -1, r[1] or "")
                  for r in curate.preferred_category(spend).collect())
    assert ties == [(-1, "Books"), (1, "Books"), (1, "Music"), (2, "Books"), (3, ""), (4, "Music")]
    single = {r[0]: r[1] for r in curate.preferred_category(spend, ties="first").collect()}
    assert single[1] == "Books" and single[3] is None
    customers = spark.createDataFrame(
        [(k, f"C{k}", "X Y", "x@y.test", "Japan", 40, dt.date(1984, 1, 1), "N") for k in range(1, 6)],
        "c_customer_sk bigint, c_customer_id string, c_full_name string, c_email_address string, "
        "c_birth_country string, c_age bigint, c_birth_date date, c_preferred_cust_flag string")
    scored = curate.score_customers(curate.customer_stats(enriched))
    c360 = curate.build_customer_360(customers, scored, curate.preferred_category(spend), NOW).collect()
    keys = sorted(r["c_customer_sk"] for r in c360)
    assert keys == [1, 1, 2, 3, 4, 5]
    five = [r for r in c360 if r["c_customer_sk"] == 5][0]
    assert five["total_orders"] is None and five["rfm_segment"] is None


def test_product_metrics(spark, mart_inputs):
    sales, products = mart_inputs
    rows = {r["ss_item_sk"]: r for r in curate.product_metrics(sales, products, NOW).collect()}
    assert 4 not in rows  # unsold products are absent
    expect = {
        1: ("Books", 2, 4, D("40.00"), D("16.00"), 1, D("40.00"), 1),
        3: ("Books", 1, 4, D("40.00"), D("24.00"), 1, D("60.00"), 1),
        2: ("Music", 1, 1, D("20.00"), D("5.00"), 1, D("25.00"), 1),
        5: ("Music", 1, 1, D("0.00"), D("-3.00"), 1, None, 2),
        9: (None, 1, 1, D("5.00"), None, 1, None, 1),
    }
    for item, exp in expect.items():
        r = rows[item]
        got = (r["i_category"], r["total_sales"], r["total_units_sold"], r["total_revenue"],
               r["total_profit"], r["unique_customers"], r["profit_margin_pct"], r["category_rank"])
        assert got == exp, item
    assert all(r["is_top_10_in_category"] for r in rows.values())


def test_item_partials_give_the_same_stats(spark, small_dir):
    from lakemetrics.sources.tables import read_table

    sales, products = read_table(spark, small_dir, "store_sales"), read_table(spark, small_dir, "products")
    direct = curate.customer_stats(curate.enrich_sales(sales, products))
    pairs = curate.item_customer_partials(sales, for_customers=True)
    rolled = curate.stats_from_partials(curate.category_partials_from_items(pairs, products))
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(map(tuple, rolled.collect()), key=repr)


def test_written_mart_keeps_category_texts(spark, tmp_dir):
    import os

    texts = ["", None, "Home ", "2024"]
    products = spark.createDataFrame(
        [(i, text, f"P{i}", D("5.00"), D("2.00")) for i, text in enumerate(texts)],
        "i_item_sk bigint, i_category string, i_product_name string, i_current_price decimal(12,2), "
        "i_wholesale_cost decimal(12,2)")
    sales = spark.createDataFrame(
        [(1, i, 7, 1, D("5.00"), D("0.00"), D("5.00")) for i in range(len(texts))],
        "ss_ticket_number bigint, ss_item_sk bigint, ss_customer_sk bigint, ss_quantity int, "
        "ss_sales_price decimal(12,2), ss_discount_pct decimal(5,2), ss_net_paid decimal(12,2)")
    path = os.path.join(tmp_dir, "mart")
    curate.write_product_mart(curate.product_metrics(sales, products, NOW), path)
    rows = curate.read_product_mart(spark, path).collect()
    assert {r["ss_item_sk"]: r["i_category"] for r in rows} == dict(enumerate(texts))
    assert all(r["category_rank"] == 1 for r in rows)


def test_catalog_month_cleanse(spark, tmp_dir):
    import os

    rows = [raw_row(k, ym=("2024", "3")) for k in range(1, 6)] + [raw_row(9, ym=("2024", "4"))]
    spark.createDataFrame(rows, RAW_CUSTOMERS).createOrReplaceTempView("raw_customers_month_test")
    target = os.path.join(tmp_dir, "processed")
    report = cleanse.cleanse_catalog_month(spark, "raw_customers_month_test", "2024", "3", target,
                                           AS_OF, NOW)
    assert (report.rows_in, report.rows_out) == (5, 5)
    written = spark.read.parquet(target)
    assert written.count() == 5 and {r["month"] for r in written.collect()} == {3}


def test_null_keys_are_rejected(spark, tmp_dir):
    import os

    from lakemetrics.plans import ingest
    from lakemetrics.schemas import CUSTOMER_VERSIONS

    ts = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    bad = spark.createDataFrame(
        [(1, None, "A", "B", "e", "p", "c", "premium", D("1.00"), ts, ts, ts)], CUSTOMER_VERSIONS)
    with pytest.raises(ValueError):
        ingest.sync_customers(spark, bad, os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "l"),
                              dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
