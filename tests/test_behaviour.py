"""Histories, identities, baskets, cohorts and spells on small made-up tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakemetrics.operators.asof import latest_before
from lakemetrics.plans import behaviour, ingest
from lakemetrics.operators.incremental import snapshot_as_of
from lakemetrics.schemas import CUSTOMER_VERSIONS, RAW_CUSTOMERS, STORE_SALES

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def sales_row(ticket, item, customer, day, paid=1):
    values = {"ss_ticket_number": ticket, "ss_item_sk": item, "ss_customer_sk": customer, "ss_sold_date_sk": day,
              "ss_net_paid": None if paid is None else Decimal(paid), "has_missing_customer": customer is None}
    return tuple(values.get(f.name) for f in STORE_SALES.fields)


@pytest.fixture(scope="module")
def versions(spark):
    """Changes with ties in every time column, late commits and missing change times."""
    rng = random.Random(1)
    rows = []
    for change in range(400):
        updated = None if change % 23 == 0 else START + dt.timedelta(hours=rng.randrange(40))
        committed = START + dt.timedelta(hours=rng.randrange(60))
        rows.append((change, change % 9, None, None, None, None, None, rng.choice("ab"), None, START, updated, committed))
    return spark.createDataFrame(rows, CUSTOMER_VERSIONS)


def test_history_holds_the_snapshot_of_every_moment(spark, versions):
    history = behaviour.customer_history(versions).cache()
    for hour in range(-1, 62, 7):
        at = START + dt.timedelta(hours=hour)
        valid = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        want = snapshot_as_of(versions.select(*ingest.VERSION_COLUMNS, "committed_at"), at, ["customer_id"], ingest.VERSION_ORDER)
        assert {(r.customer_id, r.change_id) for r in valid.collect()} == {(r.customer_id, r.change_id) for r in want.collect()}
    assert history.where("valid_to IS NULL").count() == 9
    assert history.where("valid_to <= valid_from").isEmpty()


def test_as_of_join_takes_the_newest_earlier_entry(spark, versions):
    rows = [(customer, START + dt.timedelta(hours=hour)) for customer in [*range(11), None] for hour in range(-1, 42, 3)]
    facts = spark.createDataFrame(rows * 2, "customer long, at timestamp")
    log = versions.select("customer_id", "updated_at", "change_id")
    got = latest_before(facts, log, row_key="customer", row_time=F.col("at"), log_key="customer_id",
                        log_order=["updated_at", "change_id"], out="entry").select(
        "customer", F.unix_timestamp("at").alias("at"), "entry.change_id").collect()
    entries = log.select("customer_id", F.unix_timestamp("updated_at").alias("t"), "change_id").where("t IS NOT NULL").collect()
    want = [(c, int(at.timestamp()), max(((e.t, e.change_id) for e in entries if e.customer_id == c and e.t < at.timestamp()),
                                         default=(0, None))[1]) for c, at in rows * 2]
    assert Counter(map(tuple, got)) == Counter(want)


def test_identities_match_union_find(spark):
    """A chain of 60 keys, one address shared by 50, and texts that link nobody; all made up."""
    rng = random.Random(2)
    rows = [(i, f"chain{i}@x.test") for i in range(60)] + [(i + 1, f" Chain{i}@X.test ") for i in range(59)]
    rows += [(100 + i, "shared@x.test") for i in range(50)] + [(200 + i, t) for i, t in enumerate([None, "", "  ", "", "\tshared@x.test"])]
    rows += [(300 + rng.randrange(80), f"random{rng.randrange(60)}@x.test") for _ in range(90)]
    group = {key: key for key, _ in rows}
    for (a, left), (b, right) in combinations(rows, 2):
        if left and right and left.strip(" ").lower() == right.strip(" ").lower() != "" and group[a] != group[b]:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {key: new if g == old else g for key, g in group.items()}
    sizes = Counter(group.values())
    rng.shuffle(rows)
    raw = spark.createDataFrame([tuple({"col0": k, "col16": e, "year": "2024", "month": "1"}.get(f.name) for f in RAW_CUSTOMERS.fields)
                                 for k, e in rows], RAW_CUSTOMERS)
    got = behaviour.customer_identity_groups(raw).collect()
    assert {tuple(r) for r in got} == {(key, g, sizes[g]) for key, g in group.items()}
    assert len(got) == len(group)


@pytest.mark.parametrize("min_tickets", [1, 3])
def test_pairs_match_brute_force_with_a_split_basket(spark, min_tickets):
    rng = random.Random(3)
    baskets = {t: {rng.randrange(40) for _ in range(rng.randrange(1, 7))} for t in range(60)} | {99: set(range(35))}
    rows = [sales_row(t, i, 1, 2460000) for t, items in baskets.items() for i in items for _ in range(rng.randrange(1, 3))]
    rows += [sales_row(None, 1, 1, 2460000), sales_row(5, None, 1, 2460000), sales_row(1000, None, 1, 2460000)]
    together = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    alone = Counter(i for items in baskets.values() for i in items)
    want = {(a, b, n, alone[a], alone[b], round(n * len(baskets) / (alone[a] * alone[b]), 9))
            for (a, b), n in together.items() if n >= min_tickets}
    got = behaviour.products_bought_together(spark.createDataFrame(rows, STORE_SALES), min_tickets, basket_part=8).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in got} == want
    assert len(got) == len(want)


def test_spells_continue_over_a_gap_of_exactly_the_limit(spark):
    days = {None: [10, 10, 13, 17], 5: [1, 4, 8, 9], 6: [3]}
    rows = [sales_row(1, 1, c, 2460000 + d, None if c == 6 else 2) for c, ds in days.items() for d in ds]
    got = behaviour.purchase_spells(spark.createDataFrame(rows, STORE_SALES), 3).collect()
    assert {(r.ss_customer_sk, r.spell_no, r.first_date_sk - 2460000, r.last_date_sk - 2460000, r.purchase_days, r.lines,
             r.revenue and int(r.revenue), r.days_since_previous) for r in got} == {
        (None, 1, 10, 13, 2, 3, 6, None), (None, 2, 17, 17, 1, 1, 2, 4),
        (5, 1, 1, 4, 2, 2, 4, None), (5, 2, 8, 9, 2, 2, 4, 4), (6, 1, 3, 3, 1, 1, None, None)}


def test_retention_starts_at_one_and_counts_every_customer(spark, small_dir):
    from lakemetrics.plans import catalog
    first = catalog.customer_cohort_retention(spark, small_dir).where("months_since = 0").collect()
    assert {r.retention for r in first} == {1.0}
    sales = spark.read.parquet(f"{small_dir}/store_sales.parquet")
    assert sum(r.cohort_customers for r in first) == sales.agg(F.count_distinct("ss_customer_sk")).first()[0]
