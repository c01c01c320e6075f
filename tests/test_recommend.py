"""Recommendations: complete and new to the customer, true to what groups buy, and about as good as the best sellers."""

import random

import numpy as np
import pandas as pd
import pytest

from lakemetrics.plans import catalog, recommend, reports

SALES = "ss_customer_sk bigint, ss_item_sk bigint, ss_sold_date_sk int"
PRODUCTS = "i_item_sk bigint, is_active boolean"


def _listed(rows):
    """Products per customer in the order of their ranks, which must run from 1."""
    lists = {}
    for r in sorted(rows, key=lambda r: (r.ss_customer_sk, r.rank)):
        lists.setdefault(r.ss_customer_sk, []).append(r.ss_item_sk)
        assert r.rank == len(lists[r.ss_customer_sk])
    return lists


@pytest.mark.parametrize("block", [recommend.PRODUCT_BLOCK, 7])
def test_only_active_products_not_bought_yet_and_all_if_few(spark, monkeypatch, block):
    monkeypatch.setattr(recommend, "PRODUCT_BLOCK", block)
    far = 9_000_000_000
    bought = {1: {10, 11, far}, far: {12}, 3: {10, 11, 12, 13, 14, 15, 16, 17, 18, 19, far}, 4: {21}}
    lines = [(c, i, 5) for c, items in bought.items() for i in items] * 2
    # No lines of a known customer and product by the last day.
    lines += [(5, 99, 5), (6, None, 5), (None, 10, 5), (7, 10, 6), (4, 10, 6)]
    products = [(i, True) for i in [*range(10, 20), far]] + [(20, False), (21, False)]
    got = _listed(recommend.product_recommendations(
        spark.createDataFrame(lines, SALES), spark.createDataFrame(products, PRODUCTS), 5, 9).collect())
    active = {i for i, on in products if on}
    assert {c: len(items) for c, items in got.items()} == {1: 8, far: 9, 4: 9}
    for customer, items in got.items():
        assert len(set(items)) == len(items) and set(items) <= active - bought[customer]


def test_products_out_of_reach_are_passed_over_and_none_of_the_best_is_lost(monkeypatch):
    monkeypatch.setattr(recommend, "STEP", 8)
    chance = np.random.default_rng(1)
    factors = chance.normal(size=(400, recommend.FACTORS)).astype(np.float32) / 10
    buyers = (1000 / np.arange(1, 401)).astype(np.float32)
    taste = chance.normal(size=(30, recommend.FACTORS)).astype(np.float32) / 10
    numbers = chance.permutation(400) + 1
    customers = pd.DataFrame({"ss_customer_sk": range(30), "taste": list(taste), "norm": np.linalg.norm(taste, axis=1),
                              "bought": [numbers[i:i + 3] for i in range(30)], "floor": -1.0})
    scores = (np.maximum(taste @ factors.T, 0) + recommend.COMMON_FIT) * buyers
    for i in range(30):
        scores[i, i:i + 3] = -1
    best = recommend._best(factors, buyers, numbers, np.arange(400), 5)
    got = pd.concat(best(iter([customers])))
    for i, rows in got.groupby("ss_customer_sk"):
        assert set(rows["ss_item_sk"]) == set(np.argsort(-scores[i])[:5])
    assert pd.concat(best(iter([customers.assign(floor=1e9)]))).empty


def test_empty_tables_give_no_rows(spark):
    none, products = spark.createDataFrame([], SALES), spark.createDataFrame([(1, True)], PRODUCTS)
    assert recommend.product_recommendations(none, products, 5, 3).collect() == []


@pytest.mark.parametrize("groups", [4, 40])
def test_customers_are_shown_what_their_group_buys(spark, groups):
    chance = random.Random(groups)
    lines = [(g * 100 + c, g * 100 + i, 5) for g in range(groups) for c in range(20) for i in chance.sample(range(30), 10)]
    products = [(g * 100 + i, True) for g in range(groups) for i in range(30)]
    rows = recommend.product_recommendations(
        spark.createDataFrame(lines, SALES), spark.createDataFrame(products, PRODUCTS), 5, 10).collect()
    assert len(rows) == groups * 20 * 10
    assert sum(r.ss_customer_sk // 100 == r.ss_item_sk // 100 for r in rows) >= 0.95 * len(rows)


def test_about_as_many_are_bought_as_of_the_best_sellers(spark, data_root):
    folder, cut = f"{data_root}/sf0.1", reports.date_key(catalog.PREDICTION_DATE)
    got = _listed(catalog.product_recommendations(spark, folder).collect())
    past, later = {}, {}
    pairs = catalog._sales(spark, folder).where("ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL").selectExpr(
        "ss_customer_sk", "ss_item_sk", f"ss_sold_date_sk <= {cut}").distinct()
    for customer, item, known in pairs.collect():
        (past if known else later).setdefault(customer, set()).add(item)
    products = {r.i_item_sk: r.is_active for r in catalog._products(spark, folder).collect()}
    buyers = dict.fromkeys(products, 0)
    for items in past.values():
        for item in items & products.keys():
            buyers[item] += 1
    assert got.keys() == {c for c, items in past.items() if items & products.keys()}
    sellers = sorted((i for i, active in products.items() if active), key=lambda i: -buyers[i])
    hits = best_sellers = 0
    for customer, items in got.items():
        known, wanted = past[customer], later.get(customer, set())
        assert not known & set(items)
        hits += len(wanted & set(items))
        fresh = (i for i in sellers if i not in known)
        best_sellers += sum(next(fresh) in wanted for _ in range(10))
    assert best_sellers >= 400 and hits >= 0.9 * best_sellers
