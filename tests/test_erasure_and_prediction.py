"""Erasure from stored layers, and forecasts that must not know later sales."""

from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from lakemetrics.plans import catalog, erasure, prediction, reports
from lakemetrics.sources.tables import scan_parquet

ERASED = [*catalog.ERASED_CUSTOMERS, 2, 10**9]


@pytest.fixture(scope="module")
def layers(spark, small_dir, tmp_path_factory):
    return catalog.stored_layers(spark, small_dir, str(tmp_path_factory.mktemp("lake")))


def test_no_file_of_any_layer_keeps_an_erased_customer(spark, layers):
    before = {layer.name: scan_parquet(spark, layer.path, layer.schema).collect() for layer in layers}
    got = {r.layer: tuple(r)[1:] for r in erasure.erase_customers(spark, layers, ERASED).collect()}
    for layer in layers:
        held = [r for r in before[layer.name] if r[layer.key] in ERASED]
        kept = [r for r in before[layer.name] if r[layer.key] not in ERASED]
        assert held
        after = scan_parquet(spark, layer.path, layer.schema).collect()
        rest = after if not layer.keep_rows else [r for r in after if not r.has_missing_customer]
        kept = kept if not layer.keep_rows else [r for r in kept if not r.has_missing_customer]
        assert sorted(map(repr, rest)) == sorted(map(repr, kept))
        assert got[layer.name] == (len(before[layer.name]), len(held), len(after))
        # Staging folders are hidden from readers, so look into every file by itself.
        for file in Path(layer.path).rglob("*.parquet"):
            stored = parquet.ParquetFile(file)
            if layer.key in stored.schema_arrow.names:
                assert not set(ERASED) & set(stored.read([layer.key]).column(0).to_pylist())
    assert {r.rows_erased for r in erasure.erase_customers(spark, layers, ERASED).collect()} == {0}


@pytest.mark.parametrize("few", [True, False])
def test_only_many_keys_move_the_rows_that_stay(spark, tmp_path, monkeypatch, few):
    path, stage, in_place = str(tmp_path / "t"), erasure.staged.stage, []
    rows = spark.range(1000).select("id", F.lit("a").alias("v"), (F.col("id") % 3).alias("part"))
    rows.write.partitionBy("part").parquet(path)
    monkeypatch.setattr(erasure.staged, "stage", lambda *args, **more: in_place.append(more["in_place"]) or stage(*args, **more))
    if not few:
        monkeypatch.setattr(erasure, "broadcast_if_small", lambda keys: keys)
    layer = erasure.Layer("t", path, rows.schema, ["part"], "id")
    assert [tuple(r) for r in erasure.erase_customers(spark, [layer], [3, 4, 4, 2000]).collect()] == [("t", 1000, 2, 998)]
    left = scan_parquet(spark, path, rows.schema).collect()
    assert sorted((r.id, r.v, r.part) for r in left) == [(i, "a", i % 3) for i in range(1000) if i not in (3, 4)]
    assert in_place == [few]


def test_probabilities_do_not_change_with_later_sales(spark, small_dir):
    cut = reports.date_key(catalog.PREDICTION_DATE)
    sales = catalog._sales(spark, small_dir)
    whole = {r.ss_customer_sk: r for r in prediction.repeat_purchase_model(sales, cut, 90).collect()}
    early = prediction.repeat_purchase_model(sales.where(F.col("ss_sold_date_sk") <= cut), cut, 90).collect()
    assert len(early) == len(whole) > 50
    assert all(abs(r.buy_probability - whole[r.ss_customer_sk].buy_probability) < 1e-6 for r in early)
    buyers = {r[0] for r in sales.where(F.col("ss_sold_date_sk").between(cut + 1, cut + 90)).select("ss_customer_sk").collect()}
    assert {k for k, r in whole.items() if r.bought_again} == buyers & set(whole)
    assert not any(r.bought_again for r in early)


def test_customers_rank_about_as_well_as_by_their_tickets(spark, data_root):
    cut = reports.date_key(catalog.PREDICTION_DATE)
    sales = catalog._sales(spark, f"{data_root}/sf0.01")
    tickets = sales.where(F.col("ss_sold_date_sk") <= cut).groupBy("ss_customer_sk").agg(F.count_distinct("ss_ticket_number").alias("n"))
    rows = prediction.repeat_purchase_model(sales, cut, 90).join(tickets, "ss_customer_sk").collect()

    def ranked_right(score):
        again, other = ([score(r) for r in rows if r.bought_again is wanted] for wanted in (True, False))
        return sum((a > b) + (a == b) / 2 for a in again for b in other) / len(again) / len(other)

    assert ranked_right(lambda r: r.buy_probability) >= ranked_right(lambda r: r.n) - 0.02


def test_without_an_answer_to_learn_all_get_the_share(spark, small_dir):
    sales = catalog._sales(spark, small_dir)
    first = sales.agg(F.min("ss_sold_date_sk")).first()[0]
    assert {r.buy_probability for r in prediction.repeat_purchase_model(sales, first + 3, 90).collect()} == {0.0}
