"""Loads of the processed sales layer store each line once, whatever the load times and stops."""

import datetime as dt

import pytest

from lakemetrics.plans import sales_layer
from lakemetrics.schemas import STORE_SALES
from lakemetrics.sources.tables import read_table

TIMES = [dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)]


def test_a_stopped_load_is_repeated_by_the_next(spark, small_dir, tmp_dir, monkeypatch):
    sales = read_table(spark, small_dir, "store_sales")
    sales_layer.load_sales(spark, sales, tmp_dir, TIMES[0])
    first = sales_layer.read_layer(spark, tmp_dir).inputFiles()

    write = sales_layer.replace_partitions

    def written_then_stopped(*args):
        write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sales_layer, "replace_partitions", written_then_stopped)
        with pytest.raises(RuntimeError):
            sales_layer.load_sales(spark, sales, tmp_dir, TIMES[1])
    for at in (TIMES[2], TIMES[2], TIMES[1]):  # repeated and older times bring nothing
        sales_layer.load_sales(spark, sales, tmp_dir, at)

    layer = sales_layer.read_layer(spark, tmp_dir)
    landed = sales.where(sales.ss_loaded_at <= TIMES[2])
    stored = layer.select(*STORE_SALES.names)
    assert stored.exceptAll(landed).isEmpty() and landed.exceptAll(stored).isEmpty()
    assert set(first) <= set(layer.inputFiles())
    assert layer.select("load").distinct().count() == 3


def test_no_lines(spark, tmp_dir):
    sales_layer.load_sales(spark, spark.createDataFrame([], STORE_SALES), tmp_dir, TIMES[0])
    assert sales_layer.stored_months(sales_layer.read_layer(spark, tmp_dir)).isEmpty()
