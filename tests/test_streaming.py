"""Streaming jobs equal their batch counterparts, whatever the batch split and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from lakemetrics.operators import incremental
from lakemetrics.plans import curate, ingest
from lakemetrics.sources.tables import read_table
from lakemetrics.streaming import jobs


def split_into_files(df, folder, column, pieces, only=None):
    """Write ``df`` as ``pieces`` files, one per bucket of ``column`` (or just buckets ``only``)."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(column), F.lit(pieces)))
    for b in (range(pieces) if only is None else only):
        (bucketed.where(F.col("_b") == b).drop("_b").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{b}")))


def landed(folder):
    """Move-free landing folder: the stream reads every part folder's files."""
    return os.path.join(folder, "part*")


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return (read_table(spark, small_dir, "store_sales"), read_table(spark, small_dir, "products"),
            read_table(spark, small_dir, "customer_versions"))


def test_customer_stats_stream_with_restart(spark, tables, tmp_dir):
    sales, products, _ = tables
    src = os.path.join(tmp_dir, "landing")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    # Two files land and are processed; after a stop, two more land and a
    # restart from the same checkpoint processes only those.
    split_into_files(sales, src, "ss_ticket_number", 4, only=[0, 1])
    jobs.stream_customer_stats(spark, landed(src), products, out, ck,
                               max_files_per_trigger=1).awaitTermination()
    split_into_files(sales, src, "ss_ticket_number", 4, only=[2, 3])
    jobs.stream_customer_stats(spark, landed(src), products, out, ck,
                               max_files_per_trigger=1).awaitTermination()
    expected = curate.customer_stats(curate.enrich_sales(sales, products))
    got = jobs.read_customer_stats(spark, out)
    assert rows(got, curate.STATS_COLUMNS) == rows(expected, curate.STATS_COLUMNS)


def test_product_metrics_stream(spark, tables, tmp_dir):
    sales, products, _ = tables
    src = os.path.join(tmp_dir, "landing")
    split_into_files(sales, src, "ss_loaded_at", 3)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    jobs.stream_product_metrics(spark, landed(src), products, out, ck,
                                max_files_per_trigger=1).awaitTermination()
    cols = [c for c in curate.PRODUCT_METRICS_COLUMNS if c != "curated_at"]
    got = curate.read_product_mart(spark, os.path.join(out, "mart")).select(*cols)
    assert rows(got, cols) == rows(curate.product_metrics(sales, products).select(*cols), cols)


def test_snapshot_stream_replays_idempotently(spark, tables, tmp_dir):
    _, _, versions = tables
    src = os.path.join(tmp_dir, "landing")
    split_into_files(versions, src, "change_id", 5)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    for _ in range(2):  # the second start finds nothing new and must change nothing
        jobs.stream_customer_snapshot(spark, landed(src), out, ck,
                                      max_files_per_trigger=2).awaitTermination()
    latest = versions.agg(F.max("committed_at")).first()[0]
    expected = incremental.snapshot_as_of(versions.select(*ingest.VERSION_COLUMNS, "committed_at"),
                                          latest, ["customer_id"], ingest.VERSION_ORDER)
    cols = ingest.VERSION_COLUMNS
    assert rows(jobs.read_snapshot(spark, out), cols) == rows(expected, cols)
