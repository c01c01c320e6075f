"""The command-line jobs, run in-process against the small tables."""

import datetime as dt
import os

import pytest

from lakemetrics import jobs


def test_cleanse_then_curate(spark, small_dir, tmp_dir):
    processed = os.path.join(tmp_dir, "processed")
    out = jobs.main(["cleanse", "--raw", os.path.join(small_dir, "raw_customers.parquet"),
                     "--target", processed, "--all-months", "--as-of", "2024-06-10",
                     "--now", "2024-06-10T00:00:00"])
    assert out["rows"] > 0
    counts = jobs.main(["curate", "--customers", processed,
                        "--sales", os.path.join(small_dir, "store_sales.parquet"),
                        "--products", os.path.join(small_dir, "products.parquet"),
                        "--curated", os.path.join(tmp_dir, "curated"),
                        "--now", "2024-06-10T00:00:00"])
    assert sum(counts["customer_360"].values()) >= spark.read.parquet(processed).select(
        "c_customer_sk").distinct().count()
    assert sum(counts["product_metrics"].values()) > 0


def test_ingest_runs_twice(spark, small_dir, tmp_dir):
    args = ["ingest", "--source", os.path.join(small_dir, "customer_versions.parquet"),
            "--change-log", "--target", os.path.join(tmp_dir, "snap"),
            "--run-log", os.path.join(tmp_dir, "runs")]
    first = jobs.main(args + ["--run-time", "2024-01-01T00:00:00"])
    second = jobs.main(args + ["--run-time", "2024-07-01T00:00:00", "--lookback-hours", "24"])
    assert first["status"] == second["status"] == "SUCCESS"
    assert first["records_processed"] > 0 and second["records_processed"] > 0


def test_cleanse_needs_a_month():
    with pytest.raises(SystemExit):
        jobs.main(["cleanse", "--raw", "x", "--target", "y"])


def test_ingest_from_a_plain_source_table(spark, small_dir, tmp_dir):
    from lakemetrics.plans import ingest
    from lakemetrics.schemas import SOURCE_CUSTOMER_COLUMNS

    # The source table as a relational database would hold it: one current
    # row per customer, no change ids or commit times.
    versions = spark.read.parquet(os.path.join(small_dir, "customer_versions.parquet"))
    table = ingest.reduce_changes(versions, ingest.runlog.EPOCH_WATERMARK,
                                  dt.datetime(2030, 1, 1)).select(*SOURCE_CUSTOMER_COLUMNS)
    source = os.path.join(tmp_dir, "source")
    table.write.parquet(source)
    out = jobs.main(["ingest", "--source", source, "--target", os.path.join(tmp_dir, "snap"),
                     "--run-log", os.path.join(tmp_dir, "runs"), "--run-time", "2030-01-01T00:00:00"])
    assert out["records_processed"] == table.count()
    snap = ingest.snapshot_rows(spark, os.path.join(tmp_dir, "snap"))
    assert snap.count() == table.count()
    again = jobs.main(["ingest", "--source", source, "--target", os.path.join(tmp_dir, "snap"),
                       "--run-log", os.path.join(tmp_dir, "runs"), "--run-time", "2030-01-02T00:00:00"])
    assert again["records_processed"] == 0
