"""The nightly run: what fails, what is skipped, what stays published, and that repeating a run mends it."""

import datetime as dt
import os

import pytest

from lakemetrics.plans import catalog, curate, nightly
from lakemetrics.sources.tables import scan_parquet, table_path

NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def lake(small_dir, tmp_dir):
    return nightly.Lake(os.path.join(tmp_dir, "snapshot"), os.path.join(tmp_dir, "cdc_runs"),
                        table_path(small_dir, "raw_customers"), os.path.join(tmp_dir, "processed"),
                        os.path.join(tmp_dir, "marts"))


@pytest.fixture
def run(spark, small_dir):
    def run(lake, now=NOW):
        rows = nightly.run(spark, lake, catalog._versions(spark, small_dir), catalog._sales(spark, small_dir),
                           catalog._products(spark, small_dir), now).collect()
        return {r.stage: (r.status, r.rows) for r in rows}
    return run


def _stored(spark, lake):
    """Every row of the snapshot, the processed month and the published marts."""
    paths = {"snapshot": lake.snapshot, "processed": lake.processed_customers, **nightly.published_marts(spark, lake)}
    return {name: sorted(map(repr, scan_parquet(spark, path).collect())) for name, path in paths.items()}


def test_a_repeated_run_mends_a_failed_one(spark, lake, run, tmp_path, monkeypatch):
    whole = nightly.Lake(*(str(tmp_path / name) if name != "raw" else lake.raw_customers
                           for name in ("snapshot", "log", "raw", "processed", "marts")))
    expected = run(whole)
    assert {status for status, _ in expected.values()} == {"SUCCESS"} and min(n for _, n in expected.values()) > 0

    def lost(metrics, path):
        raise OSError("storage lost")

    with monkeypatch.context() as patched:
        patched.setattr(curate, "write_product_mart", lost)
        got = run(lake)
    assert got["cleanse"] == expected["cleanse"]
    assert got["customer_360"] == got["product_metrics"] == ("FAILED", 0)
    assert nightly.published_marts(spark, lake) == {}
    assert run(lake) == expected
    assert _stored(spark, lake) == _stored(spark, whole)


def test_a_failed_stage_leaves_the_marts_as_they_were(spark, lake, run):
    run(lake)
    before = _stored(spark, lake)
    # No customers were delivered for this month.
    got = run(lake, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    assert got["ingest"][0] == "SUCCESS" and got["ingest"][1] > 0
    assert got["cleanse"] == ("FAILED", 0)
    assert got["customer_360"] == got["product_metrics"] == ("SKIPPED", 0)
    after = _stored(spark, lake)
    assert {k: v for k, v in after.items() if k != "snapshot"} == {k: v for k, v in before.items() if k != "snapshot"}
    errors = {r.stage: r.error for r in scan_parquet(spark, lake.stage_log).where("status <> 'SUCCESS'").collect()}
    assert "no rows produced" in errors["cleanse"] and errors["customer_360"] is None
    # Without changes since the last run, ingest succeeds with no rows.
    assert run(lake, dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc))["ingest"] == ("SUCCESS", 0)
