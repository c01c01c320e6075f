"""Checks that run before a raw month is cleansed."""

import os

import pytest

from lakemetrics.plans import cleanse
from lakemetrics.schemas import MissingColumnsError


def test_missing_raw_column_stops_before_anything_is_written(spark, small_dir, tmp_dir):
    raw, target = os.path.join(tmp_dir, "raw"), os.path.join(tmp_dir, "processed")
    spark.read.parquet(os.path.join(small_dir, "raw_customers.parquet")).drop("col14").write.parquet(raw)
    with pytest.raises(MissingColumnsError, match="col14"):
        cleanse.cleanse_month(spark, raw, "2024", "3", target)
    with pytest.raises(MissingColumnsError, match="col14"):
        cleanse.cleanse_all_months(spark, raw, target)
    assert not os.path.exists(target)
