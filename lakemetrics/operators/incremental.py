"""Change-capture operators: extract, reduce to the latest version, upsert.

Reducing to the newest version per key is a hash aggregate of
``max(struct(updated_at, change_id, ...))``. Struct ordering compares field
by field with NULL lowest, so a NULL ``updated_at`` counts as older than any
time and ``change_id`` breaks ties. The aggregate combines map-side, so a key
with hundreds of versions costs one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions.columns import to_utc


def changed_since(df: DataFrame, ts_col: str, since: dt.datetime) -> DataFrame:
    """Rows whose ``ts_col`` is strictly after ``since``; NULL times never pass."""
    return df.where(F.col(ts_col) > F.lit(to_utc(since)))


def visible_at(df: DataFrame, commit_col: str, at: dt.datetime) -> DataFrame:
    """Rows committed at or before ``at``."""
    return df.where(F.col(commit_col) <= F.lit(to_utc(at)))


def extract_changes(versions: DataFrame, watermark: dt.datetime, extract_time: dt.datetime, *,
                    ts_col: str = "updated_at", commit_col: str = "committed_at",
                    lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Versions visible at ``extract_time`` changed strictly after ``watermark - lookback``."""
    return changed_since(visible_at(versions, commit_col, extract_time), ts_col,
                         to_utc(watermark) - lookback)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (NULL lowest).

    Output columns are the keys followed by the other columns in input order.
    """
    rest = [c for c in df.columns if c not in keys]
    payload = order + [c for c in rest if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def snapshot_as_of(versions: DataFrame, at: dt.datetime, keys: list[str], order: list[str], *,
                   commit_col: str = "committed_at") -> DataFrame:
    """The mutable table as it stood at ``at``: the latest visible version per key."""
    return latest_per_key(visible_at(versions, commit_col, at).drop(commit_col), keys, order)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_by_key(existing: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows whose key is in ``delta`` whole, insert new keys, keep the rest.

    ``delta`` must hold one row per key (see :func:`latest_per_key`); it is
    applied regardless of either side's timestamps, and applying it twice
    changes nothing.
    """
    kept = existing.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*existing.columns), allowMissingColumns=False)


def upsert_in_turn(existing: DataFrame, deltas: DataFrame, keys: list[str], turn: str) -> DataFrame:
    """Apply several change batches one after another, in ascending order of their number ``turn``.

    ``deltas`` must hold one row per key and turn. Each turn replaces the row
    that the turn before it left for a key, as one :func:`upsert_by_key` per
    turn would, but all turns share one pass over ``existing``.
    """
    rows = existing.withColumn(turn, F.lit(None).cast("long")).unionByName(deltas.select(*existing.columns, turn))
    last_turn = F.max(turn).over(Window.partitionBy(*keys))
    stays = F.col(turn).eqNullSafe(last_turn)
    for k in keys:
        stays = stays | F.col(k).isNull()
    return rows.withColumn("_stays", stays).where("_stays").select(*existing.columns)
