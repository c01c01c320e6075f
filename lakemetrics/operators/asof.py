"""As-of join: for every row, the newest entry of a change log before its moment.

Rows and log entries of a key are put in one order of time, and the last
entry seen is carried forward. That takes one shuffle, and reads every entry
once however many rows look it up. All rows of a key meet in one task, so a
fact table is summed to one row per key and moment before: a key then has no
more rows than there are days, however many sales it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, log: DataFrame, *, row_key: str, row_time: Column, log_key: str,
                  log_order: list[str], out: str) -> DataFrame:
    """Add ``out``: the ``log`` entry, as a struct, that was the newest before ``row_time``.

    ``log_order`` starts with the log's time column; the others decide between
    entries of one moment. An entry at exactly ``row_time`` does not apply,
    nor does one without a key or a time. ``out`` is NULL where no entry
    applies, as for rows without a key.
    """
    time, *ties = log_order
    entries = log.where(F.col(log_key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(log_key).alias("_key"), F.col(time).alias("_time"), F.struct(*ties).alias("_tie"),
        F.struct(*log.columns).alias("_entry"))
    facts = rows.select(F.col(row_key).alias("_key"), row_time.alias("_time"), F.struct(*rows.columns).alias("_row"))
    # NULL ties come first, so a row stands before the entries of its own moment.
    in_time = Window.partitionBy("_key").orderBy("_time", F.col("_tie").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (facts.unionByName(entries, allowMissingColumns=True)
            .withColumn("_entry", F.last("_entry", ignorenulls=True).over(in_time))
            .where(F.col("_row").isNotNull())
            .select("_row.*", F.col("_entry").alias(out)))


def current_periods(versions: DataFrame, key: str, order: list[str], commit_col: str, unique: str) -> DataFrame:
    """The versions that were ever their key's current one, with ``valid_from``, ``valid_to`` and ``version_no``.

    At any moment the current version is the one with the greatest ``order``
    values (NULL lowest) among those committed by then. ``unique`` names a
    column of ``order`` without repeats.
    """
    committed = Window.partitionBy(key).orderBy(commit_col)
    newest = F.max(F.struct(*order)).over(committed.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (versions.withColumn("_newest", newest[unique])
            .where(F.col("_newest") == F.col(unique)).drop("_newest")
            .withColumns({"version_no": F.row_number().over(committed),
                          "valid_from": F.col(commit_col),
                          "valid_to": F.lead(commit_col).over(committed)}))
