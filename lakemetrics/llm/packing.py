"""Pack tokenized documents into fixed-length training sequences with little padding.

Best-fit decreasing. Documents longer than a window are cut into full windows
and a rest. Then pieces, longest first, each go to the open window with the
least room that still fits them, found by a segment tree over remaining
capacity. Pieces of equal length are interchangeable, so the plan is made
from the number of pieces of each length: at most one number per length
reaches the driver, whatever the corpus holds, and each piece finds its place
from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import number_within, store


class Placement(NamedTuple):
    """Pieces ``first``.. of one length, ``each`` to a window, in ``windows`` windows from ``window``."""
    length: int
    first: int
    each: int
    windows: int
    window: int
    offset: int


class OpenWindows:
    """Ranges of windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, room: int, window: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((window, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that some window has."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go, from how many pieces each length has."""
    windows, used, plan = OpenWindows(capacity), 0, []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = windows.tightest(length)
            if room is None:
                new = math.ceil(left / (capacity // length))
                windows.add(capacity, used, new)
                used += new
                continue
            window, count = windows.take(room)
            each = min(room // length, left)
            filled = min(count, left // each)
            plan.append(Placement(length, first, each, filled, window, capacity - room))
            windows.add(room, window + filled, count - filled)
            windows.add(room - each * length, window, filled)
            first += each * filled
            left -= each * filled
    return plan


def pack(tokenized: DataFrame, capacity: int, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the document's id, ``start`` (ids before the piece in its
    document), ``length``, ``ids`` (the piece, little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (ids before it in its
    sequence). Every id lies in one piece, and the pieces of a sequence leave
    no gap. Null and repeated ids are ordinary rows; a document without token
    ids gives no row, and so does an empty table.
    """
    spark = tokenized.sparkSession
    stored = store(tokenized.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias(id_column),
        F.col(ids_column).alias("ids"), (F.octet_length(ids_column) / 4).cast("long").alias("doc_tokens")), "tokens")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long"))
    cut = stored.where("doc_tokens > 0").select("*", F.explode(starts).alias("start"))
    pieces = cut.withColumn("length", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")))

    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_decreasing(counts, capacity),
                                 "length long, first long, each long, windows long, window long, at long")
    plan = plan.withColumnRenamed("length", "plan_length")
    numbered = number_within(
        pieces.withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))"))
        .withColumn("piece_id", F.struct("row_id", "start")), "length", "piece_id", "number")
    within = F.col("number") - F.col("first")
    # The plan's size depends on the window's capacity, not on the corpus.
    placed = numbered.join(F.broadcast(plan), (F.col("length") == F.col("plan_length"))
                           & (within >= 0) & (within < F.col("each") * F.col("windows")))
    return placed.select(
        id_column, "start", "length", "ids", "doc_tokens",
        (F.col("window") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"))
