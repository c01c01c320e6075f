"""Near-duplicate vectors by an exact metric range join.

Vectors of unit length whose cosine is at least c are at most
``sqrt(2 - 2c)`` apart, so the search is one for neighbours within a radius.
A few vectors serve as pivots, and each vector belongs to the cell of its
nearest pivot. By the triangle inequality a vector can only have neighbours in
another cell if that cell's pivot is not much farther away than its own, and
not farther than the cell's own reach plus the radius; it is sent to just
those cells, of any two only to the one with the lower number. Each cell is
then searched by itself, a large one in parts that meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import store
from lakemetrics.operators.graph import components

# Vectors of a cell that a task holds at a time; more are split over several parts.
PART_ROWS = 4096
# Pivots are compared with every vector, and every task holds them.
MAX_PIVOTS = 1024
# Vectors compared with a part at a time.
BATCH_ROWS = 512
# Rounding of distances, so that no neighbour at the very edge is missed.
SLACK = 1e-6


def _units(column: pa.Array) -> np.ndarray:
    """Rows of unit length from an Arrow column of equally long lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)
    # Divided by the largest component first, so that no square overflows or vanishes.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))


def _assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with the number of their nearest pivot, ``cell``, and its distance, ``reach``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_units(batch.column("vector")), pivots) if batch.num_rows else np.empty((0, 1))
            cell = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype("i4")), pa.array(apart[np.arange(len(cell)), cell])],
                names=[*batch.schema.names, "cell", "reach"])

    return vectors.mapInArrow(run, vectors.limit(0).selectExpr("*", "0 AS cell", "0D AS reach").schema)


def _replicate(assigned: DataFrame, pivots: np.ndarray, reaches: np.ndarray, parts: np.ndarray, radius: float) -> DataFrame:
    """Each vector once for every part of a cell it must be compared with; ``native`` where it belongs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _distances(_units(batch.column("vector")), pivots)
            own, cells = batch.column("cell").to_numpy()[:, None], np.arange(len(pivots))
            near = (apart <= apart.min(axis=1, keepdims=True) + 2 * radius + SLACK) & (apart <= reaches + radius + SLACK)
            row, cell = np.nonzero((near & (cells < own)) | (cells == own))
            # The part of its own cell that a vector lives in; it also visits the parts before that one.
            mixed = batch.column("number").to_numpy().astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            home = mixed.astype("i8") % parts[own[:, 0]]
            visits = np.where(cell == own[row, 0], home[row] + 1, parts[cell])
            row, cell = np.repeat(row, visits), np.repeat(cell, visits)
            part = np.arange(len(row)) - np.repeat(np.cumsum(visits) - visits, visits)
            native = (cell == own[row, 0]) & (part == home[row])
            sent = batch.select(["number", "copies", "vector"])
            for at in range(0, len(row), 4 * BATCH_ROWS):
                piece = slice(at, at + 4 * BATCH_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*sent.take(pa.array(row[piece])).columns, pa.array(cell[piece].astype("i4")),
                     pa.array(part[piece].astype("i4")), pa.array(native[piece])],
                    names=["number", "copies", "vector", "cell", "part", "native"])

    schema = assigned.limit(0).selectExpr("number", "copies", "vector", "cell", "0 AS part", "true AS native").schema
    return assigned.mapInArrow(run, schema)


class _Part:
    """The vectors that live in one part of a cell, their links so far, and how these connect them."""

    def __init__(self, numbers: np.ndarray, copies: np.ndarray, units: np.ndarray, least: float):
        self.numbers, self.copies, self.units, self.least = numbers, copies, units, least
        self.links = np.zeros(len(numbers), "i8")
        self.label = np.arange(len(numbers))

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give the pairs a, b and all connected to them one label, the least."""
        while True:
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            if (low == high).all():
                return
            np.minimum.at(self.label, high, low)
            while (self.label != self.label[self.label]).any():
                self.label = self.label[self.label]

    def meet(self, numbers: np.ndarray, copies: np.ndarray, units: np.ndarray, native: bool) -> pa.RecordBatch | None:
        """Compare more vectors with these; natives only count their own side."""
        row, column = np.nonzero(units @ self.units.T >= self.least)
        if native:
            other = numbers[row] != self.numbers[column]
            row, column = row[other], column[other]
        if not len(row):
            return None
        np.add.at(self.links, column, copies[row])
        same = row[1:] == row[:-1]
        self._connect(column[1:][same], column[:-1][same])
        first = np.append(True, ~same)
        if native:
            self._connect(np.searchsorted(self.numbers, numbers[row[first]]), column[first])
            return None
        found = np.bincount(row, self.copies[column], len(numbers)).astype("i8")[row[first]]
        return _linked(numbers[row[first]], self.numbers[column[first]], found)

    def results(self) -> pa.RecordBatch:
        return _linked(self.numbers, self.numbers[self.label], self.links)


def _linked(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, links)], names=["a", "b", "links"])


def _search(least: float):
    """Links of sorted rows: each part's own vectors come first, its visitors after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, natives, part = None, [], None
        for batch in batches:
            at = np.stack([batch.column("cell").to_numpy(), batch.column("part").to_numpy(),
                           batch.column("native").to_numpy(zero_copy_only=False)], axis=1)
            starts = np.flatnonzero(np.append(True, (at[1:] != at[:-1]).any(axis=1))) if len(at) else []
            for start, end in zip(starts, [*starts[1:], len(at)]):
                rows, here = batch.slice(start, end - start), tuple(at[start, :2])
                if here != place:
                    yield from _close(natives, part, least)
                    place, natives, part = here, [], None
                if at[start, 2]:
                    natives.append(rows)
                    continue
                if natives:
                    part, natives = _open(natives, least), []
                if part is None:
                    continue
                for piece in _pieces(rows):
                    met = part.meet(*piece, native=False)
                    if met is not None:
                        yield met
        yield from _close(natives, part, least)

    return run


def _pieces(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, rows.num_rows, BATCH_ROWS):
        piece = rows.slice(at, BATCH_ROWS)
        yield piece.column("number").to_numpy(), piece.column("copies").to_numpy(), _units(piece.column("vector"))


def _open(natives: list[pa.RecordBatch], least: float) -> _Part:
    pieces = [piece for rows in natives for piece in _pieces(rows)]
    part = _Part(*map(np.concatenate, zip(*pieces)), least)
    for piece in pieces:
        part.meet(*piece, native=True)
    return part


def _close(natives: list[pa.RecordBatch], part: _Part | None, least: float) -> Iterator[pa.RecordBatch]:
    if natives:
        part = _open(natives, least)
    if part is not None:
        yield part.results()


def _comparable(vectors: DataFrame) -> DataFrame:
    """The distinct vectors that can be compared: ``vector``, how many ``copies``, and the least ``number`` of them."""
    vector = F.col("vector")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = vectors.where(whole & F.exists(vector, lambda x: x != 0))
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(vector) == (length.length if length else 0)).groupBy("vector").agg(
        F.min("number").alias("number"), F.count(F.lit(1)).alias("copies"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float, id_column: str = "vec_id",
                           vector_column: str = "embedding", part_rows: int = PART_ROWS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``min_cosine`` are linked. ``n_links``
    counts the others linked directly, ``component_id`` is the smallest id
    that can be reached by links, and the row holding it is kept, one of them
    if ids repeat; a null id is smaller than any other. A vector that is null,
    empty, zero, or holds a null or non-finite component links with nothing,
    nor does one of another length than most. Other columns are not read. An
    empty table gives no rows.
    """
    rows = store(vectors.select(F.monotonically_increasing_id().alias("number"), F.col(id_column).alias("id"),
                                # Adding 0 makes -0.0 and 0.0 one value.
                                F.transform(vector_column, lambda x: x + F.lit(0).cast("float")).alias("vector")), "vectors")
    distinct = store(_comparable(rows), "distinct-vectors")
    total = distinct.count()
    if total:
        links = _links(distinct, total, min_cosine, part_rows)
    else:
        links = rows.sparkSession.createDataFrame([], "a long, b long, links long")
    near = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("near"))
    roots = components(links.select("a", "b")).select(F.col("a").alias("first_root"), "root")
    of_distinct = (distinct.join(near, F.col("number") == F.col("first"), "left")
                   .join(roots, F.col("number") == F.col("first_root"), "left")
                   .select(F.col("vector").alias("same"), F.coalesce("root", "number").alias("root"),
                           (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = store(rows.join(of_distinct, F.col("vector") == F.col("same"), "left").select(
        "number", "id", F.coalesce("root", "number").alias("root"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "vector-links")
    keepers = found.groupBy("root").agg(F.min(F.struct("id", "number")).alias("keeper"))
    return found.join(keepers, "root").select(
        F.col("id").alias(id_column), "n_links", F.col("keeper.id").alias("component_id"),
        (F.col("keeper.number") == F.col("number")).alias("kept"))


def _links(distinct: DataFrame, total: int, min_cosine: float, part_rows: int) -> DataFrame:
    """(a, b, links): links of vector ``a`` found in one part, and a vector ``b`` connected with it."""
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    count = min(MAX_PIVOTS, math.ceil(total / part_rows))
    chosen = distinct.orderBy(F.xxhash64("vector"), "number").limit(count).select("vector").toArrow()
    pivots = _units(chosen.column("vector").combine_chunks())
    assigned = store(_assign(distinct, pivots), "cells")
    reaches, parts = np.full(count, -np.inf), np.ones(count, "i8")
    for cell, reach, rows in assigned.groupBy("cell").agg(F.max("reach"), F.count(F.lit(1))).collect():
        reaches[cell], parts[cell] = reach, math.ceil(rows / part_rows)
    sent = _replicate(assigned, pivots, reaches, parts, radius)
    searched = sent.repartition(int(parts.sum()), "cell", "part").sortWithinPartitions(
        "cell", "part", F.desc("native"), "number").mapInArrow(_search(min_cosine), "a long, b long, links long")
    return store(searched, "links", batch_rows=4 * BATCH_ROWS)
