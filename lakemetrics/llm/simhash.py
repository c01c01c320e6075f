"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Candidates come from covering locality-sensitive hashing. Every bit position
gets a nonzero vector of ``max_bits + 1`` bits, and every nonzero vector of
that length defines a table, whose mask keeps the positions with an odd
number of common bits. The positions where two fingerprints differ, at most
``max_bits``, set too few conditions to rule all tables out: some mask drops
them all, so the pair agrees under it and shares a bucket. No pair within
the radius is missed, and candidates are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import carried, store
from lakemetrics.operators.graph import components

BITS = 64
# Shingles hashed at a time, which bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1 << 20
# Buckets of up to this many fingerprints are compared inside a task; larger
# ones are linked through shared midpoints, in time linear in their size.
BUCKET_ROWS = 4096
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    size = min(words_per_shingle, len(words))
    last, total, hashed = len(words) - size + 1, np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, last, SHINGLES_AT_ONCE):
        to = min(last, at + SHINGLES_AT_ONCE)
        hashes = np.array([hashed(joined[a:b - 1], 42) for a, b in
                           zip(starts[at:to], ends[at + size - 1:to + size - 1])], np.uint64)
        by_byte = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            total[8 * k:8 * k + 8] += np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS
    return sum(1 << i for i in np.flatnonzero(2 * total > last).tolist())


def fingerprints(docs: DataFrame, words_per_shingle: int, id_column: str, text_column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", words_per_shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, carried(texts, fingerprint="long"))


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one drops any given ``max_bits`` positions."""
    vectors = (1 << (max_bits + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & table).bit_count() % 2)
            for table in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _joined(prints: np.ndarray, place: np.ndarray, size: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of one that it is linked with in its bucket, or its own."""
    root = np.arange(len(prints))
    for step in range(1, int(size.max(initial=1))):
        at = np.flatnonzero(place + step < size)
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        if not len(near):
            continue
        for a, b in zip(root[near].tolist(), root[near + step].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
    return root


def _links(rows: np.ndarray, max_bits: int, bucket_rows: int) -> pa.RecordBatch:
    """Links inside whole buckets; members of buckets over ``bucket_rows`` come back as they are."""
    starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.shape[1] else np.array([], int)
    sizes = np.diff(np.r_[starts, rows.shape[1]])
    size = np.repeat(sizes, sizes)
    place = np.arange(rows.shape[1]) - np.repeat(starts, sizes)
    large = rows[:, size > bucket_rows]
    shared = (size > 1) & (size <= bucket_rows)
    prints = rows[2, shared]
    root = _joined(prints.view(np.uint64), place[shared], size[shared], max_bits)
    linked = root != np.arange(len(root))
    return _rows(np.r_[prints[linked], large[2]], prints[root[linked]], large[0])


def _rows(a: np.ndarray, b: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a), pa.concat_arrays([pa.array(b), pa.nulls(len(table), pa.int64())]),
         pa.concat_arrays([pa.nulls(len(b), pa.int64()), pa.array(table)])], names=["a", "b", "table"])


def bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Links inside buckets, from rows (table, key, fingerprint) sorted by bucket.

    A link is (a, b, null). Members of buckets with more than ``bucket_rows``
    rows come back as (a, null, table), and are never held together.
    """
    rest, full = np.empty((3, 0), np.int64), None
    none = rest[0]
    for batch in batches:
        rows = np.stack([np.asarray(column, np.int64) for column in batch.columns])
        if full is not None:
            same = int((rows[:2] == full).all(axis=0).sum())
            yield _rows(rows[2, :same], none, rows[0, :same])
            rows = rows[:, same:]
            if not rows.shape[1]:
                continue
            full = None
        rows = np.concatenate([rest, rows], axis=1)
        other = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        start = other[-1] + 1 if len(other) else 0
        yield _links(rows[:, :start], max_bits, bucket_rows)
        rest = rows[:, start:]
        if rest.shape[1] > bucket_rows:
            yield _rows(rest[2], none, rest[0])
            rest, full = rest[:, :0], rest[:2, -1:]
    yield _links(rest, max_bits, bucket_rows)


def _midpoint_links(crowded: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links between members of crowded buckets.

    Two fingerprints are within ``max_bits`` of each other exactly when a
    value lies within half of that of both. Each member goes to all such
    values that differ from it only in positions its bucket's mask drops, and
    those that meet at one are linked with the least of them.
    """
    flips = []
    for table, mask in enumerate(masks):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips.append((table, [_signed(sum(c)) for n in range(max_bits // 2 + 1) for c in combinations(free, n)]))
    flips = crowded.sparkSession.createDataFrame(flips, "flip_table long, flips array<long>")
    near = (crowded.join(F.broadcast(flips), F.col("table") == F.col("flip_table"))
            .select("a", F.explode("flips").alias("flip"))
            .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("midpoint")).distinct())
    least = near.groupBy(F.col("midpoint").alias("at")).agg(F.min("a").alias("b"))
    return near.join(least, F.col("midpoint") == F.col("at")).select("a", "b").where("a != b").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int, max_bits: int, id_column: str = "doc_id",
                    text_column: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (64 bits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` (an even
    number) are linked; ``component_id`` is the least id reachable over
    links. Texts without words, null ones too, have fingerprint 0 and are
    linked like any other; a text shorter than a shingle is one shingle. Null
    ids are ordinary rows that never name a component unless all its ids are
    null. Other columns are not read. An empty table gives no rows.
    """
    if max_bits % 2 or not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be 0, 2, 4, 6 or 8")
    masks = covering_masks(max_bits)
    printed = store(fingerprints(docs, words_per_shingle, id_column, text_column), "fingerprints")
    distinct = store(printed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in masks])
    buckets = distinct.select(F.posexplode(keys).alias("table", "key"), "fingerprint")
    buckets = buckets.select(F.col("table").cast("long").alias("table"), "key", "fingerprint")
    found = store(buckets.repartition("table", "key").sortWithinPartitions("table", "key", "fingerprint")
                  .mapInArrow(lambda batches: bucket_links(batches, max_bits, bucket_rows), "a long, b long, table long"),
                  "candidates", batch_rows=100_000)
    links, crowded = found.where("b is not null").select("a", "b"), found.where("b is null").select("a", "table")
    roots = components(links if crowded.isEmpty() else links.unionAll(_midpoint_links(crowded, masks, max_bits)))
    rooted = store(distinct.join(roots, F.col("fingerprint") == F.col("a"), "left")
                   .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "roots")
    least = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    labels = store(rooted.join(least, F.col("root") == F.col("of"))
                   .select(F.col("fingerprint").alias("label"), "component_id"), "labels")
    return (printed.join(labels, F.col("fingerprint") == F.col("label"))
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
