"""Runs of periodic words in texts: stretches that repeat themselves at least three times over.

Block convolution: at every scale s, a power of two, one block of words is
taken every s words and searched for at the distances from s to 2s. The search
is a convolution: the sum of squared differences between the block and each
place of the words behind it is zero where the block occurs again. Sums are
exact, since they are taken in a prime field, by number-theoretic transforms
that are plain matrix products. Any run has a block inside it whose copy, one
period further on, lies inside it too. The distances found so are then
extended to both sides as far as the words stay equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import carried

# 2 * LONGEST_BLOCK products of numbers below this prime add up to less than 2**53.
PRIME = 7340033
GENERATOR = 3
LONGEST_BLOCK = 32
REPEATS = 3
# Windows searched at a time, which bounds the memory for very long texts.
WINDOWS = 4096
_HASH_PRIMES = (2147483647, 2147483629)


def _reduce(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime; exact for whole numbers from 0 to 2**53."""
    return values - np.floor(values / PRIME) * PRIME


@cache
def _transforms(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices that correlate blocks with windows of twice their length: for blocks, for windows, and back."""
    size = 2 * block
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, i, PRIME) for i in range(size)], "f8")
    exponents = np.outer(np.arange(size), np.arange(size)) % size
    forward, backward = powers[exponents], powers[-exponents % size]
    return backward[:block], forward, _reduce(backward[:, :block] * pow(size, -1, PRIME))


def _occurrences(values: np.ndarray, starts: np.ndarray, distance: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and their distances, from ``distance`` on, at which the same words stand again."""
    for_blocks, for_windows, back = _transforms(block)
    found = [np.empty((2, 0), "i8")]
    for part in range(0, len(starts), WINDOWS):
        b = starts[part:part + WINDOWS]
        blocks = values[b[:, None] + np.arange(block)]
        windows = values[b[:, None] + distance + np.arange(2 * block)]
        products = _reduce(_reduce(blocks @ for_blocks) * _reduce(windows @ for_windows))
        squares = np.cumsum(np.pad(windows * windows, ((0, 0), (1, 0))), axis=1)
        energy = (blocks * blocks).sum(axis=1)[:, None] + squares[:, block:2 * block] - squares[:, :block]
        rows, shifts = np.nonzero(_reduce(energy) == _reduce(2 * _reduce(products @ back)))
        found.append(np.stack([b[rows], shifts + distance]))
    return tuple(np.concatenate(found, axis=1))


class _Prefixes:
    """Hashes of all prefixes of a word sequence, to compare stretches of any length at once."""

    def __init__(self, words: np.ndarray, seed: int):
        self.tables = []
        for prime in _HASH_PRIMES:
            powers = np.ones(len(words) + 1, "i8")
            base, filled = pow(GENERATOR, 1000 + seed, prime), 1
            while filled < len(powers):
                more = powers[:min(filled, len(powers) - filled)] * pow(base, filled, prime) % prime
                powers[filled:filled + len(more)] = more
                filled += len(more)
            sums = np.concatenate([[0], np.cumsum((words + 1) % prime * powers[:-1] % prime)]) % prime
            self.tables.append((prime, powers, sums))

    def equal(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` to ``end`` stand again ``distance`` further on."""
        same = np.ones(len(start), bool)
        for prime, powers, sums in self.tables:
            here = (sums[end] - sums[start]) % prime * powers[distance] % prime
            same &= here == (sums[end + distance] - sums[start + distance]) % prime
        return same

    def extend(self, start: np.ndarray, distance: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The longest equal stretches around the places ``start``, by bisection to both sides."""
        left, right = np.zeros_like(start), last - distance
        low, high = start.copy(), start.copy()
        while (left < low).any():
            middle = (left + low) // 2
            same = self.equal(middle, start, distance)
            low, left = np.where(same, middle, low), np.where(same, left, middle + 1)
        while (high < right).any():
            middle = (high + right + 1) // 2
            same = self.equal(start, middle, distance)
            high, right = np.where(same, middle, high), np.where(same, right, middle - 1)
        return low, high


def _search(words: np.ndarray, ends: np.ndarray, min_words: int, prefixes: _Prefixes) -> np.ndarray:
    """Rows (start, end, period) of all runs, the smallest period first if a stretch has several."""
    lengths = np.diff(ends, prepend=-1) - 1
    end_of, length_of = np.repeat(ends, lengths + 1), np.repeat(lengths, lengths + 1)
    values = np.concatenate([(words * 1000003 + 12345) % PRIME, np.zeros(2 * LONGEST_BLOCK, "i8")]).astype("f8")
    # With this scale a run of min_words words holds a block and its copy, whatever the period.
    smallest = scale = 1 << (((min_words + 1) // REPEATS).bit_length() - 1)
    longest = lengths.max(initial=0)
    runs = np.empty((0, 3), "i8")
    while longest >= (min_words if scale == smallest else REPEATS * scale):
        block = min(scale, LONGEST_BLOCK)
        starts = np.arange(0, len(words), scale)
        starts = starts[length_of[starts] >= (min_words if scale == smallest else REPEATS * scale)]
        # How far the runs of short period reach that began before each word.
        short = runs[runs[:, 2] <= block]
        covered = np.zeros(len(words), "i8")
        np.maximum.at(covered, short[:, 0], short[:, 1])
        covered = np.maximum.accumulate(covered)
        for distance in range(0 if scale == smallest else scale, 2 * scale, block):
            inside = starts[starts + max(distance, 1) + block <= end_of[starts]]
            start, period = _occurrences(values, inside, distance, block)
            # Inside such a run, a block and its copy only show the run again.
            new = (period > 0) & (covered[start] < start + period + block)
            order = np.lexsort((start[new], period[new]))
            start, period = start[new][order], period[new][order]
            # Blocks side by side at one distance belong to one stretch.
            first = np.ones(len(start), bool)
            first[1:] = (period[1:] != period[:-1]) | (start[1:] > start[:-1] + block)
            start, period = start[first], period[first]
            low, high = prefixes.extend(start, period, len(words))
            long = high - low + period >= np.maximum(min_words, REPEATS * period)
            runs = np.concatenate([runs, np.stack([low, high + period, period], axis=1)[long]])
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def periodic_runs(words: np.ndarray, ends: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    ``words`` holds the numbers of the words of many texts, each text followed
    by a number of its own, at the places ``ends``, which occurs nowhere else.
    """
    for seed in count():
        runs = _search(words, ends, min_words, _Prefixes(words, seed))
        # A stretch that also repeats at multiples of its period counts once, with the smallest.
        first = np.ones(len(runs), bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[first]
        # Two different stretches of equal hash are all but impossible; other hashes would then tell them apart.
        if all(np.array_equal(words[a:b - p], words[a + p:b]) for a, b, p in runs.tolist()):
            return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_periodic_runs(docs: DataFrame, min_words: int = 24, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``min_words`` words, and of three periods,
    that no neighbouring word extends; words are what ASCII white space parts.
    ``runs`` lists start, length and smallest period, in words. ``collapsed``
    is the text without what repeats: of each run only the first period is
    kept, and words are joined by one space. A null text is an empty one,
    without runs; null and repeated ids are ordinary rows. Other columns are
    not read. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            numbers = defaultdict(count().__next__)
            ends = np.cumsum([len(words) + 1 for words in split]) - 1
            # The place of a text's end is a number that no word and no other text has.
            words = np.fromiter(chain.from_iterable(
                (*map(numbers.__getitem__, text), -2 - i) for i, text in enumerate(split)), "i8", ends[-1] + 1 if len(ends) else 0)
            runs = periodic_runs(words, ends, min_words)
            text_of = np.searchsorted(ends, runs[:, 0])
            firsts = np.append(0, ends + 1)
            places = runs[:, 0] - firsts[text_of]
            collapsed = split
            for i in np.unique(text_of).tolist():
                kept = np.ones(len(split[i]), bool)
                for at, (start, end, period) in zip(places[text_of == i], runs[text_of == i]):
                    kept[at + period:at + end - start] = False
                collapsed[i] = compress(split[i], kept)
            listed = pa.StructArray.from_arrays(
                [pa.array(places), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
            offsets = np.searchsorted(text_of, np.arange(len(split) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed),
                 pa.array([b" ".join(words) for words in collapsed], pa.binary()).cast(pa.string())],
                names=["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = carried(texts, runs="array<struct<start: long, length: long, period: long>>", collapsed="string")
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_column)
