"""Byte-level BPE encoding by speculation, and decoding.

A greedy longest match proposes the tokens of each distinct word. That is the
BPE result exactly when every adjacent pair of tokens is compatible: while
the two are merged from their bytes, no merge may join the end of the first
with the beginning of the second before both are whole. All pairs of a batch
are checked at once on arrays. Only the words that fail are merged step by
step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import carried

SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs between white space, each with the one space before it. The vocabulary's
# own word pattern never crosses their borders.
_RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The word pattern that belongs to the vocabulary.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Distinct runs and words whose ids a Python worker keeps; a table is emptied when full.
KEPT_WORDS = 600_000
_NEVER = 1 << 30
_NO_MERGE = (_NEVER, -1)
LONG_WORD = 200
_BREAK = "\u0100"  # stands between words, and for no byte


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: themselves where printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        alphabet, vocabulary = _byte_alphabet(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(map(alphabet.__getitem__, token))
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.rank = np.full(size, -1, np.int64)
        parts = np.full((size, 2), -1, np.int64)
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, made = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merges[a, b] = rank, made
            if self.rank[made] < 0:
                self.rank[made], parts[made] = rank, (a, b)
        self.single = [-1] * 256
        self.matcher = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.special:
                if len(self.bytes[i]) == 1:
                    self.single[self.bytes[i][0]] = i
                self.matcher.add_word(self.bytes[i].decode("latin-1"), (len(self.bytes[i]), i))
        self.matcher.make_automaton()
        self._index(size, parts)
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _index(self, size: int, parts: np.ndarray) -> None:
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], 1 << 62)
        self.pair_rank = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], _NEVER)
        # edges[side][t]: the symbols at that end of t, from t itself to its first or last byte.
        self.edges, self.depth = [], []
        for side in (0, 1):
            steps = [np.arange(size)]
            while (steps[-1] >= 0).any():
                steps.append(np.where(steps[-1] >= 0, parts[steps[-1], side], -1))
            self.edges.append(np.stack(steps[:-1], axis=1))
            self.depth.append((self.edges[-1] >= 0).sum(axis=1) - 1)
        whole = np.ones(size, bool)
        made = np.flatnonzero(self.rank >= 0)
        whole[made] = self.compatible(parts[made, 0], parts[made, 1], self.rank[made])
        for t in made[np.argsort(self.rank[made])].tolist():
            whole[t] &= whole[parts[t, 0]] and whole[parts[t, 1]]
        self.whole = whole

    def compatible(self, first: np.ndarray, second: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge joins ``first`` and ``second`` before both are whole (or before rank ``until``)."""
        good = np.ones(len(first), bool)
        at = np.arange(len(first))
        until = np.broadcast_to(np.asarray(until, np.int64), len(first))
        i, j = self.depth[1][first], self.depth[0][second]
        while len(at):
            a, b = first[at], second[at]
            x, y = self.edges[1][a, i], self.edges[0][b, j]
            # When each symbol at the border is merged into the next larger one of its own token.
            x_goes = np.where(i > 0, self.rank[self.edges[1][a, i - 1]], until[at])
            y_goes = np.where(j > 0, self.rank[self.edges[0][b, j - 1]], until[at])
            key = x * len(self.rank) + y
            found = np.searchsorted(self.pairs, key)
            joined = np.where(self.pairs[found] == key, self.pair_rank[found], _NEVER)
            # Of equal merges the leftmost comes first.
            crossed = (joined < x_goes) & (joined <= y_goes) & (joined < until[at])
            good[at[crossed]] = False
            left = (i > 0) & ((x_goes <= y_goes) | (j == 0))
            i, j = np.where(left, i - 1, i), np.where(left, j, j - 1)
            open_ = ~crossed & (j >= 0)
            at, i, j = at[open_], i[open_], j[open_]
        return good

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by merging its pairs in order of rank, leftmost first."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        ids, find = [self.single[b] for b in word], self.merges.get
        found = [find(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (least := min(found)) is not _NO_MERGE:
            i = found.index(least)
            ids[i:i + 2] = [least[1]]
            del found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue, for words whose pairs are too many to look through each time."""
        ids = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merges[a, b][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := merges.get((ids[i], ids[after[i]])):
                    heapq.heappush(queue, (m[0], i, ids[i], ids[after[i]]))
            if before[i] >= 0 and (m := merges.get((ids[before[i]], ids[i]))):
                heapq.heappush(queue, (m[0], before[i], ids[before[i]], ids[i]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, by greedy proposals that are verified together."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        joined = _BREAK.join([r.decode("latin-1") for r in raw])
        matched = np.array([(end, *token) for end, token in self.matcher.iter_long(joined)], np.int64).reshape(-1, 3)
        ends = np.cumsum([len(r) + 1 for r in raw]) - 1
        word, tokens = np.searchsorted(ends, matched[:, 0], side="right"), matched[:, 2]
        failed = np.zeros(len(words), bool)
        failed[word[~self.whole[tokens]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(tokens[inside] * len(self.rank) + tokens[inside + 1], return_inverse=True)
        good = self.compatible(pairs // len(self.rank), pairs % len(self.rank))
        failed[word[inside[~good[which]]]] = True
        ids = tokens.astype("<u4").tobytes()
        bounds = (np.searchsorted(word, np.arange(len(words) + 1)) * 4).tolist()
        return [np.array(self.merge(r), "<u4").tobytes() if bad else ids[start:end]
                for r, bad, start, end in zip(raw, failed.tolist(), bounds, bounds[1:])]

    def _learn(self, runs: list[str]) -> None:
        split = [_WORDS.findall(run) for run in runs]
        new = list({w for words in split for w in words}.difference(self.known_words))
        self.known_words.update(zip(new, self.encode_words(new)))
        for run, words in zip(runs, split):
            self.known[run] = b"".join(map(self.known_words.__getitem__, words))
        if len(self.known_words) > KEPT_WORDS:
            self.known_words.clear()

    def _runs(self, text: str) -> list[str]:
        """Parts of a text that are encoded alone; a special token's own text is one."""
        if self.split is None or not any(token in text for token in self.special):
            return _RUNS.findall(text)
        return [run for i, part in enumerate(self.split.split(text)) for run in ([part] if i % 2 else _RUNS.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; a special token's own text becomes that token."""
        runs = [self._runs(text) for text in texts]
        every = set().union(*runs)
        if len(self.known) + len(every) > KEPT_WORDS:
            self.known.clear()
        self.known.update((token, i.to_bytes(4, "little")) for token, i in self.special.items())
        self._learn(list(every.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, text)) for text in runs]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, special tokens included."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def vocabulary(definition: str) -> ByteBpe:
    """This worker's encoder for a tokenizer file's text, built once per process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(definition)
    return _loaded[key]


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, a binary of little-endian 32-bit token ids.

    ``tokenizer_file`` is a byte-level BPE definition in the tokenizers
    library's JSON form; its text travels with the job, so executors need no
    copy. Null texts count as empty and give no ids. Null and repeated ids are
    ordinary rows. Other columns are not read. An empty table gives no rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        for batch in batches:
            ids = bpe.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, carried(texts, ids="binary")).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """One row per document: its id, ``ids`` and ``text``, decoded from them. Null ids decode to an empty text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        for batch in batches:
            texts = [bpe.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    tokens = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return tokens.mapInArrow(run, carried(tokens, ids="binary", text="string")).withColumnRenamed("id", id_column)
