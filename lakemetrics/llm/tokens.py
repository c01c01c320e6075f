"""Token ids of whole texts by a vocabulary whose words never span white space."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemetrics.llm.storage import carried

# Memory for the words whose ids a Python worker keeps, counted as their letters and what each entry takes besides.
WORD_BYTES = 160 << 20
ENTRY_BYTES = 180
_BREAKS = re.compile("[ \n\t\r]+")
# White space for str.split(), but not for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_MARKS = frozenset(".,;:!?")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts, looked up word by word; the tokenizer sees each distinct word once."""

    def __init__(self, definition: str, word_bytes: int = WORD_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        # How the vocabulary writes the bytes that are no printable character.
        self.alphabet = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
        self.word_bytes = word_bytes
        # Words of late, and those before them; what is used again moves to the former.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _look_up(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.searchsorted(np.array(found.word_ids, "i8"), np.arange(len(words)), side="right") * 4
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def _ends_in_letter(self, word: str) -> bool:
        """Whether a word still does once normalised; an accent of its own at the end stays with the mark behind it."""
        return word[-1].isascii() or self.tokenizer.normalizer.normalize_str(word)[-1:].isalpha()

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words; letters with a mark behind them take those of the two parts."""
        marked = [w for w in words if w[-1:] in _MARKS and w[:-1].isalpha() and self._ends_in_letter(w[:-1])]
        plain = set(words).difference(marked)
        plain.update(_MARKS, [w[:-1] for w in marked])
        plain = plain.difference(self.known)
        # Lower-case letters in composed form need no normalising and no splitting, ASCII capitals only lower case.
        simple = [w for w in plain if w.isalpha()
                  and (w.isascii() or w.islower() and w == w.lower() and is_normalized("NFC", w))]
        for word in simple:
            written = word.lower() if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
            self.known[word] = array("I", [t.id for t in self.merge(written)]).tobytes()
        self._look_up(list(plain.difference(simple)))
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without special tokens added."""
        split = [_BREAKS.split(text) if _SEPARATORS.search(text) else text.split() for text in texts]
        new = set().union(*split).difference(self.known)
        if self.size > self.word_bytes / 2:
            self.older, self.known, self.size = self.known, {}, 0
            new = set().union(*split)
        again = self.older.keys() & new
        self.known.update((word, self.older[word]) for word in again)
        self.learn(list(new.difference(again)))
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encoder(definition: str, word_bytes: int) -> WordEncoder:
    """This worker's encoder for a tokenizer file's text, built once per process."""
    key = f"{hashlib.sha256(definition.encode()).hexdigest()}-{word_bytes}"
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition, word_bytes)
    return _encoders[key]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
             text_column: str = "text", word_bytes: int = WORD_BYTES) -> DataFrame:
    """One row per document: its id and ``ids``, the text's token ids followed by ``end_id``.

    ``ids`` is a binary of little-endian 32-bit numbers. The tokenizer must
    split on white space, as ``word_bpe_49k.json`` does. A null text is an
    empty one, whose only id is ``end_id``. An empty table gives no rows.
    Every Python worker keeps known words in up to ``word_bytes``; less memory
    takes more time.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition, word_bytes)
        for batch in batches:
            ids = [x + end for x in words.encode([text or "" for text in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, carried(texts, ids="binary")).withColumnRenamed("id", id_column)
