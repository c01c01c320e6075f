"""Token ids against the tokenizers library, on made-up words with accents before punctuation."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemetrics.llm.queries import tokenizer_file
from lakemetrics.llm.tokens import WORD_BYTES, WordEncoder

LETTERS = [*"abcXYZéüıßñ", "İ", *map(chr, range(0x958, 0x960)), "é", "́", "च", "्", "一", "1"]


@pytest.mark.parametrize("word_bytes", [WORD_BYTES, 2000])
def test_ids_equal_the_library_whatever_the_memory(word_bytes):
    file, rng = tokenizer_file("word_bpe_49k.json"), random.Random(4)
    library, encoder = Tokenizer.from_file(file), WordEncoder(open(file, encoding="utf-8").read(), word_bytes)
    for _ in range(60):
        texts = [" ".join("".join(rng.choices(LETTERS, k=rng.randrange(1, 6))) + rng.choice(["", ".", ",", "!", "?."])
                          for _ in range(8)) for _ in range(5)] + ["TEKNOLOJİ.", "GALERİ, GALERİ"]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_only_words_that_need_splitting_or_normalising_take_the_long_path(monkeypatch):
    file, looked_up = tokenizer_file("word_bpe_49k.json"), []
    library, encoder = Tokenizer.from_file(file), WordEncoder(open(file, encoding="utf-8").read())
    monkeypatch.setattr(encoder, "_look_up", lambda words, find=encoder._look_up: looked_up.extend(words) or find(words))
    text = "The NASA Apollo, crew's LANDING in 1969. été Été"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert {w for w in looked_up if w[0].isalnum()} == {"crew's", "1969.", "Été"}
