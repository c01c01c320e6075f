"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemetrics.llm import bpe, chat, private_data, queries, quality, toxicity
from lakemetrics.llm.exact_dedup import exact_duplicates
from lakemetrics.llm.licenses import KNOWN, find_licenses, known_licenses
from lakemetrics.llm.packing import best_fit_decreasing, pack
from lakemetrics.llm.sharding import balance_shards
from lakemetrics.llm.simhash import covering_masks, near_duplicates
from lakemetrics.llm.tokens import tokenize
from lakemetrics.operators.graph import components

WORDS = "the of and to river stone garden market winter silver engine letter".split()
# Extra columns named as the operators' own.
SCHEMA = "doc_id long, text string, size int, shard string, key int, name string, fingerprint string, length int"


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: nulls, empty and blank ones, copies, near copies, a very long one, repeated ids."""
    rng = random.Random(5)
    rows = [(i, made_up(rng, rng.randrange(1, 120))) for i in range(60)]
    long = made_up(rng, 9000)
    near = made_up(rng, 400)
    rows += [(100 + i, near + f" end{i}") for i in range(12)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, long), (204, long), (205, long[:-1] + "x"), (None, "one word"), (None, None)]
    rows += [(i, rows[3][1]) for i in range(300, 320)] + [(7, rows[7][1]), (7, "another text")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "s", 2, "n", "f", 3) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_shards_are_even_and_keep_equal_texts_together(docs, texts, empty):
    rows = balance_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    loads, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    # Two equal long texts make one group that no shard can split.
    largest = max(loads.values())
    assert largest <= 2 * (len(texts[75][1]) + 8) + max(len(t or "") for _, t in texts[:72])
    assert balance_shards(empty, 4).count() == 0


def test_exact_duplicates_match_grouping_by_text(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = Counter()
    for r in rows:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1}
    assert exact_duplicates(empty).count() == 0


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_rows", [4096, 1])
def test_near_duplicates_match_all_pairs(docs, texts, bucket_rows):
    """A bucket limit of 1 sends every shared bucket through the midpoint links."""
    prints = [fingerprint(t or "") for _, t in texts]
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, p, least[g]) for (i, _), p, g in zip(texts, prints, group))
    got = near_duplicates(docs, 4, 4, bucket_rows=bucket_rows).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_some_mask_drops_any_four_positions():
    masks, rng = covering_masks(4), random.Random(1)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(mask & bits == 0 for mask in masks)


def test_components_of_a_long_path(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500)], "a long, b long")
    assert {(r.a, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 200)} | {(501, 500)}


def test_packing_keeps_every_id_and_leaves_little_room(docs, texts, empty):
    file = queries.tokenizer_file("word_bpe_49k.json")
    reference = Tokenizer.from_file(file)
    want = Counter((i, tuple(reference.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in texts)
    rows = pack(tokenize(docs, file, 2), 256).collect()
    sequences, ids = defaultdict(list), Counter(n for r in rows for n in np.frombuffer(r.ids, "<u4").tolist())
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert any(i == r.doc_id and t[r.start:r.start + r.length] == tuple(np.frombuffer(r.ids, "<u4")) for i, t in want)
    total = sum(len(t) * n for (_, t), n in want.items())
    assert sum(ids.values()) == sum(r.length for r in rows) == total
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= total / 256 * 1.05 + 1
    assert pack(tokenize(empty, file, 2), 256).count() == 0


def test_batched_best_fit_equals_one_at_a_time():
    rng = random.Random(4)
    for _ in range(40):
        counts = {length: rng.randrange(1, 9) for length in rng.sample(range(1, 51), 12)}
        room = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [r for r in room if r >= length]
                room.remove(min(fits)) if fits else None
                room.append((min(fits) if fits else 50) - length)
        used = Counter()
        for p in best_fit_decreasing(counts, 50):
            for w in range(p.windows):
                used[p.window + w] += p.each * p.length
        assert sorted(50 - u for u in used.values()) == sorted(room)


def test_bpe_equals_the_tokenizers_library(spark, docs, texts):
    file = queries.tokenizer_file("byte_bpe_50k.json")
    reference, rng = Tokenizer.from_file(file), random.Random(6)
    odd = ["".join(rng.choice(" abthe\n\t.'0\u00e9\u00a0\u0001") for _ in range(rng.randrange(40))) for _ in range(300)]
    odd += ["I'll say<|endoftext|> it", "ab" * 400 + "c" * 300, "\U0001f642\U0001f642 ok", None, *[t for _, t in texts]]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = bpe.decode(bpe.encode(rows, file), file).collect()
    assert len(got) == len(odd)
    for r in got:
        want = reference.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.text == reference.decode(want, skip_special_tokens=False)


def test_chat_texts_with_control_strings_round_trip(spark):
    # Made-up turns, some of which imitate the template.
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a <|im_end|>"), (1, 3, "assistant", r"x <\|im_sep|> <|im_next|>"), (1, 4, "assistant", None),
            (2, 1, None, "no role"), (2, 1, None, "no role"), (None, None, "assistant", "")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("back"),
                                                  chat.read_loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].back] == [("user", "a <|im_end|>"), ("user", "b"), ("assistant", r"x <\|im_sep|> <|im_next|>"), ("assistant", "")]
    assert got[1].loss == r"x <\|im_sep|> <|im_next|>"
    assert got[1].formatted.count("<|im_start|>") == 2
    assert [tuple(t) for t in got[2].back] == [("", "no role")] * 2
    assert [tuple(t) for t in got[None].back] == [("assistant", "")]


def test_quality_measures_match_plain_counts(docs, texts):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs).collect())
    assert got == Counter((i, *measures(t or "")) for i, t in texts)


def test_private_data_strict_and_added_spans(spark):
    # Made-up contact details.
    texts = ["mail a.b@c.org_x@y.de", "1 " * 3000 + "4111 1111 1111 1111", "host 10.0.0.256 or 10.0.0.25", "+49 (30) 1234-5678",
             "4111111111111111 4111111111111111", "order 1234-5678-9012", None, ""]
    model = private_data.train(spark)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in private_data.find_private_data(docs, model).select("doc.doc_id", "strict", "spans").collect()}
    assert [tuple(s) for s in found[0].strict] == [("email", 5, 14), ("email", 14, 21)]
    assert found[1].strict == []
    assert [tuple(s) for s in found[2].strict] == [("ip", 19, 28)]
    assert [tuple(s) for s in found[3].strict] == [("phone", 0, 18)]
    assert found[4].strict == [] and [tuple(s) for s in found[4].spans] == [("card", 0, 16), ("card", 17, 33)]
    assert found[5].spans == found[6].spans == found[7].spans == []
    clean = {r.doc_id: r.text for r in private_data.redact(docs, model).collect()}
    assert clean[0] == "mail [EMAIL][EMAIL]" and clean[4] == "[CARD] [CARD]" and clean[5] == texts[5] and clean[6] is None


def test_common_forms_of_private_data_are_proposed_and_added(spark):
    texts = [t for t in private_data._made_up_texts(1500) if t[1] >= 0]
    rows = spark.createDataFrame(texts, "text string, first int, last int")
    spans = F.flatten(F.array(*[private_data.proposed_spans(F.col("text"), *p) for p in private_data.PROPOSALS]))
    missed = rows.where(~F.exists(spans, lambda s: (s["start"] < F.col("last")) & (s["end"] > F.col("first"))))
    assert [r.text for r in missed.collect()] == []
    # Made-up contact details.
    private = {"call 0123/456789 now": "call [PHONE] now", "tel 030 1234567": "tel [PHONE]", "phone 555-1234": "phone [PHONE]",
               "mobile 0301234567": "mobile [PHONE]", "host 2001:db8::ff00:42 is up": "host [IP] is up"}
    other = ["order 4829301", "it sold 1250000 copies", "from 1990-1995", "on 2019-01-12", "use std::vector or add::feed"]
    texts = [*private, *other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {texts[r.doc_id]: r.text for r in private_data.redact(docs, private_data.train(spark)).collect()}
    assert clean == private | {t: t for t in other}


def test_licences_are_found_in_other_spellings(spark):
    mit = KNOWN[2][1]
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace("LICENSE", "LICENCE"), "intro\nreleased under the MIT Licence!\nend", "nothing", None]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text_license, r.line_licenses) for r in rows][1:] == [(None, ["MIT"]), (None, []), (None, [])]
    assert rows[0].text_license == "MIT"


def test_whole_licence_files_are_found(spark):
    """With titles, copyright lines and holders of their own, wrapped anew, and without the advice at their end."""
    texts = dict(known_licenses())
    mit, bsd, apache = KNOWN[2][1], texts["BSD-3-Clause"], texts["Apache-2.0"]
    body = bsd[bsd.index("Redistribution"):].replace("the University", "Example Inc.").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    whole = [(name, text) for name, text in known_licenses() if len(text) > 500]
    whole += [("MIT", f"{title}\n\nCopyright (c) 2020 Someone\n\n{mit}\n") for title in ("MIT License", "The MIT License (MIT)", "# MIT License")]
    whole += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright 2021, Example Inc.\nAll rights reserved.\n\n" + textwrap.fill(body, 60)),
              ("BSD-3-Clause", "Copyright 2021 Example Inc.\n" + body.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
              ("Apache-2.0", apache[:apache.index("END OF TERMS")]), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Someone")),
              (None, mit + "\nNot for use on Mondays."), (None, "MIT License")]
    rows = find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(whole)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text_license for r in rows} == {i: name for i, (name, _) in enumerate(whole)}
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC-BY-4.0", "CC0-1.0"} <= {n for n, _ in whole}


def test_any_line_of_a_given_table_is_found(spark):
    known = spark.createDataFrame([("Own", "Dedicated to the public domain.")], "license string, text string")
    docs = spark.createDataFrame([(1, "A poem.\n\n  dedicated to the Public Domain\nend"), (2, "A poem.\n"), (3, "")], "doc_id long, text string")
    assert {r.doc_id: (r.text_license, r.line_licenses) for r in find_licenses(docs, known).collect()} == {1: (None, ["Own"]), 2: (None, []), 3: (None, [])}


def test_toxicity_on_held_out_labels(spark, data_root):
    rows = queries.toxicity_scores(spark, os.path.join(data_root, "sf0.1")).where("held_out").collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).collect()}
    pairs = [(labels[r.doc_id], r.predicted) for r in rows if r.doc_id in labels]
    right, found = sum(a == b for a, b in pairs), sum(a and b for a, b in pairs)
    assert right >= 0.97 * len(pairs)
    assert found >= 0.85 * sum(a for a, _ in pairs)


def test_toxicity_without_labels_scores_zero(docs, texts):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.train(docs, labels).score(docs, F.col("doc_id"), F.col("text")).collect()
    assert len(scored) == len(texts) and {r.score for r in scored} == {0.0}


def test_redaction_of_a_text_with_very_many_addresses(spark):
    # Made-up addresses; more than a list that is copied at every step could hold in a sensible time.
    text = " ".join(f"a{i}@b.example," for i in range(30_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    model = private_data.SpanModel([], dict.fromkeys(private_data.KINDS, 1.0))
    assert private_data.redact(docs, model).first().text == " ".join(["[EMAIL],"] * 30_000)
