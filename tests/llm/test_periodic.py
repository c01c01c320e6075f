"""Periodic runs against a scan of every period, on made-up texts."""

import random
import re

from lakemetrics.llm.periodic import find_periodic_runs


def runs_by_scan(words, min_words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(7)):
        pattern = [rng.choice("a b c é d e".split(" ")) for _ in range(rng.choice([1, 2, 3, rng.randrange(1, 90)]))]
        words += [pattern[i % len(pattern)] for i in range(rng.randrange(6 * len(pattern) + 30))]
    return rng.choice([" ", "\n", "\t \r"]).join(words)


def test_runs_match_a_scan_of_every_period(spark):
    rng = random.Random(8)
    texts = [repetitive(rng) for _ in range(150)]
    texts += [None, "", " \n ", "a " * 5000, "a b c " * 700 + "x " + "a b c " * 700, texts[0], texts[0]]
    # Ids repeat, and the extra columns are named as the operator's own.
    rows = [(i % 140 if i else None, text, "r", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int").repartition(2)
    got = sorted(((r.doc_id is not None, r.doc_id or 0), r.collapsed, [tuple(x) for x in r.runs])
                 for r in find_periodic_runs(docs).collect())
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_scan(words, 24)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append(((doc_id is not None, doc_id or 0), " ".join(w for i, w in enumerate(words) if i not in repeated), runs))
    assert sum(len(runs) for *_, runs in want) > 100
    assert got == sorted(want)
    assert find_periodic_runs(docs.where("false")).count() == 0


def test_other_least_lengths(spark):
    rng = random.Random(9)
    texts = [repetitive(rng) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least in (3, 50):
        for row in find_periodic_runs(docs, min_words=least).collect():
            assert [tuple(r) for r in row.runs] == runs_by_scan(re.findall("[^\x20\x09-\x0D]+", texts[row.doc_id]), least)
