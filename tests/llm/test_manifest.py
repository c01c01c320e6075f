"""The Merkle manifest against trees built one node at a time, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lakemetrics.llm.merkle import folded_root, prove_rows, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and for every leaf its siblings from the bottom up."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k, (_, under) in enumerate(run):
                for i in under:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest("".join(d for d, _ in run)), [i for _, under in run for i in under]))
        nodes = above
    return nodes[0][0], proofs


def test_roots_and_proofs_match_trees_built_node_by_node(spark):
    rng = random.Random(3)
    sizes = {None: 1, "": 8, "de": 9, "en": 1100, "é": 65, "\U0001f600": 2}
    rows = [(i if i % 50 else None, group, rng.choice(["a", "", None, "été"]), "extra", 7)
            for group, size in sizes.items() for i in range(size)]
    rng.shuffle(rows)
    # Extra columns named as the operator's own.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, digest string, tree int").repartition(3)
    leaf = row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    got = prove_rows(docs.withColumn("leaf", leaf), "leaf", "doc_id", "lang")
    got = got.withColumn("folded", folded_root(F.col("row.leaf"), F.col("proof"))).collect()

    groups = defaultdict(list)
    for doc_id, group, text, *_ in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, group, text)))
        groups[group].append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([d for *_, d in sorted(groups[g])]) for g in names]
    root, upper = tree([r for r, _ in trees])
    want = sorted((d, t[0], root, tuple(p + up)) for g, t, up in zip(names, trees, upper)
                  for (*_, d), p in zip(sorted(groups[g]), t[1]))
    assert sorted((r.row.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == want
    assert {r.folded for r in got} == {root}
    assert {(r.row.digest, r.row.tree) for r in got} == {("extra", 7)}


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "en", "d1")], "doc_id long, lang string, leaf string")
    row = prove_rows(docs, "leaf", "doc_id", "lang").first()
    assert (row.subroot, row.root, row.proof) == ("d1", "d1", [])
    assert prove_rows(docs.where("false"), "leaf", "doc_id", "lang").count() == 0
