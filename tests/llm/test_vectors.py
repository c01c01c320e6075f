"""Near-duplicate vectors against all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from lakemetrics.llm.vectors import near_duplicate_vectors


@pytest.fixture(scope="module")
def vectors():
    """Chains of near copies, a large group, exact copies, and vectors that cannot be compared."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(centres[i % 12] + rng.normal(size=6) * rng.choice([0.05, 0.3, 1])) * 10.0 ** rng.integers(-20, 20) for i in range(300)]
    rows += [centres[0] + rng.normal(size=6) * 0.01 for _ in range(150)]
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    rows += [rows[5]] * 40 + [[0.0, 0.0, 1.0, 0.0, 0.0, 0.0], [-0.0, 0.0, 1.0, 0.0, 0.0, 0.0]]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0, 0.0]]
    return [*enumerate(rows + odd), (None, rows[7]), (3, rows[8])]


@pytest.mark.parametrize("part_rows", [4096, 20])
def test_links_match_all_pairs(spark, vectors, part_rows):
    """Parts of 20 rows make many cells, some of several parts."""
    usable = [i for i, (_, v) in enumerate(vectors) if v and len(v) == 6 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([vectors[i][1] for i in usable])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    group, links = list(range(len(vectors))), [0] * len(vectors)
    for a, b in zip(*np.nonzero(units @ units.T >= 0.9)):
        a, b = usable[a], usable[b]
        links[a] += a != b
        if group[a] != group[b]:
            old = group[a]
            group = [group[b] if g == old else g for g in group]
    ids = [(-1 if i is None else i) for i, _ in vectors]
    least = {g: min(i for i, h in zip(ids, group) if h == g) for g in group}
    want = sorted((i, n, least[g]) for i, n, g in zip(ids, links, group))

    # The extra columns are named as the operator's own.
    rows = spark.createDataFrame([(i, v, 5, "c") for i, v in vectors], "vec_id long, embedding array<float>, number int, cell string")
    got = near_duplicate_vectors(rows.repartition(3), 0.9, part_rows=part_rows).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, -1 if r.component_id is None else r.component_id)
                  for r in got) == want
    assert sum(r.kept for r in got) == len(set(group))


def test_tables_without_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(rows, 0.9).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_duplicate_vectors(rows.where("false"), 0.9).count() == 0
