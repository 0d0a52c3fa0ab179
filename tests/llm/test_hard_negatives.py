"""Hard negatives against comparing every anchor with every vector."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, tree string, score string"


def brute_force(rows, every):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows}
    out = []
    for anchor, (label, q) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fits[:10], start=1)]
    return sorted(out)


@pytest.mark.parametrize("spread, labels", [(0.05, 3), (1.0, 4)])
def test_against_brute_force(spark, spread, labels):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(labels)]
    rows = []
    for i in range(1500):
        label = rng.randrange(labels)
        rows.append((i, [rng.gauss(x, spread) for x in centres[label if rng.random() < 0.7 else 0]], label))
    rows += [(2000 + i, [0.5] * 6, i % 2) for i in range(300)]  # equal vectors tie
    rows += [(3000, [0.0] * 6, 0), (3010, [1.0, 2.0], 1)]
    odd = [(4000, None, 1), (4010, [1.0] * 6, None), (None, [1.0] * 6, 1), (4020, [math.nan] * 6, 1), (4030, [math.inf] + [1.0] * 5, 1)]
    odd += [(4040, [None] + [1.0] * 5, 1), (4050, [1e30] * 6, 1), rows[0], rows[10]]
    table = spark.createDataFrame([(*r, "", "") for r in rows + odd], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_tree_skips_nodes_and_bounds_hold():
    rng = np.random.default_rng(1)
    vectors = np.floor(np.repeat(rng.normal(0, 300, (40, 8)), 1000, axis=0) + rng.normal(0, 5, (40_000, 8)))
    tree = CoverTree(vectors, np.arange(40_000), np.zeros(40_000, np.int64))
    assert sorted(tree.ids.tolist()) == list(range(40_000))
    least, greatest = tree.bounds(vectors[5])
    for (start, stop), low, high in zip(tree.spans, least, greatest):
        scores = tree.vectors[start:stop] @ vectors[5]
        assert (scores >= low).all() and (scores <= high).all()
    ends = np.array([stop - start for start, stop in tree.spans])
    tenth = np.sort(vectors @ vectors[5])[-10]
    assert ends[greatest >= tenth].sum() < 10_000


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
