"""Hard negatives against a full comparison, on made-up vectors of whole numbers."""

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, rank int"


def compared(rows, anchors, positives, negatives, low, high):
    rows = sorted({(i, label, tuple(v)) for i, label, v, _ in rows if i is not None and label is not None and v is not None
                   and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)})
    out = []
    for a, label, v in rows:
        if a % anchors:
            continue
        scored = sorted((-float(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j, _) in enumerate(hard)]
    return sorted(out)


def test_mining_equals_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, "abc"[i % 3], (centres[i % 6] + rng.integers(-9, 9, 8)).astype(float).tolist(), 0) for i in range(700)]
    rows += [(1000 + i, "ab"[i % 2], centres[0].astype(float).tolist(), 0) for i in range(300)]  # copies of one vector
    rows += [(2000, None, rows[0][2], 0), (2010, "a", None, 0), (2020, "a", [None] * 8, 0), (2030, "a", [float("nan")] * 8, 0), (None, "a", rows[0][2], 0),
             (2040, "a", [1.0], 0), (2050, "b", [0.0] * 8, 0), (2060, "only", rows[3][2], 0), rows[0], rows[0]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for window, block in (((50, 95), 2048), ((80, 100), 64)):
        got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, window=window, block=block).collect()
        assert sorted(map(tuple, got)) == compared(rows, 10, 5, 3, *window)
        assert got


def test_no_vectors_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, "a", [1.0], 0), (2, "b", [2.0], 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).collect() == []


def test_radii_cover_all_descendants():
    points = np.random.default_rng(0).normal(size=(300, 5)) * [9, 5, 1, 1, 1]
    tree = hard_negatives.grow_cover_tree(points)
    norms = (points ** 2).sum(axis=1)
    level = np.column_stack([points, np.sqrt(norms.max() - norms)])[tree.row]
    assert sorted(tree.row) == list(range(300))
    under = [{i} for i in range(300)]
    for i in reversed(range(300)):
        under[i].update(*(under[j] for j in range(tree["first"][i], tree["last"][i])))
        assert np.linalg.norm(level[[*under[i]]] - level[i], axis=1).max() <= tree.radius[i]
    assert under[0] == set(range(300))
