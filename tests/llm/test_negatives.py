import numpy as np
import pytest
from pyspark.sql import functions as F

from recaudo.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, is_anchor, positives=5, below=3):
    """The definition, row by row."""
    usable = {i: (np.floor(np.array(v, np.float32).astype(float) * 256), label) for i, v, label in rows
              if i is not None and v is not None and label is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    width = max(len(v) for v, _ in usable.values())
    usable = {i: (np.pad(v, (0, width - len(v))), label) for i, (v, label) in usable.items()}
    out = []
    for anchor, (v, label) in usable.items():
        if is_anchor(anchor):
            scores = sorted((-int(v @ w), i, other) for i, (w, other) in usable.items() if i != anchor)
            for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
                fit = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:below]
                out += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.fixture()
def clustered():
    """Rows around a few centres, with copies, equal scores and labels that cross the clusters."""
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 8))
    rows = []
    for k in range(1500):
        v = centres[k % 12] + draw.normal(size=8) * draw.choice([0.05, 0.6])
        rows.append((k, (v / np.linalg.norm(v) * draw.choice([1, 1, 1, 0.5])).astype(float).tolist(), int(draw.integers(0, 3))))
    return rows + [(2000 + k, rows[7][1], k % 2) for k in range(300)]


@pytest.mark.parametrize("block_rows", [65_536, 50])
def test_negatives_equal_a_plain_search(monkeypatch, spark, clustered, block_rows):
    monkeypatch.setattr(negatives, "SPLIT_ROWS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    vectors = spark.createDataFrame(clustered, SCHEMA).repartition(5)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain(clustered, lambda i: i % 20 == 0)


def test_the_tree_rules_leaves_out_and_loses_no_row(clustered):
    rows = np.floor(np.array([v for _, v, _ in clustered]) * 256)
    tree = negatives.SplitTree(rows[::2], float((rows * rows).sum(1).max()), 10**6)
    leaf = tree.place(rows)
    tree.measure(rows, leaf)
    assert tree.leaves > 12
    anchors = rows[:60]
    for low, high in ((60_000, 70_000), (30_000, 50_000), (-1e9, 1e9), (-np.inf, np.inf), (5, 4)):
        reached = tree.reached(anchors, np.full(60, float(low)), np.full(60, float(high)))
        anchor, row = np.nonzero((anchors @ rows.T >= low) & (anchors @ rows.T <= high))
        assert reached[anchor, leaf[row]].all()
        if low == 60_000:
            assert reached.mean() < 0.5


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.7, 0.0], 2), (3, [0.7], 2), (4, [0.6, -3.0, 0.5], None), (5, None, 1), (6, [nan, 1.0], 1),
            (7, [inf, 0.0], 2), (8, [None, 1.0], 2), (9, [], 2), (None, [1.0, 1.0], 1), (10, [0.0, 0.0], 3), (11, [-1.0, 0.0], 3), (12, [-0.9, 0.2], 3), (1, [0.9, 0.1], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("x"), "leaf": F.lit(None), "row": F.lit(1)})
    found = negatives.hard_negatives(vectors, F.lit(True))
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: True)
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert negatives.hard_negatives(vectors, F.lit(False)).collect() == []
