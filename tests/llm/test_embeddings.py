import numpy as np
import pytest

from recaudo.llm.embeddings import linked_in_unit, near_duplicate_vectors, table_shape


def clustered(n=400, size=16, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((40, size))
    vectors = centres[draw.integers(0, 40, n)] + draw.standard_normal((n, size)) * draw.choice([0, 0.1, 0.3, 0.5], (n, 1))
    return vectors.astype(np.float32)


def plain_links(vectors, threshold=0.9):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, True)
    label = np.arange(len(unit))
    while not np.array_equal(new := np.where(near, label[None, :], len(unit)).min(1), label):
        label = new
    return near.sum(1) - 1, label


def test_links_equal_brute_force(spark):
    vectors = clustered()
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = sorted(near_duplicate_vectors(rows, recall=0.9999).collect())
    links, component = plain_links(vectors)
    assert [r.n_links for r in found] == links.tolist()
    assert [r.component_id for r in found] == component.tolist()
    assert [r.kept for r in found] == (component == np.arange(len(vectors))).tolist()


def test_a_unit_split_into_parts_counts_every_pair_once():
    vectors, parts = clustered(90).astype(float), np.arange(90) % 3
    weights, keys = np.ones(90, np.int64), np.zeros((90, 2), np.int32)
    total = np.zeros(90, int)
    for s in range(3):
        for t in range(s, 3):
            here = np.flatnonzero((parts == s) | (parts == t))
            total[here] += linked_in_unit(vectors[here], weights[here], keys[here], parts[here], 0, 0.9, rows=7)[0]
    assert total.tolist() == plain_links(vectors)[0].tolist()
    assert not linked_in_unit(vectors, weights, keys, parts * 0, 1, 0.9)[0].any()


@pytest.mark.parametrize("n", [2, 10_000, 10**9])
def test_tables_reach_the_recall(n):
    tables, bits = table_shape(n, 0.9, 0.99)
    meet = (1 - np.arccos(0.9) / np.pi) ** bits
    assert 1 - (1 - meet) ** tables >= 0.99


def test_vectors_that_cannot_link(spark):
    good, nan = [1.0, 2.0], float("nan")
    rows = [(9, good), (4, good), (6, [2.0, 4.0]), (1, None), (2, []), (3, [0.0, 0.0]), (5, [1.0, None]), (7, [1.0, nan]),
            (8, [float("inf"), 1.0]), (10, [1.0, 2.0, 0.0]), (None, good), (4, good)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as n_links", "2 as point")
    found = [tuple(r) for r in near_duplicate_vectors(vectors).collect()]
    linked = [(9, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (6, 3, 4, False)]
    alone = [(k, 0, k, True) for k in (1, 2, 3, 5, 7, 8, 10, None)]
    assert sorted(found, key=str) == sorted(linked + alone, key=str)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
