"""Connected components on shapes that are hard for label propagation."""

import random

import pytest

from recaudo.operators.graph import connected_components


def chains():
    draw = random.Random(1)
    descending = [0, *range(400, 0, -1)]
    shuffled = draw.sample(range(500), 500)
    return {"descending": descending, "ascending": list(range(300)), "shuffled": shuffled}


@pytest.mark.parametrize("shape", chains())
def test_long_chains_converge(spark, shape):
    chain = chains()[shape]
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(k, 0) for k in sorted(chain)]


def test_components_of_random_links(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(5, None), (None, None), (299, 299)]
    root = list(range(300))
    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    touched = {x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(k, root[k]) for k in sorted(touched)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
