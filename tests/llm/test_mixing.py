import random
import re
from collections import Counter

import pytest

from recaudo.llm.mixing import mix_sources, mixed_counts, source_targets

from .conftest import ODD


def shared_out(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    """Targets by handing out what is over again and again."""
    weight = {k: weights[n % len(weights)] for n, k in enumerate(sorted(sizes))}
    target, rest = {}, share * sum(sizes.values())
    while True:
        open_ = {k for k in sizes if k not in target}
        level = rest / max(1, sum(weight[k] for k in open_))
        full = {k for k in open_ if level * weight[k] > epochs * sizes[k]}
        if not full:
            return target | {k: level * weight[k] for k in open_}
        target |= {k: epochs * sizes[k] for k in full}
        rest -= sum(epochs * sizes[k] for k in full)


def test_targets_equal_repeated_sharing(spark):
    draw = random.Random(4)
    for n in (1, 2, 7, 30):
        sizes = {f":s{k:02}": draw.choice([0, 3, 50, 1000, 100_000]) for k in range(n)}
        found = source_targets(spark.createDataFrame(list(sizes.items()), "key string, source_size long"))
        assert {r.key: r.target for r in found.collect()} == pytest.approx(shared_out(sizes))


def test_each_source_ends_at_its_target(docs_of, prose):
    draw = random.Random(6)
    rows = [(k, prose(draw.randint(1, 60)), draw.choice(["a", "b", "c", "d", None])) for k in range(400)]
    found = mixed_counts(docs_of(rows), range_rows=20).collect()
    source, taken = {r[0]: r[2] for r in rows}, Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for r in found:
        assert abs(taken[source[r.doc_id]] - r.target) <= 1
    again = mixed_counts(docs_of(rows).repartition(7), range_rows=20).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_the_mix_holds_the_words_it_counts(docs_of, prose):
    rows = [(k, f"  {prose(25)}\n", "abc"[k % 3]) for k in range(60)]
    docs = docs_of(rows).withColumnRenamed("lang", "taken")
    counts = {r.doc_id: r.taken for r in mixed_counts(docs).collect()}
    mixed, words, text = mix_sources(docs), Counter(), dict((r[0], r[1]) for r in rows)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert text[r.doc_id].startswith(r.text)
        words[r.doc_id] += len(re.findall(r"\S+", r.text))
    assert words == Counter({k: n for k, n in counts.items() if n})


def test_odd_rows(docs_of):
    docs = docs_of(ODD)
    assert mixed_counts(docs).count() == len(ODD)
    # One source: each of its 18 words is taken once, and half of them again.
    assert sum(len(r.text.split()) for r in mix_sources(docs).collect()) == 27
    assert mix_sources(docs.limit(0)).count() == mixed_counts(docs.limit(0)).count() == 0
