import numpy as np
import pytest
import xxhash

from recaudo.llm import simhash

from .conftest import ODD


def plain_fingerprint(text, shingle=3):
    words = text.encode().lower().split()
    parts = [b" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits(prose):
    for text in ["", "one", "one Two", "a b c", "a a a a a a", "É ß 漢字 words here", prose(300), prose(2000)]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("frontier, leaf", [(64, 1), (64, 500), (1 << 18, 1), (1 << 18, 1 << 14)])
def test_trie_join_finds_every_pair(monkeypatch, frontier, leaf):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    monkeypatch.setattr(simhash, "LEAF", leaf)
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 20, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (1500, 4), np.uint64), axis=1)
    values = np.unique(centres[draw.integers(0, 20, 1500)] ^ flips)
    found = {p for i, j in simhash.trie_pairs(values, np.array([0, len(values)]), 2) for p in zip(i.tolist(), j.tolist())}
    near = np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, 1)
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near)))) and found


def test_trie_join_stays_within_groups(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 4)
    draw = np.random.default_rng(3)
    values = np.unique(draw.integers(0, 2**9, 400, np.uint64) << np.uint64(55) | draw.integers(0, 2**7, 400, np.uint64))
    key = values >> np.uint64(58)
    groups = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(values)]))
    found = [p for i, j in simhash.trie_pairs(values, groups, 2) for p in zip(i.tolist(), j.tolist())]
    near = np.triu((np.bitwise_count(values[:, None] ^ values[None, :]) <= 2) & (key[:, None] == key[None, :]), 1)
    assert sorted(found) == sorted(zip(*(x.tolist() for x in np.nonzero(near))))


@pytest.mark.parametrize("max_group", [7, 500_000])
def test_links_connect_the_same_values_as_all_pairs(spark, max_group):
    draw = np.random.default_rng(2)
    values = {int(v) for v in draw.integers(0, 2**62, 60)}
    for value in list(values):
        for _ in range(8):
            value ^= 1 << int(draw.integers(0, 64))
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, max_group).collect()
    codes = np.array(signed).view(np.uint64)

    def components(near):
        label = np.arange(len(codes))
        while not np.array_equal(new := np.where(near, label[None, :], len(codes)).min(1), label):
            label = new
        return label.tolist()

    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    joined, spot = np.eye(len(codes), dtype=bool), {v: k for k, v in enumerate(signed)}
    for a, b in links:
        joined[spot[a], spot[b]] = joined[spot[b], spot[a]] = True
    assert components(joined) == components(near)


def test_groups_and_the_row_that_stays(docs_of, prose):
    text = prose(400)
    rows = [(9, text), (3, text), (5, text.upper()), (7, prose(400)), (8, ""), (6, None)]
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs_of(rows)).collect()}
    assert groups == {9: 3, 3: 3, 5: 3, 7: 7, 8: 6, 6: 6}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs_of(rows)).collect()) == [3, 6, 7]


def test_odd_rows(docs_of):
    docs = docs_of(ODD).withColumnRenamed("lang", "component_id").withColumnRenamed("n_chars", "_id")
    assert simhash.near_duplicate_groups(docs).count() == len(ODD)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The five texts without words are one group; the repeated row leaves one.
    assert sorted(str(r.text)[:9] for r in kept.collect()) == sorted(["None", "no id her", "Straße ÀÉ", "same id", "another t", "x" * 9])
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
