import random
from collections import Counter, defaultdict

from recaudo.llm.packing import best_fit, pack_documents

from .conftest import ODD


def plain_best_fit(lengths, sources, clusters, capacity, per_source):
    """The bin and the offset of each document, by looking at every bin."""
    bins, out = [], []
    for turn, (n, s, c) in enumerate(zip(lengths, sources, clusters)):
        fits = [b for b in bins if b["room"] >= n and not any(c & d for d in b["clusters"])]
        # Of bins with equal room the one that changed last is taken; a bin with its share of the source only for want of others.
        mixed = [b for b in fits if not s or b["sources"][s] < per_source]
        chosen = min(mixed or fits, key=lambda b: (b["room"], -b["turn"]), default=None)
        if chosen is None:
            bins.append(chosen := {"number": len(bins), "room": capacity, "clusters": [], "sources": Counter()})
        out.append((chosen["number"], capacity - chosen["room"]))
        chosen["room"] -= n
        chosen["turn"] = turn
        chosen["clusters"].append(c)
        chosen["sources"][s] += 1
    return out


def test_the_tightest_compatible_bin_is_chosen():
    draw = random.Random(8)
    for per_source in (1, 2, 4):
        for longest in (15, 60):
            lengths = sorted((draw.randint(1, longest) for _ in range(300)), reverse=True)
            sources = [draw.choice([0, 1, 1, 1, 2, 4, 8]) for _ in lengths]
            clusters = [draw.choice([0, 0, 1, 2, 4]) for _ in lengths]
            for s, c in ((sources, clusters), (sources, [0] * 300), ([0] * 300, clusters), ([1] * 300, [0] * 300)):
                assert list(zip(*best_fit(lengths, s, c, 100, per_source))) == plain_best_fit(lengths, s, c, 100, per_source)


def test_one_source_fills_its_sequences(docs_of, prose):
    rows = [(k, prose(20), "only") for k in range(2000)]
    bins = Counter()
    for r in pack_documents(docs_of(rows)).collect():
        bins[r.bin_id] += r.n_words
    assert sum(bins.values()) == 40_000 and 40_000 / (2048 * len(bins)) > 0.95


def test_every_word_has_a_place(docs_of, prose):
    draw = random.Random(9)
    copied = prose(30)
    rows = [(k, copied if k % 3 == 0 else prose(draw.randint(1, 400)), f"s{k % 4}") for k in range(300)]
    placed, words, bins = pack_documents(docs_of(rows), capacity=100, shard_rows=100).collect(), Counter(), defaultdict(list)
    for r in placed:
        words[r.doc_id] += r.n_words
        bins[r.bin_id].append(r)
    assert words == {k: len(text.split()) for k, text, _ in rows}
    for items in bins.values():
        assert sum(r.n_words for r in items) <= 100
        assert len({r.text_hash for r in items}) == len(items)


def test_odd_rows(docs_of):
    found = pack_documents(docs_of(ODD).withColumnRenamed("lang", "bin_id")).collect()
    assert len(found) == len(ODD)
    assert all((r.bin_id is None) == (r.n_words == 0) for r in found)
    assert len({r.bin_id for r in found if r.doc_id == 4}) == len({r.bin_id for r in found if r.doc_id == 5}) == 2
    assert pack_documents(docs_of(ODD).limit(0)).count() == 0
