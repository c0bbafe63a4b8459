import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from recaudo.llm import tokens

from .conftest import ODD


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_one_by_one_give_the_ids_of_the_whole_text(tokenizer_json, prose):
    whole, encode = Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json, 1)
    for text in ["", "...'s 'tis rock'n'roll'd O'T '' ''s \u2167\u2177 \u24b6, x\u0130, \u0130", "It's  we'll\n\t DON'T", "é ́x a b c", "<|endoftext|> x<|startoftext|>y", "ΟΔΥΣΣΕΥΣ Σ İI K",
                 "".join(map(chr, range(33, 700))), "漢字🙂 a‍b \x00\x1f\x85", "1234 #$%", prose(500)]:
        assert np.frombuffer(encode([text.encode()])[0], "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("n", [1, 2, 511, 512, 513, 512 * 128, 512 * 128 + 1, 200_000])
def test_blocks_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 49_000).astype(np.uint32)
    symbols, counts = np.unique(ids, return_counts=True)
    table = tokens.Table(symbols, tokens.slots(counts))
    assert table.shares.sum() == 1 << tokens.SCALE
    states, offsets, words = tokens.encode_block(ids, table)
    assert np.array_equal(tokens.decode_block(n, states.reshape(-1), offsets, words, table, table.symbol_of_slot()), ids)
    if n == 200_000:
        chance = counts / n
        assert 32 * len(words) < 1.02 * n * -(chance * np.log2(chance)).sum()


def test_files_give_back_every_text(monkeypatch, spark, docs_of, prose, tokenizer_json, scratch):
    monkeypatch.setattr(tokens, "BLOCK_IDS", 700)
    rows = [(k * 3, prose(k % 90)) for k in range(120)]
    tokens.write_tokens(docs_of(rows).repartition(5), tokenizer_json, f"{scratch}/t")
    whole, start = Tokenizer.from_str(tokenizer_json), 0
    for (doc_id, text), found in zip(rows, sorted(tokens.token_index(spark, f"{scratch}/t").collect()), strict=True):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert tuple(found) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_damaged_block_is_noticed(spark, docs_of, prose, tokenizer_json, scratch):
    tokens.write_tokens(docs_of([(1, prose(50))]), tokenizer_json, f"{scratch}/t")
    spark.read.parquet(f"{scratch}/t/blocks").selectExpr(
        *[c if c != "crc" else "crc + 1 as crc" for c in [x.split()[0] for x in tokens.BLOCKS.split(", ")]]).write.parquet(f"{scratch}/d/blocks")
    spark.read.parquet(f"{scratch}/t/frequencies").write.parquet(f"{scratch}/d/frequencies")
    with pytest.raises(PythonException, match="damaged token block"):
        tokens.token_index(spark, f"{scratch}/d").collect()


def test_odd_rows(spark, docs_of, tokenizer_json, scratch):
    docs = docs_of(ODD).withColumnRenamed("lang", "start")
    for name, rows in (("odd", docs), ("none", docs.limit(0))):
        tokens.write_tokens(rows, tokenizer_json, f"{scratch}/{name}")
        found = sorted(tokens.token_index(spark, f"{scratch}/{name}").collect(), key=lambda r: r.start)
        assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in rows.collect())


def test_every_character_gets_the_ids_of_the_library(tokenizer_json):
    whole, encode = Tokenizer.from_str(tokenizer_json), tokens.Encoder(tokenizer_json, 1)
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1 {c} " for c in points[k:k + 64]) for k in range(0, len(points), 64)]
    wanted = whole.encode_batch(texts, add_special_tokens=False)
    assert [t[:20] for t, ids, w in zip(texts, encode([t.encode() for t in texts]), wanted) if np.frombuffer(ids, "<u2").tolist() != w.ids + [1]] == []
