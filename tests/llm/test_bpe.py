import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recaudo.llm import bpe

from .conftest import ODD


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encode(tokenizer_json):
    return bpe.Encoder(tokenizer_json)


def same_as_library(encode, tokenizer_json, texts):
    wanted = Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)
    return [t[:60] for t, got, whole in zip(texts, encode(texts), wanted) if np.frombuffer(got, "<i4").tolist() != whole.ids]


def test_texts_get_the_ids_of_the_library(encode, tokenizer_json, prose):
    draw = random.Random(3)
    noise = ["".join(draw.choices("aab'st  \n\té漢🙂1.-=", k=draw.randint(1, 90))) for _ in range(3000)]
    long = ["a" * 20_001, "ab" * 9000, " " * 4000 + "x", "=-" * 3000, "".join(draw.choices("etaoinshr", k=30_000))]
    special = ["<|endoftext|>", "a  <|endoftext|>  b<|endoftext|>", "<|endoftext|", "don't DON'T we'll 'S"]
    assert same_as_library(encode, tokenizer_json, [t or "" for _, t in ODD] + noise + long + special + [prose(500)]) == []


def test_every_character_is_cut_as_the_library_cuts_it(encode, tokenizer_json):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}#" for c in points[k:k + 16]) for k in range(0, len(points), 16)]
    assert same_as_library(encode, tokenizer_json, texts) == []


def test_pairs_stay_apart_where_merging_them_says_so(encode):
    v, draw = encode.vocabulary, np.random.default_rng(1)
    # Runs of one letter and of spaces are where equal merges meet.
    runs = [t for t, b in v.bytes.items() if len(set(b)) == 1 and len(b) < 40]
    a = np.concatenate([draw.integers(0, 50_256, 20_000), draw.choice(runs, 4000)])
    b = np.concatenate([draw.integers(0, 50_256, 20_000), draw.choice(runs, 4000)])
    wanted = [v.merged_alone(v.bytes[i] + v.bytes[j]) == [i, j] for i, j in zip(a.tolist(), b.tolist())]
    assert v.stay_apart(a, b).tolist() == wanted


def test_merging_side_by_side_equals_merging_alone(encode, prose):
    v = encode.vocabulary
    pieces = [w.encode() for w in prose(300).split()] + [b"aaaaaaa", b"x" * 63, b"x" * 65, b"z"]
    ids, owner = v.merged(pieces)
    assert [ids[owner == k].tolist() for k in range(len(pieces))] == [v.merged_alone(p) for p in pieces]


def test_odd_rows_round_trip_in_their_own_columns(spark, docs_of, tokenizer_json):
    docs = docs_of(ODD).withColumns({"_text": F.lit("mine"), "IDS": F.lit("old")})
    encoded = bpe.encode_texts(docs, tokenizer_json)
    assert encoded.columns == [*docs.columns[:-1], "ids"]
    back = bpe.decode_ids(encoded.withColumnRenamed("text", "before"), tokenizer_json)
    rows = back.collect()
    assert len(rows) == len(ODD) and all(r["text"] == (r["before"] or "") and r["_text"] == "mine" for r in rows)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), tokenizer_json), tokenizer_json).count() == 0


def test_broken_and_unknown_ids_have_a_text(spark, tokenizer_json):
    rows = spark.createDataFrame([(1, [50256, 99_999_999]), (2, None), (3, [447])], "doc_id long, ids array<int>")
    whole = Tokenizer.from_str(tokenizer_json)
    assert {r["doc_id"]: r["text"] for r in bpe.decode_ids(rows, tokenizer_json).collect()} == {
        1: "<|endoftext|>", 2: None, 3: whole.decode([447], skip_special_tokens=False)}


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        bpe.Encoder(file.read())
