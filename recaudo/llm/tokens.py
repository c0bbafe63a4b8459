"""Token files: texts as token ids, range-coded in independent blocks.

A file set is a folder with two Parquet tables. ``frequencies`` holds the static table that all
blocks share: how many of 2**``SCALE`` slots each id has. ``blocks`` holds, in ascending
``doc_id`` order, runs of whole documents coded by a range asymmetric numeral system:

* ids are dealt in turn to up to ``LANES`` interleaved coder states, which numpy advances
  together; a state gives off 32-bit words as it fills up;
* every ``STRIDE`` rounds a checkpoint keeps all states and the place in the words, so the
  stretches of a block are decoded side by side;
* a CRC-32 of states and words guards each block.

Any block can be read without the others.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import work_dir
from .rows import NO_ID, id_key, text_key

SCALE, LOW, WORD = 20, np.uint64(1 << 31), np.uint64(32)
LANES, STRIDE, BLOCK_IDS = 512, 128, 1 << 18
#: Distinct pieces whose ids a task remembers (and a quarter as many words), and texts that it encodes at once.
KNOWN_WORDS, TEXTS = 800_000, 512
BLOCKS = ("part int, ahead long, docs array<long>, text_hashes array<long>, lengths array<int>, "
          "states binary, offsets array<int>, words binary, crc long")


#: Byte-level models write each byte as a letter: itself where it is visible, else from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(HIDDEN_BYTES)}


# Token ids ----------------------------------------------------------------------

def id_format(tokenizer_json: str, end_id: int) -> str:
    """The narrowest of two little-endian integer formats that holds every id."""
    return "H" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"


class Known(dict):
    """A dictionary that works out what it does not hold yet."""

    def __init__(self, find: Callable[[bytes], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: bytes) -> bytes:
        found = self[key] = self.find(key)
        return found


class Encoder:
    """Ids of whole UTF-8 texts, for a byte-level tokenizer that lower-cases and never joins words.

    A tokenizer file names the pattern by which it cuts text into pieces. Each distinct piece
    goes through the tokenizer's model once; words, and texts from them, are put together
    from there.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer, self.format = Tokenizer.from_str(tokenizer_json), id_format(tokenizer_json, end_id)
        self.pattern = regex.compile(json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.end, self.model = self._stored([end_id]), self.tokenizer.model
        self.words = Known(self._word)
        self.pieces: dict[str, bytes] = {}

    def _stored(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.format}", *ids)

    def _piece(self, piece: str) -> bytes:
        plain = piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.pieces[piece] = self._stored([t.id for t in self.model.tokenize(plain)])
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            # Letters of ASCII alone are one piece.
            return self.pieces.get(text.lower()) or self._piece(text.lower())
        # The tokenizer looks for special tokens before it lower-cases, composes characters
        # first, and lower-cases these two letters without regard to their place. It may also know
        # characters that Python does not.
        if "<|" in text or not text.isascii() and (
                "\u03a3" in text or "\u0130" in text or not is_normalized("NFC", text) or "Cn" in map(category, text)):
            return self._stored(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([self.pieces.get(p) or self._piece(p) for p in self.pattern.findall(text.lower())])

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.words) > KNOWN_WORDS // 4:
            self.words.clear()
        if len(self.pieces) > KNOWN_WORDS:
            self.pieces.clear()
        return [b"".join(map(self.words.__getitem__, t.split())) + self.end for t in texts]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """The encoder of this Python worker, which keeps what it knows from task to task."""
    return Encoder(tokenizer_json, end_id)


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """(id, text_hash, ids) of every row: ids in their ``id_format``, with ``end_id`` last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = pa.array(encode(part.column(2).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids], ["id", "text_hash", "ids"])

    rows = docs.select(id_key(docs["doc_id"]).alias("id"), text_key(docs["text"]).alias("text_hash"),
                       F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, ids binary")


# Shared frequencies -------------------------------------------------------------

def count_ids(tokens: DataFrame, form: str) -> DataFrame:
    """(token, n) over all ``tokens``, whose ids have the format ``form``; each task sends one row for each id it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), f"<{form}"))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    return tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def slots(counts: np.ndarray) -> np.ndarray:
    """Shares of 2**SCALE slots in proportion to ``counts``, at least one for each."""
    spare = (1 << SCALE) - len(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} different ids")
    ends = np.floor(np.cumsum(counts) / max(counts.sum(), 1) * spare).astype(np.int64)
    ends[-1:] = spare
    return np.diff(ends, prepend=0) + 1


class Table:
    """The shared frequencies: ids in ascending order and the slots of each."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray):
        self.tokens, self.shares = tokens.astype(np.uint32), shares.astype(np.uint64)
        self.first = np.cumsum(self.shares) - self.shares
        self.spot = np.zeros(int(tokens.max(initial=0)) + 1, np.int32)
        self.spot[tokens] = np.arange(len(tokens))

    def symbol_of_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.tokens), dtype=np.int32), self.shares.astype(np.int64))


# Blocks -------------------------------------------------------------------------

def encode_block(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(states at each checkpoint, place of each in the words, words) of ``ids``."""
    lanes = min(LANES, len(ids))
    symbols = table.spot[ids]
    shares, first = table.shares[symbols], table.first[symbols]
    rounds = -(-len(ids) // lanes)
    state, given, marks = np.full(lanes, LOW), [], []
    # The coder works backwards, so that the decoder can go forwards.
    for k in range(rounds - 1, -1, -1):
        share, start = shares[k * lanes:(k + 1) * lanes], first[k * lanes:(k + 1) * lanes]
        x = state[:len(share)]
        full = x >= share << np.uint64(63 - SCALE)
        given.append(x[full].astype("<u4"))
        x[full] >>= WORD
        turn, rest = np.divmod(x, share)
        x[:] = (turn << np.uint64(SCALE)) + rest + start
        if k % STRIDE == 0:
            marks.append(state.copy())
    sizes = np.array([len(g) for g in given[::-1]])
    return np.array(marks[::-1], "<u8"), (np.cumsum(sizes) - sizes)[::STRIDE], np.concatenate(given[::-1])


def decode_block(n: int, states: np.ndarray, offsets: np.ndarray, words: np.ndarray, table: Table,
                 symbol_of_slot: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block, all its stretches between checkpoints side by side."""
    lanes = min(LANES, n)
    x, at = states.reshape(-1, lanes).astype(np.uint64), offsets.astype(np.int64)
    rounds = -(-n // lanes)
    out = np.zeros((len(x) * STRIDE, lanes), np.uint32)
    words = np.append(words, np.zeros(1, "<u4"))
    mask = np.uint64((1 << SCALE) - 1)
    for k in range(min(STRIDE, rounds)):
        if (len(x) - 1) * STRIDE + k >= rounds:
            x, at = x[:-1], at[:-1]
        slot = x & mask
        symbol = symbol_of_slot[slot]
        out[k::STRIDE][:len(x)] = table.tokens[symbol]
        x = table.shares[symbol] * (x >> np.uint64(SCALE)) + slot - table.first[symbol]
        low = x < LOW
        if (len(x) - 1) * STRIDE + k == rounds - 1:
            low[-1, n - (rounds - 1) * lanes:] = False
        place = at[:, None] + np.cumsum(low, axis=1) - 1
        x[low] = (x[low] << WORD) | words[place[low]]
        at = at + low.sum(axis=1)
    return out.reshape(-1)[:n]


def _packed(docs: list[tuple[int, int, np.ndarray]], part: int, ahead: int, table: Table) -> pa.RecordBatch:
    ids = np.concatenate([d[2] for d in docs])
    states, offsets, words = encode_block(ids, table)
    states, words = states.tobytes(), words.tobytes()
    row = [part, ahead, [d[0] for d in docs], [d[1] for d in docs], [len(d[2]) for d in docs],
           states, offsets.tolist(), words, zlib.crc32(words, zlib.crc32(states))]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.int64()]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def write_tokens(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 1) -> None:
    """Write the token files of all ``docs`` to the new folder ``folder``.

    NULL and empty texts are the end id alone. Rows without an id come first, and rows with
    the same id in the order of their texts' hashes.
    """
    spark, stored = docs.sparkSession, work_dir(docs.sparkSession, "tokens")
    token_ids(docs, tokenizer_json, end_id).write.parquet(stored)
    tokens = spark.read.schema("id long, text_hash long, ids binary").parquet(stored)
    form = id_format(tokenizer_json, end_id)
    counts = np.array(count_ids(tokens, form).orderBy("token").collect(), np.int64).reshape(-1, 2)
    shares = slots(counts[:, 1])
    frequencies = [(int(a), int(b)) for a, b in zip(counts[:, 0], shares)]
    spark.createDataFrame(frequencies, "token long, share long").coalesce(1).write.parquet(f"{folder}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, ahead = Table(counts[:, 0], shares), TaskContext.get().partitionId(), 0
        held, size = [], 0
        for batch in batches:
            for doc_id, text_hash, ids in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((doc_id, text_hash, np.frombuffer(ids, f"<{form}")))
                size += len(held[-1][2])
                if size >= BLOCK_IDS:
                    yield _packed(held, part, ahead, table)
                    held, size, ahead = [], 0, ahead + size
        if held:
            yield _packed(held, part, ahead, table)

    ordered = tokens.repartitionByRange("id", "text_hash").sortWithinPartitions("id", "text_hash")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(id, text_hash, start, ids) of every document in token files, ``ids`` as 32-bit integers.

    ``start`` counts the ids of all documents before it. A damaged block raises an error.
    """
    shares = np.array(spark.read.parquet(f"{folder}/frequencies").orderBy("token").collect(), np.int64).reshape(-1, 2)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(shares[:, 0], shares[:, 1])
        of_slot = table.symbol_of_slot()
        for batch in batches:
            for block in batch.to_pylist():
                if zlib.crc32(block["words"], zlib.crc32(block["states"])) != block["crc"]:
                    raise ValueError(f"damaged token block at {block['part']}:{block['ahead']}")
                lengths = np.array(block["lengths"])
                ids = decode_block(int(lengths.sum()), np.frombuffer(block["states"], "<u8"), np.array(block["offsets"]),
                                   np.frombuffer(block["words"], "<u4"), table, of_slot).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                texts = [ids[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (block["docs"], block["text_hashes"])]
                    + [pa.array(np.full(len(ends), block["part"], np.int32)), pa.array(block["ahead"] + ends - lengths), pa.array(texts, pa.binary())],
                    ["id", "text_hash", "part", "ahead", "ids"])

    found = blocks.mapInArrow(run, "id long, text_hash long, part int, ahead long, ids binary")
    # One row for each written partition.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(F.broadcast(starts), "part").select("id", "text_hash", (F.col("before") + F.col("ahead")).alias("start"), "ids")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files."""
    return read_tokens(spark, folder).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
