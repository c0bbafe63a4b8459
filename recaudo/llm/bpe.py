"""Byte-pair encoding and decoding of whole texts, by guessing tokens and checking the guess.

A text is cut into pieces, and each distinct piece is encoded once:

* the longest token at each place, taken from left to right, is the guess;
* the guess is what merging would give if each two neighbours stay apart when they are merged on
  their own, which one vectorised pass tests for all neighbours of all new pieces;
* only pieces with a failing pair are merged step by step.

The files that this reads are those of byte-level models of the ``tokenizers`` library, without a
normalizer.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import free_name

#: How byte-level models cut texts into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Such models write each byte as a letter: itself where it is visible, else from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
#: Distinct pieces whose ids a Python worker remembers, and texts that it encodes at once.
KNOWN_PIECES, TEXTS = 400_000, 256
#: Bytes beyond which a piece is merged on its own.
LONG_PIECE = 64
#: The rank of a merge that does not exist.
NEVER = np.iinfo(np.int64).max


class Vocabulary:
    """The tokens of a tokenizer file, its merges, and what is derived from them."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        added, split = file["added_tokens"], file["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not plain or file["normalizer"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("not the file of a plain byte-level tokenizer")
        self.special = {t["content"]: t["id"] for t in added}
        letter_byte = {chr(b): b for b in range(256) if b not in HIDDEN_BYTES} | {chr(256 + k): b for k, b in enumerate(HIDDEN_BYTES)}
        ids = file["model"]["vocab"]
        self.bytes = {i: bytes(map(letter_byte.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(self.bytes) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letter_byte.items():
            self.of_byte[byte] = ids.get(letter, 0)
        # Each token's two halves and the rank of the merge that makes it; single bytes have rank -1.
        self.left, self.right, self.rank = (np.full(self.size, -1) for _ in range(3))
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            made = ids[a + b]
            self.merges[ids[a], ids[b]] = rank
            self.left[made], self.right[made], self.rank[made] = ids[a], ids[b], rank
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        self.order = np.append(np.argsort(keys), -1)
        self.keys = np.append(np.sort(keys), NEVER)
        self.made = np.argsort(self.rank, kind="stable")[self.size - len(keys):]

    def grow_tree(self) -> None:
        """The prefixes of all tokens as a table: node and next byte give the next node, 0 without one.

        Only encoding needs it; it is the largest part by far.
        """
        nodes, own = {b"": 0}, [t for t in self.bytes if self.rank[t] >= 0 or len(self.bytes[t]) == 1]
        # A token that merging never makes of its own bytes is no guess.
        whole = np.bincount(self.merged([self.bytes[t] for t in own])[1], minlength=len(own)) == 1
        own = [t for t, stays in zip(own, whole) if stays]
        for token in own:
            text = self.bytes[token]
            for end in range(1, len(text) + 1):
                nodes.setdefault(text[:end], len(nodes))
        self.child, self.token = np.zeros((len(nodes), 256), np.int32), np.full(len(nodes), -1, np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.child[nodes[prefix[:-1]], prefix[-1]] = node
        for token in own:
            self.token[nodes[self.bytes[token]]] = token
        # Text never holds this byte, so it can part the pieces.
        self.child[:, 255] = 0

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each ``a`` with its ``b``, ``NEVER`` where there is none."""
        keys = a.astype(np.int64) * self.size + b
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``pieces`` by merging neighbours, and the piece of each.

        In every round each piece merges one pair: the one of the lowest rank, the leftmost of
        equal ones. Long pieces take their many rounds on their own.
        """
        sizes = np.array([len(p) for p in pieces], np.int64)
        long = sizes > LONG_PIECE
        done = [(np.array(self.merged_alone(pieces[k])), k) for k in np.flatnonzero(long)]
        ids, owners = [x for x, _ in done], [np.full(len(x), k) for x, k in done]
        owner = np.repeat(np.arange(len(pieces))[~long], sizes[~long])
        token = self.of_byte[np.frombuffer(b"".join([p for p, skip in zip(pieces, long) if not skip]), np.uint8)]
        while len(token):
            rank = np.full(len(token), NEVER)
            near = np.flatnonzero(owner[1:] == owner[:-1])
            rank[near] = self.ranks(token[near], token[near + 1])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            over = least == NEVER
            ids.append(token[over])
            owners.append(owner[over])
            best = np.flatnonzero((rank == least) & ~over)
            best = best[np.diff(owner[best], prepend=-1) > 0]
            token[best] = self.made[rank[best]]
            over[best + 1] = True
            token, owner = token[~over], owner[~over]
        ids, owners = np.concatenate([*ids, token]), np.concatenate([*owners, owner])
        order = np.argsort(owners, kind="stable")
        return ids[order], owners[order]

    def merged_alone(self, piece: bytes) -> list[int]:
        """As ``merged``, for one piece of any length, with its pairs in a heap."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        todo = [(self.merges[pair], k, pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(todo)
        while todo:
            rank, k, pair = heapq.heappop(todo)
            n = after[k]
            if n == len(ids) or (ids[k], ids[n]) != pair:
                continue
            ids[k], ids[n] = int(self.made[rank]), -1
            after[k] = n = after[n]
            if n < len(ids):
                before[n] = k
            for i, j in ((before[k], k), (k, n)):
                if i >= 0 and j < len(ids) and (ids[i], ids[j]) in self.merges:
                    heapq.heappush(todo, (self.merges[ids[i], ids[j]], i, (ids[i], ids[j])))
        return [i for i in ids if i >= 0]

    def longest_tokens(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each place of ``data``, and its length."""
        best, length = np.zeros(len(data), np.int32), np.ones(len(data), np.int32)
        live, node, depth = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        while len(live):
            inside = live + depth < len(data)
            live, node = live[inside], node[inside]
            node = self.child[node, data[live + depth]]
            live, node, depth = live[node > 0], node[node > 0], depth + 1
            token = self.token[node]
            hit = token >= 0
            best[live[hit]], length[live[hit]] = token[hit], depth
        return best, length

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of ``a`` and ``b`` together gives just these two tokens.

        This goes back in time: of the two tokens at the border the younger one is taken apart,
        until both are single bytes. The pair fails if two tokens that were neighbours at some
        time could be merged before either became part of a longer one.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            when = self.ranks(a, b)
            # Of equal merges the left one comes first.
            crossed = (when < until_a) & (when <= until_b)
            apart[live[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            going = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            split_a = rank_a > rank_b
            until_a, until_b = np.where(split_a, rank_a, until_a)[going], np.where(split_a, until_b, rank_b)[going]
            a, b = np.where(split_a, self.right[a], a)[going], np.where(split_a, b, self.left[b])[going]
            live = live[going]
        return apart


class Encoder:
    """Ids of whole texts, as the ``tokenizers`` library gives them without special tokens at the ends."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        self.vocabulary.grow_tree()
        special = self.vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new ``pieces``."""
        v, raw = self.vocabulary, [p.encode() for p in pieces]
        best, length = (x.tolist() for x in v.longest_tokens(np.frombuffer(b"\xff".join(raw), np.uint8)))
        guess, ends, place = [], [], 0
        for piece in raw:
            end = place + len(piece)
            while place < end:
                guess.append(best[place])
                place += length[place]
            ends.append(len(guess))
            place = end + 1
        ids = np.array(guess, np.int32)
        border = np.zeros(len(ids) + 1, bool)
        border[ends] = True
        inner = np.flatnonzero(~border[1:-1])
        wrong = inner[~v.stay_apart(ids[inner], ids[inner + 1])]
        stored = ids.astype("<i4").tobytes()
        self.known.update((p, stored[4 * a:4 * b]) for p, a, b in zip(pieces, [0, *ends], ends))
        failed = np.unique(np.searchsorted(ends, wrong, side="right"))
        ids, owner = v.merged([raw[k] for k in failed])
        stored, cuts = ids.astype("<i4").tobytes(), np.searchsorted(owner, np.arange(len(failed) + 1)).tolist()
        self.known.update((pieces[k], stored[4 * a:4 * b]) for k, a, b in zip(failed, cuts, cuts[1:]))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        special = self.vocabulary.special
        split = []
        for text in texts:
            parts = self.cut.split(text) if self.cut else [text]
            split.append(PIECES.findall(text) if len(parts) == 1 else [p for part in parts for p in ([part] if part in special else PIECES.findall(part))])
        for token, number in special.items():
            self.known[token] = np.array([number], "<i4").tobytes()
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it knows from task to task."""
    return Encoder(tokenizer_json)


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    return Vocabulary(tokenizer_json).bytes


def encode_texts(docs: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``ids``, an array of int.

    NULL counts as an empty text, whose array is empty. Special tokens of the file are found
    where their text stands. Every row stays, repeated ones too. A column that is called ``ids``
    already gives way.
    """
    kept, text = [c for c in docs.columns if c.lower() != ids.lower()], free_name(docs, "_text")
    rows = docs.select(*kept, F.coalesce(docs["text"], F.lit("")).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found = encode(part.column(part.num_columns - 1).to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*kept, ids])

    return rows.mapInArrow(run, docs.select(*kept, F.lit(None).cast("array<int>").alias(ids)).schema)


def decode_ids(tokens: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text of the array ``ids`` in the column ``text`` in its place.

    Special tokens are written out, ids that the file does not know are left out, and bytes that
    make no character become U+FFFD. A NULL array gives a NULL text.
    """
    rest = [c for c in tokens.columns if c.lower() not in (ids.lower(), text.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                lists = part.column(part.num_columns - 1)
                numbers, ends = lists.flatten().to_numpy().tolist(), pc.fill_null(lists.value_lengths(), 0).to_numpy().cumsum().tolist()
                texts = [b"".join(map(known.get, numbers[a:b], repeat(b""))).decode("utf-8", "replace") if there else None
                         for a, b, there in zip([0, *ends], ends, lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*rest, text])

    return tokens.select(*rest, ids).mapInArrow(run, tokens.select(*rest, F.lit(None).cast("string").alias(text)).schema)
