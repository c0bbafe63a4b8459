"""SimHash near-duplicates: fingerprints of word shingles, linked by a binary trie join.

A text's fingerprint has a bit set where more than half of its shingle hashes have it, so
texts that share most shingles differ in few bits. All fingerprints within a bit distance
of each other are found exactly:

* The 64 bits are cut into one block more than the distance allows. Two fingerprints
  within the distance agree in at least one block, so Spark deals the fingerprints by the
  value of each block in turn.
* Inside such a group the fingerprints, rotated so that the shared block leads, form a
  binary trie over a sorted array. The join walks pairs of trie nodes downwards together,
  adds up the bits in which they differ and drops a pair once that exceeds the distance.

Copies of a text share one fingerprint and enter the join once. A group larger than
``max_group`` is salted into parts and every pair of parts is joined on its own, so no task
holds more than two parts and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.relational import splittable
from ..session import work_dir
from .rows import id_key, keep_once, text_key
from .unions import merge_links

BITS = 64
SEED = 42
#: Node pairs that the trie join takes a step down at once, and pairs of values below a node
#: pair from which on comparing them all is cheaper than another step.
FRONTIER, LEAF = 1 << 18, 1 << 14


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 ``text``: A-Z lower-cased, words split at ASCII white space.

    Repeated shingles count each time. A text of fewer than ``shingle`` words is one
    shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles, digest = map(b" ".join, zip(*(words[k:] for k in range(shingle)))), xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(x, SEED) for x in shingles]), ">u8").astype(np.uint64)
    # Eight bits of every hash at a time, one in each byte, whose sums of 255 cannot overflow.
    lanes = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    ones = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.reshape(BITS)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(id, text_hash, fp) of every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["id", "text_hash", "fp"])

    rows = docs.select(id_key(docs["doc_id"]).alias("id"), text_key(docs["text"]).alias("text_hash"),
                       F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, fp long")


def trie_pairs(values: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct ``values`` that differ in at most ``distance`` bits.

    ``groups`` holds the first index of every group to join within itself, then the length
    of ``values``; the values of a group share their leading bits. Node pairs wait on a
    stack in bounded parts, and small ones are compared outright.
    """
    lo, hi = groups[:-1], groups[1:]
    todo = [(BITS - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while todo:
        bit, nodes = todo.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            todo += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, error = nodes
        nodes = nodes[:, (a_end > a) & (b_end > b) & (error <= distance) & ((a != b) | (a_end - a > 1))]
        a, a_end, b, b_end, error = nodes
        small = ((a_end - a) * (b_end - b) <= LEAF) | (bit < 0)
        if small.any():
            yield _compared(values, nodes[:4, small], distance)
            nodes = nodes[:, ~small]
            a, a_end, b, b_end, error = nodes
        if not nodes.shape[1]:
            continue
        one, above = np.uint64(1 << bit), np.uint64((1 << BITS) - (1 << bit))
        # Within leading bits that a whole group shares, the split lies at one of its ends.
        a_mid, b_mid = (np.clip(np.searchsorted(values, (values[x] & above) | one), x, end) for x, end in ((a, a_end), (b, b_end)))
        twins = a == b
        crossed = np.stack([a_mid, a_end, b, b_mid, error + 1])[:, ~twins]
        todo.append((bit - 1, np.concatenate([
            np.stack([a, a_mid, b, b_mid, error]), np.stack([a_mid, a_end, b_mid, b_end, error]),
            np.stack([a, a_mid, b_mid, b_end, error + 1]), crossed], axis=1)))


def _compared(values: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs below each node pair that differ in at most ``distance`` bits."""
    a, a_end, b, b_end = nodes
    width = b_end - b
    size = (a_end - a) * width
    few = size <= 64
    found = [(r + i, s + j) for r, r_end, s, s_end in nodes[:, ~few].T.tolist()
             for i, j in [np.nonzero(np.bitwise_count(values[r:r_end, None] ^ values[s:s_end]) <= distance)]]
    a, b, width, size = a[few], b[few], width[few], size[few]
    node = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
    i, j = a[node] + within // width[node], b[node] + within % width[node]
    near = np.bitwise_count(values[i] ^ values[j]) <= distance
    i, j = (np.concatenate(x) for x in zip((i[near], j[near]), *found))
    return i[i < j], j[i < j]


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``distance + 1`` blocks, from the highest bit."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def near_links(points: DataFrame, distance: int = 2, max_group: int = 500_000) -> DataFrame:
    """(a, b): links that connect the same ``fp`` values as all pairs within ``distance``.

    ``points`` has one row per distinct ``fp``. Each group returns at most one link per
    value, to a smaller member of the set that its pairs make up.
    """
    turned = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(_rotated("fp", at), BITS - width).alias("key"),
                       _rotated("fp", at).alias("value")) for k, (at, width) in enumerate(_blocks(distance))]
    dealt = points.select(F.explode(F.array(*turned)).alias("p")).select("p.*")
    sizes = dealt.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    parts = F.ceil(F.col("n") / max_group).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    units = (dealt.join(splittable(sizes.select("block", "key", parts.alias("parts"))), ["block", "key"])
             .withColumn("own", own).withColumn("other", other)
             .select("block", "key", F.least("own", "other").alias("s"), F.greatest("own", "other").alias("t"), "value"))
    spread = units.repartition("block", "key", "s", "t").sortWithinPartitions(
        "block", "s", "t", F.shiftrightunsigned("value", 1), F.col("value").bitwiseAND(F.lit(1)))
    blocks = _blocks(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, values in _sections(batches):
            at, width = blocks[head[0]]
            key = values >> np.uint64(BITS - width)
            groups = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(values)]))
            root = np.arange(len(values))
            for i, j in trie_pairs(values, groups, distance):
                merge_links(root, i, j)
            moved = np.flatnonzero(root != np.arange(len(values)))
            back = (values >> np.uint64(at)) | (values << np.uint64(BITS - at)) if at else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[moved].view(np.int64)), pa.array(back[root[moved]].view(np.int64))], ["a", "b"])

    return spread.mapInArrow(run, "a long, b long")


def _rotated(column: str, at: int):
    value = F.col(column)
    return F.shiftleft(value, at).bitwiseOR(F.shiftrightunsigned(value, BITS - at)) if at else value


def _sections(batches: Iterator[pa.RecordBatch], least: int = 1 << 17) -> Iterator[tuple[tuple, np.ndarray]]:
    """((block, s, t), sorted values) in runs of whole groups of at least ``least`` values."""
    head, held, key, n = None, [], None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        block, keys, s, t, values = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        new = (block[1:] != block[:-1]) | (s[1:] != s[:-1]) | (t[1:] != t[:-1]) | (keys[1:] != keys[:-1])
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            at = (int(block[a]), int(s[a]), int(t[a]))
            if held and (at != head or keys[a] != key and n >= least):
                yield head, np.concatenate(held)
                held, n = [], 0
            head, key, n = at, keys[a], n + b - a
            held.append(values[a:b].view(np.uint64))
    if held:
        yield head, np.concatenate(held)


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, text_hash, fp, group, component_id) of every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, directly or
    through others; ``group`` is the smallest fingerprint of such a set and
    ``component_id`` its smallest ``doc_id``, NULL if no row of it has one. NULL and empty
    texts share fingerprint 0 and are linked like any other. Repeated rows appear again.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    stored = work_dir(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(stored)
    rows = spark.read.schema("id long, text_hash long, fp long").parquet(stored)
    first = F.min(F.when(F.col("id") != id_key(F.lit(None)), F.col("id"))).alias("first")
    points = rows.groupBy("fp").agg(first)
    linked = connected_components(near_links(points.select("fp"), distance))
    labelled = points.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group"))
    smallest = splittable(labelled.groupBy("group").agg(F.min("first").alias("component_id")))
    return rows.join(labelled.select("fp", "group").join(smallest, "group"), "fp").select(
        "id", "text_hash", "fp", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``.

    Ties go to the smaller text hash; a row without an id stays only if its whole group has
    none. Repeated rows leave one.
    """
    groups = simhash_groups(docs, shingle, distance)
    none = F.col("id") == id_key(F.lit(None))
    best = groups.groupBy("group").agg(F.min(F.struct(none.alias("none"), "id", "text_hash")).alias("best"))
    return keep_once(docs, best.select("best.id", "best.text_hash"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row, the fingerprint as 16 hex digits."""
    return simhash_groups(docs, shingle, distance).select(
        F.when(F.col("id") != id_key(F.lit(None)), F.col("id")).alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
