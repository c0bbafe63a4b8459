"""Best-fit packing of documents into training sequences, with conflicts.

Each sequence, or bin, holds up to ``capacity`` words. Documents go in from the longest to the
shortest, each into the open bin with the least room that still fits it and has no conflict.
Bins are kept by the room they have left and carry bitmaps of their sources and duplicate
clusters; where the tightest bin conflicts, the search goes on to the next one. Sources are mixed
where that costs no room: before a new bin is opened, one that has its share of the source already
is taken.

Documents are dealt by hash to shards of bounded size, each packed by one task, so a shard
wastes at most the room of its own last bins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mixing import n_words, source_key
from .rows import NO_ID, id_key, text_key


def best_fit(lengths: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int,
             per_source: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each document, which come longest first.

    ``sources`` and ``clusters`` are bitmaps. Documents that share a cluster bit never meet
    in a bin. A bin takes ``per_source`` documents of a source, more only if no other bin fits: its
    k-th source bitmap marks the sources of which it holds k.
    """
    room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    held_sources: list[list[int]] = []
    held_clusters: list[int] = []
    bins, offsets = [], []

    def tightest(length: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin with the least room that takes the document, and that room; -1 without one."""
        fits, left = rooms >> length, length
        while fits:
            step = (fits & -fits).bit_length() - 1
            left, fits = left + step, fits >> step
            for k in reversed(room[left]):
                if not (held_clusters[k] & cluster or held_sources[k][-1] & source):
                    return k, left
            left, fits = left + 1, fits >> 1
        return -1, 0

    for length, source, cluster in zip(lengths, sources, clusters):
        chosen, left = tightest(length, source, cluster)
        if chosen < 0 and source:
            chosen, left = tightest(length, 0, cluster)
        if chosen < 0:
            chosen, left = len(held_clusters), capacity
            held_sources.append([0] * per_source)
            held_clusters.append(0)
        else:
            room[left].remove(chosen)
            if not room[left]:
                rooms ^= 1 << left
        layers = held_sources[chosen]
        layers[next((k for k, bits in enumerate(layers) if not bits & source), -1)] |= source
        held_clusters[chosen] |= cluster
        if left > length:
            room[left - length].append(chosen)
            rooms |= 1 << (left - length)
        bins.append(chosen)
        offsets.append(capacity - left)
    return bins, offsets


def _bits(values: pd.Series, first: int = 0) -> list[int]:
    """A bit, from number ``first`` on, for every value that repeats; others cannot conflict."""
    counts = Counter(values)
    bit = {value: 1 << k for k, value in enumerate((v for v, n in counts.items() if n > 1), first)}
    return [bit.get(value, 0) for value in values]


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 4, shard_rows: int = 8192) -> DataFrame:
    """(doc_id, text_hash, source, first_word, n_words, bin_id, bin_offset): where each text goes.

    Texts are measured in words between ASCII white space. A longer text than ``capacity`` is
    cut into full bins and a rest; ``first_word`` tells where a piece starts. Rows with the
    same ``doc_id`` or the same text are duplicates and never share a bin, nor do pieces of one
    text. Texts without words, NULL ones too, get one row with no bin. Repeated rows are
    packed as often as they occur. ``text_hash`` is the XXH64 of the text, which tells texts
    with the same or no id apart. An empty table gives an empty one.
    """
    # Two bytes a word is the least, so this bounds the number of pieces.
    most = docs.agg(F.sum(1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (2 * capacity))).first()[0] or 0
    shards = int(most // shard_rows) + 1
    rows = docs.select(id_key(docs["doc_id"]).alias("id"), text_key(docs["text"]).alias("text_hash"),
                       docs["source"].alias("source"), source_key(docs["source"]).alias("key"), n_words(docs["text"]).alias("words"))
    # Copies of a row are numbered, so that they spread over the shards, and in the same way if a task runs again.
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(capacity).cast("long")))
    length = F.least(F.col("words") - F.col("first_word"), F.lit(capacity)).cast("int")
    pieces = rows.withColumn("first_word", start).withColumn("n_words", length).drop("words")
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "text_hash", "first_word", "copy"), F.lit(shards))).drop("copy")

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["n_words", "id", "text_hash", "first_word"], ascending=[False, True, True, True])
        frame, empty = frame[frame["n_words"] > 0], frame[frame["n_words"] == 0]
        known = frame["id"].where(frame["id"] != NO_ID, -1 - frame.index.to_series() + NO_ID // 2)
        texts = _bits(frame["text_hash"])
        same = [a | b for a, b in zip(texts, _bits(known, max(texts, default=0).bit_length()))]
        bins, offsets = best_fit(frame["n_words"].tolist(), _bits(frame["key"]), same, capacity, per_source)
        placed = frame.assign(bin_id=[(key[0] << 32) + b for b in bins], bin_offset=offsets)
        return pd.concat([placed, empty.assign(bin_id=-1, bin_offset=-1)])[[c.split()[0] for c in schema]]

    schema = ["id long", "text_hash long", "source string", "first_word long", "n_words int", "bin_id long", "bin_offset int"]
    packed = dealt.groupBy("shard").applyInPandas(run, ", ".join(schema))
    return packed.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text_hash", "source", "first_word", "n_words",
                         *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in ("bin_id", "bin_offset")])
