"""Mixing sources to target weights by word counts.

Documents get a hash-random key and are sorted by it within their source. A running total of
their words, put together from the totals of key ranges, tells where each source reaches its
budget: whole passes over the source first, then documents up to the cut, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import free_name, id_key, text_key

WORD = r"[^\x20\x09-\x0D]+"
#: Between a word and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def n_words(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """``source`` as a key that is never NULL and sorts by code point, a missing source last."""
    return F.coalesce(F.concat(F.lit(":"), source.cast("string")), F.lit("~"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   epochs: int = 2) -> DataFrame:
    """(key, source_size, target) for ``sizes`` (key, source_size), one row per source.

    Sources take the ``weights`` in turn and share out ``share`` times all words. None gets
    more than ``epochs`` times its own words; what is over goes to the rest by weight. With
    the sources in the order in which they reach that limit, the level is the first at which
    a source stays below it. The table has one row per source, so one task holds it.
    """
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    limit = (F.col("source_size") * epochs).cast("double")
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("limit", limit)
    order, everything = Window.orderBy(F.col("limit") / F.col("weight"), "key"), Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - before) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "key", "level"))
    rows = rows.withColumn("level", F.min(fits).over(everything)["level"])
    return rows.select("key", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def planned(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: int = 2,
            seed: int = 0, range_rows: int = 10_000) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the columns size, source_size, target and taken, and their names there.

    ``range_rows`` is the mean number of documents in a key range; ranges are the unit that
    one task sorts, so a source of any size spreads over many.
    """
    names = {n: free_name(docs, n) for n in ("size", "source_size", "target", "taken", "key", "order", "range")}
    size, total, target, taken, key, order, part = names.values()
    ranges = -(-docs.count() // range_rows) or 1
    rows = docs.withColumns({
        size: n_words(docs["text"]), key: source_key(docs["source"]),
        order: F.xxhash64(F.lit(seed), id_key(docs["doc_id"]), text_key(docs["text"]))})
    spot = F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * ranges)
    rows = rows.withColumn(part, F.least(spot, F.lit(ranges - 1)))
    sums = rows.groupBy(F.col(key).alias("key"), F.col(part).alias("range")).agg(F.sum(size).alias("words"))
    ahead = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    targets = source_targets(sums.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, epochs)
    starts = sums.join(targets, "key").select(
        F.col("key").alias(key), F.col("range").alias(part), F.col("source_size").alias(total), F.col("target").alias(target), "ahead")
    within = Window.partitionBy(key, part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = free_name(docs, "before")
    placed = rows.withColumn(before, F.sum(size).over(within) - F.col(size)).join(
        starts.withColumnRenamed("ahead", f"{before}_range"), [key, part])
    budget = F.round(target).cast("long")
    whole = F.when(F.col(total) > 0, F.floor(budget / F.col(total))).otherwise(0)
    left = budget - whole * F.col(total) - F.col(before) - F.col(f"{before}_range")
    cut = whole * F.col(size) + F.greatest(F.lit(0), F.least(left, F.col(size)))
    return placed.withColumn(taken, cut.cast("long")), names


def mixed_counts(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: the words the mix takes of it."""
    rows, names = planned(docs, **options)
    return rows.select("doc_id", *[F.col(names[n]).alias(n) for n in ("size", "source_size", "target", "taken")])


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: a row for each time a document is taken.

    Where a budget ends inside a document, its last row holds only the first words. Documents
    without words, and those behind the cut of their source, are not part of the mix. Equal
    rows may stand in for each other at a cut; an empty table gives an empty one.
    """
    rows, names = planned(docs, **options)
    size, taken, words = F.col(names["size"]), F.col(names["taken"]), free_name(docs, "words")
    left = F.transform(F.sequence(F.lit(0), F.floor((taken - 1) / size).cast("int")), lambda k: F.least(taken - k * size, size))
    rows = rows.filter(taken > 0).withColumn(words, F.explode(left))
    start = F.array_join(F.slice(F.split("text", WORD_END), F.lit(1), F.col(words).cast("int")), "")
    text = F.when(F.col(words) < size, start).otherwise(F.col("text")).alias("text")
    return rows.select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns])
