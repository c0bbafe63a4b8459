"""Repeated passages: every run of lines or sentences that an earlier document already has is removed.

Texts are cut into units at line breaks and at the ends of sentences, so that passages within
long lines are found too. Units are compared without the white space around them, and blank
lines are skipped. Each ``window`` consecutive units are hashed together; a window that occurs
anywhere before (by ``doc_id``, then by place in the text) marks its units, overlapping marks
merge, and the marked units go. The first copy of every unit always stays.

Only Spark's own functions are used. Windows are counted by a partial aggregate, and what repeats
is stored before it is matched, so that Spark can split the join: a passage shared by a third of
all documents does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .rows import free_name, id_key, text_key

BLANK = " \t\r\f\u000b"
#: Where a sentence ends within a line. Initials and the shortest abbreviations end none.
SENTENCE_END = r"""(?=[ \t])(?<=[.!?…"'”’)\]])(?<=[\p{L}\p{N})\]"'”’]{3}[.!?…]{1,3}["'”’)\]]{0,2})|(?<=[。！？])(?=[^。！？”’」』）\s])"""


def _units(text: Column) -> Column:
    """(line, unit) of every line or sentence; the units of a line make it up without a gap."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, k: F.transform(
        F.split(line, SENTENCE_END), lambda unit: F.struct(k.alias("line"), unit.alias("unit")))))


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """(place, until, h1, h2) of every run of ``window`` units that are not blank.

    ``place`` is (id, text_hash, first unit) and ``until`` the last unit. Two 64-bit hashes
    keep different passages apart at any number of units.
    """
    units = F.transform(_units(F.col("text")), lambda x, at: F.struct(at.alias("at"), F.btrim(x["unit"], F.lit(BLANK)).alias("unit")))
    hashed = F.transform(F.filter(units, lambda x: x["unit"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["unit"]).alias("h1"), F.xxhash64(F.lit(1), x["unit"]).alias("h2")))
    rows = docs.select(id_key(docs["doc_id"]).alias("id"), text_key(docs["text"]).alias("text_hash"), docs["text"].alias("text"))
    rows = rows.select("id", "text_hash", hashed.alias("x"))

    def run(k: Column) -> Column:
        part = [F.get("x", k + i) for i in range(window)]
        return F.struct(part[0]["at"].alias("start"), part[-1]["at"].alias("until"),
                        *[F.xxhash64(*[p[h] for p in part]).alias(h) for h in ("h1", "h2")])

    # A filter on the size would be pushed below and cut every text twice.
    starts = F.when(F.size("x") >= window, F.sequence(F.lit(0), F.size("x") - window))
    runs = rows.select("id", "text_hash", F.inline(F.transform(starts, run)))
    return runs.select(F.struct("id", "text_hash", "start").alias("place"), "until", "h1", "h2")


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """(id, text_hash, spans): the spans of units of each text that repeat an earlier passage.

    A passage that repeats within its own text and overlaps its first copy marks only the
    units after that copy.
    """
    spark, runs, stored = docs.sparkSession, _windows(docs, window), f"{work_dir(docs.sparkSession, 'passages')}/known"
    first = F.min(F.struct("place", "until")).alias("first")
    known = runs.groupBy("h1", "h2").agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Spark splits the rows of a hot passage only if the other side of the join is a table of its own.
    known.write.parquet(stored)
    known = spark.read.schema(known.schema).parquet(stored)
    later = runs.join(known, ["h1", "h2"]).filter(F.col("place") > F.col("first.place"))
    same = (F.col("place.id") == F.col("first.place.id")) & (F.col("place.text_hash") == F.col("first.place.text_hash"))
    start = F.when(same, F.greatest(F.col("place.start"), F.col("first.until") + 1)).otherwise(F.col("place.start"))
    return later.groupBy(F.col("place.id").alias("id"), F.col("place.text_hash").alias("text_hash")).agg(
        F.collect_set(F.struct(start.alias("start"), F.col("until").alias("until"))).alias("spans"))


def drop_repeated_lines(docs: DataFrame, window: int = 3, removed: str | None = None) -> DataFrame:
    """``docs`` without what repeats an earlier passage of ``window`` lines or sentences or more.

    Every row stays, in its own columns; a text whose units all repeat becomes empty, and
    NULL, empty and shorter texts are left as they are. Copies of a row (same ``doc_id`` and
    text) count as one text and all keep it. Rows without an id come before all others.
    With ``removed``, a column of that name lists the numbers of the lines removed in whole or in part.
    """
    a, b, gone = (free_name(docs, f"_{x}") for x in ("id", "text_hash", "gone"))
    units, kept = free_name(docs, "_units"), free_name(docs, "_kept")
    spans = repeated_lines(docs, window)
    numbers = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["until"]))))
    marks = spans.select(F.col("id").alias(a), F.col("text_hash").alias(b), numbers.alias(gone))
    keyed = docs.withColumns({a: id_key(docs["doc_id"]), b: text_key(docs["text"])})
    joined = keyed.join(marks, [a, b], "left")
    # Columns of their own, so that a text is cut once and not again for every unit.
    cut = joined.withColumn(units, F.when(F.col(gone).isNotNull(), _units(joined["text"])))
    left = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), F.col(gone))
    cut = cut.withColumn(kept, F.when(F.col(gone).isNotNull(), F.transform(left, lambda k: F.get(F.col(units), k))))
    broken = F.transform(kept, lambda x, k: F.concat(
        F.when((k > 0) & (F.get(F.col(kept), k - 1)["line"] != x["line"]), "\n").otherwise(""), x["unit"]))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(broken, "")).alias("text")
    lines = F.array_distinct(F.transform(gone, lambda k: F.get(F.col(units), k)["line"]))
    extra = [F.array_sort(F.coalesce(lines, F.array().cast("array<int>"))).alias(removed)] if removed else []
    return cut.select(*[text if c == "text" else cut[c] for c in docs.columns], *extra)
