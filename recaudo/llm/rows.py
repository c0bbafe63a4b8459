"""How the corpus operators tell rows apart and choose among them.

A row is known by its ``doc_id`` and the hash of its text, so a missing or repeated id
does not mix two texts up. Rows equal in both are copies of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a missing id in keys, which must not be NULL to be joined on.
NO_ID = -(2**63)


def id_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_once(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (id, text hash) is in ``keys``, one row for each key.

    ``keys`` has the columns ``id`` and ``text_hash`` without repeats. Copies of a row are
    told apart after the join, whose partitioning and order they already have.
    """
    a, b, n = (free_name(docs, f"_{x}") for x in ("id", "text_hash", "copy"))
    keyed = docs.withColumns({a: id_key(docs["doc_id"]), b: text_key(docs["text"])})
    kept = keyed.join(keys.select(F.col("id").alias(a), F.col("text_hash").alias(b)), [a, b], "left_semi")
    copy = F.row_number().over(Window.partitionBy(a, b).orderBy(a, b))
    return kept.withColumn(n, copy).filter(F.col(n) == 1).select(*[kept[c] for c in docs.columns])
