"""Deduplication, first-per-key and anti joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order``, then by the remaining ``columns``.

    A column sorts ascending with NULL first, or, named with a leading ``-``, numerically
    from the highest with NULL last. One ``min`` over the whole row makes the choice, so
    map-side partial aggregation collapses hot keys before the shuffle and every column
    crosses it once.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    fields, back = [], {}
    for name in [*order, *[c for c in columns if c not in order and f"-{c}" not in order]]:
        at, high = f"f{len(fields)}", name.startswith("-")
        col = F.col(name.removeprefix("-"))
        fields.append((F.struct(col.isNull().alias("n"), F.negative(col).alias("v")) if high else col).alias(at))
        back[name.removeprefix("-")] = F.negative(F.col(f"_row.{at}.v")) if high else F.col(f"_row.{at}")
    first = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
    return first.select(*keys, *[back[c].alias(c) for c in columns])


# What stands for NULL in a packed row, and behind every value; both sort below any other character.
_NULL, _END = "\u0000", "\u0001"
# What replaces these characters in values; the order of texts stays.
_CODES = [("\u0002", "\u0002\u0005"), (_END, "\u0002\u0004"), (_NULL, "\u0002\u0003")]


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def pack(columns: list[str]) -> Column:
    """Text ``columns`` as one text, which sorts as they do one after the other, NULL lowest.

    Wide rows of short texts take less than half the memory that way, and less of a shuffle.
    """
    values = F.array(*columns, F.lit(""))
    coded = F.transform(values, lambda v: _replace_all(v, _CODES))
    rare = F.concat_ws("", *columns).rlike(r"[\x00-\x02]")
    return F.array_join(F.when(rare, coded).otherwise(values), _END, _NULL)


def unpack(df: DataFrame, packed: str, columns: list[str]) -> DataFrame:
    """``df`` with the ``columns`` of which ``pack`` made the column ``packed``, in its place."""
    others = [c for c in df.columns if c != packed]
    parts = F.split(packed, _END, -1)
    back = F.transform(parts, lambda v: F.when(v != _NULL, _replace_all(v, [(new, old) for old, new in reversed(_CODES)])))
    coded = F.contains(F.col(packed), F.lit("\u0002"))
    found = df.select(*others, coded.alias("_coded"), F.when(coded, back).otherwise(parts).alias("_parts"))
    # In a decoded row the character that stands for NULL is a value.
    return found.select(*others, *[F.when(F.col("_coded") | (F.col("_parts")[k] != _NULL), F.col("_parts")[k]).alias(c)
                                   for k, c in enumerate(columns)])


def greatest_rows(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key the greatest row of text ``columns``, compared one after the other, NULL lowest."""
    return unpack(df.groupBy(*keys).agg(F.max(pack(columns)).alias("_row")), "_row", columns)


def anti_join_keys(df: DataFrame, key: Column, other_keys: DataFrame, key_name: str = "_key") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``other_keys`` (one column ``key_name``).

    NULL keys never match, so such rows are kept.
    """
    tagged = df.withColumn(key_name, key)
    distinct = other_keys.filter(F.col(key_name).isNotNull()).distinct()
    return tagged.join(distinct, key_name, "left_anti").drop(key_name)


def splittable(groups: DataFrame) -> DataFrame:
    """``groups``, an aggregate, dealt by whole rows, so that Spark can split a join on its key.

    Spark splits a skewed join only where a shuffle feeds each side directly. An aggregate on
    the join key is already dealt by it and gets no shuffle of its own, so all rows of a hot
    key on the other side would stay in one task.
    """
    return groups.repartition(*groups.columns)
