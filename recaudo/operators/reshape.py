"""Reshaping: unpivoting slots, packing and splitting lists, widening into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slots_array(slots: list[str], value: "callable | None" = None) -> Column:
    """``array<struct<slot, value>>`` of the named columns, NULL slots kept."""
    items = []
    for name in slots:
        v = F.col(name) if value is None else value(F.col(name))
        items.append(F.struct(F.lit(name).alias("slot"), v.alias("value")))
    return F.array(*items)


def unpivot_contacts(df: DataFrame, slots: list[str], keep: list[str],
                     value_name: str = "Dato_Contacto", slot_name: str = "slot",
                     value: "callable | None" = None) -> DataFrame:
    """One row per slot of each row (``keep`` columns plus slot name and value)."""
    exploded = df.select(*keep, F.explode(slots_array(slots, value)).alias("_s"))
    return exploded.select(*keep, F.col("_s.slot").alias(slot_name), F.col("_s.value").alias(value_name))


def pack_lines(cols: list[str], sep: str = ",") -> Column:
    """Join the non-NULL values with ``sep``; NULL when every value is NULL."""
    joined = F.concat_ws(sep, *[F.col(c) for c in cols])
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | F.col(c).isNotNull()
    return F.when(any_present, joined)


def split_packed(packed: Column, k: int = 5, sep: str = ",") -> list[Column]:
    """Pieces 1..k of a packed list, each trimmed; NULL when absent."""
    parts = F.split(packed, sep, -1)
    return [F.trim(F.get(parts, i)) for i in range(k)]
