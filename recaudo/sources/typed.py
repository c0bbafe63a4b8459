"""Delivered files whose column types are found from all their values.

A value is counted by kind: whole number, decimal, date, date with time, or text. The counts of
every file add up, so one aggregate over all files settles the types, and a single odd value in
the last file is enough to keep a column as text. Numbers with leading zeros are text: they are
ids and phones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .delimited import scan_delimited

#: The kinds of values, and the type of a column whose values are all of one kind.
KINDS = {"enteros": "bigint", "decimales": "decimal", "fechas": "date", "fechas_hora": "timestamp", "textos": "string"}
EMPTY = "vacios"
MOST_DIGITS = 38


def kind_of(value: Column) -> Column:
    """The kind of a text value. Whole numbers have up to 18 digits; longer ones are decimals."""
    def existing(day: Column) -> Column:
        return F.try_to_date(day, "yyyy-MM-dd").isNotNull()

    day = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return (F.when(value.isNull() | (value == ""), EMPTY)
            .when(value.rlike(r"\A-?(0|[1-9][0-9]{0,17})\z"), "enteros")
            .when(value.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"), "decimales")
            .when(value.rlike(rf"\A{day}\z") & existing(value), "fechas")
            .when(value.rlike(rf"\A{day} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z") & existing(F.substring(value, 1, 10)), "fechas_hora")
            .otherwise("textos"))


def column_kinds(rows: DataFrame) -> DataFrame:
    """(columna, tipo, vacios, enteros, decimales, fechas, fechas_hora, textos, before, behind) per column of text ``rows``.

    ``before`` and ``behind`` are the most digits of a number on either side of its point. A column
    without values is a string.
    """
    def digits(value: Column, side: int) -> Column:
        return F.length(F.get(F.split(F.ltrim(value, F.lit("-")), r"\."), F.lit(side)))

    cells = F.array(*[F.struct(F.lit(k).alias("at"), F.col(f"`{c}`").alias("value")) for k, c in enumerate(rows.columns)])
    kinds = rows.select(F.inline(cells)).withColumn("kind", kind_of(F.col("value")))
    number = F.col("kind").isin("enteros", "decimales")
    counts = kinds.groupBy("at").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in (EMPTY, *KINDS)],
        *[F.max(F.when(number, digits(F.col("value"), side))).alias(name) for side, name in enumerate(("before", "behind"))])
    # A column of no rows has no counts, and is listed all the same.
    names = rows.sparkSession.createDataFrame(list(enumerate(rows.columns)), "at int, columna string")
    told = names.join(counts, "at", "left").fillna(0, [EMPTY, *KINDS])
    filled = sum((F.col(k) for k in KINDS), F.lit(0))
    whole = F.when(filled == 0, "string").when(F.col("enteros") + F.col("decimales") == filled, F.when(F.col("decimales") == 0, "bigint").otherwise("decimal"))
    for kind in ("fechas", "fechas_hora"):
        whole = whole.when(F.col(kind) == filled, KINDS[kind])
    return told.select("columna", whole.otherwise("string").alias("tipo"), EMPTY, *KINDS, "before", "behind")


def with_types(rows: DataFrame, kinds: list) -> DataFrame:
    """``rows`` with each column in the type that ``column_kinds`` found; empty values become NULL.

    Decimals keep all their digits. A column whose numbers need more than 38 stays text.
    """
    out = []
    for k in kinds:
        value, kind = F.col(f"`{k['columna']}`"), k["tipo"]
        if kind == "decimal":
            behind = k["behind"] or 0
            kind = f"decimal({MOST_DIGITS},{behind})" if k["before"] + behind <= MOST_DIGITS else "string"
        out.append((value if kind == "string" else F.nullif(value, F.lit("")).cast(kind)).alias(k["columna"]))
    return rows.select(*out)


def load_typed(spark: SparkSession, folder: str, target: str, multiline: bool = True) -> DataFrame:
    """Store the delivered files of ``folder`` as a typed Parquet table at ``target``.

    ``.csv`` files are read by comma and ``.txt`` files by tab; a folder holds one kind, with one
    header. Returns what ``column_kinds`` found. ``multiline`` allows line breaks in quoted values.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    tabs = bool(files.globStatus(path(f"{folder}/*.txt")))
    rows = scan_delimited(spark, folder, sep="\t" if tabs else ",", glob="*.txt" if tabs else "*.csv", multiline=multiline)
    found = column_kinds(rows)
    # One row per column, so this is as small as the header.
    kinds = found.collect()
    with_types(rows, kinds).write.parquet(target)
    return spark.createDataFrame(kinds, found.schema)
