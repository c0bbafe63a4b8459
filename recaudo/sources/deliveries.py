"""A stored table that grows by delivered files and counts each file's latest delivery.

The store is a folder with one numbered folder per generation. Each holds ``rows``, partitioned by
columns of the data and not by file, and ``files``: which load delivered each file. Every load
adds rows and then names its files, so what a broken load has written stays unseen, and a file
that comes again replaces its earlier rows. Thousands of files leave no more folders than
the data has partitions.

Loads made one at a time leave small Parquet files and replaced rows behind. ``compact`` writes the
current rows to the next generation, which readers then use; older generations are no longer
read and may be removed. One job writes to a store at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import open_writers

FILES = "source_file string, load long"
# Parquet files that a task fills side by side; each buffers its rows.
OPEN_FILES = 4


def _current(spark: SparkSession, store: str) -> int | None:
    """The newest generation whose list of files is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(store).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(path(f"{store}/*/files/_SUCCESS")) or []
    return max((int(f.getPath().getParent().getParent().getName()) for f in found), default=None)


def _write(rows: DataFrame, folder: str, partition_by: list[str], load: int | None = None, dealt: bool = False) -> None:
    """Write ``rows`` and then, with their loads, the names of their files, those of one ``load`` only."""
    placed = rows if dealt else rows.hint("rebalance", *partition_by)
    with open_writers(rows.sparkSession, OPEN_FILES):
        placed.write.mode("append").partitionBy(*partition_by).parquet(f"{folder}/rows")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    named = written.filter(F.col("load") == load) if load else written
    named.select("source_file", "load").distinct().coalesce(1).write.mode("append").parquet(f"{folder}/files")


def add_deliveries(rows: DataFrame, store: str, partition_by: list[str], dealt: bool = False) -> None:
    """Add ``rows``, whose ``source_file`` names the file that delivered them, to ``store``.

    ``dealt`` rows are written by the tasks that hold them, without a shuffle; each leaves a file in every folder it
    has rows for, so this is for loads of few folders.
    """
    spark = rows.sparkSession
    generation, known = _current(spark, store), None
    if generation is not None:
        known = spark.read.schema(FILES).parquet(f"{store}/{generation}/files").agg(F.max("load")).first()[0]
    # The time keeps a load apart from a broken one before it.
    load = max((known or 0) + 1, time.time_ns() // 1000)
    _write(rows.withColumn("load", F.lit(load).cast("long")), f"{store}/{generation or 0}", partition_by, load, dealt)


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the latest delivery of every file. Filters on the partition columns prune folders."""
    generation = _current(spark, store)
    if generation is None:
        raise ValueError(f"nothing was delivered to {store}")
    return _live(spark, f"{store}/{generation}").drop("load")


def _live(spark: SparkSession, folder: str) -> DataFrame:
    rows = spark.read.parquet(f"{folder}/rows")
    latest = spark.read.schema(FILES).parquet(f"{folder}/files").groupBy(F.col("source_file").alias("_file")).agg(F.max("load").alias("_load"))
    return rows.join(latest, rows["source_file"].eqNullSafe(latest["_file"]) & (rows["load"] == latest["_load"]), "left_semi")


def compact(spark: SparkSession, store: str, partition_by: list[str]) -> None:
    """Write the current rows of ``store`` to a new generation, in few files per partition."""
    generation = _current(spark, store)
    if generation is None:
        raise ValueError(f"nothing was delivered to {store}")
    _write(_live(spark, f"{store}/{generation}"), f"{store}/{generation + 1}", partition_by)
