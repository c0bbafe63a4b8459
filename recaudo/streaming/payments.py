"""Payment files consolidated continuously as they land.

Each layout is its own file stream; rows are normalised as in the batch job and
appended to a Parquet folder by Spark's file sink, whose commit log makes every landed
file count exactly once across failures and restarts. The ledger is the aggregate of
those rows, so it does not depend on the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.payments import normalize_layout, payment_ledger
from ..tables import PAYMENT_LAYOUTS, string_schema

LAYOUT_COLUMNS = {t: [a, m, d, "source_file"] for t, a, m, d, _, _ in PAYMENT_LAYOUTS}


def payment_rows_stream(spark: SparkSession, sources: dict[str, tuple[str, str | None]],
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of the normalised streams; ``sources`` maps a layout table to (folder, glob)."""
    out = None
    for table, account, amount, date, fmt, tag in PAYMENT_LAYOUTS:
        if table not in sources:
            continue
        folder, glob = sources[table]
        reader = spark.readStream.schema(string_schema(LAYOUT_COLUMNS[table]))
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        part = normalize_layout(reader.parquet(folder), account, amount, date, fmt, tag)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no payment source given")
    return out


def run_payment_stream(spark: SparkSession, sources: dict[str, tuple[str, str | None]], checkpoint: str,
                       target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every available file of every layout, then return the ledger over all landed rows."""
    rows = payment_rows_stream(spark, sources, max_files_per_trigger)
    query = (rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
             .partitionBy("ARCHIVO").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stream_ledger(spark, target)


def read_stream_ledger(spark: SparkSession, target: str) -> DataFrame:
    return payment_ledger(spark.read.parquet(target))
