"""Per-product daily call effectiveness kept current while call exports land.

The stream drops repeated exports by ``call_id`` (state keyed by call, spread over the
shuffle partitions of the state store) and keeps a running aggregate per (title, day).
No watermark is set by default, so a late row still updates its day; ``late_horizon``
bounds the state when late rows older than that may be ignored. The aggregate is small
(products x days), so each trigger rewrites it whole, which makes replays after a
failure idempotent; the checkpoint makes restarts resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.operations import CALL_PRODUCTS, EFFECTIVE, effectiveness
from ..tables import CALLS_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the calls already seen on the executors' disks, as they grow with the stream.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def call_rows_stream(spark: SparkSession, source: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALLS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def effectiveness_stream(calls: DataFrame, late_horizon: str | None = None) -> DataFrame:
    """Streaming (title, dia) -> calls, effective from a stream of call rows."""
    rows = calls.filter(F.col("title").isin(*CALL_PRODUCTS)).select(
        "call_id", "title", F.col("fecha_llamada").cast("timestamp").alias("event_time"),
        F.to_date("fecha_llamada").alias("dia"), (effectiveness(F.col("status")) == EFFECTIVE).alias("ok"))
    if late_horizon:
        rows = rows.withWatermark("event_time", late_horizon).dropDuplicatesWithinWatermark(["call_id"])
    else:
        rows = rows.dropDuplicates(["call_id"])
    return rows.groupBy("title", "dia").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("long").alias("effective"))


def _overwrite(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def run_call_results_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                            glob: str | None = None, max_files_per_trigger: int | None = None,
                            late_horizon: str | None = None) -> DataFrame:
    """Process every file available under ``source`` and return the current summary."""
    agg = effectiveness_stream(call_rows_stream(spark, source, glob, max_files_per_trigger), late_horizon)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(target))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return read_call_summary(spark, target)


def read_call_summary(spark: SparkSession, target: str) -> DataFrame:
    summary = spark.read.parquet(target)
    return summary.select("title", "dia", "calls", "effective",
                          (F.col("effective") / F.col("calls")).alias("rate"))
