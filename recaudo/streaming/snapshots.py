"""Daily snapshot files consolidated as they land.

Each delivered ';' file is read once by the file stream source (its log of seen files
makes a rerun over the same files a no-op) and its rows are appended, with the file
name, through the exactly-once file sink. The (account, day) table is the aggregate of
the landed rows, so a re-sent file under a new name adds its copies and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.snapshots import snapshot_day_table
from ..sources.delimited import NULL_MARKER
from ..tables import SNAPSHOT_COLUMNS, string_schema


def snapshot_file_stream(spark: SparkSession, source: str, sep: str = ";", glob: str | None = "*.csv",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(string_schema(SNAPSHOT_COLUMNS)).option("header", True).option("sep", sep)
              .option("escape", '"').option("nullValue", NULL_MARKER))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source).withColumn("source_file", F.col("_metadata.file_name"))


def run_snapshot_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every available daily file, then return the (account, day) table over all landed rows."""
    rows = snapshot_file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = (rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return snapshot_day_table(spark.read.parquet(target))
