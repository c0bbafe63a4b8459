"""The stores that grow by delivered files, and files loaded with the types of their values."""

import glob
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from recaudo.sources import deliveries

ROWS = "source_file string, place string, v int"


def stored(spark, store):
    return sorted(map(tuple, deliveries.read_deliveries(spark, store).select("source_file", "place", "v").collect()), key=str)


def test_a_file_that_comes_again_replaces_its_rows(spark, scratch):
    store, first = f"{scratch}/s", [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), (None, "x", 4)]
    deliveries.add_deliveries(spark.createDataFrame(first, ROWS), store, ["place"])
    deliveries.add_deliveries(spark.createDataFrame(first[:2], ROWS), store, ["place"])
    assert stored(spark, store) == sorted(first, key=str)
    # The corrected file has no row in place x any more.
    deliveries.add_deliveries(spark.createDataFrame([("a", "y", 7), (None, "y", 8)], ROWS), store, ["place"])
    assert stored(spark, store) == sorted([("a", "y", 7), ("b", "x", 3), (None, "y", 8)], key=str)


def test_a_broken_load_stays_unseen(spark, scratch):
    store = f"{scratch}/s"
    deliveries.add_deliveries(spark.createDataFrame([("a", "x", 1)], ROWS), store, ["place"])
    # Rows of a load that stopped before it named its files.
    spark.createDataFrame([("a", "x", 9), ("c", "x", 9)], ROWS).withColumn("load", F.lit(2).cast("long")).write.mode("append").partitionBy("place").parquet(f"{store}/0/rows")
    assert stored(spark, store) == [("a", "x", 1)]
    deliveries.add_deliveries(spark.createDataFrame([("b", "x", 2)], ROWS), store, ["place"])
    assert stored(spark, store) == [("a", "x", 1), ("b", "x", 2)]


def test_many_files_leave_few_folders_and_compaction_few_files(spark, scratch):
    store = f"{scratch}/s"
    many = spark.range(10_000).selectExpr("concat('f', id) as source_file", "if(id % 3 = 0, 'x', 'y') as place", "cast(id as int) as v")
    deliveries.add_deliveries(many, store, ["place"])
    for k in range(3):
        deliveries.add_deliveries(many.filter(F.col("v") == k), store, ["place"])
    before = stored(spark, store)
    assert len(before) == 10_000 and len(glob.glob(f"{store}/0/rows/*=*")) == 2
    deliveries.compact(spark, store, ["place"])
    assert stored(spark, store) == before and len(glob.glob(f"{store}/1/rows/*/*.parquet")) == 2
    deliveries.add_deliveries(many.filter("v = 5"), store, ["place"])
    assert stored(spark, store) == before


def test_an_empty_store_says_so(spark, scratch):
    with pytest.raises(ValueError, match="nothing was delivered"):
        deliveries.read_deliveries(spark, f"{scratch}/none")
