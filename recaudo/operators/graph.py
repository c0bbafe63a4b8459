"""Connected components of a link table, for any orderable node type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import remove_folder, work_dir
from .relational import splittable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): for every node of a link, the smallest node reachable from it.

    Alternating star contraction. The large-star step points each larger neighbour of a
    node at the smallest node next to it; the small-star step does the same for smaller
    neighbours. Both keep the components and shrink every one of them to a star around its
    smallest node, in a number of rounds that grows with the logarithm of the longest
    chain. Only minima are aggregated, so a hot node is combined before the shuffle and
    its links are spread by skew-join splitting; no neighbour list is ever built.

    Each round is written to the shared work folder and read back, which cuts the lineage
    and gives the optimiser true sizes; the round before it is then removed. Links with a
    NULL end and links of a node to itself say nothing and are left out.
    """
    spark = links.sparkSession
    base = work_dir(spark, "components")
    x, y = F.col(a), F.col(b)
    pairs = links.filter(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct()
    stars, state, step = _stored(pairs, f"{base}/0"), None, 0
    while True:
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if step > 1:
            remove_folder(spark, f"{base}/{step - 1}")
        if tuple(found) == state or not found[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        state, step = tuple(found), step + 1
        stars = _stored(_small_star(_large_star(stars)), f"{base}/{step}")


def _stored(pairs: DataFrame, path: str) -> DataFrame:
    pairs.write.parquet(path)
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path)


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    nearest = splittable(both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m")))
    return pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(nearest, "u").select(
        F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    nearest = splittable(pairs.groupBy("hi").agg(F.min("lo").alias("m")))
    moved = pairs.join(nearest, "hi").filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return nearest.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()
