"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each of several hash tables keeps the side of a few random hyperplanes on which a vector lies,
so close vectors often share a bucket. Number and width of the tables follow from the number of
vectors and the wanted recall: buckets keep their mean size at any scale, and a pair at the
threshold meets in some table with the chance ``recall``.

Equal vectors are one point with a count. Cosines are computed bucket by bucket in double
precision; a bucket returns link counts and a forest of links, never its pairs. A pair that
meets in several tables counts in the first. Buckets beyond ``max_bucket`` are salted into parts,
and every pair of parts is compared on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.relational import splittable
from ..session import work_dir
from .unions import merge_links

SEED = 11


def table_shape(n: int, threshold: float, recall: float, bucket: int = 64) -> tuple[int, int]:
    """(tables, bits): as many bits as leave ``bucket`` vectors in a bucket, and the tables
    that a pair at ``threshold`` then needs to meet with the chance ``recall``."""
    bits = min(30, max(4, math.ceil(math.log2(max(n, 2) / bucket))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - together)), bits


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the row lengths of a list column."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def hashed(points: DataFrame, tables: int, bits: int) -> DataFrame:
    """``points`` (point, n, vector) with ``keys``, the bucket of each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = _matrix(batch.column(2))
            starts, keys = np.cumsum(sizes) - sizes, np.zeros((len(sizes), tables), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng([SEED, size]).standard_normal((size, tables * bits))
                side = values[starts[rows][:, None] + np.arange(size)].astype(float) @ planes > 0
                keys[rows] = side.reshape(-1, tables, bits) @ (1 << np.arange(bits))
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * tables, keys.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["point", "n", "vector", "keys"])

    return points.mapInArrow(run, "point long, n long, vector array<float>, keys array<int>")


def linked_in_unit(vectors: np.ndarray, weights: np.ndarray, keys: np.ndarray, parts: np.ndarray, table: int,
                   threshold: float, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a unit: the weight of its links first met here, and its least set member.

    With two ``parts`` only pairs between them are compared.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    counts, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    crossing = parts.min() != parts.max()
    for at in range(0, len(unit), rows):
        i, j = np.nonzero(unit[at:at + rows] @ unit[at:].T >= threshold)
        i, j = i + at, j + at
        wanted = (i < j) & (~crossing | (parts[i] != parts[j]))
        i, j = i[wanted], j[wanted]
        merge_links(root, i, j)
        new = np.ones(len(i), bool)
        for earlier in range(table):
            new &= keys[i, earlier] != keys[j, earlier]
        np.add.at(counts, i[new], weights[j[new]])
        np.add.at(counts, j[new], weights[i[new]])
    return counts, root


def bucket_links(points: DataFrame, tables: int, threshold: float, max_bucket: int = 4096) -> DataFrame:
    """(point, links, least): what the buckets tell of each point that has a link there."""
    spread = points.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("tab", "key"))
    place = ["tab", "size", "key"]
    sizes = spread.groupBy(*place).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / max_bucket).cast("int")
    units = spread.join(splittable(sizes.select(*place, parts.alias("parts"))), place)
    units = units.withColumn("part", F.pmod(F.xxhash64("point"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place += ["s", "t"]
    units = units.withColumns({"s": F.least("part", "other"), "t": F.greatest("part", "other")}).select(
        *place, "part", "point", "n", "vector", "keys").repartition(*place).sortWithinPartitions(*place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in whole_units(batches, len(place)):
            ids, weights = (unit.column(c).to_numpy() for c in ("point", "n"))
            vectors, keys = (_matrix(unit.column(c).combine_chunks())[0].reshape(len(ids), -1) for c in ("vector", "keys"))
            counts, root = linked_in_unit(vectors.astype(float), weights, keys, unit.column("part").to_numpy(),
                                          unit.column("tab")[0].as_py(), threshold)
            told = np.flatnonzero((counts > 0) | (root != np.arange(len(root))))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[told], counts[told], ids[root[told]])], ["point", "links", "least"])

    return units.mapInArrow(run, "point long, links long, least long")


def whole_units(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """The rows of sorted ``batches`` in tables that agree in the first ``width`` columns."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        places = np.stack([batch.column(k).to_numpy() for k in range(width)], axis=1)
        cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(places)]
        for a, b in zip(cuts, cuts[1:]):
            if held and tuple(places[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(places[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the row that has
    it. A vector that is NULL, empty or zero, or that has a NULL or non-finite component, has no
    links, nor do vectors of different lengths with each other. Rows without an id have no
    links either and are kept. Repeated rows are further vectors.
    """
    spark, stored = vectors.sparkSession, work_dir(vectors.sparkSession, "vectors")
    value = F.col("vector")
    sound = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<float>").alias("vector"))
    usable = rows["vec_id"].isNotNull() & F.coalesce(sound, F.lit(False))
    # Two hashes name a vector; rows that cannot link have none.
    named = rows.select("vec_id", "vector", *[F.when(usable, F.xxhash64(F.lit(k), value)).alias(f"h{k}") for k in (0, 1)])
    points = named.filter("h0 is not null").groupBy("h0", "h1").agg(
        F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector"))
    points.write.parquet(f"{stored}/points")
    points = spark.read.schema(points.schema).parquet(f"{stored}/points")
    tables, bits = table_shape(points.count(), threshold, recall)
    found = bucket_links(hashed(points.select("point", "n", "vector"), tables, bits), tables, threshold)
    found.write.parquet(f"{stored}/links")
    found = spark.read.schema(found.schema).parquet(f"{stored}/links")
    groups = connected_components(found, "point", "least").withColumnRenamed("node", "point")
    told = (points.select("h0", "h1", "point", "n")
            .join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left").join(groups, "point", "left")
            .select("h0", "h1", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "point").alias("component_id")))
    out = named.select("vec_id", "h0", "h1").join(told, ["h0", "h1"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
