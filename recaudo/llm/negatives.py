"""Hard negatives of embeddings: for an anchor and each of its nearest rows of the same label, the
nearest rows of other labels that lie in a window below it.

Scores are inner products of whole numbers. All rows are indexed by a tree of split points: each
node has up to ``FANOUT`` of them, every row goes to the closest, and the node stores how near and
how far the rows of each subtree lie from each split point. Rows get one more component that gives
them all the same length, so a window of scores is a ring of distances around the anchor. The
distances of an anchor to the split points then rule out each subtree whose stored range misses
the ring. What remains are whole leaves, which are searched exactly.

The split points come from a sample of ``SAMPLE`` rows; the ranges cover all rows. The best rows of
the sample also tell how good a row must be to count, before any leaf is visited. A leaf beyond
``BLOCK_ROWS`` rows is dealt to several blocks. A task holds one block at a time, and the anchors
that ask for it stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

SAMPLE, FANOUT, BLOCK_ROWS = 16_384, 12, 65_536
#: Rows of the sample, and rows of the table, that a node needs to be split.
SPLIT_SAMPLE, SPLIT_ROWS = 48, 4096
#: Anchors that are compared with a block at once.
ANCHORS = 64
#: Share of a distance by which rounding may move it.
SLACK = 1e-6
ROW = "id long, label int, vector array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of ``column`` as rows of ``width`` numbers, shorter ones filled up with zeros."""
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


class SplitTree:
    """Split points in nodes, numbered from the root on; a child below 0 is the leaf ``-1 - child``.

    ``longest`` is the greatest squared length of any row.
    """

    def __init__(self, sample: np.ndarray, longest: float, rows: int):
        self.longest, self.leaves = longest, 0
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        least = max(SPLIT_SAMPLE, SPLIT_ROWS * len(sample) // max(rows, 1))
        draw, lifted = np.random.default_rng(5), self.lifted(sample)
        if not self._split(lifted, least, draw):
            self.points, self.children, self.leaves = [lifted[:1] if len(lifted) else np.zeros((1, sample.shape[1] + 1))], [[-1]], 1
        shape = len(self.points), FANOUT, FANOUT
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` with one more component, so that all have the same length."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows * rows).sum(1), 0))])

    def _split(self, rows: np.ndarray, least: int, draw: np.random.Generator) -> bool:
        """Add the node of ``rows`` and those below it, unless they are too few or all alike."""
        if len(rows) < least:
            return False
        # Each split point is the candidate farthest from those before it.
        candidates = rows[draw.permutation(len(rows))[:3 * FANOUT]]
        chosen, apart = [0], _distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < FANOUT and apart.max() > 1e-6 * (1 + self.longest) ** 0.5:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _distances(candidates, candidates[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            return False
        node, points = len(self.points), candidates[chosen]
        self.points.append(points)
        self.children.append([])
        closest = _distances(rows, points).argmin(1)
        for k in range(len(points)):
            self.children[node].append(len(self.points))
            part = rows[closest == k]
            if len(part) == len(rows) or not self._split(part, least, draw):
                self.leaves += 1
                self.children[node][k] = -self.leaves
        return True

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf, todo = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        lifted = self.lifted(rows)
        while todo:
            node, here = todo.pop()
            closest = _distances(lifted[here], self.points[node]).argmin(1)
            for k, child in enumerate(self.children[node]):
                inside = here[closest == k]
                if child < 0:
                    leaf[inside] = -1 - child
                elif len(inside):
                    todo.append((child, inside))
        return leaf

    def measure(self, rows: np.ndarray, leaf: np.ndarray) -> None:
        """Widen the ranges to take in ``rows``, which lie in ``leaf``."""
        lifted, above = self.lifted(rows), {child: (node, k) for node, children in enumerate(self.children) for k, child in enumerate(children)}
        for one in np.unique(leaf):
            here, at = lifted[leaf == one], above[-1 - one]
            while at:
                node, k = at
                apart = _distances(here, self.points[node])
                size = apart.shape[1]
                self.near[node, :size, k] = np.minimum(self.near[node, :size, k], apart.min(0))
                self.far[node, :size, k] = np.maximum(self.far[node, :size, k], apart.max(0))
                at = above.get(node)

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """(anchor, leaf): whether the leaf may hold a row that scores from ``low`` to ``high`` with it."""
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        both = (anchors * anchors).sum(1) + self.longest
        outer, inner = (np.sqrt(np.maximum(both - 2 * np.clip(s, -both, both), 0)) for s in (low, high))
        slack = SLACK * (1 + np.sqrt(both))
        outer, inner = outer + slack, inner - slack
        out, todo = np.zeros((len(anchors), self.leaves), bool), [(0, np.flatnonzero(low <= high))]
        while todo:
            node, here = todo.pop()
            apart = _distances(flat[here], self.points[node])
            size = apart.shape[1]
            least, most = np.maximum(apart - outer[here, None], inner[here, None] - apart), apart + outer[here, None]
            open_ = ((self.far[node, :size, :size] >= least[:, :, None]) & (self.near[node, :size, :size] <= most[:, :, None])).all(1)
            for k, child in enumerate(self.children[node]):
                inside = here[open_[:, k]]
                if child < 0:
                    out[inside, -1 - child] = True
                elif len(inside):
                    todo.append((child, inside))
        return out


def best_in_block(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best ``allowed`` scores of each row; the first of equal ones counts."""
    open_ = np.where(allowed, scores, -np.inf)
    bar = np.partition(open_, -k, axis=1)[:, -k, None] if open_.shape[1] > k else -np.inf
    row, column = np.nonzero((open_ >= bar) & allowed)
    order = np.lexsort((column, -open_[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best]


class Index:
    """All rows in the leaves of a split tree, as a table in the shared folder."""

    def __init__(self, rows: DataFrame, folder: str):
        spark = rows.sparkSession
        n, self.width, longest = rows.agg(
            F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0)),
            F.coalesce(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.lit(0.0))).first()
        picked = rows.orderBy(F.xxhash64("id"), "id").select("id", "label", "vector").limit(SAMPLE).toArrow().combine_chunks()
        sample = _matrix(picked.column("vector").combine_chunks(), self.width)
        self.sample = picked.column("id").to_numpy(), picked.column("label").to_numpy(), sample
        tree, width = SplitTree(sample, longest, n), self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = tree.place(_matrix(batch.column(2), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.measure(_matrix(batch.column(0), width), batch.column(1).to_numpy())
            seen = np.flatnonzero(tree.far >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, tree.near.flat[seen], tree.far.flat[seen])], ["place", "near", "far"])

        rows.mapInArrow(place, f"{ROW}, leaf int").write.parquet(folder)
        self.rows = spark.read.parquet(folder)
        # The tree is small, and so is what the driver learns of its ranges and leaves.
        ranges = self.rows.select("vector", "leaf").mapInArrow(measure, "place long, near double, far double")
        found = ranges.groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
        np.put(tree.near, found["place"], found["near"])
        np.put(tree.far, found["place"], found["far"])
        held = self.rows.groupBy("leaf").count().toPandas()
        self.blocks = np.ones(tree.leaves, np.int64)
        np.put(self.blocks, held["leaf"], -(-held["count"] // BLOCK_ROWS))
        self.tree = tree

    def search(self, anchors: DataFrame, k: int, same_label: bool, home: bool = False) -> DataFrame:
        """(anchor, window, id, score): the ``k`` best rows in each window of each anchor, block by block.

        ``anchors`` has (id, label, vector, windows), each window being (window, low, high). Rows of
        the same label are searched, or those of others. With ``home`` only the leaf that the anchor
        itself would go to is visited.
        """
        tree, width, blocks, sample = self.tree, self.width, self.blocks, self.sample

        def raised(anchor: np.ndarray, label: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """The ends ``low`` of all windows, raised to the ``k``-th best row of the sample where it has so many."""
            ids, labels, rows = sample
            if len(ids) < k:
                return low
            scores = np.where(((labels == label[:, None]) == same_label) & (ids != anchor[:, None]), vectors @ rows.T, -np.inf)[owner]
            scores[(scores < low[:, None]) | (scores > high[:, None])] = -np.inf
            return np.maximum(low, np.partition(scores, -k, axis=1)[:, -k])

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ANCHORS):
                    part = batch.slice(at, ANCHORS)
                    vectors, windows = _matrix(part.column(2), width), part.column(3)
                    sizes, wide = windows.value_lengths().to_numpy(), windows.flatten()
                    owner, (names, low, high) = np.repeat(np.arange(part.num_rows), sizes), (wide.field(c).to_numpy() for c in ("window", "low", "high"))
                    low = raised(part.column(0).to_numpy(), part.column(1).to_numpy(), vectors, owner, low, high)
                    if home:
                        wanted = tree.place(vectors)[:, None] == np.arange(tree.leaves)
                    else:
                        wanted = np.zeros((part.num_rows, tree.leaves), bool)
                        np.logical_or.at(wanted, owner, tree.reached(vectors[owner], low, high))
                    row, leaf = np.nonzero(wanted)
                    row, leaf = np.repeat(row, blocks[leaf]), np.repeat(leaf, blocks[leaf])
                    # The number of a block is its place in the run of equal (anchor, leaf).
                    runs = np.flatnonzero(np.diff(row * tree.leaves + leaf, prepend=-1))
                    block = np.arange(len(row)) - np.repeat(runs, np.diff(runs, append=len(row)))
                    ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                    told = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(x) for x in (names, low, high)], ["window", "low", "high"]))
                    yield pa.RecordBatch.from_arrays([*[c.take(pa.array(row)) for c in (*part.columns[:3], told)], pa.array(leaf.astype(np.int32)), pa.array(block.astype(np.int32))],
                                                     ["id", "label", "vector", "windows", "leaf", "block"])

        dealt = F.pmod(F.xxhash64("id"), F.get(F.lit([int(b) for b in blocks]), F.col("leaf"))).cast("int")
        windows = "array<struct<window: long, low: double, high: double>>"
        held = self.rows.select("id", "label", "vector", F.lit(None).cast(windows).alias("windows"), "leaf", dealt.alias("block"))
        visits = anchors.select("id", "label", "vector", F.col("windows").cast(windows).alias("windows")).mapInArrow(
            visit, f"{ROW}, windows {windows}, leaf int, block int")
        together = held.withColumn("asks", F.lit(False)).unionByName(visits.withColumn("asks", F.lit(True)))
        units = together.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks", "id")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, unit = [], None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("leaf", "block", "asks")], 1)
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
                for a, b in zip(cuts, cuts[1:]):
                    if a == b:
                        continue
                    if tuple(keys[a, :2]) != unit:
                        held, unit = [], tuple(keys[a, :2])
                    part = batch.slice(a, b - a)
                    read = [part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width)]
                    if not keys[a, 2]:
                        held.append(read)
                        continue
                    if len(held) > 1:
                        held = [[np.concatenate(c) for c in zip(*held)]]
                    if held:
                        found = [f for at in range(0, len(read[0]), ANCHORS)
                                 for f in found_in_block(held[0], [c[at:at + ANCHORS] for c in read], part.column("windows").slice(at, ANCHORS))]
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "window", "id", "score"])

        def found_in_block(block: list[np.ndarray], asked: list[np.ndarray], windows: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
            (ids, labels, vectors), (anchor, label, wanted) = block, asked
            scores = wanted @ vectors.T
            usable = ((labels == label[:, None]) == same_label) & (ids != anchor[:, None])
            sizes, wide = windows.value_lengths().to_numpy(), windows.flatten()
            names, low, high = (wide.field(c).to_numpy() for c in ("window", "low", "high"))
            first = np.cumsum(sizes) - sizes
            for w in range(sizes.max(initial=0)):
                rows = np.flatnonzero(sizes > w)
                at = first[rows] + w
                here = scores[rows]
                row, column = best_in_block(here, usable[rows] & (here >= low[at, None]) & (here <= high[at, None]), k)
                score = np.clip(here[row, column], -2.0**62, 2.0**62).astype(np.int64)
                yield anchor[rows[row]], names[at[row]], ids[column], score

        return units.mapInArrow(compare, "anchor long, window long, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each (anchor, window), with their ``rank``."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (vec_id, embedding, label), and ``is_anchor`` picks the anchors among its rows.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two
    rows, exact up to 2**53. The positives of an anchor are the ``positives`` best other rows of its
    label. The negatives of a positive are the ``negatives`` best rows of other labels that score
    between the two percentages of ``window`` of its own score. Equal scores rank by ``vec_id``.

    Rows without an id, a label or a vector, or with a component that is NULL or not finite, take
    no part. A shorter vector counts as filled up with zeros. Of rows with the same id the least
    one counts. Other columns are ignored.
    """
    spark, stored = vectors.sparkSession, work_dir(vectors.sparkSession, "negatives")
    value = vectors["embedding"].cast("array<double>")
    sound = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.filter(vectors["vec_id"].isNotNull() & vectors["label"].isNotNull() & sound).select(
        vectors["vec_id"].cast("long").alias("id"), is_anchor.alias("asks"), F.struct(vectors["label"].cast("int").alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("id", "row.*", "asks")
    rows.write.parquet(f"{stored}/rows")
    rows = spark.read.parquet(f"{stored}/rows")
    # Of rows equal in label and vector only the first can be among the best, so the others only ask.
    alike = Window.partitionBy("label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("id")
    first = rows.withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= max(positives + 1, negatives))
    first.select("id", "label", "vector").write.parquet(f"{stored}/first")
    index = Index(spark.read.parquet(f"{stored}/first"), f"{stored}/index")
    anchors = rows.filter("asks").select("id", "label", "vector")

    def windows(low: Column) -> Column:
        return F.array(F.struct(F.lit(0).cast("long").alias("window"), low.alias("low"), F.lit(float("inf")).alias("high")))

    least = F.lit(float("-inf"))
    # What an anchor finds in its own leaf is the bar for the search in all leaves.
    home = _ranked(index.search(anchors.withColumn("windows", windows(least)), positives, True, home=True), positives)
    bar = home.filter(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.col("score").cast("double").alias("bar"))
    barred = anchors.join(bar, "id", "left").withColumn("windows", windows(F.coalesce("bar", least)))
    near = _ranked(index.search(barred, positives, True), positives)
    near.write.parquet(f"{stored}/positives")
    near = spark.read.schema(near.schema).parquet(f"{stored}/positives")
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("scores"))
    rings = F.transform("scores", lambda p: F.struct(
        p.alias("window"), (p * window[0] / 100).alias("low"), (p * window[1] / 100).alias("high")))
    found = _ranked(index.search(anchors.join(scores, "id").withColumn("windows", rings), negatives, False), negatives)
    pairs = near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("window"))
    return pairs.join(found, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("window").alias("positive_score"), F.col("score").alias("negative_score"))
