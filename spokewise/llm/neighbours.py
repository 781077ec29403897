"""Approximate nearest neighbours by a few stable projections, a kd-tree, and a chi-square stopping test.

Projected on ``PROJECTIONS`` random Gaussian directions, the squared distance of
two vectors is their true squared distance times a chi-square variable. Walking
through the vectors from the nearest projection outwards, each is verified by
its true distance; once the projected distance is so large that a vector nearer
than the best ones so far would lie inside with probability ``CERTAINTY``, the
search may stop.

Of equal vectors only those with the smallest ids can be among the nearest, so
the others are left out first. The projected space is cut into cells, and a cell
that still holds too many vectors is dealt out in parts. A query first searches
the cell it lies in, and then, with the distance it has found, only the cells
that the same test does not rule out.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.llm.vectors import matrix, usable_vectors, vector_lengths
from spokewise.workspace import checkpoint_root

PROJECTIONS = 8
CERTAINTY = 0.99
SAMPLE = 20_000  # projected vectors from which the borders of the cells are set
CELL_ROWS = 20_000
MOST_CELLS = 4096
LEAF = 64
LEAVES_AT_ONCE = 8

FOUND = "query_id long, vec_id long, score double"


def chi_square(certainty: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with this probability (Wilson and Hilferty)."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + NormalDist().inv_cdf(certainty) * a**0.5) ** 3


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(20).standard_normal((size, PROJECTIONS))


class Tree:
    """A kd-tree whose leaves are boxes of points, cut at the median of their widest side."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.members, open_ = [], [np.arange(len(points))]
        while open_:
            own = open_.pop()
            if len(own) <= leaf:
                self.members.append(own)
                continue
            side = np.ptp(points[own], axis=0).argmax()
            order = own[np.argpartition(points[own, side], len(own) // 2)]
            open_ += [order[len(own) // 2 :], order[: len(own) // 2]]
        self.low = np.stack([points[x].min(0) if len(x) else np.zeros(points.shape[1]) for x in self.members])
        self.high = np.stack([points[x].max(0) if len(x) else np.zeros(points.shape[1]) for x in self.members])

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to each leaf's box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)


class Cells:
    """Boxes that share out all of the projected space, from a sample of it."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.cuts: list[tuple[int, float, int, int]] = []  # side, border, and the nodes below; leaves are -1 - cell
        self.low, self.high = [], []
        width = sample.shape[1]
        self.root = self._cut(sample, cells, np.full(width, -np.inf), np.full(width, np.inf))

    def _cut(self, points: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> int:
        if cells == 1 or len(points) < 2:
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)
        side = int(np.ptp(points, axis=0).argmax())
        border = float(np.quantile(points[:, side], (cells // 2) / cells))
        below = points[:, side] < border
        inner_high, inner_low = high.copy(), low.copy()
        inner_high[side] = inner_low[side] = border
        node = len(self.cuts)
        self.cuts.append((side, border, 0, 0))
        left = self._cut(points[below], cells // 2, low, inner_high)
        right = self._cut(points[~below], cells - cells // 2, inner_low, high)
        self.cuts[node] = (side, border, left, right)
        return node

    def of(self, points: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(points), np.int32), [(self.root, np.arange(len(points)))]
        while open_:
            node, own = open_.pop()
            if node < 0:
                out[own] = -1 - node
                continue
            side, border, left, right = self.cuts[node]
            below = points[own, side] < border
            open_ += [(left, own[below]), (right, own[~below])]
        return out

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        gaps = np.maximum(np.maximum(np.stack(self.low) - point, point - np.stack(self.high)), 0)
        return np.flatnonzero((gaps**2).sum(1) <= radius)


def search_cell(points: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """The nearest ``count`` points for each query, verified outwards until the test or the query's own bound stops."""
    ids, vectors = points["vec_id"].to_numpy(), matrix(points["vector"])
    found: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(queries):
        project, limit = directions(vectors.shape[1]), chi_square(CERTAINTY, PROJECTIONS)
        tree = Tree(vectors @ project, LEAF)
        for query, own, bound in zip(queries["query_id"].to_numpy(), matrix(queries["vector"]), queries["bound"].to_numpy(), strict=True):
            gaps = tree.distances(own @ project)
            order = np.argsort(gaps, kind="stable")
            best, far = (np.zeros(0, np.int64), np.zeros(0)), bound
            for k in range(0, len(order), LEAVES_AT_ONCE):
                if gaps[order[k]] > limit * far**2:
                    break
                near = np.concatenate([tree.members[x] for x in order[k : k + LEAVES_AT_ONCE]])
                near = near[ids[near] != query]
                scores = np.sqrt(((vectors[near] - own) ** 2).sum(1))
                names, scores = np.concatenate([best[0], ids[near]]), np.concatenate([best[1], scores])
                first = np.lexsort((names, scores))[:count]
                best = names[first], scores[first]
                if len(first) == count:
                    far = min(bound, best[1][-1])
            found.append((np.full(len(best[0]), query), *best))
    columns = [np.concatenate([np.zeros(0, kind), *(x[k] for x in found)]) for k, kind in enumerate((np.int64, np.int64, np.float64))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def candidates(rows: DataFrame, count: int) -> DataFrame:
    """Rows that can be among the ``count`` nearest of any row: of equal vectors those with the ``count`` + 1 smallest ids.

    One more than asked for, as a row doesn't find its own id. Spark drops most
    copies before it brings equal vectors together.
    """
    equal = Window.partitionBy("vector").orderBy("vec_id")
    return rows.select("vec_id", "vector").withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= count + 1).drop("place")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row its ``count`` nearest other rows by Euclidean distance: query_id, rank, vec_id, score.

    Ties go to the smaller id. Vectors that are null, zero or not finite take no
    part, nor do rows without id; a row never finds rows with its own id, nor
    vectors of another length, for which an index of their own is built. With
    fewer candidates all are returned.
    """
    checkpoint_root(vectors.sparkSession)
    sound = usable_vectors(vectors.where(F.col(f"`{vec_id}`").isNotNull()), vector)
    rows = sound.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), is_query.alias("asks"))
    sizes = vector_lengths(rows, "vector")
    return reduce(DataFrame.union, [_nearest_of_one_length(rows.where(F.size("vector") == size), count) for size in sizes])


def _nearest_of_one_length(rows: DataFrame, count: int) -> DataFrame:
    able = candidates(rows, count).checkpoint()
    total = able.count()
    sample = matrix(able.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"])
    cells = Cells(sample @ directions(sample.shape[1]), min(MOST_CELLS, 1 + total // CELL_ROWS))
    limit = chi_square(CERTAINTY, PROJECTIONS)

    def place(batches):
        for batch in batches:
            own = matrix(batch["vector"])
            cell = cells.of(own @ directions(own.shape[1])) if len(own) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    def placed(frame: DataFrame) -> DataFrame:
        return frame.mapInArrow(place, T.StructType([*frame.schema, T.StructField("cell", T.IntegerType())]))

    sizes = placed(able).groupBy("cell").agg(F.floor(1 + F.count("*") / CELL_ROWS).alias("parts")).checkpoint()
    parts = F.broadcast(sizes)  # a row for each cell
    points = placed(able).join(parts, "cell").select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    queries = placed(rows.where("asks").select("vec_id", "vector")).withColumnRenamed("vec_id", "query_id")

    def search(asked: DataFrame) -> DataFrame:
        dealt = asked.join(parts, "cell").select("query_id", "vector", "bound", "cell", every_part)
        both = points.groupBy("cell", "part").cogroup(dealt.groupBy("cell", "part"))
        return both.applyInArrow(lambda own, asking: search_cell(own, asking, count), FOUND)

    at_home = search(queries.withColumn("bound", F.lit(float("inf")))).checkpoint()
    reached = nearest(at_home, count).where(F.col("rank") == count).select("query_id", F.col("score").alias("bound"))

    def spread(batches):
        for batch in batches:
            own = matrix(batch["vector"])
            near = [
                cells.within(x, limit * bound**2)
                for x, bound in zip(own @ directions(own.shape[1]) if len(own) else own, batch["bound"].to_numpy(), strict=True)
            ]
            rows = np.repeat(np.arange(len(own)), [len(x) for x in near])
            other = pa.array(np.concatenate([np.zeros(0, np.int64), *near]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, other], [*batch.schema.names, "other"])

    bounded = queries.join(reached, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    elsewhere = bounded.mapInArrow(spread, T.StructType([*bounded.schema, T.StructField("other", T.IntegerType())]))
    others = elsewhere.where("other != cell").withColumn("cell", F.col("other"))
    return nearest(at_home.union(search(others)), count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_query(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors for every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
