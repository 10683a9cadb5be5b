"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, so a pair of small
codebooks divides the space into many cells. A query walks the cells in the
order of its summed distance to their two centroids, with a heap, until they
hold the wanted share of all vectors, and ranks what it finds there by exact
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import block_rows, bounded_sample, field, matrix, usable_vectors
from tessera.operators.components import settled

CELL_ROWS = 2048  # larger cells are compared in blocks of about this many vectors
QUERY_ROWS = 1024
LEAST_SEEN = 200  # different vectors that a query looks at, whatever share of a small table they are


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(1)[:, None] - 2 * left @ right.T + (right**2).sum(1)


def centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centres of at most ``count`` clusters by Lloyd's iterations from random points."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(1).permutation(distinct)[:count]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Two codebooks, one for each half of a vector; a cell is a pair of centroids."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        self.half = sample.shape[1] // 2
        self.books = [centroids(part, count) for part in self.halves(sample)]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(*pair) for pair in zip(self.halves(vectors), self.books, strict=True)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distance.argmin(1) for distance in self.distances(vectors))
        return first * len(self.books[1]) + second

    def walk(self, first: np.ndarray, second: np.ndarray, sizes: dict[int, int], wanted: float) -> list[int]:
        """Filled cells in the order of summed distance until they hold ``wanted`` vectors.

        The heap holds the frontier: a pair of places in the two sorted
        codebooks enters once both of its predecessors have been taken.
        """
        orders = np.argsort(first), np.argsort(second)
        first, second = first[orders[0]], second[orders[1]]
        heap, taken = [(first[0] + second[0], 0, 0)], set()
        found, held = [], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            taken.add((i, j))
            cell = int(orders[0][i]) * len(second) + int(orders[1][j])
            if cell in sizes:
                found.append(cell)
                held += sizes[cell]
            if i + 1 < len(first) and (j == 0 or (i + 1, j - 1) in taken):
                heappush(heap, (first[i + 1] + second[j], i + 1, j))
            if j + 1 < len(second) and (i == 0 or (i - 1, j + 1) in taken):
                heappush(heap, (first[i] + second[j + 1], i, j + 1))
        return found


def nearest_in_block(queries: pa.Scalar, vectors: pa.Scalar, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` nearest vectors of one block to each query: query, found, distance."""
    points, candidates = field(queries, "vector"), field(vectors, "vector")
    rough = squared_distances(points, candidates)
    # The matrix product rounds; some more are taken and measured exactly.
    some = min(count + 5, rough.shape[1])
    chosen = np.argpartition(rough, some - 1, axis=1)[:, :some]
    exact = np.sqrt(((points[:, None, :] - candidates[chosen]) ** 2).sum(2))
    best = np.argsort(exact, axis=1, kind="stable")[:, :count]
    found = np.take_along_axis(chosen, best, 1)
    return (
        np.repeat(field(queries, "vec_id"), found.shape[1]),
        field(vectors, "vec_id")[found.ravel()],
        np.take_along_axis(exact, best, 1).ravel(),
    )


def nearest_vectors(
    embeddings: DataFrame,
    queries: Column,
    nearest: int = 10,
    codebook: int = 32,
    share: float = 0.6,
    sampled: int = 10_000,
) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the nearest other vectors.

    ``queries`` is the condition on vec_id that selects the query rows from
    ``embeddings`` (vec_id, embedding); all rows are candidates. The codebooks
    are fitted on ``sampled`` vectors at most. A query looks at the cells that
    hold the nearest ``share`` of all vectors: with vectors that fill their
    space evenly, as the hardest case, 0.6 finds about 95% of the neighbours. It
    looks at ``LEAST_SEEN`` vectors at least, so a small table is searched whole.
    Ties go to the smaller vec_id. Vectors that ``usable_vectors`` leaves out
    neither ask nor answer.

    Equal vectors are searched for and compared once. Only the ``nearest`` + 1
    smallest ids of each can appear in a result, so the others are not carried.
    """
    usable = settled(usable_vectors(embeddings))
    sample = bounded_sample(usable, sampled)
    if not len(sample):
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(sample, codebook)

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(matrix(column)), type=pa.int32())

    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest = usable.withColumn("place", place).where(F.col("place") <= nearest + 1)
    groups = smallest.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = settled(groups.select(F.col("ids")[0].alias("vec_id"), "ids", "vector", cell_of("vector").alias("cell")))
    sizes = {row.cell: row["count"] for row in distinct.groupBy("cell").count().collect()}
    wanted = max(share * sum(sizes.values()), LEAST_SEEN, nearest + 1)

    @F.arrow_udf("array<int>")
    def cells_to_visit(column: pa.Array) -> pa.Array:
        distances = zip(*index.distances(matrix(column)), strict=True)
        return pa.array([index.walk(first, second, sizes, wanted) for first, second in distances], pa.list_(pa.int32()))

    asking = usable.where(queries).select(F.col("vec_id").alias("query_id"), "vector")
    asked = settled(
        asking.join(distinct.select("vector", "vec_id"), "vector").select("query_id", "vec_id", "vector")
    )
    asked_once = asked.select("vec_id", "vector").distinct()
    parts = -(-asked.count() // QUERY_ROWS)
    query_blocks = (
        asked_once.select("vec_id", "vector", F.explode(cells_to_visit("vector")).alias("cell"))
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).alias("part"))
        .agg(block_rows("vec_id", "vector").alias("queries"))
    )
    in_cell = F.count("*").alias("filled")
    filled = distinct.groupBy("cell").agg(in_cell)
    vector_blocks = (
        distinct.join(filled, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("filled") / CELL_ROWS)).alias("slice"))
        .agg(block_rows("vec_id", "vector").alias("vectors"))
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                found = nearest_in_block(*pair, nearest + 1)
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in found], ["asked", "found", "score"])

    # Both sides hold vectors and grow with the table, so neither may be broadcast.
    near = query_blocks.hint("merge").join(vector_blocks, "cell").select("queries", "vectors")
    near = near.mapInArrow(compared, "asked long, found long, score double")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("score", "found"))
    best = near.withColumn("rank", rank).where(F.col("rank") <= nearest + 1).drop("rank")
    answers = best.join(distinct.select(F.col("vec_id").alias("found"), "ids"), "found").select(
        "asked", "score", F.explode("ids").alias("vec_id")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        asked.select("query_id", F.col("vec_id").alias("asked"))
        .join(answers, "asked")
        .where("query_id != vec_id")
        .withColumn("rank", place)
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
