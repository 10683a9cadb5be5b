"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with a cosine of at least c are at most epsilon = sqrt(2 - 2c)
apart. The vectors are sorted by the cells of a grid of that width over their
leading principal axes. The sorted sequence is joined with itself by intervals:
each task takes a pair of long intervals and splits them into blocks, and pairs
of blocks whose boxes are further apart than epsilon are dropped with everything
in them. Blocks that remain are compared by matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tessera.llm.vectors import bounded_sample, matrix, unit_rows, usable_vectors
from tessera.operators.components import connected_components, settled

AXES = 6
BLOCK = 1024  # vectors per block, at most


def principal_axes(sample: np.ndarray, axes: int) -> np.ndarray:
    """The leading principal directions of the rows, one per column of unit length.

    Columns beyond the number of dimensions are zero.
    """
    centred = sample - sample.mean(axis=0)
    leading = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :axes]
    return np.pad(leading, ((0, 0), (0, axes - leading.shape[1])))


def stored_type(vectors: DataFrame) -> str:
    """The NumPy type that holds the numbers of ``vector`` as exactly as the table does."""
    return "float32" if isinstance(vectors.schema["vector"].dataType.elementType, FloatType) else "float64"


def grid_blocks(vectors: DataFrame, epsilon: float, sampled: int) -> DataFrame:
    """The distinct vectors in blocks of the grid order, with the box around each.

    ``vectors`` has vec_id, copies and vector. Returns block, vec_ids, copies,
    points (the vectors one after the other, as bytes), low and high (the
    corners of the box around their unit vectors on the principal axes).
    """
    sample = bounded_sample(vectors, sampled)
    axes = principal_axes(unit_rows(sample), AXES) if len(sample) else np.zeros((1, AXES))

    @F.arrow_udf("array<double>")
    def coordinates(column: pa.Array) -> pa.Array:
        along = (unit_rows(matrix(column)) @ axes).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(along) + 1, AXES, dtype="int32")), pa.array(along))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                along = matrix(rows["along"])
                points = matrix(rows["vector"]).astype(kept_as).tobytes()
                values = [rows["vec_id"].to_pylist(), rows["copies"].to_pylist(), points, along.min(axis=0), along.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names)

    kept_as = stored_type(vectors)
    names = ["vec_ids", "copies", "points", "low", "high"]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    # Spark would compute the coordinates again for every cell they are used in.
    along = coordinates.asNondeterministic()("vector")
    cells = [F.floor(F.col("along")[axis] / epsilon) for axis in range(AXES)]
    ordered = vectors.withColumn("along", along).repartitionByRange(*cells, "vec_id").sortWithinPartitions(*cells, "vec_id")
    schema = "vec_ids array<long>, copies array<long>, points binary, low array<double>, high array<double>"
    return settled(ordered.mapInArrow(packed, schema).withColumn("block", F.monotonically_increasing_id()))


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Every pair of blocks whose boxes are within epsilon, once, as columns ending in _a and _b.

    Each task joins two stretches of the grid order, which it reads from where
    ``blocks`` is stored. So no block is copied for its pairs, of which there
    may be as many as the square of the blocks.
    """
    stretches = blocks.coalesce(math.isqrt(blocks.count()) + 1)
    left, right = (stretches.select(*(F.col(name).alias(name + side) for name in blocks.columns)) for side in ("_a", "_b"))
    gaps = [
        F.greatest(F.lit(0.0), F.col("low_a")[x] - F.col("high_b")[x], F.col("low_b")[x] - F.col("high_a")[x])
        for x in range(AXES)
    ]
    # A little more than epsilon, so that rounding drops no pair.
    near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= epsilon * epsilon + 1e-9
    return left.hint("shuffle_replicate_nl").join(right, (F.col("block_a") <= F.col("block_b")) & near)


def link_blocks(ids: list, copies: list, points: list, same: bool, least: float) -> tuple[np.ndarray, ...]:
    """Per vector with a link between two blocks: vec_id, links, and the least vec_id it reaches here.

    ``ids``, ``copies`` and ``points`` hold one array for each of the two blocks.
    """
    cosine = unit_rows(points[0]) @ unit_rows(points[1]).T
    if same:
        np.fill_diagonal(cosine, -1)
    at = np.nonzero(cosine >= least)
    reached = [numbers.copy() for numbers in ids]
    before = -1
    while before != (total := int(reached[0].sum()) + int(reached[1].sum())):
        before = total
        np.minimum.at(reached[0], at[0], reached[1][at[1]])
        np.minimum.at(reached[1], at[1], reached[0][at[0]])
        if same:
            reached[0] = reached[1] = np.minimum(*reached)
    found = []
    for side in range(1 if same else 2):
        links = np.bincount(at[side], weights=copies[1 - side][at[1 - side]], minlength=len(ids[side])).astype("int64")
        found.append(np.stack([ids[side], links, reached[side]])[:, links > 0])
    return tuple(np.concatenate(found, axis=1))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9, sampled: int = 5000) -> DataFrame:
    """One row per row of ``embeddings`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is at least ``least``. ``n_links``
    counts the other vectors linked with this one, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks the vector of that
    id. Vectors that ``usable_vectors`` leaves out have no links. Equal vectors
    are compared once and counted as often as they occur.
    """
    epsilon = float(np.sqrt(2 - 2 * least))
    usable = usable_vectors(embeddings)
    distinct = settled(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    blocks = grid_blocks(distinct.select("vec_id", "copies", "vector"), epsilon, sampled)
    kept_as = stored_type(distinct)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                a, b = ({name: batch[name + side][pair] for name in ("block", "vec_ids", "copies", "points")} for side in ("_a", "_b"))
                ids, copies = ([side[name].values.to_numpy() for side in (a, b)] for name in ("vec_ids", "copies"))
                points = [np.frombuffer(side["points"].as_buffer(), kept_as).astype("float64") for side in (a, b)]
                points = [numbers.reshape(len(held), -1) for numbers, held in zip(points, ids, strict=True)]
                found = link_blocks(ids, copies, points, a["block"] == b["block"], least)
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in found], ["vec_id", "links", "reached"])

    links = settled(near_blocks(blocks, epsilon).mapInArrow(linked, "vec_id long, links long, reached long"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(counts, "vec_id", "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return (
        embeddings.select("vec_id", F.col("embedding").alias("vector"))
        .join(named, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
