"""Embedding tables: which vectors count, equal ones in one row, and blocks for matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (the embedding as it is) of the rows that can be compared.

    Left out: vectors that are null or zero, hold a null or a number that is
    not finite, or are not as long as most of the table.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    usable = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(F.coalesce(sound & nonzero, F.lit(False)))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.where(F.size("vector") == (lengths.length if lengths else 0))


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors as a matrix, chosen by a hash of vec_id."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").collect()
    return np.array([row.vector for row in chosen])


def block_rows(*columns: str | Column) -> Column:
    """Aggregate: the rows of a block, which a task turns into matrices with ``field``."""
    return F.collect_list(F.struct(*columns))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype("float64")


def unit_rows(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def field(rows: pa.Scalar, name: str) -> np.ndarray:
    """One field of a block's rows; vectors become a matrix."""
    values = rows.values.field(name)
    return matrix(values) if isinstance(values, pa.ListArray) else values.to_numpy(zero_copy_only=False)
