"""Matrix and statistics reports over ``matrix_entries``, ``dense_rows``,
``measure_lines`` and ``libsvm_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import matrix as mx
from tessera.operators import stats
from tessera.operators.species import predicted_species
from tessera.session import checkpoint_root, new_work_path
from tessera.sources import text
from tessera.sources.tables import read_table


class InvalidBlockMatrix(ValueError):
    """Raised when a block matrix fails validation."""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.coordinate_matrix(read_table(spark, data_dir, "matrix_entries", "i", "j", "v"))


def coordinate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the sparse matrix, repeated entries summed."""
    return _cells(spark, data_dir)


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transposed coordinate matrix."""
    return mx.transpose(_cells(spark, data_dir))


def coo_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector per non-empty row."""
    cells = _cells(spark, data_dir)
    _, n_cols = mx.matrix_shape(cells)
    return mx.to_row_vectors(cells, n_cols)


def _blocks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    cells = _cells(spark, data_dir)
    n_rows, n_cols = mx.matrix_shape(cells)
    return mx.to_blocks(cells, n_rows, n_cols), n_rows, n_cols


def coo_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix tiled into 1024 x 1024 blocks."""
    return _blocks(spark, data_dir)[0]


def validate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the tiled matrix (empty when the tiling is correct)."""
    blocks, n_rows, n_cols = _blocks(spark, data_dir)
    return mx.validate_blocks(blocks, n_rows, n_cols)


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gram matrix transpose(A) * A."""
    return mx.gram(_cells(spark, data_dir))


def block_gram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile A, validate the tiles, and return transpose(A) * A as blocks.

    Fails with ``InvalidBlockMatrix`` before multiplying if any tile is wrong.
    """
    blocks, n_rows, n_cols = _blocks(spark, data_dir)
    checkpoint_root(spark)
    blocks = blocks.checkpoint()
    problems = mx.validate_blocks(blocks, n_rows, n_cols).limit(10).collect()
    if problems:
        raise InvalidBlockMatrix(f"block matrix has violations: {problems}")
    product = mx.gram(mx.blocks_to_cells(blocks))
    return mx.to_blocks(product, n_cols, n_cols)


def scale_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries times 3, keeping results above 10."""
    return mx.scale_filter(read_table(spark, data_dir, "matrix_entries", "i", "j", "v"))


def scaled_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all entries times 3."""
    return mx.scaled_sum(read_table(spark, data_dir, "matrix_entries", "v"))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the dense row matrix."""
    return mx.feature_rows_shape(read_table(spark, data_dir, "dense_rows", "features"))


def indexed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of the dense rows indexed by row id."""
    return mx.indexed_row_cells(read_table(spark, data_dir, "dense_rows", "row_id", "features"))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension summary of the dense rows."""
    return stats.column_stats(read_table(spark, data_dir, "dense_rows", "features"))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per dense dimension."""
    return stats.approx_column_quantiles(read_table(spark, data_dir, "dense_rows", "features"))


def csv_feature_scan(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Four-value feature vectors from the measurement lines; bad lines written aside."""
    features, rejected = text.split_measure_lines(read_table(spark, data_dir, "measure_lines", "line"))
    rejected.write.mode("overwrite").parquet(rejects_path or new_work_path(spark, "measure_rejects"))
    return features.select("features")


def species_prediction(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The species of every measurement as learnt from the others; bad lines written aside."""
    measures, rejected = text.split_measure_lines(read_table(spark, data_dir, "measure_lines", "line"))
    rejected.write.mode("overwrite").parquet(rejects_path or new_work_path(spark, "measure_rejects"))
    return predicted_species(measures.withColumnRenamed("label", "species"))


def csv_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column summary of the measurement file."""
    features, _ = text.split_measure_lines(read_table(spark, data_dir, "measure_lines", "line"))
    return stats.column_stats(features)


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sparse vectors from the LIBSVM lines, with the shared vector size."""
    vectors = text.libsvm_vectors(read_table(spark, data_dir, "libsvm_lines", "line"))
    return text.with_shared_size(vectors, text.largest_index(vectors))
