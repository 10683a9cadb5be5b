"""Distributed matrices as DataFrames.

Layouts:

* coordinate (COO): ``i, j, v`` -- one row per stored cell;
* row vectors: ``i, size, indices, values`` -- one sparse row per non-empty row;
* blocks: ``bi, bj, n_rows, n_cols, cells`` -- tiles of at most
  ``rows_per_block x cols_per_block`` cells, ``cells`` an array of ``(r, c, v)``;
* dense rows: ``row_id, features ARRAY<DOUBLE>``.

Products are equi-joins on the inner index followed by a sum per output cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 1024


def coordinate_matrix(entries: DataFrame) -> DataFrame:
    """One row per distinct cell with the sum of all its entries (zeros kept)."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_shape(cells: DataFrame) -> tuple[int, int]:
    """Default shape: largest row index + 1 by largest column index + 1."""
    row = cells.agg(F.max("i").alias("i"), F.max("j").alias("j")).first()
    return (0 if row["i"] is None else row["i"] + 1, 0 if row["j"] is None else row["j"] + 1)


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column indices; a projection, no shuffle."""
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def to_row_vectors(cells: DataFrame, n_cols: int) -> DataFrame:
    """One sparse vector per non-empty row, indices ascending, ``size = n_cols``.

    A row gathers only its own cells, so no group grows beyond the column count.
    """
    rows = cells.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("_cells"))
    return rows.select(
        "i",
        F.lit(n_cols).cast("int").alias("size"),
        F.transform("_cells", lambda x: x["j"].cast("int")).alias("indices"),
        F.transform("_cells", lambda x: x["v"]).alias("values"),
    )


def to_blocks(
    cells: DataFrame,
    n_rows: int,
    n_cols: int,
    rows_per_block: int = BLOCK_SIZE,
    cols_per_block: int = BLOCK_SIZE,
) -> DataFrame:
    """Tile cells into blocks; edge blocks are smaller and empty blocks absent.

    A block holds at most ``rows_per_block * cols_per_block`` cells, which
    bounds the size of every gathered group.
    """
    rb, cb = F.lit(rows_per_block), F.lit(cols_per_block)
    tiled = cells.select(
        F.floor(F.col("i") / rb).cast("bigint").alias("bi"),
        F.floor(F.col("j") / cb).cast("bigint").alias("bj"),
        F.struct(
            F.pmod(F.col("i"), rb).cast("int").alias("r"),
            F.pmod(F.col("j"), cb).cast("int").alias("c"),
            F.col("v").alias("v"),
        ).alias("cell"),
    )
    blocks = tiled.groupBy("bi", "bj").agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    return blocks.select(
        "bi",
        "bj",
        F.least(rb, F.lit(n_rows) - rb * F.col("bi")).cast("int").alias("n_rows"),
        F.least(cb, F.lit(n_cols) - cb * F.col("bj")).cast("int").alias("n_cols"),
        "cells",
    )


def validate_blocks(
    blocks: DataFrame,
    n_rows: int,
    n_cols: int,
    rows_per_block: int = BLOCK_SIZE,
    cols_per_block: int = BLOCK_SIZE,
) -> DataFrame:
    """Violations of a block matrix: repeated ids, wrong sizes, cells outside their block.

    Returns ``bi, bj, problem`` with problem ``repeated``, ``size`` or
    ``cell``; empty for a correct tiling.
    """
    rb, cb = F.lit(rows_per_block), F.lit(cols_per_block)
    repeated = (
        blocks.groupBy("bi", "bj")
        .count()
        .where(F.col("count") > 1)
        .select("bi", "bj", F.lit("repeated").alias("problem"))
    )
    want_rows = F.least(rb, F.lit(n_rows) - rb * F.col("bi"))
    want_cols = F.least(cb, F.lit(n_cols) - cb * F.col("bj"))
    size = blocks.where((F.col("n_rows") != want_rows) | (F.col("n_cols") != want_cols)).select(
        "bi", "bj", F.lit("size").alias("problem")
    )
    outside = F.exists(
        "cells", lambda x: (x["r"] >= F.col("n_rows")) | (x["c"] >= F.col("n_cols")) | (x["r"] < 0) | (x["c"] < 0)
    )
    cell = blocks.where(outside).select("bi", "bj", F.lit("cell").alias("problem"))
    return repeated.unionByName(size).unionByName(cell)


def blocks_to_cells(
    blocks: DataFrame, rows_per_block: int = BLOCK_SIZE, cols_per_block: int = BLOCK_SIZE
) -> DataFrame:
    """Back from blocks to COO cells."""
    exploded = blocks.select("bi", "bj", F.explode("cells").alias("cell"))
    return exploded.select(
        (F.col("bi") * F.lit(rows_per_block) + F.col("cell.r")).cast("bigint").alias("i"),
        (F.col("bj") * F.lit(cols_per_block) + F.col("cell.c")).cast("bigint").alias("j"),
        F.col("cell.v").alias("v"),
    )


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Product of two COO matrices: join on the inner index, sum per output cell.

    Each inner index pairs only its own row of ``left`` with its own column of
    ``right``; the final sum is partially aggregated before its shuffle.
    """
    a = left.select(F.col("i").alias("_i"), F.col("j").alias("_k"), F.col("v").alias("_a"))
    b = right.select(F.col("i").alias("_k"), F.col("j").alias("_j"), F.col("v").alias("_b"))
    products = a.join(b, "_k").select("_i", "_j", (F.col("_a") * F.col("_b")).alias("_p"))
    return products.groupBy(F.col("_i").alias("i"), F.col("_j").alias("j")).agg(F.sum("_p").alias("v"))


def gram(cells: DataFrame) -> DataFrame:
    """``transpose(A) * A``; the join key is A's row index."""
    return multiply(transpose(cells), cells)


def scale_filter(entries: DataFrame, factor: float = 3, limit: float = 10) -> DataFrame:
    """Each entry's value times ``factor``, keeping results strictly above ``limit``."""
    scaled = entries.select("i", "j", (F.col("v") * F.lit(factor)).alias("scaled"))
    return scaled.where(F.col("scaled") > F.lit(limit))


def scaled_sum(entries: DataFrame, factor: float = 3) -> DataFrame:
    """Sum of every entry's value times ``factor``."""
    return entries.agg(F.coalesce(F.sum(F.col("v") * F.lit(factor)), F.lit(0.0)).alias("total"))


def feature_rows_shape(rows: DataFrame) -> DataFrame:
    """Row count and column count of a dense row matrix."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.max(F.size("features")), F.lit(0)).cast("int").alias("n_cols"),
    )


def indexed_row_cells(rows: DataFrame) -> DataFrame:
    """Non-zero cells of dense rows indexed by ``row_id``: ``i, j, v``."""
    cells = rows.select(F.col("row_id").alias("i"), F.posexplode("features").alias("j", "v"))
    return cells.where(F.col("v") != 0).select("i", F.col("j").cast("int").alias("j"), "v")
