"""Relational tables over JDBC: parallel range reads and batched writes.

Connection settings (URL, user, password, driver class) always come from the
caller as a ``properties`` dict; nothing here names a database.

* ``read_in_ranges`` splits the read into ``num_partitions`` ranges of one
  numeric column, so every executor pulls its own slice. The bounds come from
  one ``MIN``/``MAX`` query run by the database; rows outside them, and rows
  whose column is NULL, still land in the first or last range, so every row
  is read exactly once whatever the number of ranges.
* ``append`` and ``overwrite`` use Spark's batched JDBC writer; ``overwrite``
  truncates instead of dropping, so the table keeps its definition.
* ``snapshot_writer`` returns a ``foreachBatch``-style callable that appends a
  micro-batch's rows tagged with the batch id. The JDBC writer cannot delete,
  so a replayed batch appends an identical copy; readers take one copy per
  ``(batch_id, key)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 10_000


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]
) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    values = {k.lower(): v for k, v in row.asDict().items()} if row is not None else {}
    lo, hi = values.get("lo"), values.get("hi")
    return (None, None) if lo is None else (int(lo), int(hi))


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    fetch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel ranges of ``column``."""
    options = {**properties, "fetchsize": str(fetch_size)}
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None or lo == hi:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=options,
    )


def append(
    rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = DEFAULT_BATCH_SIZE
) -> None:
    """Append ``rows`` with batched inserts, one connection per write partition."""
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def overwrite(
    rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = DEFAULT_BATCH_SIZE
) -> None:
    """Replace the table's rows, keeping its definition (truncate, then insert)."""
    (
        rows.write.option("batchsize", batch_size)
        .option("truncate", "true")
        .jdbc(url, table, mode="overwrite", properties=properties)
    )


def snapshot_writer(
    url: str, table: str, properties: dict[str, str], batch_column: str = "batch_id"
) -> Callable[[DataFrame, int], None]:
    """A ``(rows, batch_id)`` callable appending the rows tagged with the batch id."""

    def write(rows: DataFrame, batch_id: int) -> None:
        append(rows.withColumn(batch_column, F.lit(batch_id).cast("long")), url, table, properties)

    return write


def overwrite_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``(rows, batch_id)`` callable replacing the table with the rows."""

    def write(rows: DataFrame, batch_id: int) -> None:
        overwrite(rows, url, table, properties)

    return write


def append_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``(rows, batch_id)`` callable appending the rows."""

    def write(rows: DataFrame, batch_id: int) -> None:
        append(rows, url, table, properties)

    return write
