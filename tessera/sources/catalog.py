"""Catalog tables partitioned by a day column.

Published tag tables are catalog tables partitioned by ``dt``. A run replaces
exactly one day with a static-partition ``INSERT OVERWRITE``, which leaves every
other day untouched and empties the day when the new result is empty. Reads
filter on ``dt``, which Spark turns into partition pruning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_partitioned_table(
    spark: SparkSession, table: str, rows: DataFrame, partition_column: str = "dt", location: str | None = None
) -> None:
    """Create ``table`` as a Parquet catalog table partitioned by ``partition_column``."""
    writer = rows.write.format("parquet").partitionBy(partition_column).mode("errorifexists")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def scan_partition(spark: SparkSession, table: str, value: str, partition_column: str = "dt") -> DataFrame:
    """Rows of one partition of a catalog table, read by partition pruning."""
    return spark.table(table).where(F.col(partition_column) == F.lit(value))


def overwrite_partition(
    spark: SparkSession, table: str, rows: DataFrame, value: str, partition_column: str = "dt"
) -> None:
    """Replace partition ``partition_column = value`` of ``table`` with ``rows``.

    Inserts are positional, so the rows are reordered to the table's own
    column order; a ``partition_column`` already in ``rows`` is ignored.
    """
    columns = [f.name for f in spark.table(table).schema.fields if f.name != partition_column]
    view = f"tessera_publish_{uuid.uuid4().hex[:12]}"
    rows.select(*columns).createOrReplaceTempView(view)
    try:
        column_list = ", ".join(f"`{c}`" for c in columns)
        literal = value.replace("'", "''")
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_column}` = '{literal}') "
            f"SELECT {column_list} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
