"""The stored ban table: ``user_id, clicks`` rows, read every micro-batch, only appended to.

Two stores share one interface (``read()``, ``append(rows)``): a Parquet
folder, and a database table reached over JDBC (read in parallel ranges of
``user_id``). A user may appear several times, with different or NULL counts;
only presence matters to the filters.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import jdbc

BAN_TABLE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("clicks", T.LongType())])


class BanTable(Protocol):
    def read(self) -> DataFrame: ...

    def append(self, rows: DataFrame) -> None: ...


class ParquetBanTable:
    """A ban table kept as a Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(BAN_TABLE_SCHEMA).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select("user_id", "clicks").write.mode("append").parquet(self.path)


class JdbcBanTable:
    """A ban table in a relational database; settings come from the caller."""

    def __init__(
        self, spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 8
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = properties
        self.num_partitions = num_partitions

    def read(self) -> DataFrame:
        rows = jdbc.read_in_ranges(self.spark, self.url, self.table, "user_id", self.properties, self.num_partitions)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in BAN_TABLE_SCHEMA.fields])

    def append(self, rows: DataFrame) -> None:
        jdbc.append(rows.select("user_id", "clicks"), self.url, self.table, self.properties)


def as_ban_table(spark: SparkSession, table: str | BanTable) -> BanTable:
    """A Parquet ban table for a path, or the given table as it is."""
    return ParquetBanTable(spark, table) if isinstance(table, str) else table


def append_new_bans(table: BanTable, bans: DataFrame) -> None:
    """Append ``(user_id, clicks)`` of banned users not yet in the table.

    A user already present is skipped, so appending the same bans again (a
    replayed micro-batch, a rerun) adds nothing.
    """
    stored = table.read().select("user_id")
    table.append(bans.select("user_id", "clicks").join(stored, "user_id", "left_anti"))
