"""Parquet stores written once per micro-batch.

Every micro-batch writes folders of its own in ``overwrite`` mode, so a replayed
batch replaces exactly its own rows and never adds a second copy.

``BatchStore`` keeps each batch as a partition ``batch_id=<n>``: a history to be
read by batch. ``MergedStore`` is for state: it merges the folders of several
batches into one, and several of those into one again, so that a reader opens a
few dozen folders however many batches there were. Which folders hold the first
n batches follows from n alone. ``FinishedBatches`` says how many batches there
are: one small file that appears in one step, after everything of a batch is
written, makes all of it visible at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
# A file stream skips files that are much older than the newest it has seen,
# unless it is told that files of any age count.
ANY_AGE = "36500d"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    try:
        spark.read.format("binaryFile").load(path).select("length").limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class BatchStore:
    """A folder of per-batch Parquet partitions with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = schema.fieldNames()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or replace) the rows of batch ``batch_id``."""
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self, batches: int) -> DataFrame:
        """The rows of the first ``batches`` batches, with their ``batch_id``."""
        tagged = T.StructType([*self.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        if not batches:
            return self.spark.createDataFrame([], tagged)
        return self.spark.read.schema(tagged).parquet(self.path).where(F.col(BATCH_COLUMN) < F.lit(batches))

    def one(self, batch_id: int) -> DataFrame:
        """The rows of one batch (none for a negative id); other batches are not even listed."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")


def unmerged(rows: DataFrame) -> DataFrame:
    return rows


class MergedStore:
    """State that grows by a few rows per batch, in ever larger folders.

    ``merge`` shortens the union of several batches without changing what their
    readers make of it, for instance by summing counts. With a ``fanout`` of 8,
    a reader opens at most 7 folders per level, and there is one level more for
    eight times as many batches. Merged folders are not deleted: a reader may
    still be using them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame] = unmerged,
        fanout: int = 8,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.fanout = fanout

    def folder(self, first: int, size: int) -> str:
        return f"{self.path}/batches={size}/first={first}"

    def folders(self, start: int, end: int) -> list[str]:
        """The folders that hold batches ``start`` to ``end`` - 1, the largest that fit first."""
        found = []
        while start < end:
            size = 1
            while start % (size * self.fanout) == 0 and start + size * self.fanout <= end:
                size *= self.fanout
            found.append(self.folder(start, size))
            start += size
        return found

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or replace) the rows of a batch, and merge what it completes."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.folder(batch_id, 1))
        size = self.fanout
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            parts = [self.folder(at, size // self.fanout) for at in range(first, first + size, size // self.fanout)]
            merged = self.merge(self.spark.read.schema(self.schema).parquet(*parts))
            merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.folder(first, size))
            size *= self.fanout

    def read(self, batches: int) -> DataFrame:
        """The rows of the first ``batches`` batches, partly merged."""
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.folders(0, batches))

    def read_one(self, batch_id: int) -> DataFrame:
        """The rows of one batch, as it wrote them."""
        return self.spark.read.schema(self.schema).parquet(self.folder(batch_id, 1))

    def has(self, batch_id: int) -> bool:
        """Whether the rows of a batch are completely written."""
        return path_exists(self.spark, f"{self.folder(batch_id, 1)}/_SUCCESS")


class FinishedBatches:
    """How many batches are completely written, kept in one row.

    Two folders take turns, so while one is being replaced the other still names
    the batch before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def count(self) -> int:
        if not path_exists(self.spark, self.path):
            return 0
        rows = self.spark.read.option("ignoreMissingFiles", True).schema("finished long").parquet(f"{self.path}/*")
        return rows.agg(F.max("finished")).first()[0] or 0

    def add(self, batch_id: int) -> None:
        row = self.spark.range(1).select(F.lit(batch_id + 1).cast("long").alias("finished"))
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{'even' if batch_id % 2 == 0 else 'odd'}")
