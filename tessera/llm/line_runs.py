"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

A batch of documents comes down to one row per line key, with the number of
documents that hold it and the largest of their ids. An anti-join with the runs
of earlier batches leaves the keys not seen before, which become a sorted run of
their own; so each key has its place in a single run. The few keys seen before
are written beside them as recounts, and only these can have become common.
When a level has gathered ``fanout`` runs, they are merged into one of the next
level before another batch comes. A key is thus rewritten only as often as there
are levels, and a new batch never touches the texts of earlier ones.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case.

    Lines of ASCII alone, most of all lines, take the much faster ``lower``.
    """
    bare = F.btrim(line, F.lit(SPACE))
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(folded)


class LineRuns:
    """The runs of one collection, kept under ``folder`` on storage all executors share.

    ``min_chars``: shorter keys (in code points) are never counted nor removed.
    ``min_docs``: a key found in that many documents is common.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_chars: int = 40,
        min_docs: int = 5,
        fanout: int = 3,
    ) -> None:
        self.spark, self.folder = spark, folder
        self.min_chars, self.min_docs, self.fanout = min_chars, min_docs, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def keyed_lines(self, docs: DataFrame) -> DataFrame:
        """One row per long enough line: doc_id, copy (a hash of the text), place, high, low.

        ``high`` and ``low`` are two independent 64-bit hashes of the line key.
        """
        long_enough = F.char_length(F.btrim("line", F.lit(SPACE))) >= self.min_chars
        return (
            docs.select(
                "doc_id", F.xxhash64("text").alias("copy"), F.posexplode(lines_of(F.col("text"))).alias("place", "line")
            )
            .where(long_enough)
            .select("doc_id", "copy", "place", line_key(F.col("line")).alias("key"))
            .select(
                "doc_id",
                "copy",
                "place",
                F.xxhash64("key").alias("high"),
                F.xxhash64(F.lit(1), "key").alias("low"),
            )
        )

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents whose ids no earlier batch held."""
        self._merge_full_levels()
        keys = self.keyed_lines(docs).groupBy("high", "low")
        counted = keys.agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last_doc"))
        if self.written:
            # What this join leaves unmatched is the anti-join; the rest are recounts.
            seen = self._rows().where("not seen").select("high", "low", F.lit(True).alias("seen"))
            counted = counted.join(seen.hint("merge"), ["high", "low"], "left")
            self._write(counted.withColumn("seen", F.col("seen").isNotNull()), 0)
        else:
            self._write(counted.withColumn("seen", F.lit(False)), 0)

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        self.written += 1
        run.sortWithinPartitions("seen", "high", "low").write.partitionBy("seen").parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merge_full_levels(self) -> None:
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.fanout:
                rows = self._rows(self.levels[level]).groupBy("high", "low")
                # A recount stays one unless the key's own place is among the merged runs.
                merged = rows.agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"), F.bool_and("seen").alias("seen"))
                self._write(merged, level + 1)
                self.levels[level] = []
            level += 1

    def _rows(self, paths: list[str] | None = None) -> DataFrame:
        """Rows of the given runs, or of all: keys in their place, and recounts (``seen``)."""
        paths = paths or [path for level in self.levels for path in level]
        rows = self.spark.read.schema("high long, low long, docs long, last_doc long, seen boolean")
        return rows.option("basePath", self.folder).parquet(*paths).drop("level", "run")

    def common(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest id that holds them.

        They are written as a table, so that Spark knows their size when it joins them.
        """
        rows = self._rows()
        again = rows.where("seen").groupBy("high", "low").agg(F.sum("docs").alias("more"), F.max("last_doc").alias("later"))
        held = rows.where("not seen").join(again, ["high", "low"], "left")
        docs = F.col("docs") + F.coalesce("more", F.lit(0))
        path = f"{self.folder}/common={self.written}-{uuid.uuid4().hex[:8]}"
        found = held.where(docs >= self.min_docs).select("high", "low", F.greatest("last_doc", "later").alias("last_doc"))
        found.write.parquet(path)
        return self.spark.read.schema(found.schema).parquet(path)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that the runs show to be common.

        A common line goes from every document but the one with the largest id
        that holds it. Adds ``n_lines`` (before) and ``n_dropped``, replacing
        columns of those names; a text that loses nothing stays as it is, null
        included. Rows without a doc_id lose nothing. Since nearly every line
        stays, the join carries the places of the few that go.
        """
        line, run = self.keyed_lines(docs).alias("line"), self.common().alias("run")
        gone = (
            line.join(
                run,
                (F.col("line.high") == F.col("run.high"))
                & (F.col("line.low") == F.col("run.low"))
                & (F.col("line.doc_id") < F.col("run.last_doc")),
                "left_semi",
            )
            .groupBy(F.col("doc_id").alias("gone_doc"), F.col("copy").alias("gone_copy"))
            .agg(F.collect_set("place").alias("gone_places"))
        )
        lines = lines_of(F.col("text"))
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        kept = F.transform(F.array_except(places, F.col("gone_places")), lambda place: F.get(lines, place))
        joined = docs.join(
            gone.hint("shuffle_hash"),
            (docs["doc_id"] == F.col("gone_doc")) & (F.xxhash64(docs["text"]) == F.col("gone_copy")),
            "left",
        )
        return joined.withColumns(
            {
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.coalesce(F.size("gone_places"), F.lit(0)).cast("long"),
                "text": F.when(F.col("gone_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            }
        ).drop("gone_doc", "gone_copy", "gone_places")


def drop_common_lines(docs: DataFrame, folder: str, batches: int = 3, **rules: int) -> DataFrame:
    """Clean a whole table: add it to new runs in batches by doc_id, then apply them.

    ``rules`` are those of ``LineRuns``. See ``LineRuns.clean`` for the result.
    """
    runs = LineRuns(docs.sparkSession, folder, **rules)
    shares = [share / batches for share in range(1, batches)]
    bounds = docs.select("doc_id").approxQuantile("doc_id", shares, 0.01) if shares else []
    doc = F.col("doc_id")
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        after = F.lit(True) if low is None else doc > int(low)
        until = F.lit(True) if high is None else doc <= int(high)
        runs.add(docs.where(after & until))
    return runs.clean(docs)
