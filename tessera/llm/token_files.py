"""Token ids in ORC files, ready for stripe-parallel training reads.

Files hold documents in ascending doc_id order, from file to file as well. ORC
stores the ids as run-length encoded integers and keeps, per stripe and per
group of rows, the range of doc_id and a Bloom filter on it, so a reader that
looks for some documents skips almost everything else.
"""

from __future__ import annotations

import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tessera.llm.words import WordByWord, pieces_of

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
# The library's model is called for words beyond these, which costs far more than their memory.
WORDS_KEPT = 500_000
PIECES_KEPT = 200_000
# Written as they are by the byte-level alphabet; the other bytes follow from U+0100 on.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    hidden = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    return {byte: chr(byte) for byte in VISIBLE_BYTES} | {
        byte: chr(256 + place) for place, byte in enumerate(hidden)
    }


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordByWord:
    """Word ids by the tokenizer's own merges, without its costly bookkeeping of offsets."""
    model, alphabet = Tokenizer.from_file(tokenizer_file).model, byte_alphabet()

    @lru_cache(maxsize=PIECES_KEPT)
    def piece_ids(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            spelled = piece.replace(" ", alphabet[0x20])
        else:
            spelled = piece.encode().decode("latin-1").translate(alphabet)
        tokens = model.tokenize(spelled)
        return array("I", [token.id for token in tokens]).tobytes()

    def encode(word: str) -> bytes:
        return b"".join(map(piece_ids, pieces_of(word)))

    return WordByWord(encode, limit=WORDS_KEPT)


def encode(text: str | Column, tokenizer_file: str, end_id: int) -> Column:
    """Ids of a text column by a byte-level tokenizer file, each list closed by ``end_id``."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoder(tokenizer_file).id_lists(texts, np.uint32(end_id).tobytes())

    # Spark repeats deterministic functions wherever their result is used.
    return token_ids.asNondeterministic()(text)


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of each id list, its ids taken as little-endian unsigned 32-bit integers."""
    values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    starts = lists.offsets.to_numpy().tolist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(starts, starts[1:], strict=False)],
        type=pa.int64(),
    )


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode whole texts and write (doc_id, n_tokens, ids) to a new folder of ORC files.

    Null and empty texts become documents that hold only ``end_id``. Rows
    without a doc_id come first. The texts are dealt by ranges of doc_id before
    they are encoded, so the costly step runs once and in every task.
    """
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", encode("text", tokenizer_file, end_id).alias("ids"))
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.options(**ORC_OPTIONS)
        .orc(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_tokens``: doc_id, n_tokens, ids."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(folder)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Only each file's total goes through one task; the running sum inside a file
    is computed file by file.
    """
    file = F.col("_metadata.file_name")
    totals = read_tokens(spark, folder).groupBy(file.alias("file")).agg(
        F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first")
    )
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    before = (
        Window.partitionBy("file").orderBy("doc_id", "crc").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        read_tokens(spark, folder)
        .select(
            file.alias("file"),
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            ids_crc32("ids").alias("crc"),
        )
        .withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .join(offsets, "file")
        .select(
            "doc_id",
            (F.col("offset") + F.col("within")).alias("start"),
            "n_tokens",
            F.col("crc").alias("ids_crc32"),
        )
    )
