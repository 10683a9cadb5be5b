"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their own columns; the last one returns token ids.

Documents are known by their doc_id. Rows without one pass the first two stages
as any other and go in the third, which could not tell them apart. Rows that
share a doc_id are treated alike: they stay, go and are repeated together. Null
and empty texts have no language and go in the first stage. An empty table stays
empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe
from tessera.llm.language import UNKNOWN, identify, training_samples
from tessera.llm.line_runs import drop_common_lines
from tessera.llm.order_minhash import near_duplicates
from tessera.llm.queries import SOURCE_WEIGHTS, held_out, tokenizer_file
from tessera.llm.source_mix import mix, word_count
from tessera.session import new_work_path


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; ``lang`` becomes the language found."""
    samples = training_samples(docs.where(~held_out()))
    found = docs.withColumn("lang", identify("text", samples)["lang"])
    return found.where(F.col("lang") != UNKNOWN).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents of which nothing is left."""
    cleaned = drop_common_lines(docs, new_work_path(spark, "line-runs"))
    cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.where(F.length(F.btrim("text")) > 0).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    copies = mix(sizes, SOURCE_WEIGHTS).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return docs.join(copies, "doc_id").withColumn("copy", repeated).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = byte_bpe.encode("text", tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "source", "lang", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("identify language", identified),
    ("drop common lines", without_common_lines),
    ("drop near-duplicates", without_copies),
    ("mix sources", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
