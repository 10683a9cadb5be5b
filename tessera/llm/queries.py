"""Jobs over a folder of tables: one function ``(spark, data_dir) -> DataFrame`` per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, token_files
from tessera.llm.grid_join import near_duplicate_vectors
from tessera.llm.language import identify, training_samples
from tessera.llm.line_runs import drop_common_lines
from tessera.llm.multi_index import nearest_vectors
from tessera.llm.order_minhash import near_duplicates
from tessera.llm.secret_ledger import ACCESS_KEY, ASSIGNED, LONG_HEX, secrets_found
from tessera.llm.source_mix import mix, word_count
from tessera.llm.url_rules import ALLOW, BLOCK, SiteRule, common_rules, judge_urls
from tessera.llm.warc import archived_pages
from tessera.session import new_work_path

SOURCE_WEIGHTS = [3, 1, 2]
SITE_RULES = (
    SiteRule(ALLOW, "org/"),
    SiteRule(BLOCK, "example.org/es/"),
    SiteRule(BLOCK, "example.org/en/1"),
    SiteRule(ALLOW, "com/fr/"),
    SiteRule(BLOCK, "com/de/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A quarter of all documents, never learnt from, so that predictions can be tested."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, repeated payloads once, and list what the archives hold."""
    return archived_pages(spark, read(spark, data_dir, "pages"), new_work_path(spark, "warc"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and the one to keep of each class."""
    return near_duplicates(read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of one and a half times the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def token_file_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and list where each begins and its checksum."""
    folder = new_work_path(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_positions(spark, folder)


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more share, as counts and a hash of what stays."""
    cleaned = drop_common_lines(read(spark, data_dir, "documents"), new_work_path(spark, "line-runs"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    samples = training_samples(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify("text", samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.9)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return hashes of both."""
    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read(spark, data_dir, "documents")
    coded = docs.select("doc_id", byte_bpe.encode_and_decode("text", ranks_file).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be read, and the site rule that says so."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + common_rules()).select("page_id", "host", "path", "rule", "verdict")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each basic kind every document holds, and where all of them are."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets_found(docs, new_work_path(spark, "secret-ledger"))
    basic = [rule.kind for rule in (ASSIGNED, ACCESS_KEY, LONG_HEX)]

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda one: one["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(spans(of_kind(*basic)).cast("binary"), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
    )
