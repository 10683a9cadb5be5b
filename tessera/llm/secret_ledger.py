"""Scanning every version of every text for secrets, each text and rule only once.

A history holds the same content many times: under other paths, in later
versions, in copies. Each text is known by the hash of its content, its blob.
The ledger records which blobs were scanned with which version of which rule,
and what was found. A scan looks only at blobs and rule versions that the ledger
lacks; what it knows is then joined back to every path and version.

The ledger is a Parquet table. Each row states a fact that holds by itself (this
blob, these rules, these findings), so a scan that stops half-way loses nothing
but time, and rows written twice change nothing. It holds places, never secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import settled

LEDGER = "blob string, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
FINDING = pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
# So few new blobs can be sent to every task: with the names of the rules, about 10 MB.
FEW_BLOBS = 30_000


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, from left to right, whose ``group`` has at least ``least`` characters.

    Give a changed rule a new ``version``, and everything is scanned with it again.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    either_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = SecretRule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=6,
    group=2,
    either_case=True,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", least=20)
LONG_HEX = SecretRule("hex", r"[0-9a-f]{24,}")
# Formats that name their issuer or their purpose, so that ordinary text never matches.
MARKED_SECRETS = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{20,}"),
    SecretRule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@[A-Za-z0-9]"),
)
SECRET_RULES = (ASSIGNED, ACCESS_KEY, LONG_HEX, *MARKED_SECRETS)


def blob_of(text: str | Column) -> Column:
    """The address of a text by its content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scanned(text: str | Column, missing: str | Column, rules: tuple[SecretRule, ...]) -> Column:
    """array<struct<rule, start, end>> found in a text by the rules that ``missing`` names."""
    compiled = {rule.name: (rule, re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.either_case)) for rule in rules}

    def matches(text: str, names: list[str]) -> Iterator[dict]:
        for name in names:
            rule, pattern = compiled[name]
            for match in pattern.finditer(text):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    yield {"rule": name, "start": match.start(), "end": match.end()}

    @F.arrow_udf("array<struct<rule: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array, missing: pa.Array) -> pa.Array:
        pairs = zip(texts, missing, strict=True)
        return pa.array([list(matches(text.as_py(), names.as_py())) for text, names in pairs], pa.list_(FINDING))

    return scan(text, missing)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = SECRET_RULES) -> None:
    """Scan what the ledger at ``ledger`` lacks of the texts in ``versions`` (text) and add it.

    Of equal texts one is scanned. A folder that does not exist yet is made.
    """
    spark = versions.sparkSession
    names = [rule.name for rule in rules]
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    known = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .select("blob", F.explode("rules").alias("rule"))
        .where(F.col("rule").isin(names))
        .groupBy("blob")
        .agg(F.collect_set("rule").alias("known"))
    )
    wanted = F.array(*map(F.lit, names))
    missing = F.when(F.col("known").isNull(), wanted).otherwise(F.array_except(wanted, "known")).alias("missing")
    blobs = versions.select(blob_of("text").alias("blob")).distinct()
    unseen = settled(blobs.join(known, "blob", "left").select("blob", missing).where(F.size("missing") > 0))
    texts = versions.select(blob_of("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if unseen.count() <= FEW_BLOBS:
        texts = texts.join(F.broadcast(unseen.select("blob")), "blob", "left_semi")
    # Equal texts meet in each task before they are shuffled, so one with many copies is no burden.
    new = texts.groupBy("blob").agg(F.any_value("text").alias("text")).join(unseen, "blob")
    found = new.select("blob", F.col("missing").alias("rules"), scanned("text", "missing", rules).alias("findings"))
    found.write.mode("append").parquet(ledger)


def secrets_found(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Every row of ``versions`` with ``findings`` instead of its text, after bringing the ledger up to date.

    ``findings`` is an array of structs (start, place, kind, end): characters
    from 0, the end excluded, ordered by start and then by the rules' order,
    whose number is ``place``. It is empty where nothing was found, and replaces
    a column of that name. A null text counts as empty; repeated rows all stay.
    """
    update_ledger(versions, ledger, rules)
    place, kind = F.lit(None).cast("int"), F.lit(None).cast("string")
    for number, rule in enumerate(rules):
        same = F.col("finding.rule") == rule.name
        place, kind = F.when(same, number).otherwise(place), F.when(same, rule.kind).otherwise(kind)
    finding = F.struct(F.col("finding.start").alias("start"), place.alias("place"), kind.alias("kind"), F.col("finding.end").alias("end"))
    by_blob = (
        versions.sparkSession.read.schema(LEDGER)
        .parquet(ledger)
        .select("blob", F.explode("findings").alias("finding"))
        .where(F.col("finding.rule").isin([rule.name for rule in rules]))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(finding)).alias("found"))
    )
    others = [column for column in versions.columns if column.lower() not in ("text", "findings")]
    rows = versions.select(F.struct(*others).alias("row"), blob_of("text").alias("blob"))
    none = F.array().cast(by_blob.schema["found"].dataType)
    return rows.join(by_blob, "blob", "left").select("row.*", F.coalesce("found", none).alias("findings"))
