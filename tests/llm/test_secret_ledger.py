"""The secret ledger: what is scanned, what is not scanned again, and what is reported.

All credentials here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera.llm.secret_ledger import ACCESS_KEY, ASSIGNED, LONG_HEX, SECRET_RULES, secrets_found
from tessera.session import new_work_path

KEY = "AKIA" + "Z7" * 8
HEX = "0123456789abcdef" * 2
SCHEMA = "path string, version int, text string"


@pytest.fixture
def ledger(spark):
    return new_work_path(spark, "ledger")


def kinds(row) -> list[tuple]:
    return [(one.kind, one.start, one.end) for one in row.findings]


def blobs_scanned(spark, ledger) -> dict[str, int]:
    """How often each rule was applied, over all texts."""
    rules = spark.read.parquet(ledger).select(F.explode("rules").alias("rule"))
    return {row.rule: row["count"] for row in rules.groupBy("rule").count().collect()}


def test_each_text_is_scanned_once_and_reported_everywhere(spark, ledger):
    rules = (ASSIGNED, ACCESS_KEY)
    first = [("a", 1, f"id {KEY}"), ("b", 1, f"id {KEY}"), ("a", 2, "clean"), ("c", 1, None), ("c", 1, None)]
    found = secrets_found(spark.createDataFrame(first, SCHEMA), ledger, rules).collect()
    assert sorted((row.path, row.version, len(row.findings)) for row in found) == [
        ("a", 1, 1), ("a", 2, 0), ("b", 1, 1), ("c", 1, 0), ("c", 1, 0),
    ]
    assert blobs_scanned(spark, ledger) == {"assign@1": 3, "access@1": 3}

    later = spark.createDataFrame([*first, ("d", 1, "password: swordfish1")], SCHEMA)
    found = {(row.path, row.version): kinds(row) for row in secrets_found(later, ledger, rules).collect()}
    assert found["d", 1] == [("assign", 0, 20)]
    assert found["b", 1] == [("access", 3, 23)]
    assert blobs_scanned(spark, ledger) == {"assign@1": 4, "access@1": 4}

    changed = (replace(ASSIGNED, least=20, version=2), ACCESS_KEY)
    found = {(row.path, row.version): kinds(row) for row in secrets_found(later, ledger, changed).collect()}
    assert found["d", 1] == []
    assert blobs_scanned(spark, ledger) == {"assign@1": 4, "assign@2": 4, "access@1": 4}


def test_what_each_rule_finds(spark, ledger):
    texts = {
        f'API_KEY = "{KEY}"': ["assign", "access"],
        "token: abc": [],
        "secret: token: abcdefgh": [],
        "paſsword = abcdefgh": [],
        f"é{HEX} and {HEX[:23]}": ["hex"],
        "-----BEGIN RSA PRIVATE KEY-----": ["private_key"],
        "ghp_" + "a1B2" * 9: ["code_host_token"],
        "see https://example.org/a:b@c and postgres://me:pa55word@db": ["url_password"],
        "The secret of a good token is its password.": [],
        "": [],
    }
    rows = spark.createDataFrame([(text, 1, text) for text in texts], SCHEMA)
    found = {row.path: [kind for kind, _, _ in kinds(row)] for row in secrets_found(rows, ledger).collect()}
    assert found == texts


def test_clashing_columns_long_texts_and_empty_tables(spark, ledger):
    """Other columns stay whatever their names; one called findings is replaced."""
    text = "word " * 400_000 + HEX
    rows = spark.createDataFrame([("x", "y", "z", text)], "blob string, row string, findings string, text string")
    found = secrets_found(rows, ledger).first()
    assert (found.blob, found["row"], kinds(found)) == ("x", "y", [("hex", 2_000_000, 2_000_032)])
    assert secrets_found(rows.limit(0), ledger, (LONG_HEX,)).count() == 0


def test_rules_have_names_of_their_own():
    assert len({rule.name for rule in SECRET_RULES}) == len(SECRET_RULES)
