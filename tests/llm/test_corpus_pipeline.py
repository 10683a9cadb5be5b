"""Every stage of the corpus pipeline on made-up documents: what it keeps, and odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "This footer stands at the end of very many pages of the site."
WORDS = {
    "en": "the river runs past old houses while children watch boats and talk about their long summer days".split(),
    "de": "der Fluss zieht an alten Häusern vorbei und die Kinder sehen den Booten zu während sie reden".split(),
}


def text(number: int, lang: str) -> str:
    words = WORDS[lang]
    return " ".join(words[(number * 7 + step * (1 + number % 5)) % len(words)] + "n" * (number % 3 == 0) for step in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text(n, "en" if n % 2 else "de"), "en" if n % 2 else "de", "ab"[n % 3 == 0], 0) for n in range(60)]
    rows = [(n, f"{body}\n{FOOTER}" if n % 4 == 0 else body, *rest) for n, body, *rest in rows]
    rows += [(100, None, None, None, None), (101, "", "en", "a", 0), (102, "12 ½ ²", "en", "a", 5)]
    rows += [(None, text(3, "en"), "en", "a", 0), rows[5], (103, rows[7][1], "en", "b", 0)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def kept(stage, spark, docs) -> Counter:
    result = stage(spark, docs, "")
    assert result.columns == docs.columns
    return Counter(row.doc_id for row in result.collect())


def test_language_stage_drops_only_texts_without_a_letter(spark, docs):
    before = Counter(row.doc_id for row in docs.collect())
    assert before - kept(corpus_pipeline.identified, spark, docs) == Counter([100, 101, 102])


def test_line_stage_leaves_a_shared_line_once(spark, docs):
    result = corpus_pipeline.without_common_lines(spark, docs, "").collect()
    assert [row.doc_id for row in result if FOOTER in row.text] == [56]
    assert {row.doc_id for row in result} == {row.doc_id for row in docs.collect()} - {100, 101}


def test_copy_stage_keeps_one_of_each_group(spark, docs):
    result = kept(corpus_pipeline.without_copies, spark, docs)
    assert result[None] == 0
    assert result[7] + result[103] == 1
    assert result[5] == 2  # one document, given twice


def test_mixing_stage_repeats_rows_of_a_document_alike(spark, docs):
    result = kept(corpus_pipeline.mixed, spark, docs)
    assert result[5] % 2 == 0
    assert max(result.values()) <= 4
    assert not {100, 101} & set(result)


def test_encoding_stage_gives_ids_of_every_row(spark, docs):
    rows = corpus_pipeline.encoded(spark, docs, "").collect()
    assert len(rows) == docs.count()
    assert all(len(row.ids) == row.n_tokens for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables_stay_empty(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
