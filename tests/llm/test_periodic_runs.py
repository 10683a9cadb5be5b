"""Repeated stretches against a search through all periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.periodic_runs import WaveletTree, repeated_runs, runs_in_texts, strongest


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end = at + period
            shorter = (all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(6, 4 * period) and not any(shorter):
                found.append((start, end - start, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_text(draw: random.Random) -> list[bytes]:
    letters = draw.randint(1, 4)
    words = [draw.randint(0, letters) for _ in range(draw.randint(0, 120))]
    for _ in range(draw.randint(0, 3)):
        loop = [draw.randint(0, letters) for _ in range(draw.randint(1, 14))]
        at = draw.randint(0, len(words))
        words[at:at] = (loop * 8)[: draw.randint(0, 7 * len(loop))]
    return [str(word).encode() for word in words]


def test_all_runs_are_found():
    draw = random.Random(4)
    for _ in range(400):
        texts = [looping_text(draw) for _ in range(draw.randint(1, 5))]
        assert runs_in_texts(texts) == [all_runs(text) for text in texts]


def test_very_repetitive_texts():
    fibonacci = [b"a"], [b"a", b"b"]
    while len(fibonacci[1]) < 500:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    texts = [[b"a"] * 100_000, fibonacci[1], [b"x", b"y", b"x"] * 300, []]
    found = runs_in_texts(texts)
    assert found[0] == [(0, 100_000, 1)]
    assert found[1:] == [all_runs(text) for text in texts[1:]]


def test_wavelet_tree_orders_any_slice():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 50, 200)
    tree = WaveletTree(values, 6)
    start = draw.integers(0, 150, 80)
    end = start + draw.integers(1, 50, 80)
    limit, place = draw.integers(0, 50, 80), draw.integers(0, 50, 80) % (end - start)
    slices = [values[a:b] for a, b in zip(start, end, strict=True)]
    assert tree.count_below(start, end, limit).tolist() == [(s < x).sum() for s, x in zip(slices, limit, strict=True)]
    assert tree.in_order(start, end, place).tolist() == [np.sort(s)[k] for s, k in zip(slices, place, strict=True)]


def test_texts_in_a_table(spark):
    """Null and empty texts have no run; of two runs with equally many periods the earlier one is the strongest."""
    texts = ["go " * 6, None, "", " \n", "Once upon a time", "a b a b a b a b x y x y x y x y", "ü ü " * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    found = rows.select("at", repeated_runs("text").alias("found")).select("at", "found.*", strongest("found.runs").alias("best"))
    results = {row["at"]: row for row in found.orderBy("at").collect()}
    assert [tuple(run) for run in results[0].runs] == [(0, 6, 1)]
    assert results[0].collapsed == "go"
    assert [results[at].collapsed for at in (1, 2, 3, 4)] == ["", "", "", "Once upon a time"]
    assert results[4].best is None
    assert results[5].collapsed == "a b x y"
    assert tuple(results[5].best) == (0, 8, 2)
    assert results[6].collapsed == "ü ü"
    assert found.where(F.size("runs") == 0).count() == 4


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(repeated_runs("text")).count() == 0
