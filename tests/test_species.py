"""The species classifier: what is held out, and how often it is right there."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tessera.operators.species import predicted_species
from tessera.plans import numeric

SCHEMA = "features array<double>, species string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_it_errs_no_more_than_the_nearest_mean(spark, request, folder):
    rows = numeric.species_prediction(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == numeric.csv_feature_scan(spark, request.getfixturevalue(folder)).count()
    decided = {tuple(row.features): (row.held_out, row.predicted) for row in rows}
    assert all(decided[tuple(row.features)] == (row.held_out, row.predicted) for row in rows)
    assert 0.1 <= sum(held_out for held_out, _ in decided.values()) / len(decided) <= 0.3
    known = {row.species for row in rows if row.species}
    assert {row.predicted for row in rows} <= known

    learnt = [row for row in rows if row.species and not row.held_out]
    sizes = Counter(row.species for row in learnt)
    means = {name: [sum(r.features[k] for r in learnt if r.species == name) / sizes[name] for k in range(4)] for name in sizes}
    held_out = [row for row in rows if row.species and row.held_out]
    nearest = [min(means, key=lambda name: math.dist(means[name], row.features)) for row in held_out]
    wrong = sum(row.predicted != row.species for row in held_out)
    wrong_by_mean = sum(guess != row.species for guess, row in zip(nearest, held_out, strict=True))
    assert wrong <= wrong_by_mean + max(2, 0.05 * len(held_out))


def test_without_names_nothing_is_predicted(spark):
    rows = spark.createDataFrame([([1.0, 2.0], None), ([math.inf, 0.0], "fern")], SCHEMA)
    assert {row.predicted for row in predicted_species(rows).collect()} == {None}


def test_one_species_and_odd_values(spark):
    """Made-up measurements; equal ones, -0.0 and 0.0 included, are held out together."""
    rows = [([float(n), 0.0], "fern") for n in range(20)] + [([float(n), -0.0], None) for n in range(20)] + [([math.inf, 1.0], None)]
    found = predicted_species(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 41
    assert {row.predicted for row in found} == {"fern"}
    assert len({(row.features[0], row.held_out) for row in found}) == 21
