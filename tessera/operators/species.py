"""Telling the species of a measured plant, learnt from the measurements that name theirs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranks import with_rows_below

# One in so many different measurements is held out.
HELD_OUT = 5


def with_held_out(measures: DataFrame) -> DataFrame:
    """Add ``held_out``: true for every fifth different ``features``, in the order of their hashes."""
    # Adding zero makes 0.0 of -0.0, which is equal but has another hash.
    hashed = F.xxhash64(F.transform("features", lambda value: value + F.lit(0.0)))
    marked = measures.withColumn("hash", hashed)
    ranked = with_rows_below(marked.select("hash").distinct(), "hash", "place")
    chosen = ranked.select("hash", (F.col("place") % HELD_OUT == 0).alias("held_out"))
    return marked.join(chosen, "hash").drop("hash")


def predicted_species(measures: DataFrame) -> DataFrame:
    """Every row of ``measures`` (features, species) with ``held_out`` and the ``predicted`` species.

    A multinomial logistic regression learns from rows that have a species and
    finite features and are not held out. Without any such row, nothing is
    predicted. Rows without a species are named like all others.
    """
    rows = with_held_out(measures).withColumn("vector", array_to_vector("features"))
    finite = F.forall("features", lambda value: F.abs(value) < F.lit(float("inf")))
    known = rows.where(~F.col("held_out") & F.col("species").isNotNull() & finite).select("vector", "species")
    if known.isEmpty():
        return rows.select("features", "species", "held_out", F.lit(None).cast("string").alias("predicted"))
    names = StringIndexer(inputCol="species", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    model = LogisticRegression(featuresCol="vector", regParam=1e-4).fit(names.transform(known))
    species = F.get(F.array(*map(F.lit, names.labels)), F.col("prediction").cast("int"))
    return model.transform(rows).select("features", "species", "held_out", species.alias("predicted"))
