"""Column statistics of vector columns.

``column_stats`` is one pass of Spark ML's ``Summarizer`` -- a single JVM
aggregate with map-side partial results -- reshaped to one row per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

STAT_METRICS = ["count", "min", "max", "mean", "variance", "normL1", "normL2", "numNonZeros"]


def column_stats(rows: DataFrame, column: str = "features") -> DataFrame:
    """Per dimension d: n, min, max, mean, sample variance (0 for one row), l1, l2, nonzeros."""
    vectors = rows.select(array_to_vector(F.col(column)).alias("_v"))
    summary = vectors.select(Summarizer.metrics(*STAT_METRICS).summary(F.col("_v")).alias("s"))
    arrays = summary.select(
        F.col("s.count").alias("n"),
        *[vector_to_array(F.col(f"s.{m}")).alias(m) for m in STAT_METRICS if m != "count"],
    )
    per_dim = arrays.select(
        "n",
        F.inline(
            F.arrays_zip(
                F.sequence(F.lit(0), F.size("mean") - 1).alias("d"),
                F.col("min"),
                F.col("max"),
                F.col("mean"),
                F.col("variance"),
                F.col("normL1"),
                F.col("normL2"),
                F.col("numNonZeros"),
            )
        ),
    )
    return per_dim.where(F.col("n") > 0).select(
        F.col("d").cast("int").alias("d"),
        F.col("n").cast("bigint").alias("n"),
        "min",
        "max",
        "mean",
        F.coalesce(F.col("variance"), F.lit(0.0)).alias("variance"),
        F.col("normL1").alias("l1"),
        F.col("normL2").alias("l2"),
        F.col("numNonZeros").cast("bigint").alias("nonzeros"),
    )


def approx_column_quantiles(
    rows: DataFrame,
    column: str = "features",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per dimension (rank error at most n / accuracy).

    Values are unpivoted by position and summarised with ``percentile_approx``,
    whose sketches merge map-side, so no dimension's values are ever gathered.
    """
    cells = rows.select(F.posexplode(column).alias("d", "v"))
    sketch = F.percentile_approx("v", list(quantiles), accuracy)
    per_dim = cells.groupBy(F.col("d").cast("int").alias("d")).agg(sketch.alias("_q"))
    return per_dim.select("d", *[F.col("_q")[k].alias(name) for k, name in enumerate(names)])
