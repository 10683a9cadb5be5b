"""Exact ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rows_below(df: DataFrame, value: str, name: str, ranges: int = 200) -> DataFrame:
    """Add ``name``: how many rows have a strictly smaller ``value``.

    Equal values are counted together first, so a common one is no burden. The
    different values are cut into ``ranges`` of about equal size; a value has
    below it the rows of all lower ranges, one number per range, and the smaller
    values of its own range. Rows whose value is null get null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    shares = [place / ranges for place in range(ranges)]
    cuts = counts.agg(F.percentile_approx(F.col(value).cast("double"), shares, 2 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    # The number of cuts that are not above the value; monotone, whatever the rounding of the cuts.
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(value).cast("double"))) if cuts else F.lit(0)
    placed = counts.withColumn("range", place)
    smaller = Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("rows").alias("rows"))
    below = sums.select("range", F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("lower"))
    ranked = placed.withColumn("smaller", F.coalesce(F.sum("rows").over(smaller), F.lit(0))).join(below, "range")
    return df.join(ranked.select(value, (F.col("lower") + F.col("smaller")).alias(name)), value, "left")
