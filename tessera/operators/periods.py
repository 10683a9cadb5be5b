"""Period-over-period jobs: same-day-of-prior-period totals and comparisons.

Orders are first rolled up to one row per day (and group); comparisons then
join that daily table with itself on a shifted date. A day with no orders is
absent from the daily table, so a missing day yields NULL instead of shifting
later comparisons as an offset over a sorted list would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import add_months_py, as_date, shift_month_aligned, strict_date


def prior_period_days(as_of: str | dt.date, step_months: int, periods: int) -> list[dt.date]:
    """Day i (1-based): ``as_of`` minus ``i * step_months`` months (clamped), minus a day."""
    day = as_date(as_of)
    return [add_months_py(day, -step_months * i) - dt.timedelta(days=1) for i in range(1, periods + 1)]


def prior_period_calendar(
    spark: SparkSession, as_of: str | dt.date, step_months: int, periods: int
) -> DataFrame:
    """``i, period_date`` for i = 1..periods, computed by Spark's own month arithmetic."""
    today = F.lit(as_date(as_of))
    i = F.col("id").cast("int")
    return spark.range(1, periods + 1, numPartitions=1).select(
        i.alias("i"),
        F.date_sub(F.add_months(today, -step_months * i), 1).alias("period_date"),
    )


def same_day_prior_periods(
    spark: SparkSession,
    orders: DataFrame,
    as_of: str | dt.date,
    step_months: int,
    periods: int,
) -> DataFrame:
    """Orders and amount on the same day of each of ``periods`` prior periods.

    The day list is passed to the scan as an ``IN`` filter on the raw
    ``order_date`` text, so only matching rows leave the Parquet reader.
    Always one row per period, with 0 when a day had no orders.
    """
    days = [d.isoformat() for d in prior_period_days(as_of, step_months, periods)]
    matching = orders.where(F.col("order_date").isin(days)).distinct()
    daily = matching.groupBy(F.col("order_date").cast("date").alias("period_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    calendar = prior_period_calendar(spark, as_of, step_months, periods)
    joined = calendar.join(daily, "period_date", "left")
    return joined.select(
        "i",
        "period_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )


def daily_amounts(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, day) with orders: ``order_date`` and the non-null amount sum."""
    day = strict_date(F.col("order_date"))
    dated = orders.distinct().where(day.isNotNull())
    return dated.groupBy(*keys, day.alias("order_date")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


def compare_with_shifted(
    daily: DataFrame, keys: Sequence[str], offsets: dict[str, int]
) -> DataFrame:
    """For each named month offset, the amount of the same day that many months away.

    One equi-join for all offsets: each (keys, day) row asks for its shifted
    days, one exploded row per offset (``add_months`` clamps to the month's
    end), the daily table answers through a left join on (keys, shifted day),
    and one aggregation folds the answers back into a column per offset. The
    daily table is small (one row per day and key), so adaptive execution
    broadcasts it; both references to it share one exchange.
    """
    asks = F.array(
        *[F.struct(F.lit(name).alias("name"), F.add_months(F.col("order_date"), months).alias("day"))
          for name, months in offsets.items()]
    )
    wanted = daily.select(*keys, "order_date", "amount", F.explode(asks).alias("_ask")).select(
        *keys, "order_date", "amount", F.col("_ask.name").alias("_name"), F.col("_ask.day").alias("_day")
    )
    other = daily.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("order_date").alias("_other_day"),
        F.col("amount").alias("_other_amount"),
    )
    cond = wanted["_day"] == other["_other_day"]
    for k in keys:
        cond = cond & wanted[k].eqNullSafe(other[f"_{k}"])
    joined = wanted.join(other, cond, "left")
    return joined.groupBy(*keys, "order_date").agg(
        F.max("amount").alias("amount"),
        *[F.max(F.when(F.col("_name") == F.lit(name), F.col("_other_amount"))).alias(name) for name in offsets],
    )


def three_year_comparison(orders: DataFrame) -> DataFrame:
    """Each day's amount beside the same day one, two and three years earlier."""
    daily = daily_amounts(orders)
    offsets = {"amount_1y": -12, "amount_2y": -24, "amount_3y": -36}
    return compare_with_shifted(daily, [], offsets).select("order_date", "amount", *offsets)


def mom_yoy_comparison(orders: DataFrame, group: str = "province") -> DataFrame:
    """Per group and day: amount, the amount a month earlier and a year earlier."""
    daily = daily_amounts(orders, [group])
    offsets = {"prev_month_amount": -1, "prev_year_amount": -12}
    return compare_with_shifted(daily, [group], offsets).select(group, "order_date", "amount", *offsets)


def month_aligned_comparison(orders: DataFrame, months: int = -1) -> DataFrame:
    """Each day's amount beside the amount of its month-aligned day ``months`` away."""
    daily = daily_amounts(orders)
    aligned = daily.withColumn("aligned_date", shift_month_aligned(F.col("order_date"), months))
    other = daily.select(F.col("order_date").alias("aligned_date"), F.col("amount").alias("aligned_amount"))
    return aligned.join(other, "aligned_date", "left").select(
        "order_date", "aligned_date", "amount", "aligned_amount"
    )


def month_shift_dates(orders: DataFrame, months: int = 1) -> DataFrame:
    """Each distinct order with its order date shifted by ``months``, month ends kept."""
    distinct = orders.distinct()
    return distinct.select(
        "order_id",
        "order_date",
        shift_month_aligned(strict_date(F.col("order_date")), months).alias("shifted_date"),
    )
