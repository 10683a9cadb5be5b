"""Event-time jobs: time-key rollups, calendar profiles, day comparisons,
and order-time normalisation, ordering and duration statistics.

Keys are written from epoch milliseconds in UTC. Text times are read with
``dates.strict_timestamp``; invalid text is NULL, never an error, and rows
that cannot be timed are set aside rather than skewing the statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.clicklog import representable_ms, utc_day
from tessera.functions.dates import as_date, strict_timestamp

SECOND_KEY = "yyyy-MM-dd HH:mm:ss"
HOUR_KEY = "yyyy-MM-dd_HH"
MINUTE_KEY = "yyyyMMddHHmm"

TIME_PARTS = ["year", "month", "day", "hour", "minute", "second", "millisecond"]


def time_key(epoch_ms: str, pattern: str):
    """Epoch milliseconds written with a datetime pattern (UTC session)."""
    return F.date_format(F.timestamp_millis(representable_ms(F.col(epoch_ms))), pattern)


def time_key_rollup(clicks: DataFrame, pattern: str = SECOND_KEY, key_name: str = "time_key") -> DataFrame:
    """Clicks and distinct users per time key."""
    return clicks.groupBy(time_key("ts_ms", pattern).alias(key_name)).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )


def hourly_rollup(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct users and distinct ads per ``yyyy-MM-dd_HH`` hour and province."""
    return clicks.groupBy(time_key("ts_ms", HOUR_KEY).alias("hour_key"), "province").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("ad_id").alias("ads"),
    )


def minute_rollup(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per ``yyyyMMddHHmm`` minute."""
    return time_key_rollup(clicks, MINUTE_KEY, "minute_key")


def time_part_profile(clicks: DataFrame) -> DataFrame:
    """Click histogram over each calendar part of the click time.

    Each click is unpivoted to seven (part, value) rows and counted; the
    partial aggregate right after the unpivot collapses them map-side, so the
    shuffle carries at most a few hundred distinct keys per task.
    """
    ts = F.timestamp_millis(representable_ms(F.col("ts_ms")))
    parts = clicks.select(
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        F.pmod(F.col("ts_ms"), F.lit(1000)).cast("int").alias("millisecond"),
    )
    long_form = parts.unpivot([], TIME_PARTS, "part", "value")
    return long_form.groupBy("part", "value").agg(F.count(F.lit(1)).alias("clicks"))


def today_vs_yesterday(clicks: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per province: clicks on ``as_of``, on the day before, and the change."""
    today = F.lit(as_date(as_of))
    day = utc_day(F.col("ts_ms"))
    two_days = clicks.where((day == today) | (day == F.date_sub(today, 1)))
    counts = two_days.groupBy("province").agg(
        F.count_if(day == today).alias("today"),
        F.count_if(day == F.date_sub(today, 1)).alias("yesterday"),
    )
    return counts.withColumn("change", F.col("today") - F.col("yesterday"))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; repeated rows of an order are identical copies.

    ``distinct`` runs as a hash aggregate that drops copies map-side, where a
    keep-first de-duplication would sort every row twice.
    """
    return orders.distinct()


def normalize_event_times(orders: DataFrame, column: str = "order_time") -> tuple[DataFrame, DataFrame]:
    """Split orders into (timed, rejected) by whether ``column`` is a valid time.

    Timed rows get ``<column>_ms``, the epoch milliseconds of the UTC time.
    """
    ts = strict_timestamp(F.col(column))
    with_ms = orders.withColumn(f"{column}_ms", F.unix_millis(ts))
    timed = with_ms.where(F.col(f"{column}_ms").isNotNull())
    rejected = with_ms.where(F.col(f"{column}_ms").isNull()).drop(f"{column}_ms")
    return timed, rejected


def event_order_audit(orders: DataFrame, group: str = "channel") -> DataFrame:
    """Per group: paid after, before or at the same second as placed, or unknown."""
    placed = strict_timestamp(F.col("order_time"))
    paid = strict_timestamp(F.col("pay_time"))
    known = placed.isNotNull() & paid.isNotNull()
    return orders.groupBy(group).agg(
        F.count_if(known & (paid > placed)).alias("paid_after"),
        F.count_if(known & (paid < placed)).alias("paid_before"),
        F.count_if(known & (paid == placed)).alias("paid_same"),
        F.count_if(~known).alias("unknown"),
    )


def elapsed_time_stats(orders: DataFrame, group: str = "province") -> DataFrame:
    """Per group: count, min, max and mean of signed seconds from placing to paying."""
    seconds = F.unix_seconds(strict_timestamp(F.col("pay_time"))) - F.unix_seconds(
        strict_timestamp(F.col("order_time"))
    )
    timed = orders.select(group, seconds.alias("seconds")).where(F.col("seconds").isNotNull())
    return timed.groupBy(group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("avg_seconds"),
    )
