"""Event-time reports over a folder of tables (clicks and member orders)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import timeline as ops
from tessera.plans.clicks import _clicks, clicks_on_two_days
from tessera.session import new_work_path, use_utc
from tessera.sources.tables import read_table

CLICK_AS_OF = dt.date(2024, 3, 31)


def time_key_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per second, keyed ``yyyy-MM-dd HH:mm:ss``."""
    return ops.time_key_rollup(_clicks(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users and ads per hour and province."""
    return ops.hourly_rollup(_clicks(spark, data_dir))


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per minute."""
    return ops.minute_rollup(_clicks(spark, data_dir))


def time_part_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click histogram over year, month, day, hour, minute, second, millisecond."""
    return ops.time_part_profile(_clicks(spark, data_dir))


def today_vs_yesterday(spark: SparkSession, data_dir: str, as_of: str | dt.date = CLICK_AS_OF) -> DataFrame:
    """Each province's clicks on ``as_of`` against the day before."""
    return ops.today_vs_yesterday(clicks_on_two_days(spark, data_dir, as_of), as_of)


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return ops.distinct_orders(read_table(spark, data_dir, "member_orders", "order_id", *columns))


def normalize_event_times(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Orders with a valid order time, in epoch milliseconds; the rest written aside."""
    timed, rejected = ops.normalize_event_times(_orders(spark, data_dir, "order_time"))
    target = rejects_path or new_work_path(spark, "order_time_rejects")
    rejected.write.mode("overwrite").parquet(target)
    return timed.select("order_id", "order_time", "order_time_ms")


def event_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: orders paid after, before or when placed, and untimed ones."""
    return ops.event_order_audit(_orders(spark, data_dir, "order_time", "pay_time", "channel"))


def elapsed_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: statistics of seconds between placing and paying."""
    return ops.elapsed_time_stats(_orders(spark, data_dir, "order_time", "pay_time", "province"))
