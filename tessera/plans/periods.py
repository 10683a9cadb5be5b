"""Period-over-period reports over ``member_orders``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import periods as ops
from tessera.session import use_utc
from tessera.sources.tables import read_table

ORDERS_AS_OF = dt.date(2024, 3, 31)


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "member_orders", "order_id", "order_date", *columns)


def same_day_prior_months(spark: SparkSession, data_dir: str, as_of: str | dt.date = ORDERS_AS_OF) -> DataFrame:
    """Orders and amount on the same day of each of the 13 previous months."""
    return ops.same_day_prior_periods(spark, _orders(spark, data_dir, "amount"), as_of, 1, 13)


def same_day_prior_quarters(spark: SparkSession, data_dir: str, as_of: str | dt.date = ORDERS_AS_OF) -> DataFrame:
    """Orders and amount on the same day of each of the 20 previous quarters."""
    return ops.same_day_prior_periods(spark, _orders(spark, data_dir, "amount"), as_of, 3, 20)


def same_day_prior_years(spark: SparkSession, data_dir: str, as_of: str | dt.date = ORDERS_AS_OF) -> DataFrame:
    """Orders and amount on the same day of each of the 5 previous years."""
    return ops.same_day_prior_periods(spark, _orders(spark, data_dir, "amount"), as_of, 12, 5)


def three_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily amounts beside the same day one, two and three years earlier."""
    return ops.three_year_comparison(_orders(spark, data_dir, "amount"))


def mom_yoy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month and year-on-year daily amounts per province."""
    return ops.mom_yoy_comparison(_orders(spark, data_dir, "amount", "province"))


def month_aligned_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily amounts beside the month-aligned day one month earlier."""
    return ops.month_aligned_comparison(_orders(spark, data_dir, "amount"))


def month_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's date moved one month forward, month ends kept."""
    return ops.month_shift_dates(_orders(spark, data_dir))
