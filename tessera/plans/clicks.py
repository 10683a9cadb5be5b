"""Batch click reports over a folder of tables.

Each function reads ``ad_log_lines`` (and ``black_users`` where bans matter)
from ``data_dir`` and returns one report as a DataFrame. The shared prefix --
parse, de-duplicate, drop stored bans, detect new bans, apply them -- is the
same plan in every report, so Spark reuses its shuffles within a query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.operators import clicks as ops
from tessera.session import new_work_path, use_utc
from tessera.sources.clicklog import MESSAGE_KEY, read_log
from tessera.sources.tables import read_table


# What reports on users, and on users and ads, need of a click.
USER_CLICK = [*MESSAGE_KEY, "ts_ms", "user_id"]
USER_AD_CLICK = [*USER_CLICK, "ad_id"]


def _clicks(
    spark: SparkSession, data_dir: str, with_arrival: bool = False, columns: Sequence[str] = ops.CLICK_COLUMNS
) -> DataFrame:
    use_utc(spark)
    extra = ["arrival_ts"] if with_arrival else []
    log = read_log(spark, data_dir, "kafka_partition", "kafka_offset", *extra, "line")
    return ops.parse_click_log(log, with_arrival, columns)


def _stored_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "black_users", "user_id")


def _allowed(
    spark: SparkSession, data_dir: str, with_arrival: bool = False, columns: Sequence[str] = ops.CLICK_COLUMNS
) -> DataFrame:
    return ops.blacklist_filter(_clicks(spark, data_dir, with_arrival, columns), _stored_bans(spark, data_dir))


def _accepted(
    spark: SparkSession, data_dir: str, with_arrival: bool = False, columns: Sequence[str] = ops.CLICK_COLUMNS
) -> DataFrame:
    allowed = _allowed(spark, data_dir, with_arrival, columns)
    return ops.apply_bans(allowed, ops.ban_panes(allowed))


def parse_click_log(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed clicks, one per message; rejected messages are written aside first.

    The rejects go to ``rejects_path`` (a fresh folder under the checkpoint
    folder by default) as Parquet.
    """
    use_utc(spark)
    log = read_log(spark, data_dir, "kafka_partition", "kafka_offset", "line")
    target = rejects_path or new_work_path(spark, "click_log_rejects")
    ops.click_log_rejects(log).write.mode("overwrite").parquet(target)
    return ops.parse_click_log(log)


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid clicks, with the reason."""
    use_utc(spark)
    return ops.click_log_rejects(read_log(spark, data_dir, "kafka_partition", "kafka_offset", "line"))


def blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks minus the users on the stored blacklist."""
    return _allowed(spark, data_dir)


def sliding_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 5-minute windows sliding by 30 seconds."""
    return ops.user_window_counts(_allowed(spark, data_dir, columns=USER_CLICK))


def detect_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users over 100 clicks in some 5-minute window, with their first ban time."""
    return ops.detect_offenders(_allowed(spark, data_dir))


def detect_blacklist_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blacklist rule on consumption time instead of click time."""
    allowed = _allowed(spark, data_dir, with_arrival=True)
    return ops.detect_offenders(allowed, F.unix_millis("arrival_ts"))


def blacklist_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks: stored bans dropped, new bans applied from their ban time."""
    return _accepted(spark, data_dir)


def daily_city_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per date, province, city and ad."""
    return ops.daily_city_ad_clicks(_accepted(spark, data_dir))


def daily_province_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per date, province and ad, from the city totals."""
    return ops.daily_province_ad_clicks(daily_city_ad_clicks(spark, data_dir))


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most clicked ads per date and province over accepted clicks."""
    return ops.top_ads_per_province(daily_province_ad_clicks(spark, data_dir))


def top_ads_without_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily top five with only the stored blacklist applied."""
    city = ops.daily_city_ad_clicks(_allowed(spark, data_dir))
    return ops.top_ads_per_province(ops.daily_province_ad_clicks(city))


def heavy_users_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users over 30 accepted clicks per 10-minute window sliding by a minute."""
    return ops.heavy_users(_accepted(spark, data_dir, columns=USER_CLICK))


def heavy_users_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy users with accepted clicks timed by their message's arrival."""
    accepted = _accepted(spark, data_dir, with_arrival=True, columns=USER_CLICK)
    return ops.heavy_users(accepted, F.unix_millis("arrival_ts"))


def latest_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heavy-user table as the minute-by-minute overwrite leaves it."""
    return ops.latest_window_heavy_users(_accepted(spark, data_dir))


def sliding_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per ad in 10-minute windows sliding by a minute."""
    return ops.sliding_ad_clicks(_accepted(spark, data_dir, columns=USER_AD_CLICK))


def approx_daily_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per date and ad (exact; a sketch is optional)."""
    return ops.approx_daily_ad_reach(_accepted(spark, data_dir, columns=USER_AD_CLICK))


def daily_province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks, users, ads and late arrivals per province, before any blacklist."""
    return ops.daily_province_clicks(_clicks(spark, data_dir, with_arrival=True))


def clicks_on_two_days(spark: SparkSession, data_dir: str, as_of: str | dt.date) -> DataFrame:
    """Parsed clicks of ``as_of`` and the day before (helper of today_vs_yesterday)."""
    day = as_date(as_of)
    start_ms = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return _clicks(spark, data_dir).where(
        (F.col("ts_ms") >= F.lit(start_ms - 86_400_000)) & (F.col("ts_ms") < F.lit(start_ms + 86_400_000))
    )


def click_filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per date and province split into stored-ban, new-ban and accepted."""
    return ops.filter_outcomes(_clicks(spark, data_dir), _stored_bans(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks per date and province by arrival delay bucket."""
    return ops.arrival_delay_profile(_accepted(spark, data_dir, with_arrival=True))


def ban_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per newly banned user: ban time, clicks kept before it, clicks and ads removed after it."""
    allowed = _allowed(spark, data_dir)
    return ops.ban_impact(allowed, ops.ban_panes(allowed))
