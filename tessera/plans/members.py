"""Reports on members and on what their clicks lead to, over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import attribution, members, people
from tessera.operators.timeline import distinct_orders, normalize_event_times
from tessera.plans.clicks import blacklist_feedback
from tessera.session import use_utc
from tessera.sources.tables import read_table

ORDERS_AS_OF = dt.date(2024, 3, 31)
TAGS = ["mobile_valid", "login_3m", "order_12m"]


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return distinct_orders(read_table(spark, data_dir, "member_orders", "order_id", "member_id", *columns))


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: clicks, users, and the orders of buyers who clicked it last before ordering."""
    timed, _ = normalize_event_times(_orders(spark, data_dir, "order_time", "amount"))
    orders = timed.where(F.col("member_id").isNotNull()).select(
        "order_id", "member_id", F.col("order_time_ms").alias("order_ms"), "amount"
    )
    return attribution.ad_order_attribution(blacklist_feedback(spark, data_dir), orders)


def similar_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ad the ten ads whose clickers overlap most with its own."""
    return attribution.similar_ads(blacklist_feedback(spark, data_dir))


def member_rfm_scores(spark: SparkSession, data_dir: str, as_of: str | dt.date = ORDERS_AS_OF) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they ordered."""
    return members.member_rfm_scores(_orders(spark, data_dir, "order_date", "amount"), as_of)


def order_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by the month of their first order, and how many of them order again in later months."""
    return members.order_cohort_retention(_orders(spark, data_dir, "order_date", "amount"))


def tag_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who kept, changed, gained or lost each tag value from one published day to the next."""
    return members.tag_change_report(read_table(spark, data_dir, "member_tags", "member_id", "dt", *TAGS), TAGS)


def linked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose accounts belong to one person, as far as shared mobiles and emails tell."""
    return people.linked_members(read_table(spark, data_dir, "member_profile", "member_id", "mobile", "email"))
