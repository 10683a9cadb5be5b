"""Reports on members: how they buy, whether they come back, how their tags change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, loose_date, strict_date
from tessera.operators.ranks import with_rows_below

SCORES = 5
ABSENT = "absent"


def member_rfm_scores(orders: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per buyer: days since the last order, number of orders, amount, and a score from 1 to 5 for each.

    A score tells the share of buyers who do strictly worse, so equal buyers have
    equal scores. ``orders`` has one row per order with member_id, order_date and
    amount; orders without a member or a date up to ``as_of`` are left out.
    """
    day, today = loose_date(F.col("order_date")), F.lit(as_date(as_of))
    dated = orders.where(F.col("member_id").isNotNull()).withColumn("day", day).where(F.col("day") <= today)
    members = dated.groupBy("member_id").agg(
        F.date_diff(today, F.max("day")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("amount"),
    )
    scored = members.withColumn("recent", -F.col("recency_days"))
    for value, score in (("recent", "r_score"), ("orders", "f_score"), ("amount", "m_score")):
        scored = with_rows_below(scored, value, score)
    size = members.agg(F.count(F.lit(1)).alias("members"))
    share = [(1 + F.floor(SCORES * F.col(name) / F.col("members"))).cast("int").alias(name) for name in ("r_score", "f_score", "m_score")]
    # One row, so the join is no more than a constant.
    return scored.join(F.broadcast(size)).select("member_id", "recency_days", "orders", "amount", *share)


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Members who first ordered in the same month, followed through the months after.

    One row per such month and number of months later with an order: the members of
    the cohort, those who ordered then, their orders and amount. ``orders`` has one
    row per order with member_id, order_date and amount; orders without a member or
    an exact date are left out.
    """
    day = strict_date(F.col("order_date"))
    dated = orders.where(F.col("member_id").isNotNull()).withColumn("day", day).where(F.col("day").isNotNull())
    # Orders are added up per member and month first, so no member has more rows than months.
    months = dated.groupBy("member_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    first = F.min("month").over(Window.partitionBy("member_id"))
    later = month_number(F.col("month")) - month_number(F.col("first"))
    active = months.withColumn("first", first).groupBy("first", later.alias("months_later"))
    cohorts = active.agg(
        F.count(F.lit(1)).alias("active_members"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    members = F.max(F.when(F.col("months_later") == 0, F.col("active_members"))).over(Window.partitionBy("first"))
    return cohorts.select(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        "months_later",
        members.alias("cohort_members"),
        "active_members",
        "orders",
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def tag_change_report(tags: DataFrame, names: list[str]) -> DataFrame:
    """How many members went from which state to which, per tag and pair of consecutive days.

    ``tags`` has member_id, dt and the tag columns ``names``. A state is a tag's
    value as text, 'null', or 'absent' for a member without a row that day. A member
    with several values on a day has each of these states.
    """
    states = tags.unpivot(["member_id", "dt"], [F.col(name).cast("string").alias(name) for name in names], "tag", "state")
    states = states.withColumn("state", F.coalesce("state", F.lit("null"))).distinct()
    # One row per day of the table, a few bytes each.
    days = tags.select("dt").distinct().select(F.col("dt").alias("prev_dt"), F.lead("dt").over(Window.orderBy("dt")).alias("dt"))
    days = days.where(F.col("dt").isNotNull())
    before = states.withColumnsRenamed({"dt": "prev_dt", "state": "from_state"}).join(days, "prev_dt").drop("prev_dt")
    after = states.join(days.select("dt"), "dt").withColumnRenamed("state", "to_state")
    changes = before.join(after, ["dt", "tag", "member_id"], "full")
    counted = changes.groupBy(
        "tag",
        "dt",
        F.coalesce("from_state", F.lit(ABSENT)).alias("from_state"),
        F.coalesce("to_state", F.lit(ABSENT)).alias("to_state"),
    ).agg(F.count(F.lit(1)).alias("members"))
    return counted.join(days, "dt").select("tag", "dt", "prev_dt", "from_state", "to_state", "members")
