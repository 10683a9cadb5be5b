"""What clicks lead to: orders credited to ads, and ads compared by who clicked them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.clicks import top_k_per_group
from tessera.operators.windows import pane_number

# A user's clicks are searched hour by hour, so a very busy one is spread over tasks.
SEARCH_SECONDS = 3600
# Ads of one user that meet all of the user's ads in one group.
ADS_PER_SLICE = 200


def last_ad_before(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with the ``ad_id`` its buyer clicked last, at or before ``order_ms``; others are left out.

    An as-of join without pairs: clicks and orders of a user are put in one row
    of events, and each order takes the last ad before it. This is done within
    each hour; an order without a click in its hour takes the last one of the
    latest earlier hour that has any. Of clicks in the same millisecond the
    lowest ad counts.

    ``clicks`` has user_id, ts_ms and ad_id; ``orders`` has member_id, order_ms
    and any columns more.
    """
    buyers = orders.select(F.col("member_id").alias("user_id")).distinct()
    clicked = clicks.join(buyers, "user_id", "left_semi").groupBy("user_id", F.col("ts_ms").alias("ms"))
    clicked = clicked.agg(F.min("ad_id").alias("ad_id")).withColumn("order", F.lit(None))
    placed = orders.select(
        F.col("member_id").alias("user_id"), F.col("order_ms").alias("ms"), F.struct(*orders.columns).alias("order")
    )
    events = clicked.unionByName(placed, allowMissingColumns=True)
    events = events.withColumn("hour", pane_number(F.col("ms"), SEARCH_SECONDS))

    in_hour = Window.partitionBy("user_id", "hour").orderBy("ms", F.col("order").isNotNull())
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = events.withColumn("near", F.last("ad_id", ignorenulls=True).over(so_far)).where(F.col("order").isNotNull())

    hours = events.groupBy("user_id", "hour").agg(F.max_by("ad_id", F.when(F.col("order").isNull(), F.col("ms"))).alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("user_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    credited = near.join(before, ["user_id", "hour"]).select("order.*", F.coalesce("near", "before").alias("ad_id"))
    return credited.where(F.col("ad_id").isNotNull())


def ad_order_attribution(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per clicked ad: its clicks and users, and the orders, buyers and amount credited to it.

    ``orders`` has order_id, member_id, order_ms and amount.
    """
    # Counting per user first keeps the distinct count a plain one, however hot the ad.
    per_user = clicks.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    ads = per_user.groupBy("ad_id").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users"))
    per_buyer = last_ad_before(clicks, orders).groupBy("ad_id", "member_id")
    per_buyer = per_buyer.agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    sales = per_buyer.groupBy("ad_id").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("buyers"), F.sum("amount").alias("amount")
    )
    none = [F.coalesce(name, F.lit(0)).alias(name) for name in ("orders", "buyers")]
    return ads.join(sales, "ad_id", "left").select(
        "ad_id", "clicks", "users", *none, F.coalesce("amount", F.lit(0.0)).alias("amount")
    )


def similar_ads(clicks: DataFrame, most: int = 10) -> DataFrame:
    """For each ad the ``most`` ads whose clickers overlap most with its own.

    Similarity is the number of users who clicked both ads, divided by that of
    users who clicked at least one. Pairs of ads meet through their common users.
    A user of very many ads would make all their pairs in one place; their ads are
    cut into slices, each of which meets all of them, so the pairs are made in as
    many tasks as there are slices.
    """
    clicked = clicks.select("ad_id", "user_id").distinct()
    users = clicked.groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))
    slices = F.ceil(F.count(F.lit(1)) / ADS_PER_SLICE).cast("int")
    sliced = clicked.join(clicked.groupBy("user_id").agg(slices.alias("slices")), "user_id")
    one = sliced.select(
        "user_id", F.col("ad_id").alias("one"), F.pmod(F.xxhash64("ad_id"), F.col("slices")).cast("int").alias("slice")
    )
    every = sliced.select(
        "user_id", F.col("ad_id").alias("other"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    )
    pairs = one.join(every, ["user_id", "slice"]).where(F.col("one") < F.col("other"))
    shared = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared_users"))
    both = shared.select(
        F.explode(F.array(F.struct(F.col("one").alias("ad_id"), F.col("other").alias("similar_ad_id")),
                          F.struct(F.col("other").alias("ad_id"), F.col("one").alias("similar_ad_id")))).alias("pair"),
        "shared_users",
    ).select("pair.*", "shared_users")
    compared = both.join(users, "ad_id").join(
        users.select(F.col("ad_id").alias("similar_ad_id"), F.col("users").alias("similar_users")), "similar_ad_id"
    )
    either = F.col("users") + F.col("similar_users") - F.col("shared_users")
    best = top_k_per_group(
        compared.withColumn("similarity", F.col("shared_users") / either), ["ad_id"], "similarity", "similar_ad_id", most
    )
    return best.select("ad_id", F.col("rank").cast("int"), "similar_ad_id", "shared_users", "similarity")
