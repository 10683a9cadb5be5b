"""Tag jobs built on the three tag rules (see ``functions.tags``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, loose_date
from tessera.functions.tags import if_in_months, if_in_months_o, if_null

PROFILE_TEXT_COLUMNS = [
    "nickname",
    "mobile",
    "email",
    "gender",
    "birth_date",
    "register_date",
    "last_login_date",
    "last_order_date",
    "expire_date",
    "city",
]


def stamp_run_date(df: DataFrame, as_of: str | dt.date, column: str = "dt") -> DataFrame:
    """Add, or replace, a constant ``yyyy-MM-dd`` run-date column."""
    return df.withColumn(column, F.lit(as_date(as_of).isoformat()))


def validity_tags(profile: DataFrame, columns: Sequence[str] = PROFILE_TEXT_COLUMNS, key: str = "member_id") -> DataFrame:
    """Per row: the key and ``<column>_valid`` = if_null(column) for each column."""
    return profile.select(key, *[if_null(F.col(c)).alias(f"{c}_valid") for c in columns])


def column_validity_counts(profile: DataFrame, columns: Sequence[str] = PROFILE_TEXT_COLUMNS) -> DataFrame:
    """Present and missing value counts per column, from a single aggregation pass."""
    aggs = []
    for c in columns:
        code = if_null(F.col(c))
        aggs += [F.count_if(code == 1).alias(f"{c}__valid"), F.count_if(code == 2).alias(f"{c}__missing")]
    totals = profile.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__valid").alias("valid_rows"),
                F.col(f"{c}__missing").alias("missing_rows"),
            )
            for c in columns
        ]
    )
    return totals.select(F.inline(rows))


def month_window_tags(
    orders: DataFrame, as_of: str | dt.date, horizons: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Per member: latest order date and whether it lies within each past horizon."""
    members = orders.where(F.col("member_id").isNotNull())
    last = members.groupBy("member_id").agg(F.max(loose_date(F.col("order_date"))).alias("last_order"))
    return last.select(
        "member_id",
        "last_order",
        *[if_in_months(F.col("last_order"), -h, as_of).alias(f"tag_{h}m") for h in horizons],
    )


def month_window_counts(
    orders: DataFrame, as_of: str | dt.date, horizons: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Per member: orders whose date falls within each past horizon (0/1 rule)."""
    members = orders.where(F.col("member_id").isNotNull()).distinct()
    return members.groupBy("member_id").agg(
        *[
            F.sum(if_in_months_o(F.col("order_date"), -h, as_of)).cast("bigint").alias(f"orders_{h}m")
            for h in horizons
        ]
    )


def expiry_window_tags(profile: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per profile row: expiry within the next 1 and 3 months, login within the past month."""
    return profile.select(
        "member_id",
        if_in_months(F.col("expire_date"), 1, as_of).alias("expire_1m"),
        if_in_months(F.col("expire_date"), 3, as_of).alias("expire_3m"),
        if_in_months(F.col("last_login_date"), -1, as_of).alias("login_1m"),
    )
