"""Joins against lookup tables (ban lists, per-user ban times).

The join strategy is left to adaptive execution: a lookup side is broadcast
only when its measured size, after its stage has run, is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join stays a
shuffle join, where adaptive execution splits a hot key's partition (skew
join) so a single heavy user cannot stall one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is absent from ``listed`` (a left anti join).

    Only presence matters: repeated or null-valued lookup rows change nothing.
    """
    keys = listed.select(key).where(F.col(key).isNotNull()).distinct()
    return rows.join(keys, key, "left_anti").select(*rows.columns)


def attach_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup`` (one row per key) onto ``rows``."""
    return rows.join(lookup, key, "left")
