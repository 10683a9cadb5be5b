"""Sliding time windows computed from panes.

A window of ``length`` sliding every ``slide`` is a union of panes of
``gcd(length, slide)``. Counting per key and pane first collapses the input
(map-side combine, so a hot key costs nothing extra), and only the much
smaller pane counts are added up to the ``length / pane`` windows they belong
to. The naive form copies every input row into every window it falls in.

Windows are half-open ``[start, start + length)`` with starts at every
multiple of ``slide`` since the epoch, as in ``pyspark.sql.functions.window``.

Times are epoch milliseconds and panes are numbered from the epoch. A log may
hold any 64-bit time, for instance nanoseconds written where milliseconds
belong; whole numbers keep such times apart, where timestamps could not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.clicklog import LATEST_MS


def pane_number(ms: Column, pane_seconds: int) -> Column:
    """The pane of a time, by whole-number arithmetic that no 64-bit time overflows."""
    size = F.lit(pane_seconds * 1000)
    before_epoch = F.when(ms % size < 0, F.lit(1)).otherwise(F.lit(0))
    return (F.call_function("div", ms, size) - before_epoch).cast("bigint")


def pane_time(pane: Column, pane_seconds: int) -> Column:
    """When a pane starts, as a timestamp; beyond the range of timestamps, their first or last moment."""
    size = pane_seconds * 1000
    limit = LATEST_MS // size
    return F.timestamp_millis(F.greatest(F.least(pane, F.lit(limit)), F.lit(-limit)) * F.lit(size))


def pane_counts(df: DataFrame, keys: Sequence[str], ms: Column, pane_seconds: int) -> DataFrame:
    """Rows per key and pane: ``keys..., pane, n``."""
    return df.groupBy(*keys, pane_number(ms, pane_seconds).alias("pane")).agg(F.count(F.lit(1)).alias("n"))


def expand_panes(panes: DataFrame, length: int, slide: int = 1) -> DataFrame:
    """Give each pane row one copy per window containing it; ``window`` is the window's first pane.

    ``length`` and ``slide`` are numbers of panes.
    """
    last = F.col("pane") - F.pmod(F.col("pane"), F.lit(slide))
    copies = F.sequence(F.lit(0), F.lit(math.ceil(length / slide) - 1))
    starts = F.transform(copies, lambda k: last - k.cast("bigint") * F.lit(slide))
    spread = panes.withColumn("window", F.explode(starts))
    if length % slide:
        # Only when the length is not a whole number of slides can the oldest
        # copy fall outside its window. Leaving the always-true filter out
        # otherwise keeps Catalyst from inferring a predicate that would be
        # pushed into the scan and stop plans from sharing the parsed input.
        spread = spread.where(F.col("window") > F.col("pane") - F.lit(length))
    return spread.drop("pane")


def window_groups(panes: DataFrame, keys: Sequence[str], length: int, slide: int = 1) -> tuple[DataFrame, int]:
    """Clicks per key and group of neighbouring windows: ``keys..., group, w0, w1, ...``, and how many windows a group has.

    A group has as many windows as overlap at any time, so a pane lies in two
    groups at most. That takes far less memory than a row for each window.
    Windows without clicks are null. ``length`` and ``slide`` are numbers of panes.
    """
    size = math.ceil(length / slide)
    latest = F.call_function("div", F.col("pane") - F.pmod(F.col("pane"), F.lit(slide)), F.lit(slide)) if slide > 1 else F.col("pane")
    number = latest - F.pmod(latest, F.lit(size))
    earlier = F.pmod(latest, F.lit(size)) < F.lit(size - 1)
    groups = F.when(earlier, F.array(number, number - F.lit(size))).otherwise(F.array(number))
    spread = panes.withColumn("group", F.explode(groups))

    def held(place: int) -> Column:
        start = (F.col("group") + F.lit(place)) * F.lit(slide)
        return (start <= F.col("pane")) & (start > F.col("pane") - F.lit(length))

    sums = [F.sum(F.when(held(place), F.col("n"))).alias(f"w{place}") for place in range(size)]
    return spread.groupBy(*keys, "group").agg(*sums), size


def each_window(groups: DataFrame, keys: Sequence[str], windows: Sequence[Column], slide: int = 1) -> DataFrame:
    """One row per window with clicks: ``keys..., window`` and the fields of its struct in ``windows``."""
    one = groups.select(*keys, "group", F.posexplode(F.array(*windows)).alias("place", "counted"))
    window = ((F.col("group") + F.col("place")) * F.lit(slide)).alias("window")
    return one.where(F.col("counted.clicks") > 0).select(*keys, window, "counted.*")


def window_counts(
    df: DataFrame, keys: Sequence[str], ms: Column, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Rows per key and window holding at least one: ``keys..., window, clicks``; windows in panes."""
    pane = math.gcd(length_seconds, slide_seconds)
    slide = slide_seconds // pane
    groups, size = window_groups(pane_counts(df, keys, ms, pane), keys, length_seconds // pane, slide)
    return each_window(groups, keys, [F.struct(F.col(f"w{place}").alias("clicks")) for place in range(size)], slide)


def sliding_counts(
    df: DataFrame, keys: Sequence[str], ms: Column, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """As ``window_counts``, with ``window_start`` and ``window_end`` as timestamps."""
    pane = math.gcd(length_seconds, slide_seconds)
    return window_counts(df, keys, ms, length_seconds, slide_seconds).select(
        *keys,
        pane_time(F.col("window"), pane).alias("window_start"),
        pane_time(F.col("window") + F.lit(length_seconds // pane), pane).alias("window_end"),
        "clicks",
    )


def windows_above(panes: DataFrame, key: str, length: int, threshold: int) -> DataFrame:
    """Windows of ``length`` panes, sliding by one, that hold more than ``threshold``: key, window, clicks.

    ``panes`` has one row per key and pane, with its count ``n``. All windows
    that hold a pane lie within ``length - 1`` panes of it. Where even that whole
    stretch does not exceed the threshold, no window does, so a running sum
    leaves out nearly all panes before any is copied into its windows.
    """
    around = Window.partitionBy(key).orderBy("pane").rangeBetween(1 - length, length - 1)
    busy = panes.withColumn("around", F.sum("n").over(around)).where(F.col("around") > F.lit(threshold))
    counted = expand_panes(busy.select(key, "pane", "n"), length).groupBy(key, "window")
    return counted.agg(F.sum("n").alias("clicks")).where(F.col("clicks") > F.lit(threshold))


def window_stamp(window_end: Column) -> Column:
    """A window end written ``yyyyMMddHHmmss`` (UTC session)."""
    return F.date_format(window_end, "yyyyMMddHHmmss")
