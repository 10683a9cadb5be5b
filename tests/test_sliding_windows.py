"""Pane-based sliding counts equal a brute-force count over every window.

Random clicks (made up for the test) are counted with ``sliding_counts`` and,
independently, by listing for each click every window ``[start, start + length)``
with ``start`` a multiple of the slide that contains it.
"""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.windows import sliding_counts, window_groups


def brute_force(rows, length_s, slide_s):
    counts = collections.Counter()
    for key, ts_ms in rows:
        ts_us = ts_ms * 1000
        length_us, slide_us = length_s * 1_000_000, slide_s * 1_000_000
        start = (ts_us // slide_us) * slide_us
        while start > ts_us - length_us:
            counts[(key, start)] += 1
            start -= slide_us
    return counts


@pytest.mark.parametrize("length_s, slide_s", [(300, 30), (600, 60), (50, 20), (45, 45), (7, 3)])
def test_sliding_counts_match_brute_force(spark, length_s, slide_s):
    rng = random.Random(length_s * 1000 + slide_s)
    base = 1_711_584_000_000
    rows = [(rng.choice([1, 2, 3, None]), base + rng.randrange(-5_000, 900_000)) for _ in range(400)]
    rows += [(7, -1_000), (7, 0), (7, 59_999)]  # around the epoch, including a negative time
    df = spark.createDataFrame(rows, "user_id bigint, ts_ms bigint")
    got = sliding_counts(df, ["user_id"], F.col("ts_ms"), length_s, slide_s)
    result = {
        (r.user_id, r.start_us): r.clicks
        for r in got.select("user_id", F.unix_micros("window_start").alias("start_us"), "clicks").collect()
    }
    assert result == dict(brute_force(rows, length_s, slide_s))
    ends = got.select((F.unix_micros("window_end") - F.unix_micros("window_start")).alias("d")).distinct().collect()
    assert [r.d for r in ends] == [length_s * 1_000_000]


def test_clicks_are_not_copied_into_each_window(spark):
    panes = spark.createDataFrame([(user, 7 * user, 2) for user in range(50)], "user_id long, pane long, n long")
    groups, size = window_groups(panes, ["user_id"], length=10)
    rows = groups.collect()
    assert size == 10 and len(rows) <= 2 * 50
    assert sum(row[f"w{place}"] or 0 for row in rows for place in range(size)) == 10 * 2 * 50
