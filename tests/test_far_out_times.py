"""Click reports on a log with times that no timestamp can hold, as one file and as a folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import clicks, stream
from tessera.sources.bans import BAN_TABLE_SCHEMA
from tessera.sources.clicklog import LOG_SCHEMA

START = 1_711_620_000_000
REPORTS = [
    clicks.detect_blacklist,
    clicks.blacklist_feedback,
    clicks.daily_city_ad_clicks,
    clicks.top_ads_per_province,
    clicks.heavy_users_window,
    clicks.latest_heavy_users,
    clicks.sliding_ad_clicks,
    clicks.sliding_click_counts,
    clicks.daily_province_clicks,
    clicks.click_filter_outcomes,
    clicks.arrival_delay_profile,
]


def write_log(spark, folder, far_out: bool) -> str:
    """A made-up log: one user who gets banned, and on request nanoseconds and the two extremes."""
    times = [(START + n * 100, "Zhejiang", 1) for n in range(150)] + [(START + 60_000, "Zhejiang", 1)]
    if far_out:
        times += [(START * 1_000_000, "Odd", 2), (2**63 - 1, "Odd", 3), (-(2**63), "Odd", 4)]
    arrival = dt.datetime(2024, 3, 28, 12)
    rows = [(0, n, arrival, None, f"{ms} {province} City {user} 5") for n, (ms, province, user) in enumerate(times)]
    spark.createDataFrame(rows, LOG_SCHEMA).repartition(2).write.parquet(os.path.join(folder, "ad_log_lines.parquet"))
    spark.createDataFrame([], BAN_TABLE_SCHEMA).write.parquet(os.path.join(folder, "black_users.parquet"))
    return folder


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    return [write_log(spark, str(tmp_path_factory.mktemp("log")), far_out) for far_out in (False, True)]


def texts(rows) -> set[str]:
    """Rows as text, since Python has no date as late as Spark's last."""
    return set(map(str, rows.select([F.col(name).cast("string") for name in rows.columns]).collect()))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_survive_and_keep_all_other_rows(spark, logs, report):
    usual, odd = (texts(report(spark, folder)) for folder in logs)
    if report is not clicks.latest_heavy_users:  # the newest window follows the latest click
        assert usual <= odd


def test_the_stream_reads_a_folder_table_with_such_times(spark, logs):
    totals = stream.running_click_totals(spark, logs[1])
    assert texts(totals) == texts(clicks.daily_city_ad_clicks(spark, logs[1]))
    assert totals.where(F.col("province") == "Odd").agg(F.sum("clicks")).first()[0] == 3
    assert stream.click_stream_source(spark, logs[1]).count() == 154


def test_distant_times_share_no_window(spark, tmp_path):
    """Made-up clicks an hour apart, written in nanoseconds, are neither a burst nor heavy use."""
    start = START * 1_000_000
    rows = [(0, n, None, None, f"{start + n * 3_600_000_000_000} Odd City 7 5") for n in range(101)]
    # A real burst at such a time is one, and takes only the clicks after it.
    rows += [(1, n, None, None, f"{start + n} Odd City 8 5") for n in range(101)]
    rows += [(1, 101, None, None, f"{start - 10**9} Odd City 8 5"), (1, 102, None, None, f"{start + 10**9} Odd City 8 5")]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(tmp_path / "ad_log_lines.parquet"))
    spark.createDataFrame([], BAN_TABLE_SCHEMA).write.parquet(str(tmp_path / "black_users.parquet"))
    folder = str(tmp_path)
    job = stream.click_job(spark, folder)
    for banned in (clicks.detect_blacklist(spark, folder), job.current_bans(), job.bans(), stream.blacklist_sink(spark, folder)):
        assert [row.user_id for row in banned.select("user_id").collect()] == [8]
    for accepted in (clicks.blacklist_feedback(spark, folder), job.accepted_clicks()):
        assert {row.user_id: row["count"] for row in accepted.groupBy("user_id").count().collect()} == {7: 101, 8: 102}
    for heavy in (clicks.heavy_users_window(spark, folder), job.heavy_users()):
        assert {row.user_id for row in heavy.select("user_id").collect()} == {8}
