"""Laws that tie the click reports together, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import clicks


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_outcomes_add_up(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    outcomes = clicks.click_filter_outcomes(spark, data_dir)
    bad = outcomes.where(
        F.col("clicks") != F.col("stored_ban_clicks") + F.col("new_ban_clicks") + F.col("accepted_clicks")
    )
    assert bad.count() == 0
    assert _total(outcomes, "accepted_clicks") == clicks.blacklist_feedback(spark, data_dir).count()
    assert _total(outcomes, "clicks") == clicks.parse_click_log(spark, data_dir).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_province_totals_preserve_city_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    city = clicks.daily_city_ad_clicks(spark, data_dir)
    province = clicks.daily_province_ad_clicks(spark, data_dir)
    assert _total(city, "clicks") == _total(province, "clicks")
    assert _total(city, "clicks") == clicks.blacklist_feedback(spark, data_dir).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sliding_ad_clicks_count_each_click_ten_times(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    per_ad = clicks.sliding_ad_clicks(spark, data_dir).groupBy("ad_id").agg(F.sum("clicks").alias("w"))
    accepted = clicks.blacklist_feedback(spark, data_dir).groupBy("ad_id").count()
    joined = per_ad.join(accepted, "ad_id", "full")
    assert joined.where(F.col("w").isNull() | (F.col("w") != F.col("count") * 10)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_arrival_buckets_add_up(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = clicks.arrival_delay_profile(spark, data_dir)
    parts = F.col("early") + F.col("within_1m") + F.col("within_1h") + F.col("within_24h") + F.col("later")
    assert profile.where(F.col("clicks") != parts).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_heavy_users_is_the_newest_window(spark, request, folder):
    import datetime as dt

    data_dir = request.getfixturevalue(folder)
    latest_ms = clicks.blacklist_feedback(spark, data_dir).agg(F.max("ts_ms")).first()[0]
    end = dt.datetime.fromtimestamp((latest_ms // 60_000 + 1) * 60, dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    wanted = sorted(tuple(r) for r in clicks.heavy_users_window(spark, data_dir).where(F.col("timestr") == end).collect())
    assert sorted(tuple(r) for r in clicks.latest_heavy_users(spark, data_dir).collect()) == wanted


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ban_impact_agrees_with_accepted_clicks_and_outcomes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    impact = clicks.ban_impact(spark, data_dir)
    banned = impact.select("user_id")
    accepted_of_banned = clicks.blacklist_feedback(spark, data_dir).join(banned, "user_id", "left_semi").count()
    assert _total(impact, "kept_clicks") == accepted_of_banned
    assert _total(impact, "removed_clicks") == _total(clicks.click_filter_outcomes(spark, data_dir), "new_ban_clicks")
    assert impact.where(F.col("kept_clicks") < F.col("window_clicks")).count() == 0
