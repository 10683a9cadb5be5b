"""Attribution, similarity and ranks against plain versions, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from tessera.operators import attribution
from tessera.operators.ranks import with_rows_below

HOUR = 3_600_000


def test_orders_go_to_the_last_ad_clicked(spark):
    """One user clicks all day, others rarely; many clicks share a millisecond, some times are negative."""
    draw = random.Random(3)
    clicks = [(1, draw.randrange(-2 * HOUR, 30 * HOUR, 60_000), draw.randrange(9)) for _ in range(900)]
    clicks += [(user, draw.randrange(0, 40 * HOUR), draw.randrange(9)) for user in range(2, 8) for _ in range(user - 2)]
    orders = [(n, draw.randrange(1, 9), draw.choice([t for _, t, _ in clicks] + [45 * HOUR]), float(n)) for n in range(300)]
    credited = {}
    for order, member, placed, _ in orders:
        before = [(-ms, ad) for user, ms, ad in clicks if user == member and ms <= placed]
        if before:
            credited[order] = min(before)[1]
    clicked = spark.createDataFrame(clicks, "user_id long, ts_ms long, ad_id long")
    placed = spark.createDataFrame(orders, "order_id long, member_id long, order_ms long, amount double")
    found = attribution.last_ad_before(clicked, placed).collect()
    assert {row.order_id: row.ad_id for row in found} == credited
    assert len(found) == len(credited)

    report = {row.ad_id: row for row in attribution.ad_order_attribution(clicked, placed).collect()}
    assert {ad: row.orders for ad, row in report.items() if row.orders} == Counter(credited.values())
    assert sum(row.amount for row in report.values()) == sum(amount for order, _, _, amount in orders if order in credited)


def test_similar_ads_do_not_depend_on_slices(spark, monkeypatch):
    draw = random.Random(5)
    clicks = [(0, ad) for ad in range(60)] + [(user, draw.randrange(60)) for user in range(1, 90) for _ in range(6)]
    rows = spark.createDataFrame(clicks * 2, "user_id long, ad_id long")
    whole = sorted(attribution.similar_ads(rows, most=5).collect())
    monkeypatch.setattr(attribution, "ADS_PER_SLICE", 7)
    assert sorted(attribution.similar_ads(rows, most=5).collect()) == whole
    users = {ad: {user for user, clicked in clicks if clicked == ad} for ad in range(60)}
    for row in whole:
        one, other = users[row.ad_id], users[row.similar_ad_id]
        assert (row.shared_users, row.similarity) == (len(one & other), len(one & other) / len(one | other))
    assert len(whole) == 300


def test_rows_below_counts_ties_once_and_keeps_nulls(spark):
    draw = random.Random(7)
    values = [draw.choice([None, 5.0, 5.0, draw.gauss(0, 1e6), draw.randrange(40) / 4]) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, value double")
    known = sorted(value for value in values if value is not None)
    for ranges in (1, 50):
        found = with_rows_below(rows, "value", "below", ranges).collect()
        assert len(found) == len(values)
        assert all(row.below == (None if row.value is None else known.index(row.value)) for row in found)
    assert with_rows_below(rows.limit(0), "value", "below").count() == 0
