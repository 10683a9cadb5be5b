"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from tessera.plans import clicks, clicks_sql, numeric

from .helpers import duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_reach_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = duckdb_rows(data_dir, clicks_sql.EXACT_DAILY_AD_REACH_SQL)
    wanted = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r.date, r.ad_id): (r.clicks, r.users) for r in clicks.approx_daily_ad_reach(spark, data_dir).collect()}
    assert got.keys() == wanted.keys()
    for key, (n_clicks, users) in got.items():
        exact_clicks, exact_users = wanted[key]
        assert n_clicks == exact_clicks
        assert 1 <= users <= n_clicks
        assert abs(users - exact_users) <= max(1, 0.05 * exact_users), (key, users, exact_users)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duckdb_rows(data_dir, "SELECT features FROM dense_rows")
    n = len(rows)
    got = {r.d: r for r in numeric.approx_column_quantiles(spark, data_dir).collect()}
    assert sorted(got) == list(range(8))
    for d in range(8):
        values = sorted(row[0][d] for row in rows)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(got[d], name)
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(values) if v == value]
            assert ranks, (d, name, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (d, name)
