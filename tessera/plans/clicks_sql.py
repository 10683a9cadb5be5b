"""Reference SQL (DuckDB dialect) for the click reports, used by the tests.

Each constant computes one report directly from the tables ``ad_log_lines``
and ``black_users``, by brute force: every click is expanded into each
window containing it, with no pane pre-aggregation, so the Spark plans are
checked against an independent formulation.
"""

# Parsed clicks (one per message), the stored-ban filter, bans found in the
# data and the accepted clicks, shared by the reports below.
_CLICK_STEPS = r"""
WITH msg AS (
  SELECT kafka_partition, kafka_offset, any_value(arrival_ts) AS arrival_ts, any_value(line) AS line
  FROM ad_log_lines GROUP BY kafka_partition, kafka_offset
),
split AS (SELECT *, string_split(line, ' ') AS p FROM msg),
parsed AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, line, len(p) AS n_fields,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS ts_ms,
    p[2] AS province, p[3] AS city,
    CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ad_id
  FROM split
),
clicks AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, ts_ms, province, city, user_id, ad_id,
         epoch_us(arrival_ts) // 1000 AS arrival_ms
  FROM parsed
  WHERE line IS NOT NULL AND n_fields >= 5
    AND ts_ms IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
),
allowed AS (
  SELECT * FROM clicks
  WHERE user_id NOT IN (SELECT user_id FROM black_users WHERE user_id IS NOT NULL)
),
ban_windows AS (
  SELECT user_id, (floor(ts_ms / 30000)::BIGINT - k) * 30000 AS ws, count(*) AS c
  FROM allowed, range(0, 10) AS t(k) GROUP BY ALL
),
bans AS (
  SELECT user_id, min(ws) + 300000 AS banned_ms, arg_min(c, ws) AS clicks
  FROM ban_windows WHERE c > 100 GROUP BY user_id
),
accepted AS (
  SELECT a.* FROM allowed a LEFT JOIN bans b USING (user_id)
  WHERE b.banned_ms IS NULL OR a.ts_ms < b.banned_ms
)
"""

_CLICK_COLUMNS = "kafka_partition, kafka_offset, ts_ms, province, city, user_id, ad_id"

PARSED_CLICKS_SQL = _CLICK_STEPS + f"SELECT {_CLICK_COLUMNS} FROM clicks"

CLICK_LOG_REJECTS_SQL = (
    _CLICK_STEPS
    + """
SELECT kafka_partition, kafka_offset, line,
  CASE WHEN line IS NULL THEN 'null' WHEN n_fields < 5 THEN 'too_short' ELSE 'bad_number' END AS reason
FROM parsed
WHERE line IS NULL OR n_fields < 5 OR ts_ms IS NULL OR user_id IS NULL OR ad_id IS NULL
"""
)

STORED_BAN_FILTER_SQL = _CLICK_STEPS + f"SELECT {_CLICK_COLUMNS} FROM allowed"

USER_SLIDING_COUNTS_SQL = (
    _CLICK_STEPS
    + """
SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, c AS clicks
FROM ban_windows
"""
)

DETECTED_BANS_SQL = _CLICK_STEPS + "SELECT user_id, epoch_ms(banned_ms) AS banned_at, clicks FROM bans"

DETECTED_BANS_BY_ARRIVAL_SQL = (
    _CLICK_STEPS
    + """,
arrival_windows AS (
  SELECT user_id, (floor(arrival_ms / 30000)::BIGINT - k) * 30000 AS ws, count(*) AS c
  FROM allowed, range(0, 10) AS t(k) GROUP BY ALL
)
SELECT user_id, epoch_ms(min(ws) + 300000) AS banned_at, arg_min(c, ws) AS clicks
FROM arrival_windows WHERE c > 100 GROUP BY user_id
"""
)

ACCEPTED_CLICKS_SQL = _CLICK_STEPS + f"SELECT {_CLICK_COLUMNS} FROM accepted"

_DAILY_CITY = """,
daily_city AS (
  SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date, province, city, ad_id, count(*) AS clicks
  FROM {source} GROUP BY ALL
),
daily_province AS (
  SELECT date, province, ad_id, sum(clicks)::BIGINT AS clicks FROM daily_city GROUP BY ALL
)
"""

DAILY_CITY_AD_CLICKS_SQL = _CLICK_STEPS + _DAILY_CITY.format(source="accepted") + "SELECT * FROM daily_city"

DAILY_PROVINCE_AD_CLICKS_SQL = (
    _CLICK_STEPS + _DAILY_CITY.format(source="accepted") + "SELECT * FROM daily_province"
)

_TOP5 = """
SELECT date, province, ad_id, clicks, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY clicks DESC, ad_id) AS rank
  FROM daily_province
) WHERE rank <= 5
"""

TOP_ADS_PER_PROVINCE_SQL = _CLICK_STEPS + _DAILY_CITY.format(source="accepted") + _TOP5

TOP_ADS_STORED_BANS_ONLY_SQL = _CLICK_STEPS + _DAILY_CITY.format(source="allowed") + _TOP5

_HEAVY = """,
heavy AS (
  SELECT user_id, (floor({t} / 60000)::BIGINT - k) * 60000 AS ws, count(*) AS clicks
  FROM accepted, range(0, 10) AS t(k) GROUP BY ALL
)
SELECT user_id, strftime(epoch_ms(ws + 600000), '%Y%m%d%H%M%S') AS timestr, clicks
FROM heavy WHERE clicks > 30
"""

HEAVY_USERS_SQL = _CLICK_STEPS + _HEAVY.format(t="ts_ms")

HEAVY_USERS_BY_ARRIVAL_SQL = _CLICK_STEPS + _HEAVY.format(t="arrival_ms")

SLIDING_AD_CLICKS_SQL = (
    _CLICK_STEPS
    + """,
ad_windows AS (
  SELECT ad_id, user_id, (floor(ts_ms / 60000)::BIGINT - k) * 60000 AS ws
  FROM accepted, range(0, 10) AS t(k)
)
SELECT ad_id, strftime(epoch_ms(ws + 600000), '%Y%m%d%H%M%S') AS timestr,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_windows GROUP BY ALL
"""
)

DAILY_PROVINCE_ACTIVITY_SQL = (
    _CLICK_STEPS
    + """
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date, province, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads,
       count_if(floor(arrival_ms / 86400000) > floor(ts_ms / 86400000)) AS late
FROM clicks GROUP BY ALL
"""
)

EXACT_DAILY_AD_REACH_SQL = (
    _CLICK_STEPS
    + """
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date, ad_id, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM accepted GROUP BY ALL
"""
)

SECOND_ROLLUP_SQL = (
    _CLICK_STEPS
    + """
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS time_key, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM clicks GROUP BY ALL
"""
)

HOURLY_PROVINCE_ROLLUP_SQL = (
    _CLICK_STEPS
    + """
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d_%H') AS hour_key, province, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads
FROM clicks GROUP BY ALL
"""
)

MINUTE_ROLLUP_SQL = (
    _CLICK_STEPS
    + """
SELECT strftime(epoch_ms(ts_ms), '%Y%m%d%H%M') AS minute_key, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM clicks GROUP BY ALL
"""
)

TIME_PART_HISTOGRAM_SQL = (
    _CLICK_STEPS
    + """,
parts AS (
  SELECT epoch_ms(ts_ms) AS t, ts_ms FROM clicks
)
SELECT part, value::INT AS value, count(*) AS clicks FROM (
  SELECT 'year' AS part, year(t) AS value FROM parts
  UNION ALL SELECT 'month', month(t) FROM parts
  UNION ALL SELECT 'day', day(t) FROM parts
  UNION ALL SELECT 'hour', hour(t) FROM parts
  UNION ALL SELECT 'minute', minute(t) FROM parts
  UNION ALL SELECT 'second', second(t) FROM parts
  UNION ALL SELECT 'millisecond', ((ts_ms % 1000) + 1000) % 1000 FROM parts
) GROUP BY ALL
"""
)

TODAY_VS_YESTERDAY_SQL = (
    _CLICK_STEPS
    + """
SELECT province,
       count_if(CAST(epoch_ms(ts_ms) AS DATE) = DATE '2024-03-31') AS today,
       count_if(CAST(epoch_ms(ts_ms) AS DATE) = DATE '2024-03-30') AS yesterday,
       count_if(CAST(epoch_ms(ts_ms) AS DATE) = DATE '2024-03-31')
         - count_if(CAST(epoch_ms(ts_ms) AS DATE) = DATE '2024-03-30') AS change
FROM clicks
WHERE CAST(epoch_ms(ts_ms) AS DATE) IN (DATE '2024-03-31', DATE '2024-03-30')
GROUP BY province
"""
)

# The log read as messages: one row per (partition, offset), line as stored.
STORED_MESSAGES_SQL = (
    "SELECT kafka_partition, kafka_offset, any_value(line) AS line FROM ad_log_lines "
    "GROUP BY kafka_partition, kafka_offset"
)

# The ban table after appending every newly detected offender once.
BAN_TABLE_AFTER_APPEND_SQL = (
    _CLICK_STEPS + "SELECT user_id, clicks FROM black_users UNION ALL SELECT user_id, clicks FROM bans"
)

# Parsed clicks per date and province, split by which filter removed them.
CLICK_FILTER_OUTCOMES_SQL = (
    _CLICK_STEPS
    + """,
listed AS (SELECT DISTINCT user_id, true AS is_listed FROM black_users WHERE user_id IS NOT NULL),
flagged AS (
  SELECT c.*, coalesce(l.is_listed, false) AS is_listed, b.banned_ms
  FROM clicks c LEFT JOIN listed l USING (user_id) LEFT JOIN bans b USING (user_id)
)
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date, province, count(*) AS clicks,
       count_if(is_listed) AS stored_ban_clicks,
       count_if(NOT is_listed AND banned_ms IS NOT NULL AND ts_ms >= banned_ms) AS new_ban_clicks,
       count_if(NOT is_listed AND (banned_ms IS NULL OR ts_ms < banned_ms)) AS accepted_clicks
FROM flagged GROUP BY ALL
"""
)

# Accepted clicks per date and province by arrival delay (arrival minus event time).
ARRIVAL_DELAY_PROFILE_SQL = (
    _CLICK_STEPS
    + """,
delayed AS (SELECT *, arrival_ms::HUGEINT - ts_ms::HUGEINT AS delay FROM accepted)
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS date, province, count(*) AS clicks,
       count_if(delay < 0) AS early,
       count_if(delay BETWEEN 0 AND 60000) AS within_1m,
       count_if(delay > 60000 AND delay <= 3600000) AS within_1h,
       count_if(delay > 3600000 AND delay <= 86400000) AS within_24h,
       count_if(delay > 86400000) AS later,
       TRY_CAST(max(delay) AS BIGINT) AS max_delay_ms
FROM delayed GROUP BY ALL
"""
)

# Per newly banned user: the ban, and the clicks it kept and removed.
BAN_IMPACT_SQL = (
    _CLICK_STEPS
    + """
SELECT a.user_id, epoch_ms(b.banned_ms) AS banned_at, b.clicks AS window_clicks,
       count_if(a.ts_ms < b.banned_ms) AS kept_clicks,
       count_if(a.ts_ms >= b.banned_ms) AS removed_clicks,
       count(DISTINCT CASE WHEN a.ts_ms >= b.banned_ms THEN a.ad_id END) AS removed_ads
FROM allowed a JOIN bans b USING (user_id)
GROUP BY a.user_id, b.banned_ms, b.clicks
"""
)

# Every order beside every earlier click of its buyer, of which the latest counts.
AD_ORDER_ATTRIBUTION_SQL = (
    _CLICK_STEPS
    + """,
orders AS (
  SELECT order_id, member_id, amount, epoch_ms(TRY_CAST(order_time AS TIMESTAMP)) AS order_ms
  FROM (SELECT DISTINCT order_id, member_id, order_time, amount FROM member_orders)
  WHERE member_id IS NOT NULL
    AND regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(order_time AS TIMESTAMP) IS NOT NULL
),
credited AS (
  SELECT order_id, member_id, amount, ad_id FROM (
    SELECT o.*, a.ad_id, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, ad_id) AS place
    FROM orders o JOIN accepted a ON a.user_id = o.member_id AND a.ts_ms <= o.order_ms
  ) WHERE place = 1
),
sales AS (
  SELECT ad_id, count(*) AS orders, count(DISTINCT member_id) AS buyers, sum(coalesce(amount, 0)) AS amount
  FROM credited GROUP BY ad_id
),
ads AS (SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users FROM accepted GROUP BY ad_id)
SELECT ad_id, clicks, users, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers,
       coalesce(amount, 0) AS amount
FROM ads LEFT JOIN sales USING (ad_id)
"""
)

SIMILAR_ADS_SQL = (
    _CLICK_STEPS
    + """,
clicked AS (SELECT DISTINCT ad_id, user_id FROM accepted),
users AS (SELECT ad_id, count(*) AS n FROM clicked GROUP BY ad_id),
shared AS (
  SELECT a.ad_id, b.ad_id AS similar_ad_id, count(*) AS shared_users
  FROM clicked a JOIN clicked b ON a.user_id = b.user_id AND a.ad_id <> b.ad_id GROUP BY ALL
),
compared AS (
  SELECT s.*, shared_users / (u.n + v.n - shared_users) AS similarity
  FROM shared s JOIN users u ON u.ad_id = s.ad_id JOIN users v ON v.ad_id = similar_ad_id
)
SELECT ad_id, rank::INT AS rank, similar_ad_id, shared_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY similarity DESC, similar_ad_id) AS rank FROM compared
) WHERE rank <= 10
"""
)
