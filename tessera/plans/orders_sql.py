"""Reference SQL (DuckDB dialect) for the order, period and tag reports, used by the tests.

The as-of day of these reports is 2024-03-31.
"""

_ORDERS = r"""
WITH orders AS (SELECT DISTINCT * FROM member_orders),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(order_date AS DATE) END AS day
  FROM orders
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(order_time AS TIMESTAMP) END AS placed,
    CASE WHEN regexp_full_match(pay_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(pay_time AS TIMESTAMP) END AS paid
  FROM orders
),
daily AS (
  SELECT day AS order_date, coalesce(sum(amount), 0.0) AS amount FROM dated WHERE day IS NOT NULL GROUP BY day
),
daily_province AS (
  SELECT province, day AS order_date, coalesce(sum(amount), 0.0) AS amount
  FROM dated WHERE day IS NOT NULL GROUP BY province, day
)
"""

_SAME_DAY = """
SELECT c.i::INT AS i, c.period_date, count(d.order_id) AS orders, coalesce(sum(d.amount), 0.0) AS amount
FROM (
  SELECT i, CAST((DATE '2024-03-31' - to_months({step} * i)) AS DATE) - 1 AS period_date
  FROM range(1, {n} + 1) AS t(i)
) c LEFT JOIN dated d ON d.day = c.period_date
GROUP BY c.i, c.period_date
"""

SAME_DAY_PRIOR_MONTHS_SQL = _ORDERS + _SAME_DAY.format(step=1, n=13)
SAME_DAY_PRIOR_QUARTERS_SQL = _ORDERS + _SAME_DAY.format(step=3, n=20)
SAME_DAY_PRIOR_YEARS_SQL = _ORDERS + _SAME_DAY.format(step=12, n=5)

THREE_YEAR_COMPARISON_SQL = (
    _ORDERS
    + """
SELECT a.order_date, a.amount, b1.amount AS amount_1y, b2.amount AS amount_2y, b3.amount AS amount_3y
FROM daily a
LEFT JOIN daily b1 ON b1.order_date = CAST(a.order_date - INTERVAL 12 MONTH AS DATE)
LEFT JOIN daily b2 ON b2.order_date = CAST(a.order_date - INTERVAL 24 MONTH AS DATE)
LEFT JOIN daily b3 ON b3.order_date = CAST(a.order_date - INTERVAL 36 MONTH AS DATE)
"""
)

MOM_YOY_COMPARISON_SQL = (
    _ORDERS
    + """
SELECT a.province, a.order_date, a.amount, m.amount AS prev_month_amount, y.amount AS prev_year_amount
FROM daily_province a
LEFT JOIN daily_province m ON m.province IS NOT DISTINCT FROM a.province
  AND m.order_date = CAST(a.order_date - INTERVAL 1 MONTH AS DATE)
LEFT JOIN daily_province y ON y.province IS NOT DISTINCT FROM a.province
  AND y.order_date = CAST(a.order_date - INTERVAL 12 MONTH AS DATE)
"""
)

_ALIGNED = """CASE WHEN {d} = last_day({d}) THEN last_day(CAST({d} + INTERVAL ({n}) MONTH AS DATE))
     ELSE CAST({d} + INTERVAL ({n}) MONTH AS DATE) END"""

MONTH_ALIGNED_COMPARISON_SQL = (
    _ORDERS
    + f"""
SELECT a.order_date, a.aligned_date, a.amount, b.amount AS aligned_amount
FROM (SELECT *, {_ALIGNED.format(d='order_date', n=-1)} AS aligned_date FROM daily) a
LEFT JOIN daily b ON b.order_date = a.aligned_date
"""
)

MONTH_SHIFT_DATES_SQL = (
    _ORDERS
    + f"""
SELECT order_id, order_date, {_ALIGNED.format(d='day', n=1)} AS shifted_date FROM dated
"""
)

VALID_ORDER_TIMES_SQL = (
    _ORDERS + "SELECT order_id, order_time, epoch_us(placed) // 1000 AS order_time_ms FROM timed WHERE placed IS NOT NULL"
)

PAYMENT_ORDER_AUDIT_SQL = (
    _ORDERS
    + """
SELECT channel,
  count_if(placed IS NOT NULL AND paid IS NOT NULL AND paid > placed) AS paid_after,
  count_if(placed IS NOT NULL AND paid IS NOT NULL AND paid < placed) AS paid_before,
  count_if(placed IS NOT NULL AND paid IS NOT NULL AND paid = placed) AS paid_same,
  count_if(placed IS NULL OR paid IS NULL) AS unknown
FROM timed GROUP BY channel
"""
)

PAYMENT_DELAY_STATS_SQL = (
    _ORDERS
    + """
SELECT province, count(*) AS orders, min(s) AS min_seconds, max(s) AS max_seconds, avg(s) AS avg_seconds
FROM (SELECT province, (epoch_us(paid) - epoch_us(placed)) // 1000000 AS s FROM timed
      WHERE placed IS NOT NULL AND paid IS NOT NULL)
GROUP BY province
"""
)

# The tag rules, written out in DuckDB; d is a text column.
_LOOSE_DAY = r"""(CASE WHEN regexp_full_match({d}, '([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?)?')
  THEN TRY_CAST(regexp_extract({d}, '^([0-9]{{4}})', 1) || '-' || lpad(regexp_extract({d}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0')
       || '-' || lpad(regexp_extract({d}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), 2, '0') AS DATE) END)"""


def _in_months(d: str, k: int) -> str:
    day = _LOOSE_DAY.format(d=d)
    bound = f"CAST(DATE '2024-03-31' + INTERVAL ({k}) MONTH AS DATE)"
    if k < 0:
        inside = f"{day} > {bound} AND {day} <= DATE '2024-03-31'"
    else:
        inside = f"{day} > DATE '2024-03-31' AND {day} < {bound}"
    return f"(CASE WHEN {day} IS NULL THEN NULL WHEN {inside} THEN 1 ELSE 2 END)::INT"


def _in_months_o(d: str, k: int) -> str:
    return f"(CASE WHEN {_in_months(d, k)} = 1 THEN 1 ELSE 0 END)::INT"


def _if_null(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' OR {x} = 'null' THEN 2 ELSE 1 END)::INT"


_PROFILE_COLUMNS = [
    "nickname", "mobile", "email", "gender", "birth_date", "register_date",
    "last_login_date", "last_order_date", "expire_date", "city",
]

PROFILE_VALIDITY_SQL = "SELECT member_id, " + ", ".join(
    f"{_if_null(c)} AS {c}_valid" for c in _PROFILE_COLUMNS
) + " FROM member_profile"

PROFILE_VALIDITY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({_if_null(c)} = 1) AS valid_rows, "
    f"count_if({_if_null(c)} = 2) AS missing_rows FROM member_profile"
    for c in _PROFILE_COLUMNS
)

LAST_ORDER_RECENCY_TAGS_SQL = f"""
SELECT member_id, last_order,
  {_in_months("CAST(last_order AS VARCHAR)", -3)} AS tag_3m,
  {_in_months("CAST(last_order AS VARCHAR)", -6)} AS tag_6m,
  {_in_months("CAST(last_order AS VARCHAR)", -12)} AS tag_12m
FROM (SELECT member_id, max({_LOOSE_DAY.format(d='order_date')}) AS last_order
      FROM member_orders WHERE member_id IS NOT NULL GROUP BY member_id)
"""

ORDERS_IN_MONTH_WINDOWS_SQL = f"""
SELECT member_id,
  sum({_in_months_o("order_date", -3)})::BIGINT AS orders_3m,
  sum({_in_months_o("order_date", -6)})::BIGINT AS orders_6m,
  sum({_in_months_o("order_date", -12)})::BIGINT AS orders_12m
FROM (SELECT DISTINCT * FROM member_orders) WHERE member_id IS NOT NULL GROUP BY member_id
"""

EXPIRY_AND_LOGIN_TAGS_SQL = f"""
SELECT member_id, {_in_months("expire_date", 1)} AS expire_1m, {_in_months("expire_date", 3)} AS expire_3m,
       {_in_months("last_login_date", -1)} AS login_1m
FROM member_profile
"""

CONTACT_TAGS_SQL = f"""
SELECT member_id, {_if_null("email")} AS email_valid, {_in_months("last_login_date", -1)} AS login_1m,
       {_in_months_o("expire_date", 3)} AS expire_3m
FROM member_profile
"""

PROFILE_WITH_RUN_DATE_SQL = "SELECT *, '2024-03-31' AS dt FROM member_profile"

# The tag table after publishing 2024-03-31 from the member_tags definition.
PUBLISHED_MEMBER_TAGS_SQL = f"""
SELECT member_id, mobile_valid, login_3m, order_12m, dt FROM member_tags WHERE dt <> '2024-03-31'
UNION ALL
SELECT member_id::BIGINT, {_if_null("mobile")} AS mobile_valid, {_in_months("last_login_date", -3)} AS login_3m,
       {_in_months_o("last_order_date", -12)} AS order_12m, '2024-03-31' AS dt
FROM member_profile
"""

# The tag table after republishing 2024-03-30 as 2024-03-31.
REPUBLISHED_DAY_SQL = """
SELECT member_id, mobile_valid, login_3m, order_12m, dt FROM member_tags WHERE dt <> '2024-03-31'
UNION ALL
SELECT member_id, mobile_valid, login_3m, order_12m, '2024-03-31' AS dt FROM member_tags WHERE dt = '2024-03-30'
"""

# One stored day of the tag table.
TAG_DAY_SQL = "SELECT member_id, mobile_valid, login_3m, order_12m, dt FROM member_tags WHERE dt = '2024-03-30'"

# Each buyer compared with every other one.
MEMBER_RFM_SCORES_SQL = r"""
WITH parts AS (
  SELECT DISTINCT order_id, member_id, amount,
    regexp_extract(order_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$',
                   ['y', 'm', 'd']) AS p
  FROM member_orders WHERE member_id IS NOT NULL
),
dated AS (
  SELECT *, TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS day FROM parts
),
members AS (
  SELECT member_id, (DATE '2024-03-31' - max(day))::INT AS recency_days, count(*) AS orders,
         round(coalesce(sum(amount), 0), 2) AS amount
  FROM dated WHERE day <= DATE '2024-03-31' GROUP BY member_id
)
SELECT member_id, recency_days, orders, amount,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM members
"""

ORDER_COHORT_RETENTION_SQL = (
    _ORDERS
    + """,
first AS (
  SELECT member_id, date_trunc('month', min(day)) AS month FROM dated
  WHERE day IS NOT NULL AND member_id IS NOT NULL GROUP BY member_id
),
size AS (SELECT month, count(*) AS members FROM first GROUP BY month)
SELECT strftime(f.month, '%Y-%m') AS cohort, date_diff('month', f.month, d.day)::INT AS months_later,
       any_value(s.members) AS cohort_members, count(DISTINCT d.member_id) AS active_members,
       count(*) AS orders, coalesce(sum(d.amount), 0) AS amount
FROM dated d JOIN first f USING (member_id) JOIN size s ON s.month = f.month
WHERE d.day IS NOT NULL GROUP BY 1, 2
"""
)

TAG_CHANGE_REPORT_SQL = """
WITH days AS (
  SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM member_tags)
),
members AS (SELECT DISTINCT member_id FROM member_tags),
states AS (
  SELECT DISTINCT member_id, dt, tag, coalesce(value::VARCHAR, 'null') AS state FROM (
    SELECT member_id, dt, unnest([{'tag': 'mobile_valid', 'value': mobile_valid}, {'tag': 'login_3m', 'value': login_3m},
                                  {'tag': 'order_12m', 'value': order_12m}], recursive := true)
    FROM member_tags)
),
grid AS (
  SELECT m.member_id, d.dt, d.prev_dt, t.tag FROM members m, days d, (SELECT DISTINCT tag FROM states) t
  WHERE d.prev_dt IS NOT NULL
)
SELECT g.tag, g.dt, g.prev_dt, coalesce(a.state, 'absent') AS from_state, coalesce(b.state, 'absent') AS to_state,
       count(DISTINCT g.member_id) AS members
FROM grid g
LEFT JOIN states a ON a.member_id = g.member_id AND a.tag = g.tag AND a.dt = g.prev_dt
LEFT JOIN states b ON b.member_id = g.member_id AND b.tag = g.tag AND b.dt = g.dt
WHERE a.state IS NOT NULL OR b.state IS NOT NULL
GROUP BY ALL
"""
