"""Click-line parsing follows the line rules exactly, on made-up edge cases.

Each line below is invented for the test. The expected outcome comes from the
rules written out in Python: split at every single space, at least five
fields, fields 1, 4 and 5 an optional sign then ASCII digits within signed
64-bit range, text fields kept verbatim.
"""

from __future__ import annotations

import re

import pytest

from tessera.operators import clicks as ops
from tessera.plans import clicks

LIMIT = 2**63

LINES = [
    "1711584000000 Zhejiang Hangzhou 100000001 17",
    "1711584000000 Zhejiang Hangzhou 0000100000001 17",
    "+1711584000000 zhejiang Hangzhou -5 +17",
    "1711584000000 浙江 杭州 7 8 extra fields here",
    "1711584000000  Hangzhou 7 8",
    "1711584000000 Zhejiang  Hangzhou 7 8",
    "1711584000000 Zhejiang Hangzhou 7 8\r",
    "1711584000000 Zhejiang Hangzhou 7 8 ",
    "1711584000000 Zhejiang Hangzhou 7",
    "1711584000000 Zhejiang Hangzhou 12345678901234567890 8",
    "1711584000000 Zhejiang Hangzhou 9223372036854775807 8",
    "1711584000000 Zhejiang Hangzhou -9223372036854775808 8",
    "1711584000000 Zhejiang Hangzhou 9223372036854775808 8",
    "2024-03-28T10:00:00 Zhejiang Hangzhou 7 8",
    "1711584000000 Zhejiang Hangzhou 7a 8",
    "1711584000000 Zhejiang Hangzhou - 8",
    "1711584000000 Zhejiang Hangzhou ７ 8",
    " 1711584000000 Zhejiang Hangzhou 7 8",
    "",
    None,
]


def expected_click(line):
    if line is None:
        return None
    fields = line.split(" ")
    if len(fields) < 5:
        return None
    numbers = []
    for text in (fields[0], fields[3], fields[4]):
        if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
            return None
        value = int(text)
        if not -LIMIT <= value < LIMIT:
            return None
        numbers.append(value)
    return (numbers[0], fields[1], fields[2], numbers[1], numbers[2])


def test_lines_parse_by_the_rules(spark):
    rows = [(0, k, line) for k, line in enumerate(LINES)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, line string")
    clicks = {r.kafka_offset: (r.ts_ms, r.province, r.city, r.user_id, r.ad_id) for r in ops.parse_click_log(log).collect()}
    rejects = {r.kafka_offset for r in ops.click_log_rejects(log).collect()}
    for k, line in enumerate(LINES):
        want = expected_click(line)
        if want is None:
            assert k in rejects and k not in clicks, (k, line)
        else:
            assert clicks.get(k) == want and k not in rejects, (k, line, clicks.get(k))
    assert len(clicks) + len(rejects) == len(LINES)


def test_copies_of_a_message_count_once_and_distinct_messages_twice(spark):
    line = "1711584000000 Zhejiang Hangzhou 7 8"
    rows = [(0, 1, line), (0, 1, line), (0, 2, line), (1, 1, line)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, line string")
    assert ops.parse_click_log(log).count() == 3


@pytest.mark.parametrize(
    "report", [clicks.heavy_users_window, clicks.heavy_users_by_arrival, clicks.sliding_click_counts, clicks.approx_daily_ad_reach]
)
def test_user_reports_shuffle_only_what_they_need_of_a_click(spark, tmp_path, report):
    # A click made up for the test.
    log = spark.sql("select 0 kafka_partition, 1L kafka_offset, timestamp_millis(5) arrival_ts, '5 Hubei Wuhan 7 9' line")
    log.write.parquet(f"{tmp_path}/ad_log_lines.parquet")
    spark.sql("select 1L user_id").write.parquet(f"{tmp_path}/black_users.parquet")
    plan = report(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "kafka_offset" in plan and "province" not in plan and "city" not in plan
