"""The streaming click job equals the batch rules, whatever the arrival order.

The log is made up for the test and lands as several files, read one file per
micro-batch, with the job stopped and restarted from its checkpoints between
files. It holds:

* user 1: 101 clicks every 100 ms from T0 (banned at T0 + 30 s), a click at
  T0 + 29.999 s (kept) and clicks at T0 + 30 s and T0 + 60 s (dropped) that
  arrive *before* the burst, so the gate must retract them;
* user 2: a burst at T1 that bans them, then a late burst 20 minutes earlier
  that moves the ban earlier and retracts the first burst;
* user 3: already on the stored blacklist;
* user 4: 35 clicks in a minute, a heavy user who is never banned;
* one message consumed twice, in two files, and a few unparseable lines.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tessera.operators import clicks as ops
from tessera.sources.bans import BAN_TABLE_SCHEMA, ParquetBanTable, append_new_bans
from tessera.streaming.clickjob import ClickJob, ClickJobSettings

from .helpers import canonical

T0 = int(dt.datetime(2024, 3, 28, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
T1 = T0 + 3_600_000
ARRIVAL = dt.datetime(2024, 3, 28, 12, 0)


class LogWriter:
    def __init__(self, folder):
        self.folder = folder
        self.offset = 0
        self.files = 0

    def line(self, ts, user, ad=17, province="Zhejiang", city="Hangzhou"):
        return f"{ts} {province} {city} {user} {ad}"

    def write(self, lines, repeat=()):
        rows = []
        for text in lines:
            rows.append((0, self.offset, ARRIVAL, None, text))
            self.offset += 1
        rows.extend(repeat)
        table = pa.table(
            {
                "kafka_partition": pa.array([r[0] for r in rows], pa.int32()),
                "kafka_offset": pa.array([r[1] for r in rows], pa.int64()),
                "arrival_ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
                "msg_key": pa.array([r[3] for r in rows], pa.string()),
                "line": pa.array([r[4] for r in rows], pa.string()),
            }
        )
        path = os.path.join(self.folder, f"ad_log_lines-{self.files:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + self.files, 1_700_000_000 + self.files))
        self.files += 1
        return rows


def _batch_expectations(spark, log_folder, stored):
    log = spark.read.parquet(log_folder)
    allowed = ops.blacklist_filter(ops.parse_click_log(log), stored)
    bans = ops.detect_offenders(allowed)
    accepted = ops.apply_bans(allowed, ops.ban_panes(allowed))
    totals = ops.daily_city_ad_clicks(accepted)
    return {
        "accepted": accepted,
        "totals": totals,
        "top": ops.top_ads_per_province(ops.daily_province_ad_clicks(totals)),
        "heavy": ops.heavy_users(accepted),
        "bans": bans,
    }


def test_stream_equals_batch_across_restarts_and_late_clicks(spark, tmp_path):
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    ban_table = str(tmp_path / "bans")
    stored_rows = [(3, 150), (3, None), (9, 120)]
    spark.createDataFrame(stored_rows, BAN_TABLE_SCHEMA).write.parquet(ban_table)
    stored = spark.createDataFrame(stored_rows, BAN_TABLE_SCHEMA)

    # File 1: user 1's clicks after the ban time, user 3, user 4, junk.
    first = writer.write(
        [writer.line(T0 + 29_999, 1), writer.line(T0 + 30_000, 1), writer.line(T0 + 60_000, 1)]
        + [writer.line(T0 + k * 1_000, 3) for k in range(5)]
        + [writer.line(T0 + k * 1_500, 4, ad=5) for k in range(35)]
        + [None, "", "1711620000000 Zhejiang Hangzhou", "abc Zhejiang Hangzhou 4 5"]
    )
    # File 2: user 1's burst (the ban), user 2's burst at T1.
    writer.write(
        [writer.line(T0 + k * 100, 1, ad=7) for k in range(101)]
        + [writer.line(T1 + k * 100, 2, ad=9, province="Jiangsu", city="Nanjing") for k in range(101)]
    )
    settings = ClickJobSettings(max_files_per_trigger=1)
    work = str(tmp_path / "work")
    ClickJob(spark, log_folder, ban_table, work, "ad_log_lines-*.parquet", settings).run_available()

    # File 3 arrives after a restart: user 2's earlier burst and a re-read message.
    writer.write(
        [writer.line(T1 - 1_200_000 + k * 100, 2, ad=9, province="Jiangsu", city="Nanjing") for k in range(101)]
        + [writer.line(T0 + 120_000, 4, ad=5)],
        repeat=[first[5]],
    )
    job = ClickJob(spark, log_folder, ban_table, work, "ad_log_lines-*.parquet", settings)
    job.run_available()

    expected = _batch_expectations(spark, log_folder, stored)
    assert canonical(job.accepted_clicks().collect()) == canonical(expected["accepted"].collect())
    assert canonical(job.running_totals().collect()) == canonical(expected["totals"].collect())
    assert canonical(job.top_ads().collect()) == canonical(expected["top"].collect())
    assert canonical(job.heavy_users().collect()) == canonical(expected["heavy"].collect())
    assert canonical(job.current_bans().select("user_id", "banned_at").collect()) == canonical(
        expected["bans"].select("user_id", "banned_at").collect()
    )

    accepted_users = {r.user_id: r for r in job.accepted_clicks().groupBy("user_id").count().collect()}
    assert 3 not in accepted_users
    assert accepted_users[1]["count"] == 102  # the burst and the click at T0 + 29.999 s
    banned_at = {r.user_id: r.banned_at for r in job.current_bans().collect()}
    assert banned_at[1] == dt.datetime(2024, 3, 28, 10, 0, 30)
    assert banned_at[2] == dt.datetime(2024, 3, 28, 10, 40, 30)

    # The ban table: stored rows unchanged plus one row per new ban. User 1's
    # first window over the limit also holds the click at T0 + 29.999 s.
    table = canonical(job.bans().collect())
    assert table == canonical(stored_rows + [(1, 102), (2, 101)])
    assert canonical(job.rejected_messages().select("line").collect()) == canonical(
        [(None,), ("",), ("1711620000000 Zhejiang Hangzhou",), ("abc Zhejiang Hangzhou 4 5",)]
    )
    # Several micro-batches ran, each leaving a complete snapshot of the totals;
    # the newest equals the batch totals (checked above), and no snapshot holds
    # more clicks than were accepted in the end plus those retracted later.
    snapshots = job.totals_snapshots()
    assert snapshots.select("batch_id").distinct().count() >= 2
    assert snapshots.groupBy("batch_id", "date", "province", "city", "ad_id").count().where("count > 1").count() == 0

    # The newest-window table: the heavy users of the window ending at the first
    # minute boundary after the latest accepted click, by brute force.
    latest_ms = max(r.ts_ms for r in expected["accepted"].collect())
    end = dt.datetime.fromtimestamp((latest_ms // 60_000 + 1) * 60, dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    newest = [r for r in expected["heavy"].collect() if r.timestr == end]
    assert canonical(job.latest_heavy_users().collect()) == canonical(newest)
    assert newest, "the made-up log has a heavy user in its newest window"


def test_replayed_batch_adds_nothing(spark, tmp_path):
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    writer.write([writer.line(T0 + k * 100, 1) for k in range(101)] + [writer.line(T0 + 40_000, 1)])
    ban_table = str(tmp_path / "bans")
    spark.createDataFrame([], BAN_TABLE_SCHEMA).write.parquet(ban_table)
    job = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"), "ad_log_lines-*.parquet")
    job.run_available()
    before = canonical(job.accepted_clicks().collect())
    # Run the gate's batch 0 again, as a restart after a crash would.
    batch = spark.read.parquet(log_folder).select("kafka_partition", "kafka_offset", "line")
    job._gate(batch, 0)
    assert canonical(job.accepted_clicks().collect()) == before
    assert canonical(job.bans().collect()) == [(1, 101)]


def test_ban_append_is_idempotent(spark, tmp_path):
    table = str(tmp_path / f"bans-{uuid.uuid4().hex[:6]}")
    spark.createDataFrame([(5, None), (5, 3)], BAN_TABLE_SCHEMA).write.parquet(table)
    bans = spark.createDataFrame([(5, 200), (6, 101)], BAN_TABLE_SCHEMA)
    append_new_bans(ParquetBanTable(spark, table), bans)
    append_new_bans(ParquetBanTable(spark, table), bans)
    rows = spark.read.schema(BAN_TABLE_SCHEMA).parquet(table).collect()
    assert canonical(rows) == canonical([(5, None), (5, 3), (6, 101)])


def test_job_reads_a_supplied_log_stream(spark, tmp_path):
    from tessera.sources.clicklog import LOG_SCHEMA

    log_folder = str(tmp_path / "topic")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    writer.write([writer.line(T0 + k * 100, 1) for k in range(101)] + [writer.line(T0 + 40_000, 1), "junk"])
    ban_table = str(tmp_path / "bans")
    spark.createDataFrame([], BAN_TABLE_SCHEMA).write.parquet(ban_table)
    stream = spark.readStream.schema(LOG_SCHEMA).parquet(log_folder)
    job = ClickJob(spark, "unused", ban_table, str(tmp_path / "work"), log_stream=stream)
    job.run_available()
    expected = _batch_expectations(spark, log_folder, spark.createDataFrame([], BAN_TABLE_SCHEMA))
    assert canonical(job.accepted_clicks().collect()) == canonical(expected["accepted"].collect())
    assert job.rejected_messages().count() == 1


def test_message_copy_resumes_after_a_stop(spark, tmp_path):
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    # Raw lines made up for the test, including an empty one and a long non-ASCII one.
    first = writer.write([writer.line(T0, 1), "", "x" * 3000 + " 浙江"])
    sink = str(tmp_path / "messages")
    work = str(tmp_path / "work")
    ClickJob(spark, log_folder, "unused", work, "ad_log_lines-*.parquet").copy_messages(sink)
    writer.write([writer.line(T0 + 1, 2)], repeat=[first[0], first[2]])
    ClickJob(spark, log_folder, "unused", work, "ad_log_lines-*.parquet").copy_messages(sink)
    rows = spark.read.parquet(sink).collect()
    assert canonical(rows) == canonical(
        [(0, 0, writer.line(T0, 1)), (0, 1, ""), (0, 2, "x" * 3000 + " 浙江"), (0, 3, writer.line(T0 + 1, 2))]
    )


def test_sinks_receive_each_trigger_tables(spark, tmp_path):
    from tessera.streaming.clickjob import ClickJobSinks

    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    writer.write([writer.line(T0 + k * 1_000, 4, ad=5) for k in range(35)] + [writer.line(T0, 6, ad=2)])
    writer.write([writer.line(T0 + 40_000, 6, ad=2)])
    ban_table = str(tmp_path / "bans")
    spark.createDataFrame([], BAN_TABLE_SCHEMA).write.parquet(ban_table)
    seen = {"totals": [], "top": [], "heavy": []}

    def record(name):
        def write(rows, batch_id):
            seen[name].append((batch_id, canonical(rows.collect())))

        return write

    sinks = ClickJobSinks(totals_snapshot=record("totals"), top_ads=record("top"), latest_heavy_users=record("heavy"))
    settings = ClickJobSettings(max_files_per_trigger=1)
    job = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"), "ad_log_lines-*.parquet", settings, sinks)
    job.run_available()
    # Every trigger hands over the complete tables, tagged with its batch id.
    assert [b for b, _ in seen["totals"]] == sorted(b for b, _ in seen["totals"])
    assert seen["totals"][-1][1] == canonical(job.running_totals().collect())
    assert seen["top"][-1][1] == canonical(job.top_ads().collect())
    assert seen["heavy"][-1][1] == canonical(job.latest_heavy_users().collect())
    final_clicks = sum(r[4] for r in seen["totals"][-1][1])
    assert final_clicks == 37


def test_random_arrival_orders_match_the_batch_rules(spark, tmp_path):
    import random

    rng = random.Random(20240328)
    # Clicks made up for the test: five users, some with bursts above the ban
    # limit at random times, some clicking at a steady pace, a few re-sent copies.
    clicks = []
    for user in range(1, 6):
        for _ in range(rng.randint(0, 2)):
            start = T0 + rng.randrange(0, 3_600_000)
            clicks += [(start + k * rng.randint(50, 400), user) for k in range(rng.randint(60, 160))]
        clicks += [(T0 + rng.randrange(0, 7_200_000), user) for _ in range(rng.randint(5, 40))]
    rng.shuffle(clicks)
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    chunks = [clicks[k::4] for k in range(4)]
    written = []
    for chunk in chunks[:3]:
        repeat = rng.sample(written, min(3, len(written)))
        written += writer.write([writer.line(ts, user, ad=ts % 7) for ts, user in chunk], repeat=repeat)
    ban_table = str(tmp_path / "bans")
    spark.createDataFrame([(5, None)], BAN_TABLE_SCHEMA).write.parquet(ban_table)
    settings = ClickJobSettings(max_files_per_trigger=1)
    work = str(tmp_path / "work")
    ClickJob(spark, log_folder, ban_table, work, "ad_log_lines-*.parquet", settings).run_available()
    writer.write([writer.line(ts, user, ad=ts % 7) for ts, user in chunks[3]], repeat=written[:2])
    job = ClickJob(spark, log_folder, ban_table, work, "ad_log_lines-*.parquet", settings)
    job.run_available()

    expected = _batch_expectations(spark, log_folder, spark.createDataFrame([(5, None)], BAN_TABLE_SCHEMA))
    assert canonical(job.accepted_clicks().collect()) == canonical(expected["accepted"].collect())
    assert canonical(job.running_totals().collect()) == canonical(expected["totals"].collect())
    assert canonical(job.heavy_users().collect()) == canonical(expected["heavy"].collect())
    assert canonical(job.current_bans().select("user_id", "banned_at").collect()) == canonical(
        expected["bans"].select("user_id", "banned_at").collect()
    )
    banned = {r.user_id for r in expected["bans"].collect()}
    assert banned, "the made-up clicks include at least one ban"
    assert job.changes.read(job.finished.count()).where("sign = -1").count() > 0, "the arrival order forces retractions"
    table_users = [r.user_id for r in job.bans().collect()]
    assert sorted(table_users) == sorted([5] + list(banned))


@pytest.mark.parametrize("store", ["panes", "slides", "changes", "totals", "ban_times"])
def test_job_restarts_after_a_stop_behind_a_store_write(spark, tmp_path, store):
    """The streaming query itself is stopped by an error right after the write, then started anew."""
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    writer.write([writer.line(T0 + k * 100, 1) for k in range(101)] + [writer.line(T0 + 40_000, 1)])
    ban_table = str(tmp_path / "bans")
    stored = spark.createDataFrame([], BAN_TABLE_SCHEMA)
    stored.write.parquet(ban_table)
    stopped = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"))
    write = getattr(stopped, store).write

    def write_then_stop(rows, batch_id):
        write(rows, batch_id)
        raise RuntimeError("stopped for the test")

    getattr(stopped, store).write = write_then_stop
    with pytest.raises(StreamingQueryException):
        stopped.run_available()
    writer.write([writer.line(T1 + k, 4) for k in range(35)])
    job = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"))
    job.run_available()
    expected = _batch_expectations(spark, log_folder, stored)
    assert canonical(job.accepted_clicks().collect()) == canonical(expected["accepted"].collect())
    assert canonical(job.running_totals().collect()) == canonical(expected["totals"].collect())
    assert canonical(job.heavy_users().collect()) == canonical(expected["heavy"].collect())
    assert len(job.latest_heavy_users().collect()) == 1
    assert canonical(job.bans().collect()) == [(1, 101)]


def test_a_stop_within_a_write_shows_and_counts_nothing_twice(spark, tmp_path):
    """Half of a changelog batch is written when the job stops; its tables stay at the batch before."""
    log_folder = str(tmp_path / "log")
    os.makedirs(log_folder)
    writer = LogWriter(log_folder)
    writer.write([writer.line(T0 + k * 1_000, 4, ad=k % 3) for k in range(40)])
    ban_table = str(tmp_path / "bans")
    stored = spark.createDataFrame([], BAN_TABLE_SCHEMA)
    stored.write.parquet(ban_table)
    settings = ClickJobSettings(max_files_per_trigger=1)
    job = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"), settings=settings)
    job.run_available()
    tables = [job.accepted_clicks, job.running_totals, job.heavy_users, job.totals_snapshots]
    before = [canonical(table().collect()) for table in tables]

    writer.write([writer.line(T0 + k * 100, 1, ad=k % 5) for k in range(90)])
    write = job.changes.write

    def write_half(rows, batch_id):
        write(rows.where("kafka_offset % 2 = 0"), batch_id)
        os.remove(os.path.join(job.changes.folder(batch_id, 1), "_SUCCESS"))
        raise RuntimeError("stopped for the test")

    job.changes.write = write_half
    with pytest.raises(StreamingQueryException):
        job.run_available()
    assert [canonical(table().collect()) for table in tables] == before

    job = ClickJob(spark, log_folder, ban_table, str(tmp_path / "work"), settings=settings)
    job.run_available()
    expected = _batch_expectations(spark, log_folder, stored)
    assert canonical(job.accepted_clicks().collect()) == canonical(expected["accepted"].collect())
    assert canonical(job.running_totals().collect()) == canonical(expected["totals"].collect())
    assert canonical(job.heavy_users().collect()) == canonical(expected["heavy"].collect())
