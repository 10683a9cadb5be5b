"""The real-time ad-click job on Structured Streaming.

One streaming query reads the click log from the earliest file or offset. It
remembers which messages it has seen as ranges of offsets, a few per 65,536
messages, so a message read again at any later time counts once and the state
stays small. Each micro-batch then

* writes unparseable messages to the rejects store;
* re-reads the ban table and drops users listed there before the job began
  (presence only);
* adds the batch's clicks per user and 30-second pane to the pane store and
  looks at the 5-minute windows around them; a user whose earliest window over
  the limit is new, or earlier than known (a late click), gets a ban time, and a
  new user is appended to the ban table once;
* writes a signed changelog of accepted clicks: ``+1`` for each click strictly
  before its user's ban, and ``-1`` for a click accepted earlier that a new or
  earlier ban now excludes;
* adds that changelog to the running totals and writes them as this batch's
  snapshot, replaces the top-5 table with a ranking over all of them, and
  replaces the heavy-user table with the newest 10-minute window.

Summing the changelog per message gives exactly the accepted clicks of the batch
rule, whatever the arrival order.

A batch works only from what earlier batches left and overwrites its own output,
so it can stop anywhere and start again. Nothing of it can be seen until all of it
is written: the last write names the batch as finished, in one step, and all
tables of the job are read up to the last finished batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators import clicks as ops
from tessera.operators.joins import drop_listed
from tessera.operators.windows import pane_counts, pane_number, pane_time, window_stamp
from tessera.session import checkpoint_root, use_utc
from tessera.sources.bans import BanTable, append_new_bans, as_ban_table
from tessera.sources.clicklog import LOG_SCHEMA, MESSAGE_KEY
from tessera.sources.store import ANY_AGE, BatchStore, FinishedBatches, MergedStore, path_exists


def table_schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


LONG, TEXT, INT = T.LongType(), T.StringType(), T.IntegerType()
MESSAGE_SCHEMA = table_schema(kafka_partition=INT, kafka_offset=LONG, line=TEXT)
CHANGE_SCHEMA = table_schema(
    kafka_partition=INT, kafka_offset=LONG, ts_ms=LONG, province=TEXT, city=TEXT, user_id=LONG, ad_id=LONG, sign=INT
)
REJECT_SCHEMA = table_schema(kafka_partition=INT, kafka_offset=LONG, line=TEXT, reason=TEXT)
PANE_SCHEMA = table_schema(user_id=LONG, pane=LONG, n=LONG)
BAN_SCHEMA = table_schema(user_id=LONG, last_pane=LONG, clicks=LONG)
TOTALS_SCHEMA = table_schema(date=TEXT, province=TEXT, city=TEXT, ad_id=LONG, clicks=LONG)
SLIDE_SCHEMA = table_schema(pane=LONG, n=LONG)

# Messages whose seen offsets are kept together. Smaller blocks spread over more tasks.
OFFSET_BLOCK = 1 << 16
SEEN_SCHEMA = "first array<long>, last array<long>"


def joined_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges of whole numbers in ascending order, those that touch made one."""
    order = np.argsort(first)
    first, last = first[order], last[order]
    begins = np.flatnonzero(np.r_[True, first[1:] > last[:-1] + 1])
    return first[begins], last[np.r_[begins[1:] - 1, len(last) - 1]]


def first_reads(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of a block of offsets that were never read before, once each."""
    first, last = (np.array(ends, dtype="int64") for ends in (state.get if state.exists else ((), ())))
    for frame in frames:
        frame = frame.drop_duplicates("kafka_offset")
        offsets = frame["kafka_offset"].to_numpy()
        if len(first):
            at = np.searchsorted(first, offsets, side="right") - 1
            new = (at < 0) | (offsets > last[at])
            frame, offsets = frame[new], offsets[new]
        if len(offsets):
            first, last = joined_ranges(np.r_[first, offsets], np.r_[last, offsets])
            yield frame[MESSAGE_SCHEMA.fieldNames()]
    state.update((first.tolist(), last.tolist()))


def summed(*keys: str, value: str = "n") -> Callable[[DataFrame], DataFrame]:
    """Merges rows of several batches by adding up their values; those that cancel out go."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(value).alias(value)).where(F.col(value) != 0)

    return merge


def net_changes(changes: DataFrame) -> DataFrame:
    """What several batches of the changelog come to: at most one row per message."""
    net = summed(*ops.CLICK_COLUMNS, value="sign")(changes)
    return net.withColumn("sign", F.col("sign").cast("int"))


def earliest_bans(bans: DataFrame) -> DataFrame:
    """Each user's earliest ban: user_id, last_pane, clicks."""
    earliest = bans.groupBy("user_id").agg(F.min(F.struct("last_pane", "clicks")).alias("ban"))
    return earliest.select("user_id", "ban.last_pane", "ban.clicks")


@dataclass(frozen=True)
class ClickJobSettings:
    """Rules and run settings of the click job; defaults are the production rules."""

    ban_threshold: int = ops.BAN_THRESHOLD
    ban_window_seconds: int = ops.BAN_WINDOW_SECONDS
    ban_slide_seconds: int = ops.BAN_SLIDE_SECONDS
    heavy_threshold: int = ops.HEAVY_THRESHOLD
    heavy_window_seconds: int = ops.HEAVY_WINDOW_SECONDS
    heavy_slide_seconds: int = ops.HEAVY_SLIDE_SECONDS
    top_k: int = ops.TOP_K
    trigger_seconds: int = 10
    max_files_per_trigger: int | None = None


def _ignore(rows: DataFrame, batch_id: int) -> None:
    return None


@dataclass(frozen=True)
class ClickJobSinks:
    """Extra destinations for the job's tables, each a ``(rows, batch_id)`` callable.

    The job always keeps its own Parquet tables; these copy them elsewhere,
    for example to database tables with ``sources.jdbc.snapshot_writer`` and
    ``overwrite_writer``. After a stop, a batch may be handed over again.
    """

    totals_snapshot: Callable[[DataFrame, int], None] = _ignore
    top_ads: Callable[[DataFrame, int], None] = _ignore
    latest_heavy_users: Callable[[DataFrame, int], None] = _ignore


class ClickJob:
    """The streaming click job over one log folder, ban table and work folder.

    ``log_path`` is the folder the log files land in, or a glob that names it
    (``log_files`` narrows it with a glob on file names); ``log_stream``, a streaming
    DataFrame with the log schema such as the Kafka topic, replaces it when given.
    ``ban_table`` is a Parquet folder path or a ``sources.bans`` table holding
    ``user_id, clicks`` rows; the job reads it every micro-batch and appends new bans
    to it. ``work_dir`` must be on storage every executor and a restarted driver can
    reach; it holds the checkpoints and the job's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        ban_table: str | BanTable,
        work_dir: str,
        log_files: str | None = None,
        settings: ClickJobSettings | None = None,
        sinks: ClickJobSinks | None = None,
        log_stream: DataFrame | None = None,
    ):
        use_utc(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.log_path = log_path
        self.log_files = log_files
        self.log_stream = log_stream
        self.ban_table = as_ban_table(spark, ban_table)
        self.sinks = sinks or ClickJobSinks()
        self.work_dir = root = work_dir.rstrip("/")
        self.settings = settings or ClickJobSettings()
        self.rejects = MergedStore(spark, f"{root}/rejects", REJECT_SCHEMA)
        self.panes = MergedStore(spark, f"{root}/clicks_per_pane", PANE_SCHEMA, summed("user_id", "pane"))
        self.ban_times = MergedStore(spark, f"{root}/ban_times", BAN_SCHEMA, earliest_bans)
        self.changes = MergedStore(spark, f"{root}/accepted_changes", CHANGE_SCHEMA, net_changes)
        self.accepted_panes = MergedStore(spark, f"{root}/accepted_per_pane", PANE_SCHEMA, summed("user_id", "pane"))
        self.slides = MergedStore(spark, f"{root}/accepted_per_slide", SLIDE_SCHEMA, summed("pane"))
        self.totals = BatchStore(spark, f"{root}/running_totals", TOTALS_SCHEMA)
        self.finished = FinishedBatches(spark, f"{root}/finished")
        self.top_ads_path = f"{root}/top_ads"
        self.latest_heavy_path = f"{root}/latest_heavy_users"

    # ------------------------------------------------------------------ input

    def messages(self) -> DataFrame:
        """The click log as a stream of distinct messages, from the earliest offset.

        The source is ``log_stream`` when one was given (for example
        ``sources.clicklog.kafka_stream``), else the log folder as a file stream.
        """
        log = self.log_stream
        if log is None:
            reader = self.spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", ANY_AGE)
            if self.log_files:
                reader = reader.option("pathGlobFilter", self.log_files)
            if self.settings.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.settings.max_files_per_trigger)
            log = reader.parquet(self.log_path)
        block = F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)).alias("block")
        return (
            log.select(*MESSAGE_KEY, "line", block)
            .groupBy("kafka_partition", "block")
            .applyInPandasWithState(first_reads, MESSAGE_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        )

    def copy_messages(self, sink_path: str, available_now: bool = True) -> StreamingQuery:
        """Write the distinct messages (partition, offset, line as stored) to a Parquet file sink.

        The file sink and the checkpoint under the work folder make the copy
        exactly-once: a restarted run resumes after the last committed file,
        and the ranges of seen offsets drop a re-read message.
        """
        writer = self.messages().writeStream.format("parquet").option("path", sink_path)
        query = self._start(writer, "messages", available_now)
        if available_now:
            query.awaitTermination()
        return query

    # ------------------------------------------------------------ micro-batch

    def _gate(self, batch: DataFrame, batch_id: int) -> None:
        if self.finished.count() > batch_id:
            # Everything of this batch is written, but the stop came before the
            # stream noted it. The batch must still be read to its end, or the
            # seen offsets of its messages would never be committed.
            batch.write.format("noop").mode("overwrite").save()
            return
        parsed = ops.parse_messages(batch).persist()
        self.rejects.write(parsed.where(F.col("reason").isNotNull()), batch_id)
        allowed = self._allowed(parsed.where(F.col("reason").isNull()).select(*ops.CLICK_COLUMNS), batch_id).persist()
        changed = self._changed_bans(allowed, batch_id).persist()
        self.ban_times.write(changed, batch_id)
        append_new_bans(self.ban_table, changed.where("is_new"))
        changes = self._changes(allowed, changed, batch_id).persist()
        changes.count()
        # The tables that follow from the changes do not need each other. Each is a
        # row of small Spark jobs, so side by side they take less of the trigger.
        steps = [self.changes.write, self._publish_totals, self._publish_heavy_users]
        with ThreadPoolExecutor(len(steps)) as threads:
            written = [threads.submit(inheritable_thread_target(self.spark)(step), changes, batch_id) for step in steps]
        for step in written:
            step.result()
        self.finished.add(batch_id)
        for cached in (changes, changed, allowed, parsed):
            cached.unpersist()

    def _allowed(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """The clicks of users who were not in the ban table before the job began.

        The job's own bans are in the table too, but have a time. The batch's
        listed users are fixed by a reliable checkpoint before the batch appends to
        the table, so a recomputed task (a lost executor) sees the same list.
        """
        own = self.ban_times.read(batch_id).select("user_id")
        if self.ban_times.has(batch_id):
            # A batch that stopped after its bans were appended, and runs again.
            own = own.union(self.ban_times.read_one(batch_id).select("user_id"))
        users = clicks.select("user_id").distinct()
        listed = users.join(self.ban_table.read(), "user_id", "left_semi").join(own, "user_id", "left_anti")
        return drop_listed(clicks, listed.checkpoint(eager=True), "user_id")

    def _changed_bans(self, allowed: DataFrame, batch_id: int) -> DataFrame:
        """Bans that this batch begins or moves to an earlier time: user_id, last_pane, clicks, is_new.

        Only windows around the batch's clicks can have come to exceed the limit,
        so older panes are read for the batch's users, and near its panes.
        """
        s = self.settings
        length = ops.slides_per_window(s.ban_window_seconds, s.ban_slide_seconds)
        new = pane_counts(allowed, ["user_id"], F.col("ts_ms"), s.ban_slide_seconds).persist()
        self.panes.write(new, batch_id)
        bounds = new.agg(F.min("pane").alias("first"), F.max("pane").alias("last")).first()
        earlier = self.panes.read(batch_id)
        if bounds["first"] is not None:
            near = F.col("pane").between(bounds["first"] - length, bounds["last"] + length)
            earlier = earlier.where(near).join(new.select("user_id").distinct(), "user_id", "left_semi")
        panes = summed("user_id", "pane")(earlier.unionByName(new))
        known = earliest_bans(self.ban_times.read(batch_id)).select("user_id", F.col("last_pane").alias("known"))
        return (
            ops.first_windows_above(panes, s.ban_threshold, length)
            .join(known, "user_id", "left")
            .where(F.col("known").isNull() | (F.col("last_pane") < F.col("known")))
            .select("user_id", "last_pane", "clicks", F.col("known").isNull().alias("is_new"))
        )

    def _changes(self, allowed: DataFrame, changed: DataFrame, batch_id: int) -> DataFrame:
        """The batch's accepted clicks, and those of earlier batches that its bans take back."""
        slide = self.settings.ban_slide_seconds
        bans = earliest_bans(self.ban_times.read(batch_id).unionByName(changed.drop("is_new")))
        accepted = ops.apply_bans(allowed, bans, slide).withColumn("sign", F.lit(1))
        first = changed.agg(F.min("last_pane")).first()[0]
        if first is None:
            return accepted
        # No click before the earliest changed ban can be taken back; as a bound on
        # the click's own time this filter reaches the Parquet scan, whose row-group
        # statistics skip the older part of the changelog.
        since = min(max((first + 1) * slide * 1000, -(2**63)), 2**63 - 1)
        taken_back = (
            net_changes(self.changes.read(batch_id).where(F.col("ts_ms") >= F.lit(since)))
            .join(changed.select("user_id", "last_pane"), "user_id")
            .where(ops.is_banned(slide))
            .select(*ops.CLICK_COLUMNS, F.lit(-1).alias("sign"))
        )
        return accepted.unionByName(taken_back)

    # ---------------------------------------------------------------- reports

    def _publish_totals(self, changes: DataFrame, batch_id: int) -> None:
        """This batch's snapshot: the one before plus the changes."""
        new = ops.daily_city_ad_clicks(changes, F.sum("sign"))
        totals = self.totals.one(batch_id - 1).unionByName(new)
        self.totals.write(summed(*TOTALS_SCHEMA.fieldNames()[:-1], value="clicks")(totals), batch_id)
        current = self.totals.one(batch_id)
        top = ops.top_ads_per_province(ops.daily_province_ad_clicks(current), self.settings.top_k)
        top.write.mode("overwrite").parquet(self.top_ads_path)
        self.sinks.totals_snapshot(current, batch_id)
        self.sinks.top_ads(self.top_ads(), batch_id)

    def _publish_heavy_users(self, changes: DataFrame, batch_id: int) -> None:
        """Replace the heavy-user table with the newest window.

        It ends at the first slide boundary after the latest accepted click, which a
        table of accepted clicks per slide tells, clicks taken back included.
        """
        s = self.settings
        pane = pane_number(F.col("ts_ms"), s.heavy_slide_seconds).alias("pane")
        per_user = summed("user_id", "pane")(changes.select("user_id", pane, F.col("sign").cast("long").alias("n")))
        self.accepted_panes.write(per_user, batch_id)
        self.slides.write(summed("pane")(self.accepted_panes.read_one(batch_id)), batch_id)
        filled = summed("pane")(self.slides.read(batch_id + 1))
        last = filled.agg(F.max("pane")).first()[0] or 0
        length = ops.slides_per_window(s.heavy_window_seconds, s.heavy_slide_seconds)
        # The filter on the pane reaches the scan, so older clicks are skipped.
        newest = self.accepted_panes.read(batch_id + 1).where(F.col("pane") > F.lit(last - length))
        end = window_stamp(pane_time(F.lit(last + 1), s.heavy_slide_seconds)).alias("timestr")
        clicks = newest.groupBy("user_id").agg(F.sum("n").alias("clicks"))
        heavy = clicks.where(F.col("clicks") > F.lit(s.heavy_threshold)).select("user_id", end, "clicks")
        heavy.write.mode("overwrite").parquet(self.latest_heavy_path)
        self.sinks.latest_heavy_users(self.latest_heavy_users(), batch_id)

    # -------------------------------------------------------------------- run

    def _start(self, writer, name: str, available_now: bool) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.work_dir}/checkpoints/{name}").queryName(
            f"clicks_{name}_{uuid.uuid4().hex[:8]}"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.settings.trigger_seconds} seconds")
        return writer.start()

    def start(self, available_now: bool = False) -> StreamingQuery:
        """Start the job, continuously on its trigger interval or over what is there now."""
        return self._start(self.messages().writeStream.foreachBatch(self._gate), "clicks", available_now)

    def run_available(self) -> None:
        """Consume every log file present now, then stop; resumes from the checkpoint."""
        self.start(available_now=True).awaitTermination()

    # ----------------------------------------------------------------- tables

    def accepted_clicks(self) -> DataFrame:
        """The clicks accepted so far, each message once."""
        return net_changes(self.changes.read(self.finished.count())).select(*ops.CLICK_COLUMNS)

    def running_totals(self) -> DataFrame:
        """The newest running-totals snapshot."""
        return self.totals.one(self.finished.count() - 1)

    def totals_snapshots(self) -> DataFrame:
        """Every running-totals snapshot, tagged with the batch that wrote it."""
        return self.totals.read(self.finished.count())

    def top_ads(self) -> DataFrame:
        """The top-5 table as the last trigger left it."""
        if not path_exists(self.spark, self.top_ads_path):
            schema = "date string, province string, ad_id bigint, clicks bigint, rank int"
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.top_ads_path)

    def heavy_users(self) -> DataFrame:
        """Every user and window over the limit, by all clicks accepted so far."""
        s = self.settings
        panes = summed("user_id", "pane")(self.accepted_panes.read(self.finished.count()))
        return ops.heavy_users_from_panes(panes, s.heavy_threshold, s.heavy_window_seconds, s.heavy_slide_seconds)

    def latest_heavy_users(self) -> DataFrame:
        """The heavy-user table of the newest window, as the last trigger left it."""
        if not path_exists(self.spark, self.latest_heavy_path):
            return self.spark.createDataFrame([], "user_id bigint, timestr string, clicks bigint")
        return self.spark.read.parquet(self.latest_heavy_path)

    def bans(self) -> DataFrame:
        """The ban table: stored rows plus one appended row per newly banned user."""
        return self.ban_table.read()

    def current_bans(self) -> DataFrame:
        """Each banned user's current ban time and the count of the window that banned them."""
        bans = earliest_bans(self.ban_times.read(self.finished.count()))
        return bans.select("user_id", ops.ban_time(self.settings.ban_slide_seconds), "clicks")

    def rejected_messages(self) -> DataFrame:
        """Every quarantined message with the reason."""
        return self.rejects.read(self.finished.count())
