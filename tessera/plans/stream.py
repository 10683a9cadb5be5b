"""The streaming click job and its tables, run over a folder of tables.

The log table is read as a file stream, the job's ban table starts as a copy of the stored ``black_users``
table, and every side table lives in a fresh folder under the checkpoint
folder. Each function runs the job until the log present now is consumed
(``availableNow``) and returns one of its tables. To get several tables from
one run, call ``click_job`` and ask it for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clicks as ops
from tessera.session import new_work_path, use_utc
from tessera.sources.clicklog import MESSAGE_KEY
from tessera.sources.tables import read_table
from tessera.sources.bans import BAN_TABLE_SCHEMA, ParquetBanTable, append_new_bans
from tessera.streaming.clickjob import ClickJob, ClickJobSettings

LOG_TABLE = "ad_log_lines"
BAN_TABLE = "black_users"


def log_glob(data_dir: str) -> str:
    """The log table as a glob, which a file stream can read as one file or a folder of them."""
    return f"{data_dir}/{LOG_TABLE}.parque[t]"


def copy_ban_table(spark: SparkSession, data_dir: str, path: str) -> str:
    """Start a writable ban table at ``path`` from the stored ``black_users`` rows."""
    stored = read_table(spark, data_dir, BAN_TABLE).select(
        *[F.col(f.name).cast(f.dataType) for f in BAN_TABLE_SCHEMA.fields]
    )
    stored.write.mode("errorifexists").parquet(path)
    return path


def click_job(spark: SparkSession, data_dir: str, settings: ClickJobSettings | None = None) -> ClickJob:
    """The click job over ``data_dir``'s log, run until the present log is consumed."""
    use_utc(spark)
    work = new_work_path(spark, "click_job")
    ban_table = copy_ban_table(spark, data_dir, f"{work}/ban_table")
    job = ClickJob(spark, log_glob(data_dir), ban_table, work, settings=settings)
    job.run_available()
    return job


def click_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log read as a stream into a file sink: one row per message, line as stored."""
    use_utc(spark)
    work = new_work_path(spark, "click_stream_source")
    job = ClickJob(spark, log_glob(data_dir), f"{work}/unused_bans", work)
    job.copy_messages(f"{work}/messages")
    return spark.read.parquet(f"{work}/messages")


def ad_click_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the running totals once the log is consumed."""
    return click_job(spark, data_dir).running_totals()


def running_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per event date, province, city and ad over accepted clicks."""
    return click_job(spark, data_dir).running_totals()


def running_totals_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete running-totals snapshot, tagged with its micro-batch id."""
    return click_job(spark, data_dir).totals_snapshots()


def streaming_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-5 table as the stream leaves it."""
    return click_job(spark, data_dir).top_ads()


def streaming_blacklist_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted clicks the gate published, each message once."""
    return click_job(spark, data_dir).accepted_clicks()


def streaming_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heavy-user row the stream emitted, at its final count."""
    return click_job(spark, data_dir).heavy_users()


def blacklist_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newly detected offenders to a copy of the stored ban table; returns it.

    Users already in the table are never appended, so running the append
    again over the same input adds nothing.
    """
    use_utc(spark)
    work = new_work_path(spark, "blacklist_sink")
    path = copy_ban_table(spark, data_dir, f"{work}/ban_table")
    log = read_table(spark, data_dir, LOG_TABLE, *MESSAGE_KEY, "line")
    table = ParquetBanTable(spark, path)
    allowed = ops.blacklist_filter(ops.parse_click_log(log), table.read())
    append_new_bans(table, ops.detect_offenders(allowed))
    return table.read()

