"""Session settings and the shared working folder.

All reports are defined in UTC, and several of them need somewhere shared to
write side outputs (rejects, ban tables, streaming checkpoints). That place is
the cluster's checkpoint folder, ``spark.checkpoint.dir``; it is only filled in
here when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job here relies on: adaptive execution (runtime broadcast of
# small sides, skew splitting, partition coalescing) and a UTC clock.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles after pre-aggregation are small in bytes but heavy in work per
    # byte (window expansion, ranking); a lower floor for coalesced partitions
    # keeps them spread over the cores. Large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The click gate cuts lineage with a small reliable checkpoint per
    # micro-batch; let Spark delete each one once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tessera",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every date and time key here is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    When the session has none, a folder under the SQL warehouse is used and
    registered as the checkpoint folder, so that lineage cuts and side outputs
    land on the same storage the catalog uses.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tessera", *parts, f"run-{uuid.uuid4().hex[:12]}"])
