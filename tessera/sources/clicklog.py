"""The ad-click log: consumed messages with their topic coordinates.

A message is identified by ``(kafka_partition, kafka_offset)``; rows repeating
that pair are copies of one message re-consumed after a restart. Batch jobs
read the stored log; streaming jobs read it as a file stream, or straight from
Kafka with ``kafka_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The stored click log as a batch DataFrame."""
    return read_table(spark, data_dir, "ad_log_lines", *columns)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The click topic read from Kafka, from the earliest offset when none is stored.

    Returns the log schema: the value as text, the key dropped, the partition,
    offset and consumption time kept. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
    )
