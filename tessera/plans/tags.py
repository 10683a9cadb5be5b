"""Tag reports over ``member_profile`` and ``member_orders``, and the daily tag job."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.functions.tags import register_tag_functions
from tessera.operators import tags as ops
from tessera.session import new_work_path
from tessera.sources.catalog import create_partitioned_table, overwrite_partition, scan_partition
from tessera.sources.tables import read_table, table_path

TAG_AS_OF = dt.date(2024, 3, 31)

# Folder of the tag definitions shipped with the package, one ``<tag>.sql`` each.
TAG_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "tag_sql")


def _profile(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profile", *columns)


def validity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile row with a present/missing code per text column."""
    return ops.validity_tags(_profile(spark, data_dir, "member_id", *ops.PROFILE_TEXT_COLUMNS))


def column_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing counts per profile text column."""
    return ops.column_validity_counts(_profile(spark, data_dir, *ops.PROFILE_TEXT_COLUMNS))


def month_window_tags(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Per member: last order date and 3, 6 and 12 month recency tags."""
    orders = read_table(spark, data_dir, "member_orders", "member_id", "order_date")
    return ops.month_window_tags(orders, as_of)


def month_window_counts(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Per member: orders within the past 3, 6 and 12 months."""
    orders = read_table(spark, data_dir, "member_orders", "order_id", "member_id", "order_date")
    return ops.month_window_counts(orders, as_of)


def expiry_window_tags(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Per profile row: expiry within 1 and 3 months ahead, login within the past month."""
    profile = _profile(spark, data_dir, "member_id", "expire_date", "last_login_date")
    return ops.expiry_window_tags(profile, as_of)


def stamp_run_date(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Every profile row with the run date ``dt``."""
    return ops.stamp_run_date(_profile(spark, data_dir), as_of)


# A tag query over member_profile calling the three tag functions.
MEMBER_CONTACT_TAGS_SQL = """
SELECT member_id,
       if_null(email) AS email_valid,
       if_in_months(last_login_date, -1) AS login_1m,
       if_in_months_o(expire_date, 3) AS expire_3m
FROM member_profile
"""


def tag_sql_query(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Run a tag query in SQL with the tag functions registered for ``as_of``."""
    register_tag_functions(spark, as_of)
    spark.read.parquet(table_path(data_dir, "member_profile")).createOrReplaceTempView("member_profile")
    return spark.sql(MEMBER_CONTACT_TAGS_SQL)


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The whole text of one SQL file, read through Spark's file system layer."""
    return spark.read.text(path, wholetext=True).first()[0]


def run_tag_job(
    spark: SparkSession, sql_dir: str, tag: str, as_of: str | dt.date, table: str | None = None
) -> DataFrame:
    """The daily tag job: run ``<sql_dir>/<tag>.sql`` and publish it as day ``as_of``.

    The SQL may call ``if_null``, ``if_in_months`` and ``if_in_months_o``; the
    result is stamped with ``dt`` and replaces that day's partition of the
    table named after the tag (or ``table``). Other days stay as they are, and
    running a day again gives the same table. Returns the published table.
    """
    register_tag_functions(spark, as_of)
    query = read_sql_file(spark, f"{sql_dir.rstrip('/')}/{tag}.sql")
    result = ops.stamp_run_date(spark.sql(query), as_of)
    target = table or tag
    overwrite_partition(spark, target, result, as_date(as_of).isoformat())
    return spark.table(target)


def register_tag_table(spark: SparkSession, data_dir: str, tag: str = "member_tags") -> str:
    """Register the stored days of a tag table as a catalog table partitioned by ``dt``.

    The table lives in a database of its own under the checkpoint folder, so
    publishing into it never touches the stored input. Returns its full name.
    """
    database = f"tessera_{uuid.uuid4().hex[:12]}"
    location = new_work_path(spark, "catalog")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    name = f"{database}.{tag}"
    create_partitioned_table(spark, name, read_table(spark, data_dir, tag), "dt")
    return name


def sql_tag_job(spark: SparkSession, data_dir: str, as_of: str | dt.date = TAG_AS_OF) -> DataFrame:
    """Publish today's ``member_tags`` from its SQL definition; returns the whole table."""
    table = register_tag_table(spark, data_dir, "member_tags")
    _profile(spark, data_dir).createOrReplaceTempView("member_profile")
    return run_tag_job(spark, TAG_SQL_DIR, "member_tags", as_of, table=table)


def partition_overwrite(
    spark: SparkSession, data_dir: str, source_day: str = "2024-03-30", target_day: str = "2024-03-31"
) -> DataFrame:
    """Republish one stored day of ``member_tags`` as another day; returns the whole table."""
    table = register_tag_table(spark, data_dir, "member_tags")
    rows = read_table(spark, data_dir, "member_tags").where(F.col("dt") == F.lit(source_day))
    overwrite_partition(spark, table, rows, target_day)
    return spark.table(table)


def catalog_table_scan(spark: SparkSession, data_dir: str, day: str = "2024-03-30") -> DataFrame:
    """One day of the ``member_tags`` catalog table, read by partition pruning."""
    table = register_tag_table(spark, data_dir, "member_tags")
    return scan_partition(spark, table, day)
