"""Publishing a day into a partitioned tag table: other days stay, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Row

from tessera.plans.tags import run_tag_job
from tessera.sources.catalog import create_partitioned_table, overwrite_partition, scan_partition

from .helpers import canonical


def _table(spark, tmp_path):
    name = f"tags_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame(
        [
            Row(member_id=1, mobile_valid=1, dt="2024-03-30"),
            Row(member_id=1, mobile_valid=1, dt="2024-03-30"),
            Row(member_id=2, mobile_valid=2, dt="2024-03-31"),
        ],
        "member_id bigint, mobile_valid int, dt string",
    )
    create_partitioned_table(spark, name, rows, "dt", str(tmp_path / name))
    return name


def test_overwrite_replaces_only_its_day_and_is_idempotent(spark, tmp_path):
    name = _table(spark, tmp_path)
    # Columns arrive in the opposite order; the insert must follow the table's order.
    new = spark.createDataFrame([(2, 7), (2, 8)], "mobile_valid int, member_id bigint")
    overwrite_partition(spark, name, new, "2024-03-31")
    once = canonical(spark.table(name).collect())
    overwrite_partition(spark, name, new, "2024-03-31")
    assert canonical(spark.table(name).collect()) == once
    assert once == canonical([(1, 1, "2024-03-30"), (1, 1, "2024-03-30"), (7, 2, "2024-03-31"), (8, 2, "2024-03-31")])


def test_empty_result_clears_the_day(spark, tmp_path):
    name = _table(spark, tmp_path)
    empty = spark.createDataFrame([], "member_id bigint, mobile_valid int")
    overwrite_partition(spark, name, empty, "2024-03-31")
    assert canonical(spark.table(name).collect()) == canonical([(1, 1, "2024-03-30"), (1, 1, "2024-03-30")])


def test_scan_reads_only_the_selected_partition(spark, tmp_path):
    name = _table(spark, tmp_path)
    day = scan_partition(spark, name, "2024-03-30")
    files = day.inputFiles()
    assert files and all("dt=2024-03-30" in f for f in files)
    assert day.count() == 2


def test_tag_job_runs_sql_file_with_tag_functions(spark, tmp_path):
    name = _table(spark, tmp_path)
    sql_dir = tmp_path / "sql"
    sql_dir.mkdir()
    (sql_dir / "mobile.sql").write_text(
        "SELECT member_id, if_null(mobile) AS mobile_valid FROM profile_for_tags"
    )
    # Contact values made up for the test, one per validity case.
    spark.createDataFrame(
        [(5, None), (6, ""), (7, "null"), (8, "NULL"), (9, " "), (10, "138")], "member_id bigint, mobile string"
    ).createOrReplaceTempView("profile_for_tags")
    run_tag_job(spark, str(sql_dir), "mobile", dt.date(2024, 3, 31), table=name)
    once = canonical(spark.table(name).collect())
    run_tag_job(spark, str(sql_dir), "mobile", dt.date(2024, 3, 31), table=name)
    assert canonical(spark.table(name).collect()) == once
    day = {r.member_id: r.mobile_valid for r in scan_partition(spark, name, "2024-03-31").collect()}
    assert day == {5: 2, 6: 2, 7: 2, 8: 1, 9: 1, 10: 1}
