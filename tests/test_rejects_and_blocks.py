"""What jobs set aside, and what stops them: rejected rows and wrong matrix blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.matrix import coordinate_matrix, to_blocks, validate_blocks
from tessera.plans import clicks, numeric, timeline


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_what_is_not_returned_is_set_aside(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    jobs = {
        clicks.parse_click_log: ("ad_log_lines", ["kafka_partition", "kafka_offset"]),
        timeline.normalize_event_times: ("member_orders", ["order_id"]),
    }
    for job, (table, key) in jobs.items():
        aside = str(tmp_path / table)
        returned = job(spark, data_dir, rejects_path=aside).select(*key)
        rejected = spark.read.parquet(aside).select(*key)
        everything = spark.read.parquet(f"{data_dir}/{table}.parquet").select(*key).distinct()
        assert rejected.count() > 0
        assert returned.intersect(rejected).count() == 0
        assert returned.union(rejected).count() == everything.count()
    aside = str(tmp_path / "measure_lines")
    returned = numeric.csv_feature_scan(spark, data_dir, rejects_path=aside).count()
    rejected = spark.read.parquet(aside)
    assert returned + rejected.count() == spark.read.parquet(f"{data_dir}/measure_lines.parquet").count()
    assert rejected.where(F.col("line") == "").count() > 0


@pytest.fixture
def blocks(spark):
    """Six made-up cells of a 5 x 5 matrix in 2 x 2 blocks."""
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 3, 2.0), (4, 4, 3.0), (2, 1, 4.0), (2, 1, 1.0)], "i long, j long, v double")
    return to_blocks(coordinate_matrix(cells), 5, 5, 2, 2)


def problems(blocks) -> set[tuple]:
    return {tuple(row) for row in validate_blocks(blocks, 5, 5, 2, 2).collect()}


def test_wrong_blocks_are_named(blocks):
    assert problems(blocks) == set()
    assert problems(blocks.union(blocks.where("bi = 0 and bj = 0"))) == {(0, 0, "repeated")}
    assert problems(blocks.withColumn("n_rows", F.lit(2))) == {(2, 2, "size")}
    moved = F.transform("cells", lambda cell: cell.withField("c", cell["c"] + F.lit(2)))
    assert problems(blocks.withColumn("cells", moved).where("bi = 0 and bj = 1")) == {(0, 1, "cell")}


def test_a_wrong_block_stops_the_product(spark, sf001, monkeypatch):
    tile = numeric._blocks

    def repeated(spark, data_dir):
        blocks, n_rows, n_cols = tile(spark, data_dir)
        return blocks.union(blocks.limit(1)), n_rows, n_cols

    monkeypatch.setattr(numeric, "_blocks", repeated)
    with pytest.raises(numeric.InvalidBlockMatrix, match="repeated"):
        numeric.block_gram_job(spark, sf001)
