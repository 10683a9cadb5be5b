"""What the streaming job keeps between micro-batches: merged folders and ranges of seen offsets."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import types as T

from tessera.sources.store import FinishedBatches, MergedStore
from tessera.streaming.clickjob import first_reads, summed

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("n", T.LongType())])


def test_merged_store_reads_the_same_from_few_folders(spark, tmp_path):
    store = MergedStore(spark, str(tmp_path / "store"), SCHEMA, summed("user_id"), fanout=3)
    for batch in range(10):
        store.write(spark.createDataFrame([(batch % 2, 1), (7, batch)], SCHEMA), batch)
        if batch == 4:  # replayed, as after a stop
            store.write(spark.createDataFrame([(0, 1), (7, 4)], SCHEMA), batch)
    for batches in (0, 1, 5, 9, 10):
        totals = {row.user_id: row.n for row in summed("user_id")(store.read(batches)).collect()}
        wanted = {0: (batches + 1) // 2, 1: batches // 2, 7: sum(range(batches))}
        assert totals == {user: n for user, n in wanted.items() if n}
    assert store.read(9).count() == 3


def test_folders_read_grow_with_the_logarithm_of_the_batches(spark):
    store = MergedStore(spark, "unused", SCHEMA)
    assert store.folders(0, 8) == [store.folder(0, 8)]
    assert store.folders(0, 74) == [store.folder(0, 64), store.folder(64, 8), store.folder(72, 1), store.folder(73, 1)]
    assert max(len(store.folders(0, batches)) for batches in range(5000)) <= 7 * 5


def test_finished_batches_survive_a_half_written_note(spark, tmp_path):
    finished = FinishedBatches(spark, str(tmp_path / "finished"))
    assert finished.count() == 0
    for batch in range(3):
        finished.add(batch)
        assert finished.count() == batch + 1
    (tmp_path / "finished" / "odd" / "half.parquet.tmp").mkdir()
    assert finished.count() == 3


class State:
    """Stands in for the state that Spark keeps per group."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_a_message_counts_once_and_its_block_stays_small():
    draw = random.Random(2)
    state, counted = State(), []
    offsets = draw.sample(range(2000), 2000)
    for start in range(0, 2000, 100):
        again = draw.choices(offsets[: start + 1], k=30)
        batch = pd.DataFrame({"kafka_partition": 0, "kafka_offset": offsets[start : start + 100] + again, "line": None})
        for frame in first_reads((0, 0), iter([batch[:60], batch[60:]]), state):
            counted += frame["kafka_offset"].tolist()
    assert sorted(counted) == list(range(2000))
    assert state.get == ([0], [1999])
