"""Stream jobs end in the result of the batch job when files come out of order or one input is far behind."""

import os
import random
import time

import pytest

from tempest import schemas
from tempest.streaming import jobs
from tempest.streaming.sources import table_stream


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up readings and settings of three sensors."""
    draw = random.Random(5)
    readings, settings = [], []
    for seq in range(600):
        sensor = f"sensor_{draw.randrange(3)}"
        if draw.random() < 0.9:
            readings.append((seq, sensor, 1000 * seq, float(draw.choice([40, 44, 60, 95])), None))
        else:
            settings.append((seq, sensor, 1000 * seq, draw.choice([3.0, 12.0, 20.0, 0.0])))
    return (
        spark.createDataFrame(readings, schemas.READINGS),
        spark.createDataFrame(settings, schemas.THRESHOLDS),
        spark.createDataFrame([(seq, sensor, value) for seq, sensor, _, value in settings], schemas.JUMP_RULES),
    )


def staged(spark, table, name, folder, arrival):
    """The table as six files by seq, read one after another in the order of ``arrival``; None is a file without rows."""
    for stamp, piece in enumerate(arrival):
        rows = table.where("false") if piece is None else table.where(f"seq div 100 = {piece}")
        path = f"{folder}/{stamp}"
        rows.coalesce(1).write.parquet(path)
        for file in os.listdir(path):
            os.utime(f"{path}/{file}", (time.time() - 1000 + 10 * stamp,) * 2)
    return table_stream(spark, f"{folder}/*", name, max_files_per_trigger=1)


IN_ORDER, SWAPPED, BEHIND = [*range(6), None, None], [1, 0, 3, 2, 5, 4], [None, None, *range(6)]


def test_state_has_parts_for_the_cores_there_are(spark, tables, tmp_path):
    staged(spark, tables[0], "readings", f"{tmp_path}/in", range(2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = 4 * spark.sparkContext.defaultParallelism
    try:
        for wanted, parts in ((most + 10, most), (3, 3)):
            spark.conf.set("spark.sql.shuffle.partitions", wanted)
            counts = table_stream(spark, f"{tmp_path}/in/*", "readings").groupBy("id").count()
            query = jobs.run_batches(counts, lambda batch, _: batch.collect(), f"{tmp_path}/checkpoint-{parts}", mode="complete")
            assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == parts
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(wanted)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
