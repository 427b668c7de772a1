"""Sinks: written tables read back unchanged; whole-log rewrites stay near one file per batch."""

from __future__ import annotations

import os
from ratewatch.sources.sinks import by_batch_ranges, overwrite_partition, write_and_read


def test_write_and_read_keeps_rows_and_column_order(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.5)], "b long, a string, c double")
    back = write_and_read(df, os.path.join(scratch_dir, "t"))
    assert back.columns == ["b", "a", "c"] and back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_range_step_keeps_about_one_file_per_batch(spark, scratch_dir):
    # 40 batches spread over 8 input partitions in shuffled order.
    log = spark.range(4000).selectExpr("id % 40 AS batch_id", "concat('device#', id % 97) AS id", "id AS v") \
        .repartition(8)
    path = os.path.join(scratch_dir, "log")
    overwrite_partition(by_batch_ranges(log), path, "batch_id")
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert len(files) <= 40 + 8
    assert spark.read.parquet(path).count() == 4000
