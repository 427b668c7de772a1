"""The streaming breaker driven file by file, restarted from its checkpoint
after every file, with replays of micro-batch writes and late data."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from ratewatch.plans.breaker import BreakerConfig
from ratewatch.operators.windows import timed_tokens
from ratewatch.sources.sinks import overwrite_partition

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC
SCHEMA = "payload STRING, arrival_ts TIMESTAMP"
CONFIG = BreakerConfig(window_minutes=1, db_threshold=3, device_threshold=2, ttl_seconds=300)


def _payload(token):
    return json.dumps({"device_token": token, "data": ["x"]})


def _add_file(folder, n, rows):
    """One Parquet file per batch; later files get later modification times."""
    table = pa.table({
        "payload": pa.array([_payload(t) for t, _ in rows], pa.string()),
        "arrival_ts": pa.array([(T0 + s) * 1_000_000 for _, s in rows], pa.timestamp("us", tz="UTC")),
    })
    path = os.path.join(folder, f"part-{n:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (T0 + n, T0 + n))


# Batches of the scripted sequence: (token, seconds after T0).
BATCHES = [
    [("a", 10), ("a", 10), ("b", 10)],
    [("a", 40), (None, 40)],
    [("a", 60)],
    [(None, 130)],
]
EMITTED = [
    {("db", 0, 3, False), ("device#a", 0, 2, False), ("device#b", 0, 1, False)},
    {("db", 0, 4, True), ("device#a", 0, 3, True), ("device#None", 0, 1, False)},
    {("db", 60, 1, False), ("device#a", 60, 1, False)},
    {("db", 120, 0, False), ("device#None", 120, 1, False)},
]
FINAL = {
    ("db", T0 + 120, T0 + 180, 0, False, T0 + 130, T0 + 430),
    ("device#None", T0 + 120, T0 + 180, 1, False, T0 + 130, T0 + 430),
    ("device#a", T0 + 60, T0 + 120, 1, False, T0 + 60, T0 + 360),
    ("device#b", T0, T0 + 60, 1, False, T0 + 10, T0 + 310),
}


def test_replayed_batch_replaces_its_rows_and_empty_batch_writes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/changelog-{uuid.uuid4().hex}"
    rows = "id string, window_begin long, accumulate long, batch_id long"
    overwrite_partition(spark.createDataFrame([("a", 0, 1, 0), ("b", 0, 1, 0)], rows), path, "batch_id")
    overwrite_partition(spark.createDataFrame([("a", 0, 2, 1)], rows), path, "batch_id")
    # Batch 1 replayed with different rows: only its own partition changes.
    overwrite_partition(spark.createDataFrame([("a", 0, 3, 1), ("c", 0, 1, 1)], rows), path, "batch_id")
    overwrite_partition(spark.createDataFrame([], rows), path, "batch_id")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("id", "accumulate", "batch_id").collect())
    assert got == [("a", 1, 0), ("a", 3, 1), ("b", 1, 0), ("c", 1, 1)]
