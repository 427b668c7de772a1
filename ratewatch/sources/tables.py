"""Declared schemas of the tables ratewatch reads, and a batch reader.

Schemas are declared, never inferred: a reader that infers would change type
when a file happens to hold only nulls, and inference costs a pass over the
data at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.session import table_path

# The raw stream: one row per delivery; payload is JSON text.
DEVICE_RECORDS_SCHEMA = (
    "seq_no BIGINT, shard_id STRING, partition_key STRING, "
    "arrival_ts TIMESTAMP, payload STRING")

# Versions of the parameter documents loaded at start-up.
BREAKER_SETTINGS_SCHEMA = (
    "setting_id BIGINT, param_name STRING, version BIGINT, value STRING, "
    "updated_at TIMESTAMP")

# Export of the key-value state store, attribute names and text encodings as stored.
BREAKER_STATE_SCHEMA = (
    "id STRING, window_begin STRING, winddow_end STRING, accumulate BIGINT, "
    "is_over_threshold BOOLEAN, create_timestamp STRING, expiredAt STRING")

# Log of the state writes a run issued, in issue order.
STATE_WRITES_SCHEMA = (
    "write_id BIGINT, batch_id BIGINT, attempt INT, id STRING, "
    "window_begin BIGINT, window_end BIGINT, accumulate BIGINT, "
    "is_over_threshold BOOLEAN, create_timestamp BIGINT, expired_at BIGINT")

# Checkpoint commit log: the sequence-number range each batch consumed per shard.
STREAM_OFFSETS_SCHEMA = (
    "commit_id BIGINT, batch_id BIGINT, shard_id STRING, start_seq_no BIGINT, "
    "end_seq_no BIGINT, committed_at TIMESTAMP")

# A generic event table (wall-clock times without a zone).
EVENTS_SCHEMA = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
    "value DOUBLE, props STRING")

SCHEMAS = {
    "device_records": DEVICE_RECORDS_SCHEMA,
    "breaker_settings": BREAKER_SETTINGS_SCHEMA,
    "breaker_state": BREAKER_STATE_SCHEMA,
    "state_writes": STATE_WRITES_SCHEMA,
    "stream_offsets": STREAM_OFFSETS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
