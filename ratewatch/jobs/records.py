"""Jobs over the raw device record stream read as a table.

Windows are 5 minutes on ``arrival_ts`` unless stated, every delivery counts
and nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.notify import notification_payload as payload_json
from ratewatch.functions.records import data_count as data_count_expr
from ratewatch.functions.records import parse_whole
from ratewatch.functions.timefn import epoch_seconds as epoch_seconds_expr
from ratewatch.functions.timefn import window_struct
from ratewatch.operators import flags, history, reports, windows
from ratewatch.sources.tables import read_table

WINDOW_MINUTES = 5
DB_THRESHOLD = 100
DEVICE_THRESHOLD = 20


def _records(spark, data_dir):
    return read_table(spark, data_dir, "device_records")


def _tokens(spark, data_dir):
    return windows.timed_tokens(_records(spark, data_dir))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with its payload parsed against the fixed two-field schema
    (a null struct where both fields are null)."""
    parsed = _records(spark, data_dir).select("seq_no", "arrival_ts", parse_whole("payload").alias("p"))
    both_null = F.col("p.device_token").isNull() & F.col("p.data").isNull()
    return parsed.select("seq_no", "arrival_ts", F.when(both_null, F.lit(None)).otherwise(F.col("p")).alias("parsed"))


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two parsed fields as top-level columns beside the record time."""
    t = windows.timed_records(_records(spark, data_dir))
    return t.select(F.col("time").alias("arrival_ts"), "device_token", "data")


def data_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of data elements each record carries (null for no list)."""
    t = windows.timed_records(_records(spark, data_dir), keep=["seq_no"])
    return t.select("seq_no", "device_token", data_count_expr("data").alias("data_count"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole epoch seconds of each record's arrival time, rounded down."""
    return _records(spark, data_dir).select("seq_no", "arrival_ts",
                                           epoch_seconds_expr("arrival_ts").alias("epoch_seconds"))


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record stamped with the processing time of the query that reads it
    (one instant for a whole batch query or micro-batch)."""
    return _records(spark, data_dir).select("seq_no", F.current_timestamp().alias("processing_time"))


def tumbling_window(spark: SparkSession, data_dir: str, minutes: int = 7) -> DataFrame:
    """Each record's epoch-aligned, half-open window of ``minutes`` length."""
    return _records(spark, data_dir).select("seq_no", "arrival_ts",
                                           window_struct("arrival_ts", minutes).alias("window"))


def window_token_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tokens seen per window, one entry per record, nulls skipped."""
    return windows.window_token_lists(_tokens(spark, data_dir), WINDOW_MINUTES)


def global_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a token per window (the global scope's count)."""
    return windows.global_window_counts(_tokens(spark, data_dir), WINDOW_MINUTES).drop("last_time")


def device_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per window and token, null tokens one group."""
    return windows.device_window_counts(_tokens(spark, data_dir), WINDOW_MINUTES)


def flag_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window the global count and whether it is over the global threshold."""
    return flags.flag_global(_tokens(spark, data_dir), WINDOW_MINUTES, DB_THRESHOLD).select(
        "window_begin", "accumulate", "is_over_threshold")


def flag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and token the count and its flag; groups under the threshold stay."""
    return flags.flag_device(_tokens(spark, data_dir), WINDOW_MINUTES, DEVICE_THRESHOLD).select(
        "window_begin", "device_token", "accumulate", "is_over_threshold")


def filter_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the device windows over the device threshold."""
    return flags.over_threshold_devices(_tokens(spark, data_dir), WINDOW_MINUTES, DEVICE_THRESHOLD)


def data_element_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and token: records, data elements carried, records without a list."""
    t = windows.timed_records(_records(spark, data_dir))
    return windows.data_element_totals(t, WINDOW_MINUTES)


def multi_window_counts(spark: SparkSession, data_dir: str, sizes=(1, 5, 60)) -> DataFrame:
    """Per-device counts at 1, 5 and 60 minute windows from one shuffle."""
    return windows.multi_window_counts(_tokens(spark, data_dir), sizes)


# Candidate device thresholds evaluated by the sweep.
SWEEP_THRESHOLDS = (5, 10, 20, 50, 100, 200, 500, 1000)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many device windows and devices would trip at each candidate threshold."""
    counts = windows.device_window_counts(_tokens(spark, data_dir), WINDOW_MINUTES)
    return reports.threshold_sweep(counts, SWEEP_THRESHOLDS)


def global_device_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, whether the global count equals the sum of non-null device counts."""
    return reports.global_device_reconcile(_tokens(spark, data_dir), WINDOW_MINUTES)


def notification_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification message of each per-device window count (no token inside)."""
    d = windows.device_window_counts(_tokens(spark, data_dir), WINDOW_MINUTES)
    return d.select("window_begin", "device_token",
                    payload_json("window_begin", "window_end", "accumulate").alias("payload"))


def top_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest devices of each UTC day."""
    return reports.top_devices_per_day(_tokens(spark, data_dir), 10)


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of all records that carry a token."""
    return reports.device_share(_tokens(spark, data_dir))


def device_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last arrival, records, active 5-minute windows."""
    return reports.device_activity_span(_tokens(spark, data_dir), WINDOW_MINUTES)


def shard_minute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct partition keys per shard and arrival minute, unparsed."""
    return reports.shard_minute_rates(_records(spark, data_dir))


def trip_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive over-threshold windows per key, with span and peak."""
    from ratewatch.jobs.breaker import changelog
    return history.trip_episodes(changelog(spark, data_dir), WINDOW_MINUTES * 60)


def flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each key's breaker tripped and reset."""
    from ratewatch.jobs.breaker import changelog
    return history.flag_transitions(changelog(spark, data_dir))


def flag_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and UTC day: windows and seconds over threshold, and trips."""
    from ratewatch.jobs.breaker import changelog
    return history.flag_time_in_state(changelog(spark, data_dir), WINDOW_MINUTES * 60)
