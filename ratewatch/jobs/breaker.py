"""Breaker jobs over the device record stream, run as batch queries.

Defaults follow the deployed configuration: 5-minute windows on the
stream's arrival time, a global threshold of 100 and a per-device threshold
of 20 records per window, state rows living 300 s after their stamp.
Every delivery counts (redelivered copies included) and nothing is dropped
as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators.state import STATE_COLUMNS, latest_state, live_state_as_of, stale_flags
from ratewatch.operators.windows import timed_tokens
from ratewatch.plans.breaker import BreakerConfig, breaker_changelog
from ratewatch.session import new_run_dir
from ratewatch.sources.tables import read_table
from ratewatch.sources.sinks import write_and_read

DEFAULT = BreakerConfig(window_minutes=5, db_threshold=100, device_threshold=20)

# Instant used by the reader-side expiry reports: 2026-06-07 23:00:00 UTC.
REPORT_AS_OF = 1780873200


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_tokens(read_table(spark, data_dir, "device_records"))


def changelog(spark: SparkSession, data_dir: str, config: BreakerConfig = DEFAULT) -> DataFrame:
    """State rows of both scopes for every window, as the changelog holds them."""
    return breaker_changelog(_tokens(spark, data_dir), config)


def breaker_changelog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changelog of the whole input and write it as a table."""
    out = new_run_dir(spark, "breaker_changelog")
    return write_and_read(changelog(spark, data_dir), out)


def breaker_state_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breaker run as a batch job: latest state row per id, written as the state table."""
    out = new_run_dir(spark, "breaker_state")
    return write_and_read(latest_state(changelog(spark, data_dir)), out)


def state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and per-device window counts in one record form; a null token and a
    literal ``None`` token both give a ``device#None`` row."""
    rows = breaker_changelog(_tokens(spark, data_dir), DEFAULT, split_none=True)
    return rows.select(*STATE_COLUMNS[:-1])


def live_state(spark: SparkSession, data_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Current state as a reader sees it at ``as_of``: latest row per id, unless expired."""
    return live_state_as_of(latest_state(changelog(spark, data_dir)), as_of)


def stale_flag_report(spark: SparkSession, data_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Keys whose latest row is still flagged though it expired by ``as_of``."""
    return stale_flags(latest_state(changelog(spark, data_dir)), as_of).select(
        "id", "window_begin", "accumulate", "expired_at")


def breaker_state_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state with each stream record counted once (copies sharing shard and
    sequence number collapsed; producer retries under a new number still count).

    Payloads are parsed before the copies are collapsed, so the shuffle that
    collapses them carries the arrival time and token, not the payload text.
    Copies agree in both, so whole narrow rows are compared, by hash.
    """
    tokens = timed_tokens(read_table(spark, data_dir, "device_records"), keep=["shard_id", "seq_no"])
    distinct = tokens.distinct().drop("shard_id", "seq_no")
    return latest_state(breaker_changelog(distinct, DEFAULT))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification per state row of every window, written as the outbox table.

    Messages are keyed by (id, window_begin), one for each. Every run writes a
    new outbox; ``state_store.write_notifications`` keeps one across runs.
    """
    from ratewatch.operators.notify import outbox_rows
    out = new_run_dir(spark, "notification_outbox")
    return write_and_read(outbox_rows(changelog(spark, data_dir)), out)
