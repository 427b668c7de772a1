"""The breaker computation as one DataFrame plan.

records -> parse token -> tumbling window -> one aggregate for both scopes
-> flags -> state rows (the changelog: one row per id and window)
-> latest row per id (the state).

The same functions build the batch job and the streaming job's micro-batch
logic; only the source and the sink differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratewatch.functions.timefn import check_window_minutes
from ratewatch.operators.state import DEFAULT_TTL_SECONDS, latest_state, state_rows_from_scopes
from ratewatch.operators.windows import scope_window_counts, timed_tokens


@dataclass(frozen=True)
class BreakerConfig:
    """Parameters of the breaker.

    window_minutes: length of the tumbling windows, shared by both scopes.
    db_threshold / device_threshold: a count strictly above trips the flag.
    ttl_seconds: lifetime of a state write, counted from its stamp.
    trigger_interval_sec: micro-batch interval of the streaming job.
    """

    window_minutes: int = 5
    db_threshold: int = 100
    device_threshold: int = 20
    ttl_seconds: int = DEFAULT_TTL_SECONDS
    trigger_interval_sec: float = 30

    def __post_init__(self):
        check_window_minutes(self.window_minutes)
        if int(self.db_threshold) < 0 or int(self.device_threshold) < 0:
            raise ValueError("thresholds must be zero or more")


def breaker_changelog(timed: DataFrame, config: BreakerConfig, *, time_col: str = "time",
                      token_col: str = "device_token", split_none: bool = False) -> DataFrame:
    """State rows of both scopes for every window of ``timed`` tokens.

    One row per id and window (``split_none=True`` keeps a null-token row and
    a literal ``None`` row apart, both keyed ``device#None``).
    """
    scopes = scope_window_counts(timed, config.window_minutes, time_col=time_col,
                                 token_col=token_col, split_none=split_none)
    return state_rows_from_scopes(scopes, db_threshold=config.db_threshold,
                                  device_threshold=config.device_threshold,
                                  ttl_seconds=config.ttl_seconds)


def breaker_state(timed: DataFrame, config: BreakerConfig, **kw) -> DataFrame:
    """Latest state row per id: the row of its newest window."""
    return latest_state(breaker_changelog(timed, config, **kw))


def breaker_changelog_from_records(records: DataFrame, config: BreakerConfig, *,
                                   time_col: str = "arrival_ts", payload_col: str = "payload") -> DataFrame:
    """``breaker_changelog`` straight from raw records (payload text + time)."""
    return breaker_changelog(timed_tokens(records, time_col=time_col, payload_col=payload_col), config)


def breaker_state_from_records(records: DataFrame, config: BreakerConfig, *,
                               time_col: str = "arrival_ts", payload_col: str = "payload") -> DataFrame:
    """``breaker_state`` straight from raw records (payload text + time)."""
    return latest_state(breaker_changelog_from_records(records, config, time_col=time_col,
                                                       payload_col=payload_col))
