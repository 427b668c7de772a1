"""Breaker state rows, flags, the latest row per key, and expiry.

A state row is ``id, window_begin, window_end, accumulate,
is_over_threshold, create_timestamp, expired_at``, all times in whole epoch
seconds. ``id`` is ``db`` for the global scope and ``device#<token>`` per
device. ``create_timestamp`` is the stamp of the write: the latest record
time of the group. ``expired_at`` is that stamp plus the lifetime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.records import state_id
from ratewatch.functions.timefn import epoch_seconds

STATE_COLUMNS = ["id", "window_begin", "window_end", "accumulate",
                 "is_over_threshold", "create_timestamp", "expired_at"]

DEFAULT_TTL_SECONDS = 300


def flag_over(count: Column | str, threshold: int) -> Column:
    """True when the count is strictly above the threshold (equal does not trip)."""
    c = F.col(count) if isinstance(count, str) else count
    return c > F.lit(int(threshold))


def state_rows_from_scopes(scopes: DataFrame, *, db_threshold: int, device_threshold: int,
                           ttl_seconds: int | None = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Shape ``scope_window_counts`` output into state rows.

    * ``db``: records with a token; stamp = latest record of the window.
    * device: records of the key. Where a null token and a literal ``None``
      token share ``device#None``, the side with more records wins, then the
      later stamp.

    ``ttl_seconds=None`` leaves out ``expired_at``.
    """
    t_tok = epoch_seconds("t_token")
    t_nul = epoch_seconds("t_null")
    null_wins = (F.col("n_null") > F.col("n_token")) | (
        (F.col("n_null") == F.col("n_token")) & (t_nul > t_tok))
    is_db = F.col("scope") == "db"
    accumulate = (F.when(is_db, F.col("n_token"))
                  .when(null_wins, F.col("n_null"))
                  .otherwise(F.col("n_token")))
    stamp = (F.when(is_db, F.greatest(t_tok, t_nul))
             .when(null_wins, t_nul)
             .otherwise(t_tok))
    threshold = F.when(is_db, F.lit(int(db_threshold))).otherwise(F.lit(int(device_threshold)))
    rows = scopes.select(
        F.when(is_db, F.lit("db")).otherwise(state_id(F.col("key"))).alias("id"),
        epoch_seconds(F.col("window.start")).alias("window_begin"),
        epoch_seconds(F.col("window.end")).alias("window_end"),
        accumulate.alias("accumulate"),
        stamp.alias("create_timestamp"),
        threshold.alias("_threshold"),
    ).withColumn("is_over_threshold", F.col("accumulate") > F.col("_threshold"))
    cols = STATE_COLUMNS if ttl_seconds is not None else STATE_COLUMNS[:-1]
    if ttl_seconds is not None:
        rows = rows.withColumn("expired_at", expiry(F.col("create_timestamp"), ttl_seconds))
    return rows.select(*cols)


def expiry(stamp: Column | str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> Column:
    """Expiry of a write: its stamp plus the lifetime, whatever the window size."""
    c = F.col(stamp) if isinstance(stamp, str) else stamp
    return c + F.lit(int(ttl_seconds))


def is_live(expires_at: Column | str, as_of: int) -> Column:
    """True while a row has not expired at ``as_of`` (expiry strictly later)."""
    c = F.col(expires_at) if isinstance(expires_at, str) else expires_at
    return c > F.lit(int(as_of))


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Written as ``row_number() = 1``, which Spark plans with a partial
    WindowGroupLimit before the shuffle: each map task forwards at most one
    row per key, so a key written in every batch (``db``, a hot device) does
    not pile up in one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_state(changelog: DataFrame) -> DataFrame:
    """The state view: per id the row of the newest window, then the highest count."""
    return latest_per_key(changelog, "id", [F.col("window_begin").desc(), F.col("accumulate").desc(),
                                            F.col("create_timestamp").desc_nulls_last()])


def live_state_as_of(state: DataFrame, as_of: int) -> DataFrame:
    """Rows a reader sees at ``as_of``: expiry is applied after the latest row was chosen."""
    return state.where(is_live("expired_at", as_of))


def stale_flags(state: DataFrame, as_of: int) -> DataFrame:
    """Latest rows still flagged although expired at ``as_of``: a silent key is never rewritten."""
    return state.where(F.col("is_over_threshold") & (F.col("expired_at") <= F.lit(int(as_of))))
