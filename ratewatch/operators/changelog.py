"""The state changelog: the log of state writes and the state it implies.

A micro-batch writes its rows under its batch id; a replayed batch (a higher
``attempt``) replaces the rows of its earlier attempt. Reading the log back:

* ``effective_changelog`` - the rows that survive replays;
* ``conditional_upsert``  - the state a key-value store holds after applying
  the writes in order with "write only if the stamp is strictly newer";
* ``versioned_upsert``    - per key the write of the newest window and, in
  it, the highest count: the same whatever order the writes arrive in.

Both upserts are order-independent aggregates over the whole log, so they
run as one shuffle by key instead of a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.operators.state import latest_per_key


def effective_changelog(writes: DataFrame) -> DataFrame:
    """Rows of each batch's highest attempt; batches never replayed keep all rows.

    The highest attempt per batch is a small aggregate (one row per batch);
    a left-semi join keeps the matching rows, and adaptive execution
    broadcasts that side when its measured size allows.
    """
    last = writes.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return writes.join(last, ["batch_id", "attempt"], "left_semi")


def conditional_upsert(writes: DataFrame) -> DataFrame:
    """State after applying writes in ``write_id`` order with the store's rule.

    The first write of a key inserts; a later write lands only when its
    stamp is strictly greater than the stored one (or the stored one is
    null), and a write without a stamp never replaces. Stored stamps thus
    only grow, so the final row is the earliest write carrying the key's
    greatest stamp, or the first write when no write has a stamp.
    """
    return latest_per_key(writes, "id", [F.col("create_timestamp").desc_nulls_last(),
                                         F.col("write_id").asc()])


def versioned_upsert(writes: DataFrame) -> DataFrame:
    """Per key the write with the greatest (window_begin, accumulate); ties to the
    smallest write_id."""
    return latest_per_key(writes, "id", [F.col("window_begin").desc(), F.col("accumulate").desc(),
                                         F.col("write_id").asc()])


def compact(writes: DataFrame) -> DataFrame:
    """Current row per key from a changelog with replays: effective rows, then versioned.

    Compacting a compacted changelog returns it unchanged.
    """
    return versioned_upsert(effective_changelog(writes))


def notification_per_write(changelog: DataFrame) -> DataFrame:
    """One row per (batch_id, id, window_begin): the write with the larger count,
    then the larger write_id."""
    return latest_per_key(changelog, ["batch_id", "id", "window_begin"],
                          [F.col("accumulate").desc(), F.col("write_id").desc()])


def write_outcomes(writes: DataFrame, **ranges) -> DataFrame:
    """Per batch: writes issued, and how the store's conditional rule treated them.

    A key's first write lands; a later one lands when its stamp is above the
    stored stamp (the greatest stamp the key had so far) or nothing was
    stored yet; otherwise it is rejected as equal, older or unstamped. The
    "so far" maxima come from ``running_max_before``, so a key written in
    every batch (``db``) is not one task. Columns: batch_id, writes, landed,
    rejected_equal, rejected_older, rejected_no_stamp.
    """
    from ratewatch.operators.sequence import running_max_before
    base = writes.select("id", "write_id", "batch_id", "create_timestamp")
    prior = running_max_before(base, "id", ["write_id"], ["write_id", "create_timestamp"],
                               out_col=["_earlier_write", "_stored"], **ranges)
    stamp, stored = F.col("create_timestamp"), F.col("_stored")
    outcome = (F.when(F.col("_earlier_write").isNull(), F.lit("landed"))
               .when(stamp.isNull(), F.lit("no_stamp"))
               .when(stored.isNull() | (stamp > stored), F.lit("landed"))
               .when(stamp == stored, F.lit("equal"))
               .otherwise(F.lit("older")))
    tagged = prior.select("batch_id", outcome.alias("outcome"))
    return tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(F.col("outcome") == "landed").alias("landed"),
        F.count_if(F.col("outcome") == "equal").alias("rejected_equal"),
        F.count_if(F.col("outcome") == "older").alias("rejected_older"),
        F.count_if(F.col("outcome") == "no_stamp").alias("rejected_no_stamp"))


def upsert(current: DataFrame, updates: DataFrame, *, key: str = "id",
           version: tuple[str, ...] = ("create_timestamp",), order_col: str | None = None) -> DataFrame:
    """Upsert ``updates`` into a ``current`` state table: per key, insert when
    absent; replace when the update's version is strictly greater; otherwise the
    current row stays (equal versions included).

    Versions compare column by column; a null version is lowest. Among several
    updates of one key, the greatest version wins, ties to the earliest in
    ``order_col`` (write order) when given. Both inputs need the same columns;
    the result has them too. One shuffle by key.
    """
    cols = current.columns
    tagged = (current.select(*cols, F.lit(0).alias("_side"))
              .unionByName(updates.select(*cols, F.lit(1).alias("_side"))))
    order = [F.col(v).desc_nulls_last() for v in version] + [F.col("_side").asc()]
    if order_col:
        order.append(F.col(order_col).asc())
    return latest_per_key(tagged, key, order).select(*cols)
