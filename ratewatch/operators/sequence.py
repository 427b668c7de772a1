"""Stream-order analyses that would otherwise need one task per shard or key.

A stream shard is a very large, ordered group: a per-shard window function
would put a whole shard (a hot one holds a large part of all traffic) into
one task. These operators split each group into ranges, compute within the
ranges in parallel, and stitch the ranges together through small per-range
summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators.joins import join_small
from ratewatch.session import new_run_dir
from ratewatch.sources.sinks import write_and_read

MICROS = 1_000_000


def running_before(df: DataFrame, group_col: str, order_cols: list[str], value_col: str | list[str], *,
                   how: str = "max", ranges: int | None = None, out_col: str | list[str] = "_before") -> DataFrame:
    """Per row, an aggregate (``how``: "max" or "sum") of ``value_col`` over the
    rows before it in its group, ordered by ``order_cols``. Several value
    columns (with as many output columns) are computed in the same pass. A
    running maximum is null for a group's first row; a running sum is 0.

    The rows are range-partitioned by group and order, and each keeps the number
    of its range, so a large group is many ranges and small groups share one.
    ``ranges`` sets their number (by default Spark's shuffle partitions). Where
    ranges begin differs between runs of a plan, so the numbered rows are
    stored. Within a range a window gives the running aggregate; the few groups
    that go on in a further range also get the aggregate of their earlier ones.
    Rows equal in all order columns share a range. Adds the output columns and
    ``_range`` to ``df``.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    keys = [group_col, *order_cols]
    parts = df.repartitionByRange(*keys) if ranges is None else df.repartitionByRange(ranges, *keys)
    ranged = write_and_read(parts.withColumn("_range", F.spark_partition_id()), new_run_dir(df.sparkSession, "ranges"))

    totals = ranged.groupBy(group_col, "_range").agg(*(agg(v).alias(f"_r{i}") for i, v in enumerate(values)))
    before = Window.partitionBy(group_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(group_col, "_range", F.count(F.lit(1)).over(before).alias("_earlier"),
                          *(agg(f"_r{i}").over(before).alias(f"_carry{i}") for i in range(len(values)))) \
        .where("_earlier > 0").drop("_earlier")

    earlier = (Window.partitionBy(group_col, "_range").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select("*", *(agg(v).over(earlier).alias(f"_local{i}") for i, v in enumerate(values)))
    joined = join_small(local, carry, [group_col, "_range"])
    made = []
    for i, out in enumerate(outs):
        own, carried = F.col(f"_local{i}"), F.col(f"_carry{i}")
        made.append((F.greatest(own, carried) if how == "max"
                     else F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))).alias(out))
    return joined.select(*ranged.columns, *made)


def running_max_before(df: DataFrame, group_col: str, order_cols: list[str], value_col: str | list[str],
                       **kw) -> DataFrame:
    """``running_before`` with ``how="max"``: the largest value before each row."""
    kw.setdefault("out_col", "_max_before")
    return running_before(df, group_col, order_cols, value_col, how="max", **kw)


def late_records(records: DataFrame, delay_seconds: int = 300, *, ranges: int | None = None,
                 group_col: str = "shard_id", order_col: str = "seq_no", time_col: str = "arrival_ts") -> DataFrame:
    """Records stamped more than ``delay_seconds`` behind what their shard had
    already delivered: arrival more than the delay before the largest arrival of
    records with a smaller sequence number in the same shard.

    Built on ``running_max_before``, so no shard is processed as one group.
    Copies of a record share its sequence number and arrival, so seeing a copy
    as "earlier" never makes a record late; late rows are deduplicated within
    their range at the end. Columns: shard_id, seq_no, arrival_ts, lag_seconds.
    """
    base = records.select(group_col, order_col, time_col)
    m = running_max_before(base, group_col, [order_col], time_col, ranges=ranges, out_col="_prev_max")
    lag_us = F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col(time_col))
    late = m.select(group_col, order_col, time_col, "_range", (lag_us / F.lit(MICROS)).alias("lag_seconds")) \
        .where(F.col("lag_seconds") > F.lit(float(delay_seconds)))
    # Copies of a record share its range: keep one without a new shuffle.
    copies = Window.partitionBy(group_col, "_range", order_col).orderBy(time_col)
    return (late.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
            .select(group_col, order_col, time_col, "lag_seconds"))


def retry_pairs(records: DataFrame, max_gap_seconds: int = 30, *, bucket_seconds: int = 3600,
                max_rows_per_bucket: int = 500_000) -> DataFrame:
    """Records a producer sent again: same partition key and identical payload,
    the previous such record (by arrival, then sequence number) at most
    ``max_gap_seconds`` earlier.

    The group of one key and payload can be huge (a device repeating the same
    heartbeat), so it is split by arrival into buckets of ``bucket_seconds``;
    a bucket where one key has more than ``max_rows_per_bucket`` rows is cut
    further into equal sub-buckets, never narrower than the gap (the sizes
    come from a counting pass over the narrow key and time columns; a key's
    count bounds each of its payload groups, and sizes only balance the work,
    never change the result). Each bucket also sees
    the records of the previous bucket's last ``max_gap_seconds``, so a
    predecessor close enough to count is always in view, and a record whose
    true predecessor is further away finds none. Copies (same shard and
    sequence number) are adjacent in that order and are skipped.
    Columns: shard_id, seq_no, previous_seq_no, gap_ms.
    """
    bucket_us = int(bucket_seconds) * MICROS
    gap_us = int(max_gap_seconds) * MICROS
    if gap_us > bucket_us:
        raise ValueError("bucket_seconds must not be shorter than max_gap_seconds")
    most_parts = max(1, bucket_us // max(gap_us, 1))
    us = F.unix_micros("arrival_ts")
    coarse = F.floor(us / F.lit(bucket_us)).cast("bigint").alias("_coarse")
    hot = (records.groupBy("partition_key", coarse).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(int(max_rows_per_bucket)))
           .select("partition_key", "_coarse",
                   F.least(F.ceil(F.col("_n") / F.lit(int(max_rows_per_bucket))),
                           F.lit(int(most_parts))).cast("bigint").alias("_k")))
    base = records.where(F.col("payload").isNotNull()).select(
        "shard_id", "seq_no", "partition_key", "payload", us.alias("_us"), coarse)
    split = join_small(base, hot, ["partition_key", "_coarse"], "left").withColumn(
        "_k", F.coalesce(F.col("_k"), F.lit(1).cast("bigint")))
    start = F.col("_coarse") * F.lit(bucket_us)
    sub = F.floor((F.col("_us") - start) * F.col("_k") / F.lit(bucket_us)).cast("bigint")
    split = split.withColumn("_sub", sub)
    own = F.col("_coarse") * F.lit(int(most_parts)) + F.col("_sub")
    # First instant of the next sub-bucket, and the key of the bucket there.
    sub_end = start + F.ceil((F.col("_sub") + 1) * F.lit(bucket_us) / F.col("_k")).cast("bigint")
    next_key = F.when(F.col("_sub") == F.col("_k") - 1, (F.col("_coarse") + 1) * F.lit(int(most_parts))) \
        .otherwise(own + 1)
    spill = F.when(F.col("_us") >= sub_end - F.lit(gap_us), F.array(own, next_key)).otherwise(F.array(own))
    viewed = split.select("shard_id", "seq_no", "partition_key", "payload", "_us",
                          own.alias("_own"), F.explode(spill).alias("_bucket"))
    w = Window.partitionBy("partition_key", "payload", "_bucket").orderBy("_us", "seq_no", "shard_id")
    with_prev = viewed.select(
        "shard_id", "seq_no", "_us", "_own", "_bucket",
        F.lag("shard_id").over(w).alias("_p_shard"), F.lag("seq_no").over(w).alias("_p_seq"),
        F.lag("_us").over(w).alias("_p_us"))
    is_copy = (F.col("_p_shard") == F.col("shard_id")) & (F.col("_p_seq") == F.col("seq_no"))
    gap = F.col("_us") - F.col("_p_us")
    hits = with_prev.where((F.col("_bucket") == F.col("_own")) & F.col("_p_seq").isNotNull()
                           & ~is_copy & (gap <= F.lit(gap_us)))
    # Each record is emitted once: only in its own bucket, and only by its
    # first copy (later copies see the first as their predecessor).
    return hits.select("shard_id", "seq_no", F.col("_p_seq").alias("previous_seq_no"),
                       F.floor(gap / F.lit(1000)).cast("bigint").alias("gap_ms"))


def drop_late(records: DataFrame, delay_seconds: int = 300, *, rows: DataFrame | None = None, **kw) -> DataFrame:
    """The records without the late ones (all copies of a late record removed).

    ``rows`` are what to keep of the records, with ``shard_id`` and ``seq_no``:
    pass narrow ones, since the join may shuffle them.
    """
    late = late_records(records, delay_seconds, **kw).select("shard_id", "seq_no")
    return (records if rows is None else rows).join(late, ["shard_id", "seq_no"], "left_anti")
