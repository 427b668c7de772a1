"""Where a restarted stream resumes, from the checkpoint's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.operators.joins import join_small


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Per shard the last committed sequence number (repeated commits change nothing)."""
    return offsets.groupBy("shard_id").agg(F.max("end_seq_no").alias("resume_after_seq_no"))


def resume_positions(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per shard of the stream: resume position and the input still pending there.

    A record is pending when its sequence number is above the shard's last
    committed one, or the shard has no commit. Committed input is never read
    again; everything after it is. The per-shard positions are one row per
    shard and are joined to the records without shuffling these, once their
    number is checked. Columns: shard_id, resume_after_seq_no,
    pending_records, first_pending_arrival.
    """
    pos = committed_positions(offsets)
    joined = join_small(records.select("shard_id", "seq_no", "arrival_ts"), pos, "shard_id")
    pending = F.col("resume_after_seq_no").isNull() | (F.col("seq_no") > F.col("resume_after_seq_no"))
    return joined.groupBy("shard_id").agg(
        F.max("resume_after_seq_no").alias("resume_after_seq_no"),
        F.count_if(pending).alias("pending_records"),
        F.min(F.when(pending, F.col("arrival_ts"))).alias("first_pending_arrival"))


def pending_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """The records a restarted stream still has to read (not yet committed)."""
    pos = committed_positions(offsets)
    joined = join_small(records, pos, "shard_id")
    keep = F.col("resume_after_seq_no").isNull() | (F.col("seq_no") > F.col("resume_after_seq_no"))
    return joined.where(keep).drop("resume_after_seq_no")


def committed_coverage(records: DataFrame, offsets: DataFrame, **ranges) -> DataFrame:
    """Per shard: which deliveries the previous run committed, skipped or left pending.

    A delivery is committed when some commit's [start_seq_no, end_seq_no]
    range of its shard holds its sequence number; pending when it lies above
    the shard's last committed number (or the shard has no commit); skipped
    otherwise: at or below the resume position but in no committed range, i.e.
    input a restart will never read again.

    Containment is an as-of lookup: range starts and records are ordered
    together by position (a range before a record at the same position), and
    a record is covered when the largest range end seen so far reaches it.
    The running maximum is split into sequence ranges, so a hot shard is not
    one task. Columns: shard_id, resume_after_seq_no, records,
    committed_records, skipped_records, pending_records.
    """
    from ratewatch.operators.sequence import running_max_before
    starts = offsets.select("shard_id", F.col("start_seq_no").alias("_pos"), F.lit(0).alias("_kind"),
                            F.col("end_seq_no").alias("_end"))
    recs = records.select("shard_id", F.col("seq_no").alias("_pos"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("bigint").alias("_end"))
    ordered = running_max_before(starts.unionByName(recs), "shard_id", ["_pos", "_kind"], "_end",
                                 out_col="_reach", **ranges)
    covered = ordered.where(F.col("_kind") == 1).select(
        "shard_id", "_pos", F.coalesce(F.col("_reach") >= F.col("_pos"), F.lit(False)).alias("_covered"))
    pos = committed_positions(offsets)
    with_pos = join_small(covered, pos, "shard_id")
    pending = F.col("resume_after_seq_no").isNull() | (F.col("_pos") > F.col("resume_after_seq_no"))
    return with_pos.groupBy("shard_id").agg(
        F.max("resume_after_seq_no").alias("resume_after_seq_no"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_covered")).alias("committed_records"),
        F.count_if(~F.col("_covered") & ~pending).alias("skipped_records"),
        F.count_if(pending).alias("pending_records"))


def double_read_records(records: DataFrame, offsets: DataFrame, **ranges) -> DataFrame:
    """Records that two or more different committed ranges of their shard hold:
    input a run processed twice after overlapping commits (a repeated commit of
    the same range counts once).

    A sweep line per shard: +1 at each range start, -1 just after each range
    end, records in between; the running sum before a record is the number
    of ranges holding it. It runs on the range-split running sum, so a hot
    shard is not one task. One row per record (copies collapsed).
    Columns: shard_id, seq_no, ranges.
    """
    from pyspark.sql import Window

    from ratewatch.operators.sequence import running_before
    commits = offsets.select("shard_id", "start_seq_no", "end_seq_no").distinct()
    opens = commits.select("shard_id", F.col("start_seq_no").alias("_pos"), F.lit(0).alias("_kind"),
                           F.lit(1).alias("_delta"))
    closes = commits.select("shard_id", (F.col("end_seq_no") + 1).alias("_pos"), F.lit(0).alias("_kind"),
                            F.lit(-1).alias("_delta"))
    recs = records.select("shard_id", F.col("seq_no").alias("_pos"), F.lit(1).alias("_kind"),
                          F.lit(0).alias("_delta"))
    swept = running_before(opens.unionByName(closes).unionByName(recs), "shard_id", ["_pos", "_kind"], "_delta",
                           how="sum", out_col="_holding", **ranges)
    hits = swept.where((F.col("_kind") == 1) & (F.col("_holding") >= 2))
    # Copies of a record share its range: keep one without a new shuffle.
    copies = Window.partitionBy("shard_id", "_range", "_pos").orderBy("_kind")
    return (hits.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
            .select("shard_id", F.col("_pos").alias("seq_no"), F.col("_holding").cast("bigint").alias("ranges")))


def batch_freshness(records: DataFrame, offsets: DataFrame, stale_seconds: int = 300, *,
                    rows_per_cell: int = 100_000) -> DataFrame:
    """Per committed range: its records and how long they waited from arrival until the commit.

    A record counts in every range of its shard that holds it. Shards are cut
    into cells of about ``rows_per_cell`` records each at fixed positions;
    records meet the ranges that touch their cell, so a hot shard is many small
    joins. The range's result is put together from its cells. A repeated commit
    counts once, at its earliest time. Columns: batch_id, shard_id,
    start_seq_no, end_seq_no, records, shortest_wait_ms, longest_wait_ms
    (rounded down; null without records), stale_records.
    """
    key = ["batch_id", "shard_id", "start_seq_no", "end_seq_no"]
    ranges = offsets.groupBy(*key).agg(F.min("committed_at").alias("committed_at"))
    once = records.select("shard_id", "seq_no", "arrival_ts").dropDuplicates(["shard_id", "seq_no"])
    shards = records.groupBy("shard_id").agg(F.count(F.lit(1)).alias("_n"), F.min("seq_no").alias("_low"),
                                             F.max("seq_no").alias("_high"))
    width = F.ceil((F.col("_high") - F.col("_low") + 1) / F.ceil(F.col("_n") / rows_per_cell))
    shards = shards.select("shard_id", "_low", "_high", width.alias("_width"))

    def cell(position):
        return F.floor((position - F.col("_low")) / F.col("_width"))

    placed = join_small(once, shards, "shard_id", "inner").select(
        "shard_id", "seq_no", "arrival_ts", cell(F.col("seq_no")).alias("_cell"))
    touched = join_small(ranges, shards, "shard_id", "inner") \
        .where((F.col("start_seq_no") <= F.col("end_seq_no")) & (F.col("start_seq_no") <= F.col("_high"))
               & (F.col("end_seq_no") >= F.col("_low"))) \
        .select(*key, "committed_at", F.explode(F.sequence(
            cell(F.greatest("start_seq_no", "_low")), cell(F.least("end_seq_no", "_high")))).alias("_cell"))
    wait = F.unix_micros("committed_at") - F.unix_micros("arrival_ts")
    held = join_small(placed, touched, ["shard_id", "_cell"], "inner") \
        .where(F.col("seq_no").between(F.col("start_seq_no"), F.col("end_seq_no"))) \
        .groupBy(*key).agg(F.count(F.lit(1)).alias("records"),
                           F.floor(F.min(wait) / 1000).alias("shortest_wait_ms"),
                           F.floor(F.max(wait) / 1000).alias("longest_wait_ms"),
                           F.count_if(wait > stale_seconds * 1_000_000).alias("stale_records"))
    zero = F.lit(0).cast("long")
    return ranges.join(held, key, "left").select(
        *key, F.coalesce("records", zero).alias("records"), "shortest_wait_ms", "longest_wait_ms",
        F.coalesce("stale_records", zero).alias("stale_records"))
