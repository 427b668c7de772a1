"""Which devices to block so that a tripped window comes back to the global threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators.joins import join_small
from ratewatch.operators.sequence import running_before
from ratewatch.operators.windows import TOKEN


def global_trip_causes(counts: DataFrame, threshold: int, *, ranges: int | None = None) -> DataFrame:
    """Per window over ``threshold``, its busiest devices until the others total no more than that.

    ``counts`` has ``window_begin, device_token, accumulate``, one row per
    device and window, and is read several times, so pass a stored table. Equal
    devices rank by token. A histogram, how many devices of a window have each
    count, tells down to which count devices have to go; only those are ranked,
    in ranges, so no task sorts all devices of a window. Columns: window_begin,
    rank, device_token, records, remaining (records of all devices ranked after).
    """
    counts = counts.where(F.col(TOKEN).isNotNull())
    levels = counts.groupBy("window_begin", "accumulate").agg((F.count(F.lit(1)) * F.col("accumulate")).alias("_records"))
    window = Window.partitionBy("window_begin")
    higher = window.orderBy(F.col("accumulate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = levels.select("window_begin", "accumulate", F.sum("_records").over(window).alias("_total"),
                           F.coalesce(F.sum("_records").over(higher), F.lit(0)).alias("_higher")) \
        .where(F.col("_total") - F.col("_higher") > threshold).select("window_begin", "accumulate", "_total")
    busiest = join_small(counts, needed, ["window_begin", "accumulate"], "inner").select(
        "window_begin", (-F.col("accumulate")).alias("_order"), TOKEN, F.col("accumulate").alias("records"), "_total",
        F.lit(1).alias("_one"))
    ranked = running_before(busiest, "window_begin", ["_order", TOKEN], ["records", "_one"], how="sum",
                            ranges=ranges, out_col=["_before", "_rank"])
    left = F.col("_total") - F.col("_before")
    return ranked.where(left > threshold).select(
        "window_begin", (F.col("_rank") + 1).cast("int").alias("rank"), TOKEN, "records", (left - F.col("records")).alias("remaining"))
