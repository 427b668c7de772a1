"""Device windows far above the device's own recent traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators.windows import TOKEN


def rate_spikes(counts: DataFrame, *, times: int = 5, least_windows: int = 5, nearest: int = 300,
                farthest: int = 86_400) -> DataFrame:
    """Windows with more than ``times`` the mean count of the device's windows ``nearest`` to ``farthest`` seconds earlier.

    ``counts`` has ``window_begin`` (epoch seconds), ``device_token`` and
    ``accumulate``; only windows with records are in it, so a device's windows
    lie at uneven distances. Fewer than ``least_windows`` earlier ones give no
    verdict. A device's history is cut into stretches of ``farthest`` seconds,
    each seen together with the one before it, so a task never orders more of a
    device than that. Columns: device_token, window_begin, accumulate,
    baseline_windows, baseline_mean.
    """
    stretch = F.floor(F.col("window_begin") / farthest)
    seen = counts.where(F.col(TOKEN).isNotNull()).select(
        TOKEN, "window_begin", "accumulate", stretch.alias("_own"), F.explode(F.array(stretch, stretch + 1)).alias("_stretch"))
    baseline = Window.partitionBy(TOKEN, "_stretch").orderBy("window_begin").rangeBetween(-farthest, -nearest)
    judged = seen.select("*", F.count(F.lit(1)).over(baseline).alias("baseline_windows"),
                         F.sum("accumulate").over(baseline).alias("_records"))
    # A product, not the mean, so that a count of exactly that many times it is no spike.
    spike = F.col("accumulate") * F.col("baseline_windows") > F.col("_records") * times
    return judged.where((F.col("_own") == F.col("_stretch")) & (F.col("baseline_windows") >= least_windows) & spike).select(
        TOKEN, "window_begin", "accumulate", "baseline_windows", (F.col("_records") / F.col("baseline_windows")).alias("baseline_mean"))
