"""Numeric measurements in the data lists that devices send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.records import parse_whole
from ratewatch.functions.timefn import truncate_instant

# The name is all before the first "=", line breaks included; the number is all after it.
MEASUREMENT = r"(?s)\A([^=]+)=(-?[0-9]+(?:\.[0-9]+)?)\z"


def measurements(records: DataFrame) -> DataFrame:
    """``hour, device_token, metric, value``: each ``NAME=NUMBER`` element of each record's data list.

    Other elements are left out. A record that was delivered again counts once:
    the lists are reduced to their measurements first, so the shuffle that
    compares deliveries carries no payloads.
    """
    parsed = records.select("shard_id", "seq_no", truncate_instant("arrival_ts", 3600).alias("hour"),
                            parse_whole("payload").alias("_p"))
    found = F.filter(F.col("_p.data"), lambda e: F.coalesce(e.rlike(MEASUREMENT), F.lit(False)))
    once = parsed.select("shard_id", "seq_no", "hour", "_p.device_token", found.alias("_found")) \
        .where(F.size("_found") > 0).dropDuplicates(["shard_id", "seq_no"])
    element = once.select("hour", "device_token", F.explode("_found").alias("_e"))
    return element.select("hour", "device_token", F.regexp_extract("_e", MEASUREMENT, 1).alias("metric"),
                          F.regexp_extract("_e", MEASUREMENT, 2).cast("double").alias("value"))


def hourly_readings(records: DataFrame) -> DataFrame:
    """Per hour, device and metric: number, smallest, largest and mean value of its measurements."""
    return measurements(records).groupBy("hour", "device_token", "metric").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
