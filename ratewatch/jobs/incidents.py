"""Jobs for incident response and tuning: what the breaker holds back, what trips it, and when flags come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.records import device_token
from ratewatch.functions.settings import SETTING_KEYS, invalid_reason, setting_numbers
from ratewatch.jobs.breaker import DEFAULT
from ratewatch.operators import causes, gate, offsets, readings, spikes
from ratewatch.operators.windows import device_window_counts, timed_tokens
from ratewatch.plans.breaker import BreakerConfig
from ratewatch.session import new_run_dir
from ratewatch.sources.sinks import write_and_read
from ratewatch.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_records")


def _device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = device_window_counts(timed_tokens(_records(spark, data_dir)), DEFAULT.window_minutes)
    return write_and_read(counts.drop("window_end"), new_run_dir(spark, "device_counts"))


def gate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which records a consumer honouring the breaker admits.

    Admitted and held-back records are written, as they came, to the folders
    ``admitted=true`` and ``admitted=false`` of one table.
    """
    tokens = _records(spark, data_dir).withColumn("device_token", device_token("payload"))
    gated = gate.gate_records(tokens, DEFAULT).drop("device_token")
    return write_and_read(gated, new_run_dir(spark, "gate"), partition_by=["admitted"]).select(
        "shard_id", "seq_no", "arrival_ts", "db_blocked", "device_blocked", "admitted")


def settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every usable stored configuration would have held back of the recorded stream.

    Configurations with the same window and thresholds are replayed once. There
    are a few stored versions, however long the stream is.
    """
    numbers = setting_numbers("value")
    whole = [name for name, rule in SETTING_KEYS if rule.endswith("whole")]
    stored = read_table(spark, data_dir, "breaker_settings").where(invalid_reason("value").isNull()).select(
        "setting_id", *(numbers.getField(name).cast("long").alias(name) for name in whole))
    same = stored.groupBy(*whole).agg(F.collect_list("setting_id").alias("ids")).collect()
    empty = spark.createDataFrame([], "setting_id long, records long, db_blocked long, device_blocked long, "
                                      "held_back long, devices_blocked long")
    if not same:
        return empty
    records = timed_tokens(_records(spark, data_dir), keep=["shard_id", "seq_no"]).withColumnRenamed("time", "arrival_ts")
    totals = gate.gate_totals(records, [BreakerConfig(
        window_minutes=row["window_size_minute"], db_threshold=row["db_threshold"], device_threshold=row["device_threshold"])
        for row in same])
    ids = F.array(*(F.array(*(F.lit(i).cast("long") for i in row["ids"])) for row in same))
    return totals.select(F.explode(ids[F.col("config")]).alias("setting_id"), *empty.columns[1:])


def global_trip_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest devices to block in each window over the global threshold."""
    return causes.global_trip_causes(_device_counts(spark, data_dir), DEFAULT.db_threshold)


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device windows with over five times the device's mean count of the day before."""
    return spikes.rate_spikes(device_window_counts(timed_tokens(_records(spark, data_dir)), DEFAULT.window_minutes))


def batch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the records of each committed range waited for their commit."""
    return offsets.batch_freshness(_records(spark, data_dir), read_table(spark, data_dir, "stream_offsets"))


def device_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly table of the measurements in the data lists, per device and metric."""
    return write_and_read(readings.hourly_readings(_records(spark, data_dir)), new_run_dir(spark, "readings"))
