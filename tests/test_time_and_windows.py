"""Epoch seconds, window alignment and UTC fields do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import functions as F
from ratewatch.functions.timefn import (epoch_seconds, iso_utc_from_seconds, ntz_as_utc, utc_date,
                                        window_begin, window_struct)


def _ts(spark, micros):
    return spark.createDataFrame([(m,) for m in micros], "u long").select(
        "u", F.timestamp_micros("u").alias("ts"))


def test_epoch_seconds_round_down(spark):
    df = _ts(spark, [1_704_067_200_999_999, 1_704_067_201_000_000, -1, -1_000_001])
    got = [r[0] for r in df.select(epoch_seconds("ts")).collect()]
    assert got == [1_704_067_200, 1_704_067_201, -1, -2]


def test_seven_minute_windows_align_to_the_epoch(spark):
    # 2024-01-01 00:00:00 UTC falls in [2023-12-31 23:54, 2024-01-01 00:01).
    df = _ts(spark, [1_704_067_200_000_000])
    w = df.select(window_struct("ts", 7).alias("w")).select(
        F.unix_seconds("w.start").alias("s"), F.unix_seconds("w.end").alias("e")).first()
    assert (w["s"], w["e"]) == (1_704_066_840, 1_704_067_260)
    assert df.select(window_begin("ts", 7)).first()[0] == 1_704_066_840


def test_boundary_opens_the_later_window(spark):
    df = _ts(spark, [1_704_067_259_999_999, 1_704_067_260_000_000])
    assert [r[0] for r in df.select(window_begin("ts", 1)).collect()] == [1_704_067_200, 1_704_067_260]


def test_null_time_falls_in_no_window(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp")
    assert df.groupBy(window_struct("ts", 1)).count().count() == 0


def test_utc_fields(spark):
    df = _ts(spark, [1_780_270_200_000_000])  # 2026-05-31 23:30:00 UTC
    r = df.select(utc_date("ts").alias("d"), iso_utc_from_seconds(F.lit(1_780_270_200)).alias("iso")).first()
    assert str(r["d"]) == "2026-05-31"
    assert r["iso"] == "2026-05-31T23:30:00"


def test_wall_clock_read_as_utc(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:07.25",)], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("t"))
    assert df.select(F.unix_micros(ntz_as_utc("t"))).first()[0] == 1_704_067_207_250_000


def test_stamp_time_is_one_instant_within_the_run(spark, small_dir):
    import datetime as dt
    from ratewatch.jobs.records import stamp_time
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    got = stamp_time(spark, small_dir).select(F.unix_micros("processing_time").alias("u")).distinct().collect()
    after = dt.datetime.now(dt.timezone.utc).timestamp()
    assert len(got) == 1
    assert before - 1 <= got[0]["u"] / 1e6 <= after + 1


def test_iso_text_in_the_repeated_daylight_saving_hour(spark):
    # 08:30 and 09:30 UTC on 2026-11-01 are both 01:30 on Los Angeles clocks.
    df = spark.createDataFrame([(1793521800,), (1793525400,), (0,), (-1,)], "s long")
    got = [r[0] for r in df.select(iso_utc_from_seconds("s")).collect()]
    assert got == ["2026-11-01T08:30:00", "2026-11-01T09:30:00", "1970-01-01T00:00:00", "1969-12-31T23:59:59"]


def test_window_length_must_be_a_positive_whole_number_of_minutes():
    import pytest
    from ratewatch.plans.breaker import BreakerConfig
    for bad in (0, 0.5, -5, True):
        with pytest.raises(ValueError):
            BreakerConfig(window_minutes=bad)
    with pytest.raises(ValueError):
        BreakerConfig(device_threshold=-1)
    assert BreakerConfig(window_minutes=5.0).window_minutes == 5.0
