"""Which records a consumer that honours the breaker would admit.

Records arrive in one order (arrival, shard, sequence number), and each one
rewrites the state of its scope: how many records the scope has had so far in
the record's window. The next record of the scope is blocked when that count
is over the threshold and the state hasn't expired.

No task needs to see that whole order. A state lives for a short time only, so
a device's records are dealt out by stretches of time, each of which also sees
the end of the one before. The global scope has too many records for that.
Within a window its count only grows, so it blocks everything after one record,
the one that takes it over the threshold. Counts per second tell in which
second that is, and only that second's records are ranked. What a window
inherits from the one before concerns its first record alone. With windows
longer than a state lives, the same holds for every stretch of a lifetime, here
called a span.

Several configurations are replayed together: the records are dealt out once,
however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.timefn import window_begin
from ratewatch.operators.joins import join_small
from ratewatch.plans.breaker import BreakerConfig
from ratewatch.session import new_run_dir
from ratewatch.sources.sinks import write_and_read

ORDER = ["arrival_ts", "shard_id", "seq_no"]
# A stretch of a device's records is this many times as long as what it sees of the one before.
STRETCH = 20


def _place() -> Column:
    return F.struct(*ORDER)


def _span(second: Column, start: Column, ttl_seconds: Column | int) -> Column:
    return F.floor((second - start) / ttl_seconds)


def _global_blocks(records: DataFrame, configs: Sequence[BreakerConfig]) -> DataFrame:
    """Per configuration and span in which the global scope blocks something: the record from which on it
    does (``_trip``, that one not included), the span's first record, and whether that one is blocked."""
    spark = records.sparkSession
    once = write_and_read(
        records.select(*ORDER, F.col("device_token").isNotNull().alias("_counted")).dropDuplicates(["shard_id", "seq_no"])
        .withColumn("_second", F.unix_seconds("arrival_ts")), new_run_dir(spark, "gate-order"))
    seconds = write_and_read(once.groupBy("_second").agg(F.count_if("_counted").alias("_count")), new_run_dir(spark, "gate-seconds"))

    settings = F.array(*(F.struct(F.lit(i).alias("_config"), F.lit(c.window_minutes * 60).cast("long").alias("size"),
                                  F.lit(c.db_threshold).cast("long").alias("threshold"), F.lit(c.ttl_seconds).cast("long").alias("ttl"))
                         for i, c in enumerate(configs)))
    start = F.col("_second") - F.pmod("_second", "size")
    window = ["_config", "_window"]
    counted = seconds.select("*", F.inline(settings)).withColumn("_window", start) \
        .withColumn("_span", _span(F.col("_second"), F.col("_window"), F.col("ttl"))) \
        .withColumn("_through", F.sum("_count").over(Window.partitionBy(*window).orderBy("_second")))
    nth = F.col("threshold") + 1 - F.col("_through") + F.col("_count")
    trips_here = (nth >= 1) & (nth <= F.col("_count"))
    before = Window.partitionBy("_config").orderBy("_window", "_span")
    until = F.when(F.col("_through") > F.col("threshold"), F.col("_last") + F.col("ttl"))
    spans = counted.groupBy(*window, "_span", "threshold", "ttl").agg(
        F.min("_second").alias("_second"), F.max("_second").alias("_last"), F.max("_through").alias("_through"),
        F.max(F.when(trips_here, F.struct("_second", nth.alias("_nth")))).alias("_trips")) \
        .withColumn("_first_blocked", F.coalesce(F.lag(until).over(before) > F.col("_second"), F.lit(False))) \
        .withColumn("_trips", F.max("_trips").over(Window.partitionBy(*window))) \
        .where(F.col("_trips").isNotNull() | F.col("_first_blocked"))
    spans = write_and_read(spans.select(*window, "_span", "_second", "_trips", "_first_blocked"), new_run_dir(spark, "gate-spans"))

    sought = spans.select(F.explode(F.array("_second", "_trips._second")).alias("_second")).where("_second IS NOT NULL").distinct()
    so_far = Window.partitionBy("_second").orderBy(*ORDER)
    ranked = join_small(once, sought, "_second", "inner").select(
        "_second", "_counted", _place().alias("_place"), F.row_number().over(so_far).alias("_row"),
        F.count_if("_counted").over(so_far).alias("_nth"))
    ranked = write_and_read(ranked, new_run_dir(spark, "gate-ranked"))
    firsts = ranked.where("_row = 1").select("_second", F.col("_place").alias("_first"))
    trips = ranked.where("_counted").select(F.struct("_second", "_nth").alias("_trips"), F.col("_place").alias("_trip"))
    return write_and_read(spans.join(firsts, "_second").join(trips, "_trips", "left")
                          .select(*window, "_span", "_trip", "_first", "_first_blocked"), new_run_dir(spark, "gate-blocks"))


def _device_blocked(records: DataFrame, configs: Sequence[BreakerConfig]) -> DataFrame:
    """``records``, each once, with ``_device_0``, ``_device_1``... : whether the device scope blocks it."""
    lead = max(c.window_minutes * 60 + c.ttl_seconds for c in configs)
    length = STRETCH * lead
    second = F.unix_seconds("arrival_ts")
    own = F.floor(second / length)
    seen_by = F.when(F.pmod(second, F.lit(length)) >= length - lead, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = records.withColumn("_stretch", F.explode(seen_by))
    order = Window.partitionBy("device_token", "_stretch").orderBy(*ORDER)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    once = dealt.withColumn("_copy", F.coalesce(F.lag(_place()).over(order) == _place(), F.lit(False))).where("NOT _copy").drop("_copy")
    # A record's predecessor, and the row with which the predecessor's window began.
    placed = once.withColumns({"_row": F.row_number().over(order), "_before": F.lag("arrival_ts").over(order)})
    sizes = sorted({c.window_minutes for c in configs})
    begins = {m: F.col("_before").isNull() | (window_begin("_before", m) < window_begin("arrival_ts", m)) for m in sizes}
    placed = placed.withColumns({f"_begin_{m}": F.max(F.when(begins[m], F.col("_row"))).over(earlier) for m in sizes})
    blocked = {f"_device_{i}": F.coalesce(
        (F.col("_row") - F.col(f"_begin_{c.window_minutes}") > c.device_threshold)
        & (F.unix_seconds("_before") + c.ttl_seconds > second), F.lit(False)) for i, c in enumerate(configs)}
    return placed.where(F.col("_stretch") == own).select(*records.columns, *(v.alias(k) for k, v in blocked.items()))


def _replay(records: DataFrame, configs: Sequence[BreakerConfig]) -> DataFrame:
    """``records``, each once, with ``_db_i`` and ``_device_i`` for each configuration i."""
    blocks = _global_blocks(records, configs)
    gated = _device_blocked(records, configs)
    for i, config in enumerate(configs):
        start = window_begin("arrival_ts", config.window_minutes)
        gated = gated.withColumns({"_window": start, "_span": _span(F.unix_seconds("arrival_ts"), start, config.ttl_seconds)})
        gated = join_small(gated, blocks.where(F.col("_config") == i).drop("_config"), ["_window", "_span"]) \
            .withColumn(f"_db_{i}", F.coalesce(F.when(_place() == F.col("_first"), F.col("_first_blocked"))
                                               .otherwise(_place() > F.col("_trip")), F.lit(False))) \
            .drop("_window", "_span", "_trip", "_first", "_first_blocked")
    return gated


def gate_records(records: DataFrame, config: BreakerConfig) -> DataFrame:
    """``records`` with ``db_blocked``, ``device_blocked`` and ``admitted`` (neither).

    ``records`` has ``shard_id, seq_no, arrival_ts, device_token`` and may have
    other columns. Copies of a record, equal in all columns, count once and
    give one row. The global count leaves out records without a token, but they
    are blocked like others; together they count as one device.
    """
    return _replay(records, [config]).select(
        *records.columns, F.col("_db_0").alias("db_blocked"), F.col("_device_0").alias("device_blocked"),
        (~F.col("_db_0") & ~F.col("_device_0")).alias("admitted"))


def gate_totals(records: DataFrame, configs: Sequence[BreakerConfig]) -> DataFrame:
    """One row per configuration: its number in ``configs``, records, those that each scope and either scope
    blocks, and devices with a blocked record."""
    gated = _replay(records, configs)
    every = range(len(configs))
    any_device = F.greatest(*(F.col(f"_device_{i}") for i in every), F.lit(False))
    # Devices without a blocked record needn't be told apart.
    totals = gated.groupBy(F.when(any_device, F.col("device_token")).alias("_blocked")).agg(
        F.count(F.lit(1)).alias("records"),
        *(F.count_if(f"_db_{i}").alias(f"_db_{i}") for i in every),
        *(F.count_if(f"_device_{i}").alias(f"_device_{i}") for i in every),
        *(F.count_if(F.col(f"_db_{i}") | F.col(f"_device_{i}")).alias(f"_held_{i}") for i in every))
    named = F.col("_blocked").isNotNull()
    total = totals.agg(F.array(*(F.struct(
        F.lit(i).alias("config"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.coalesce(F.sum(f"_db_{i}"), F.lit(0)).alias("db_blocked"), F.coalesce(F.sum(f"_device_{i}"), F.lit(0)).alias("device_blocked"),
        F.coalesce(F.sum(f"_held_{i}"), F.lit(0)).alias("held_back"),
        F.count_if(named & (F.col(f"_device_{i}") > 0)).alias("devices_blocked")) for i in every)).alias("_totals"))
    return total.select(F.inline("_totals"))
