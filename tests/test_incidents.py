"""Gate, trip causes, spikes and batch freshness against direct scans of small generated tables."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ratewatch.jobs import incidents
from ratewatch.operators import gate
from ratewatch.operators.causes import global_trip_causes
from ratewatch.operators.gate import gate_records, gate_totals
from ratewatch.operators.offsets import batch_freshness
from ratewatch.operators.readings import hourly_readings
from ratewatch.operators.spikes import rate_spikes
from ratewatch.plans.breaker import BreakerConfig

T0 = 1_780_000_200_000_000


def _scan(records: list[tuple], config: BreakerConfig) -> dict:
    """(db_blocked, device_blocked) per record, by walking through all records in order."""
    size = config.window_minutes * 60_000_000
    states: dict = {}
    counts: dict = defaultdict(int)
    verdicts = {}
    for us, shard, seq, token in sorted(records, key=lambda r: r[:3]):
        blocked = []
        for scope, threshold in (("db", config.db_threshold), (("device", token), config.device_threshold)):
            count, expires = states.get(scope, (0, 0))
            blocked.append(count > threshold and expires > us)
            counts[scope, us // size] += scope != "db" or token is not None
            states[scope] = counts[scope, us // size], (us // 1_000_000 + 300) * 1_000_000
        verdicts[shard, seq] = tuple(blocked)
    return verdicts


def test_gate_matches_a_walk_through_all_records(spark):
    rng = random.Random(4)
    records, us = [], T0
    for seq in range(3000):
        us += rng.choice([0, 0, 1_000, 900_000, 2_000_000, 20_000_000] + [290_000_000, 301_000_000] * (rng.random() < 0.05))
        records.append((us, rng.choice("ab"), seq, rng.choice([None, "None", "x", "x", "x", "y", "Z"])))
    df = spark.createDataFrame(records, "us long, shard_id string, seq_no long, device_token string") \
        .withColumn("arrival_ts", F.timestamp_micros("us")).repartition(6)
    for minutes, db, device in ((5, 30, 10), (1, 5, 3), (7, 40, 0), (30, 60, 25), (12, 0, 5)):
        config = BreakerConfig(window_minutes=minutes, db_threshold=db, device_threshold=device)
        want = _scan(records, config)
        rows = gate_records(df, config).collect()
        assert len(rows) == len(records)
        assert {(r.shard_id, r.seq_no): (r.db_blocked, r.device_blocked) for r in rows} == want
        assert all(r.admitted == (not r.db_blocked and not r.device_blocked) for r in rows)
        assert 0 < sum(map(any, want.values())) < len(want)


def test_gate_counts_copies_once_and_joins_short_stretches(spark, monkeypatch):
    monkeypatch.setattr(gate, "STRETCH", 2)
    rng = random.Random(9)
    records, us = [], T0
    for seq in range(2000):
        us += rng.choice([0, 900_000, 5_000_000, 40_000_000])
        records.append((us, rng.choice("ab"), seq, rng.choice([None, "x", "x", "y"])))
    df = spark.createDataFrame(records + records[::3], "us long, shard_id string, seq_no long, device_token string") \
        .withColumn("arrival_ts", F.timestamp_micros("us"))
    config = BreakerConfig(window_minutes=2, db_threshold=8, device_threshold=3)
    rows = gate_records(df, config).collect()
    assert len(rows) == len(records)
    assert {(r.shard_id, r.seq_no): (r.db_blocked, r.device_blocked) for r in rows} == _scan(records, config)


def test_replaying_more_configurations_deals_records_out_no_more_often(spark):
    records = spark.range(500).select(
        F.timestamp_seconds(F.lit(T0 // 1_000_000) + F.col("id")).alias("arrival_ts"), F.lit("a").alias("shard_id"),
        F.col("id").alias("seq_no"), F.concat(F.lit("d"), F.col("id") % 3).alias("device_token"))
    configs = [BreakerConfig(window_minutes=m, db_threshold=9 * m, device_threshold=2 * m) for m in (1, 2, 5, 5)]
    shuffles = [gate_totals(records, configs[:n])._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                for n in (1, 4)]
    assert shuffles[0] == shuffles[1] > 0


def test_gate_tables_hold_every_record(spark, small_dir):
    once = incidents._records(spark, small_dir).select("shard_id", "seq_no").distinct().count()
    assert incidents.gate_records(spark, small_dir).count() == once


def test_trip_causes_with_ties(spark):
    rng = random.Random(6)
    counts = [(w * 300, f"d{i:03}", rng.choice([1, 1, 1, 2, 3, 9])) for w in range(8) for i in range(rng.choice([5, 60, 200]))]
    counts += [(0, None, 500), (9000, "one", 101), (9300, "one", 100)]
    df = spark.createDataFrame(counts, "window_begin long, device_token string, accumulate long")
    want = []
    for window in {c[0] for c in counts}:
        devices = sorted((-n, token) for w, token, n in counts if w == window and token is not None)
        left = -sum(n for n, _ in devices)
        for rank, (n, token) in enumerate(devices, 1):
            if left <= 100:
                break
            left += n
            want.append((window, rank, token, -n, left))
    for ranges in (1, 7):
        assert sorted(map(tuple, global_trip_causes(df, 100, ranges=ranges).collect())) == sorted(want)


def test_spikes_at_both_edges_of_the_baseline(spark):
    rng = random.Random(7)
    begins = sorted(rng.sample(range(0, 400_000, 300), 500))
    counts = [(begin, token, rng.choice([1, 1, 2, 3, 8, 40])) for begin in begins for token in ("a", "b") if rng.random() < 0.6]
    counts += [(1_000_200, "edge", 11), *((1_000_200 - 86_400 + 300 * i, "edge", 2) for i in range(5)), (1_000_200 - 86_700, "edge", 99)]
    df = spark.createDataFrame([*counts, (0, None, 9)], "window_begin long, device_token string, accumulate long")
    want = set()
    for begin, token, n in counts:
        earlier = [m for b, t, m in counts if t == token and 300 <= begin - b <= 86_400]
        if len(earlier) >= 5 and n * len(earlier) > 5 * sum(earlier):
            want.add((token, begin, n, len(earlier), round(sum(earlier) / len(earlier), 9)))
    assert {(*r[:4], round(r[4], 9)) for r in rate_spikes(df).collect()} == want
    assert ("edge", 1_000_200, 11, 5, 2.0) in want


def test_freshness_of_overlapping_repeated_and_empty_ranges(spark):
    rng = random.Random(9)
    records = [(rng.choice(["s", "s", "s", "t"]), 10_000 + rng.randint(0, 4000)) for _ in range(1500)]
    when = {key: T0 + rng.randint(0, 900_000_000) for key in records}
    commits = []
    for i in range(60):
        start = 10_000 + rng.randint(-500, 4200)
        commits.append((i, rng.choice(["s", "t", "none"]), start, start + rng.choice([-1, 0, 5, 400, 10 ** 12]), T0 + rng.randint(0, 900_000_000)))
    commits += [(b, s, x, y, at + rng.choice([-5, 5])) for b, s, x, y, at in commits[:20]]
    recs = spark.createDataFrame([(s, q, when[s, q]) for s, q in records], "shard_id string, seq_no long, us long") \
        .withColumn("arrival_ts", F.timestamp_micros("us"))
    offs = spark.createDataFrame(commits, "batch_id long, shard_id string, start_seq_no long, end_seq_no long, us long") \
        .withColumn("committed_at", F.timestamp_micros("us"))
    first: dict = {}
    for *key, at in commits:
        first[tuple(key)] = min(at, first.get(tuple(key), at))
    want = set()
    for (batch, shard, start, end), at in first.items():
        waits = [at - us for (s, q), us in when.items() if s == shard and start <= q <= end]
        want.add((batch, shard, start, end, len(waits), min(waits) // 1000 if waits else None,
                  max(waits) // 1000 if waits else None, sum(w > 300_000_000 for w in waits)))
    for rows in (7, 100_000):
        assert set(map(tuple, batch_freshness(recs, offs, rows_per_cell=rows).collect())) == want


def test_only_exact_measurements_are_read(spark):
    data = ["temp=21.5", " temp=1", "temp=1 ", "temp=-3", "=5", "a=b=5", "温度=12", "x\ny=7", "x=7\n", "x=.5", "x=5.", "x=+5", "x=1e3", "temp=21.5", "x"]
    import json
    payload = json.dumps({"device_token": "d", "data": [*data, None, 5]})
    rows = [("s", 1, payload), ("s", 1, payload), ("s", 2, "not json")]
    records = spark.createDataFrame(rows, "shard_id string, seq_no long, payload string").withColumn("arrival_ts", F.timestamp_micros(F.lit(T0)))
    found = {r.metric: (r.readings, r.min_value, r.max_value) for r in hourly_readings(records).collect()}
    assert found == {"temp": (3, -3.0, 21.5), " temp": (1, 1.0, 1.0), "温度": (1, 12.0, 12.0), "x\ny": (1, 7.0, 7.0)}
