"""Late arrivals and producer retries, split into ranges and buckets, against
brute-force versions over whole groups. Small ranges and buckets put many
records on range edges."""

from __future__ import annotations

import random

from ratewatch.operators.sequence import late_records, retry_pairs, running_before

RECORDS = "seq_no long, shard_id string, partition_key string, arrival_ts timestamp, payload string"
T0 = 1_780_272_000


def _records(spark, seed=3, n=1500):
    """Made-up stream records: a hot shard, late stamps, copies, null and empty payloads."""
    rng = random.Random(seed)
    rows, t = [], {}
    for i in range(n):
        shard = rng.choice(["s0", "s1", "s1", "s1", "s2"])  # s1 is hot
        t[shard] = t.get(shard, 0) + rng.randint(0, 40)
        ts = t[shard] - (rng.randint(301, 3600) if rng.random() < 0.05 else 0)
        key = rng.choice(["k1", "k2", "k3"]) if shard == "s1" else f"k{shard}"
        payload = rng.choice(['{"device_token":"a"}', '{"device_token":"b"}', None, ""])
        row = (1000 + i, shard, key, ts, payload)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a redelivered copy
    df = spark.createDataFrame(
        [(s, sh, k, None, p) for s, sh, k, _, p in rows], RECORDS)
    from pyspark.sql import functions as F
    times = spark.createDataFrame([(r[0], r[1], T0 * 1_000_000 + r[3] * 1_000_000 + (r[0] % 7) * 1000)
                                   for r in rows], "seq_no long, shard_id string, us long")
    df = df.drop("arrival_ts").join(times.dropDuplicates(["seq_no", "shard_id"]), ["seq_no", "shard_id"]) \
        .withColumn("arrival_ts", F.timestamp_micros("us")).drop("us")
    return df.select("seq_no", "shard_id", "partition_key", "arrival_ts", "payload"), rows


def _us(r):
    return T0 * 1_000_000 + r[3] * 1_000_000 + (r[0] % 7) * 1000


def test_late_records_match_a_scan_of_each_shard(spark):
    df, rows = _records(spark)
    distinct = sorted({(r[1], r[0]): r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    want, best = {}, {}
    for r in distinct:
        prev = best.get(r[1])
        if prev is not None and prev - _us(r) > 300 * 1_000_000:
            want[(r[1], r[0])] = (prev - _us(r)) / 1e6
        best[r[1]] = _us(r) if prev is None else max(prev, _us(r))
    for ranges in (1, 3, 16, 64):
        got = {(x["shard_id"], x["seq_no"]): x["lag_seconds"]
               for x in late_records(df, 300, ranges=ranges).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert want


def test_retry_pairs_match_a_scan_of_each_group(spark):
    df, rows = _records(spark, seed=11, n=2500)
    distinct = {(r[1], r[0]): r for r in rows if r[4] is not None}.values()
    groups = {}
    for r in distinct:
        groups.setdefault((r[2], r[4]), []).append(r)
    want = {}
    for g in groups.values():
        g.sort(key=lambda r: (_us(r), r[0]))
        for prev, cur in zip(g, g[1:]):
            gap = _us(cur) - _us(prev)
            if gap <= 30 * 1_000_000:
                want[(cur[1], cur[0])] = (prev[0], gap // 1000)
    for bucket, limit in ((30, 500_000), (45, 500_000), (3600, 500_000), (3600, 3), (7200, 1), (95, 2)):
        got = {(x["shard_id"], x["seq_no"]): (x["previous_seq_no"], x["gap_ms"])
               for x in retry_pairs(df, 30, bucket_seconds=bucket, max_rows_per_bucket=limit).collect()}
        assert got == want
    assert want


def test_committed_coverage_against_interval_scan(spark):
    """Made-up commits with gaps, overlaps, repeats and an unread shard."""
    from ratewatch.operators.offsets import committed_coverage
    rng = random.Random(5)
    commits, records = [], []
    for shard in ("s0", "s1", "s2"):
        pos = 0
        for b in range(12):
            start = pos + rng.choice([1, 1, 1, 5])          # sometimes a gap
            end = start + rng.randint(0, 40)
            if rng.random() < 0.2:
                start = max(0, start - 10)                  # overlap with the previous range
            commits.append((b, shard, start, end))
            if rng.random() < 0.2:
                commits.append((b, shard, start, end))      # a repeated commit
            pos = end
    for i in range(3000):
        shard = rng.choice(["s0", "s1", "s1", "s2", "s3"])  # s3 was never read
        records.append((i, shard, rng.randint(0, 700)))
    offs = spark.createDataFrame([(i, b, sh, st, en) for i, (b, sh, st, en) in enumerate(commits)],
                                 "commit_id long, batch_id long, shard_id string, start_seq_no long, end_seq_no long")
    recs = spark.createDataFrame([(sq, sh) for _, sh, sq in records], "seq_no long, shard_id string")
    want = {}
    for _, sh, sq in records:
        ranges = [(st, en) for _, s, st, en in commits if s == sh]
        resume = max((en for _, en in ranges), default=None)
        row = want.setdefault(sh, [resume, 0, 0, 0, 0])
        row[1] += 1
        if any(st <= sq <= en for st, en in ranges):
            row[2] += 1
        elif resume is not None and sq <= resume:
            row[3] += 1
        else:
            row[4] += 1
    for ranges in (1, 7, 32):
        got = {r["shard_id"]: list(r)[1:] for r in
               committed_coverage(recs, offs, ranges=ranges).collect()}
        assert got == want
    assert sum(v[3] for v in want.values()) > 0


def test_double_reads_against_interval_scan(spark):
    """Made-up commits with heavy overlaps and repeats; records with copies."""
    from ratewatch.operators.offsets import double_read_records
    rng = random.Random(12)
    commits = []
    for shard in ("s0", "s1", "s2"):
        for b in range(15):
            start = rng.randint(0, 600)
            commits.append((b, shard, start, start + rng.randint(0, 80)))
            if rng.random() < 0.3:
                commits.append((b, shard, start, commits[-1][3]))   # the same range committed again
    records = [(rng.randint(0, 700), rng.choice(["s0", "s1", "s1", "s2", "s3"])) for _ in range(2500)]
    records += records[:300]                                        # redelivered copies
    offs = spark.createDataFrame([(i, b, sh, st, en) for i, (b, sh, st, en) in enumerate(commits)],
                                 "commit_id long, batch_id long, shard_id string, start_seq_no long, end_seq_no long")
    recs = spark.createDataFrame(records, "seq_no long, shard_id string")
    distinct_ranges = {(sh, st, en) for _, sh, st, en in commits}
    want = {}
    for sq, sh in set(records):
        n = sum(1 for s, st, en in distinct_ranges if s == sh and st <= sq <= en)
        if n >= 2:
            want[(sh, sq)] = n
    for ranges in (1, 5, 40):
        got = {(r["shard_id"], r["seq_no"]): r["ranges"] for r in
               double_read_records(recs, offs, ranges=ranges).collect()}
        assert got == want
    assert want


def test_large_groups_are_ordered_by_range(spark):
    """Without static broadcasts, rows are dealt to the windows by group and range, not by group alone."""
    df = spark.range(5000).selectExpr("id % 2 AS g", "id AS at", "(id * 7919) % 5000 AS v")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = running_before(df, "g", ["at"], "v", ranges=16)
        plan = out._jdf.queryExecution().executedPlan().toString()
        window = plan[plan.index("Window"):]
        exchange = window[window.index("Exchange"):].splitlines()[0]
        assert "_range" in exchange
        rows = sorted(out.collect(), key=lambda r: (r.g, r["at"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert len({(r.g, r._range) for r in rows}) >= 15
    largest: dict = {}
    for r in rows:
        assert r._before == largest.get(r.g)
        largest[r.g] = max(r.v, largest.get(r.g, -1))
