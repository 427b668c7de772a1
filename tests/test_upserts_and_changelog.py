"""Upserts over the state write log, checked against a sequential replay."""

from __future__ import annotations

import random

from ratewatch.operators.changelog import compact, conditional_upsert, effective_changelog, versioned_upsert

WRITES = ("write_id long, batch_id long, attempt int, id string, window_begin long, window_end long, "
          "accumulate long, is_over_threshold boolean, create_timestamp long, expired_at long")


def _w(write_id, key, stamp, acc, window=0, batch=0, attempt=1):
    return (write_id, batch, attempt, key, window, window + 300, acc, False, stamp,
            None if stamp is None else stamp + 300)


def _replay(rows):
    """The store's rule applied one write at a time in write_id order."""
    state = {}
    for r in sorted(rows, key=lambda r: r[0]):
        key, stamp = r[3], r[8]
        if key not in state:
            state[key] = r
            continue
        stored = state[key][8]
        if stamp is not None and (stored is None or stamp > stored):
            state[key] = r
    return state


def test_conditional_rule_on_the_scripted_log(spark):
    rows = [_w(0, "a", 100, 1), _w(1, "a", 101, 2), _w(2, "a", 101, 3), _w(3, "a", 99, 9), _w(4, "b", 99, 1)]
    got = {r["id"]: (r["create_timestamp"], r["accumulate"])
           for r in conditional_upsert(spark.createDataFrame(rows, WRITES)).collect()}
    assert got == {"a": (101, 2), "b": (99, 1)}


def test_conditional_upsert_equals_sequential_replay(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice(["db", "device#a", "device#b", "device#None", "device#c"])
        stamp = None if rng.random() < 0.1 else rng.randint(100, 130)
        rows.append(_w(i, key, stamp, rng.randint(0, 50)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, WRITES)
    got = {r["id"]: r["write_id"] for r in conditional_upsert(df).collect()}
    want = {k: v[0] for k, v in _replay(rows).items()}
    assert got == want
    # Replaying the whole log again gives the same state.
    again = {r["id"]: r["write_id"] for r in conditional_upsert(df.unionByName(df)).collect()}
    assert again == want


def test_first_write_without_stamp_is_replaced_by_any_stamped_write(spark):
    rows = [_w(0, "a", None, 1), _w(1, "a", None, 2), _w(2, "a", 5, 3)]
    got = conditional_upsert(spark.createDataFrame(rows, WRITES)).collect()
    assert [(r["write_id"], r["accumulate"]) for r in got] == [(2, 3)]
    only_null = [_w(0, "b", None, 1), _w(1, "b", None, 2)]
    assert conditional_upsert(spark.createDataFrame(only_null, WRITES)).first()["write_id"] == 0


def test_versioned_upsert_ignores_arrival_order(spark):
    rows = [_w(0, "a", 10, 5, window=0), _w(1, "a", 9, 2, window=300), _w(2, "a", 8, 4, window=300),
            _w(3, "a", 7, 4, window=300)]
    df = spark.createDataFrame(rows, WRITES)
    assert versioned_upsert(df).first()["write_id"] == 2
    shuffled = spark.createDataFrame(list(reversed(rows)), WRITES)
    assert versioned_upsert(shuffled).first()["write_id"] == 2


def test_effective_changelog_keeps_the_last_attempt_of_each_batch(spark):
    rows = [_w(0, "a", 1, 1, batch=0), _w(1, "b", 1, 1, batch=0),
            _w(2, "a", 2, 2, batch=1), _w(3, "a", 3, 2, batch=1, attempt=2), _w(4, "c", 3, 1, batch=2)]
    got = sorted(r["write_id"] for r in effective_changelog(spark.createDataFrame(rows, WRITES)).collect())
    assert got == [0, 1, 3, 4]


def test_compaction_is_idempotent(spark, small_dir):
    from ratewatch.sources.tables import read_table
    once = compact(read_table(spark, small_dir, "state_writes"))
    twice = compact(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


STATE = "id string, window_begin long, accumulate long, create_timestamp long, write_order long"


def test_generic_upsert_keeps_current_on_equal_or_older_versions(spark):
    from ratewatch.operators.changelog import upsert
    current = spark.createDataFrame([("a", 0, 1, 100, 0), ("b", 0, 1, 100, 0), ("c", 0, 1, None, 0)], STATE)
    updates = spark.createDataFrame([
        ("a", 300, 5, 100, 1),   # equal stamp: rejected
        ("b", 300, 5, 101, 2),   # newer: lands
        ("b", 300, 6, 101, 3),   # same newer stamp, later: the earlier update wins
        ("c", 300, 2, 50, 4),    # stored stamp missing: lands
        ("d", 300, 1, None, 5),  # new key: inserted
    ], STATE)
    got = {r["id"]: (r["accumulate"], r["write_order"])
           for r in upsert(current, updates, order_col="write_order").collect()}
    assert got == {"a": (1, 0), "b": (5, 2), "c": (2, 4), "d": (1, 5)}
    versioned = {r["id"]: r["accumulate"] for r in
                 upsert(current, updates, version=("window_begin", "accumulate"), order_col="write_order").collect()}
    assert versioned == {"a": 5, "b": 6, "c": 2, "d": 1}


def test_write_outcomes_equal_a_sequential_replay(spark):
    from ratewatch.operators.changelog import write_outcomes
    rng = random.Random(9)
    rows, want = [], {}
    stored = {}
    for i in range(800):
        key = rng.choice(["db", "db", "db", "device#a", "device#b"])  # db is hot
        stamp = None if rng.random() < 0.08 else rng.randint(100, 160)
        batch = i // 40
        rows.append(_w(i, key, stamp, 1, batch=batch))
        w = want.setdefault(batch, [0, 0, 0, 0, 0])
        w[0] += 1
        if key not in stored:
            stored[key] = stamp
            w[1] += 1
        elif stamp is None:
            w[4] += 1
        elif stored[key] is None or stamp > stored[key]:
            stored[key] = stamp
            w[1] += 1
        elif stamp == stored[key]:
            w[2] += 1
        else:
            w[3] += 1
    df = spark.createDataFrame(rows, WRITES)
    for ranges in (1, 9, 64):
        got = {r["batch_id"]: list(r)[1:] for r in
               write_outcomes(df, ranges=ranges).collect()}
        assert got == want
