"""The size-checked broadcast join gives the same rows on both of its paths."""

from __future__ import annotations

from ratewatch.operators.joins import join_small


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_and_fallback_agree(spark):
    big = spark.range(5000).selectExpr("id % 97 AS k", "id AS v")
    small = spark.range(50).selectExpr("id AS k", "id * 10 AS w")
    broadcast = join_small(big, small, "k", "left")
    shuffled = join_small(big, small, "k", "left", max_rows=10)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert "BroadcastHashJoin" in _plan(broadcast)
    empty = small.where("k < 0")
    assert join_small(big, empty, "k", "left").count() == big.count()
