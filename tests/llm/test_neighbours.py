"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import numpy as np

from ratewatch.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _table(spark, vectors, start=0):
    return spark.createDataFrame([(start + i, None if v is None else [float(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def _exact(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = (vectors.astype(np.float32).astype(float) * vectors[query].astype(np.float32).astype(float)).sum(axis=1)
    order = sorted((-s, i) for i, s in enumerate(scores) if i != query)
    return [(i, -s) for s, i in order[:k]]


def test_recall_over_several_shards(spark):
    rng = np.random.default_rng(3)
    # Unequal lengths: the largest inner product isn't the smallest distance.
    vectors = rng.normal(size=(4000, 32)) * rng.uniform(0.5, 2, size=(4000, 1))
    table = _table(spark, vectors)
    found: dict[int, list] = {}
    for r in nearest_vectors(spark, table.where("vec_id % 20 = 0"), table, 20, shard_rows=1500).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    assert sorted(found) == list(range(0, 4000, 20))
    for query, rows in found.items():
        exact = dict(_exact(vectors, query, 20))
        assert [r[0] for r in rows] == list(range(1, 21))
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        hits += sum(i in exact and abs(exact[i] - s) < 1e-9 for _, i, s in rows)
    assert hits / (20 * len(found)) > 0.95


def test_equal_vectors_ties_and_odd_rows(spark):
    vectors = [[1, 0]] * 50 + [[0, 1], [2, 0], None, [0, 0], [float("nan"), 1], [float("inf"), 1], [1, 0, 0], [3, 0, 0]]
    table = _table(spark, vectors)
    table = table.unionByName(table.where("vec_id in (3, 51)")).unionByName(
        spark.createDataFrame([(70, [1.0, None], "x"), (None, None, None)], SCHEMA))
    rows = nearest_vectors(spark, table, table, 5).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in rows}}
    assert set(found) == {*range(52), 56, 57}
    assert found[3] == [(51, 2.0), (0, 1.0), (1, 1.0), (2, 1.0), (4, 1.0)]
    assert found[51] == [(i, 2.0) for i in range(5)]
    assert found[56] == [(57, 3.0)]
    assert nearest_vectors(spark, table.limit(0), table.limit(0), 5).count() == 0
    assert nearest_vectors(spark, table.limit(0), table, 5).count() == 0
