"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector is in it when their cosine exceeds a
threshold, that is, when it lies on a cap of the sphere. Near vectors share
most of their caps. The directions are a product code: one codeword for each
part of the dimensions. So a vector's filters are found part by part, leaving
out every beginning that can't reach the threshold any more, and not by
trying all directions.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.buckets import keep_likely, link_items, merge_equal_buckets
from ratewatch.llm.texts import stored

PARTS = 2
# Filters a vector is in on average, and vectors a filter should hold on average.
FILTERS_PER_VECTOR = 48
VECTORS_PER_FILTER = 100


class CapFilters:
    """The filters for a number of vectors of one dimension; equal on every machine."""

    def __init__(self, dimension: int, vectors: int, seed: int = 7) -> None:
        share = min(0.02, VECTORS_PER_FILTER / max(1, vectors))
        self.threshold = NormalDist().inv_cdf(1 - share) / math.sqrt(dimension)
        codewords = max(4, round((FILTERS_PER_VECTOR / share) ** (1 / PARTS)))
        rng = np.random.default_rng(seed)
        self.slices = np.array_split(np.arange(dimension), min(PARTS, dimension))
        self.codes = []
        for part in self.slices:
            code = rng.standard_normal((codewords, len(part)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt(len(part) / dimension))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filters of all (vector, filter) pairs over the threshold."""
        scores = [vectors[:, part] @ code.T for part, code in zip(self.slices, self.codes, strict=True)]
        reach = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        rows, filters, sums = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for k, score in enumerate(scores):
            rest = reach[k + 1][rows] if k + 1 < len(scores) else 0
            total = sums[:, None] + score[rows]
            at, code = np.nonzero(total >= self.threshold - np.asarray(rest).reshape(-1, 1))
            rows, filters, sums = rows[at], filters[at] * score.shape[1] + code, total[at, code]
        return rows, filters


def sketch(units: np.ndarray) -> np.ndarray:
    """Unit vectors with one byte a component, the largest as 127."""
    return np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)


def _likely(sketches: list[bytes], least: float) -> np.ndarray:
    """Pairs whose cosine may be ``least``, allowing for all that rounding can turn the two sketches."""
    values = np.frombuffer(b"".join(sketches), np.int8).reshape(len(sketches), -1).astype(np.float32)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    turned = math.asin(min(1.0, math.sqrt(values.shape[1]) / 2 / 127))
    return values @ values.T >= math.cos(min(math.pi, math.acos(least) + 2 * turned)) - 1e-5


def _cosines(payloads: list[bytes], least: float) -> np.ndarray:
    units = np.frombuffer(b"".join(payloads), "<f8").reshape(len(payloads), -1)
    return units @ units.T >= least


def link_vectors(spark: SparkSession, embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Near-duplicate groups of vectors: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when they share a filter and their cosine, in
    double precision, is at least ``least``. ``component_id`` is the smallest
    id reachable by links, and the vector with that id is kept. Equal vectors
    are compared as one and counted by their number. A vector that is null or
    zero or holds a null or non-finite component links with nothing. Vectors of
    different dimensions are never linked.
    """
    rows = stored(spark, embeddings.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()),
                  "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    classes = stored(spark, usable.groupBy("embedding").agg(F.min("row").alias("item"), F.count(F.lit(1)).alias("weight")),
                     "vector-classes")
    counts = {r["d"]: r["n"] for r in classes.groupBy(F.size("embedding").alias("d")).agg(
        F.count(F.lit(1)).alias("n")).collect()}

    def filtered(batches):
        made = {d: CapFilters(d, n) for d, n in counts.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                vectors = part.column("embedding").to_pylist()
                paths, payloads, sketches = ([None] * len(vectors) for _ in range(3))
                for d in {len(v) for v in vectors}:
                    own = [i for i, v in enumerate(vectors) if len(v) == d]
                    values = np.array([vectors[i] for i in own], np.float64)
                    units = values / np.abs(values).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    rounded = sketch(units)
                    at, filters = made[d].decode(units)
                    for k, filters in enumerate(np.split(filters, np.searchsorted(at, np.arange(1, len(own))))):
                        paths[own[k]], payloads[own[k]] = filters * 10_007 + d, units[k].astype("<f8").tobytes()
                        sketches[own[k]] = rounded[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("item"), part.column("weight"), pa.array(payloads, pa.binary()), pa.array(sketches, pa.binary()),
                     pa.array(paths, pa.list_(pa.int64()))], names=["item", "weight", "payload", "sketch", "paths"])

    items = stored(spark, classes.mapInArrow(filtered, "item long, weight long, payload binary, sketch binary, paths array<long>"),
                   "vector-filters")
    members = merge_equal_buckets(items.select("item", F.explode("paths").alias("path")))
    members = keep_likely(spark, items, members, lambda sketches: _likely(sketches, least))
    linked = link_items(spark, items.drop("paths", "sketch"), members, lambda payloads: _cosines(payloads, least))
    return grouped_rows(rows.join(classes, "embedding", "left"), linked, "vec_id")


def grouped_rows(rows: DataFrame, linked: DataFrame, id_column: str) -> DataFrame:
    """Per row its links, with its equals counted, and the smallest id of its component.

    ``rows`` has ``row``, the id column, and ``item`` and ``weight`` of its
    class of equal rows, null for rows that link with nothing.
    """
    joined = rows.join(linked, "item", "left").select(
        "row", id_column, (F.coalesce("n_links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "item", -1 - F.col("row")).alias("_group"))
    smallest = joined.groupBy("_group").agg(F.min(F.struct(id_column, "row")).alias("_first"))
    return joined.join(smallest, "_group").select(
        id_column, "n_links", F.col(f"_first.{id_column}").alias("component_id"),
        (F.col("row") == F.col("_first.row")).alias("kept"), "row")
