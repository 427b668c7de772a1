"""Nearest vectors by inner product, from a small-world graph per shard of the table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewatch.llm.small_world import DEGREE, Graph, build, lengthened, search
from ratewatch.llm.texts import stored
from ratewatch.session import new_run_dir

# Different vectors of a shard, and candidates that a search keeps. On random vectors of 64 components, the
# hardest case, this finds 98 % of the nearest 20.
SHARD = 16_384
BREADTH = 192
INDEX = "dims int, shard long, ids array<array<long>>, vectors binary, layers array<binary>"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows whose vector isn't null or zero and has only finite components."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return table.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector")) \
        .where(F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Parts of the batches that belong to one shard, with its key."""
    for batch in batches:
        dims, shard = batch["dims"].to_numpy(), batch["shard"].to_numpy()
        cuts = np.flatnonzero((np.diff(dims) != 0) | (np.diff(shard) != 0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if begin < end:
                yield (int(dims[begin]), int(shard[begin])), batch.slice(begin, end - begin)


def _matrix(part: pa.RecordBatch) -> np.ndarray:
    return part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)


def build_index(spark: SparkSession, vectors: DataFrame, path: str, most_ids: int, shard_rows: int = SHARD) -> int:
    """Write a graph per shard to ``path`` and return the number of shards.

    A graph is one row: its vectors, their ids and the neighbours per layer.

    ``vectors`` has ``id, vector``; vectors of different lengths lie in
    different shards. Equal vectors are one point of a graph, which keeps the
    ``most_ids`` smallest of their ids: no search can return more of them.
    """
    same = Window.partitionBy("vector").orderBy("id")
    points = vectors.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= most_ids) \
        .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    points = stored(spark, points.select("ids", "vector", F.size("vector").alias("dims"), length.alias("length")), "points")
    count, longest = points.agg(F.count(F.lit(1)), F.max("length")).first()
    shards = max(1, -(-count // shard_rows))

    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dims, shard), parts in groupby(_by_shard(batches), key=lambda part: part[0]):
            held = [(part["ids"].to_pylist(), _matrix(part)) for _, part in parts]
            ids, own = [i for some, _ in held for i in some], np.concatenate([some for _, some in held])
            order = np.random.default_rng(shard).permutation(len(own))
            graph = build(lengthened(own[order], longest))
            yield pa.RecordBatch.from_pylist([{
                "dims": dims, "shard": shard, "ids": [ids[i] for i in order], "vectors": own[order].tobytes(),
                "layers": [links.tobytes() for links in graph.layers]}], schema=schema)

    points.select("dims", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "ids", "vector") \
        .repartition("dims", "shard").sortWithinPartitions("dims", "shard") \
        .mapInArrow(graphs, INDEX).write.parquet(path)
    return shards


def _nearest(graph: Graph, ids: list[list[int]], vectors: np.ndarray, own: list[int], queries: np.ndarray,
             k: int, breadth: int) -> pa.RecordBatch:
    """The nearest ``k`` ids of one shard per query, with exact inner products."""
    points, near = search(graph, queries.astype(np.float32), breadth)
    made: list[tuple[int, int, float]] = []
    for query, vector, found, usable in zip(own, queries, points, np.isfinite(near), strict=True):
        found = found[usable]
        scores = (vectors[found] * vector).sum(axis=1)
        ranked: list[tuple[float, int]] = []
        for place in np.argsort(-scores, kind="stable"):
            if len(ranked) >= k and -scores[place] > ranked[k - 1][0]:
                break
            ranked += [(-float(scores[place]), i) for i in ids[found[place]] if i != query]
            ranked.sort()
        made += [(query, i, -score) for score, i in ranked[:k]]
    columns = list(zip(*made, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
        columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 20, *,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    shard_rows: int = SHARD, breadth: int = BREADTH) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the largest inner product found for each query.

    The nearest comes first, of equal ones the smaller id, and a query is no
    candidate of its own. Every shard is searched, so larger ``shard_rows``
    save work on large tables, as far as an executor's memory allows; a larger
    ``breadth`` finds more. Vectors that are null, zero or hold null or
    non-finite components take no part, and only vectors of equal length are
    compared. Repeated rows count once; where an id has several vectors, each
    is a query and a candidate, and the larger product counts.
    """
    path = new_run_dir(spark, "vector-index")
    shards = build_index(spark, usable_vectors(candidates, id_column, vector_column), path, k + 1, shard_rows)
    asked = usable_vectors(queries, id_column, vector_column).distinct().select(
        F.size("vector").alias("dims"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        "id", "vector")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for key, part in _by_shard(batches):
            if part["vectors"][0].is_valid:
                ids, vectors, layers = (part[name][0].as_py() for name in ("ids", "vectors", "layers"))
                loaded, vectors = key, np.frombuffer(vectors).reshape(len(ids), -1)
                graph = Graph(vectors.astype(np.float32), [np.frombuffer(links, np.int32).reshape(-1, DEGREE) for links in layers])
                part = part.slice(1)
            if loaded == key and part.num_rows:
                yield _nearest(graph, ids, vectors, part["id"].to_pylist(), _matrix(part), k, breadth)

    index = spark.read.schema(INDEX).parquet(path)
    found = index.unionByName(asked, allowMissingColumns=True).repartition("dims", "shard") \
        .sortWithinPartitions("dims", "shard", F.col("vectors").isNull()) \
        .mapInArrow(answers, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
