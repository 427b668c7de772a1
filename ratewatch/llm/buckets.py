"""Compare the items of each bucket and count links, however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.components import connected_components
from ratewatch.llm.texts import stored

# Items of a bucket that one comparison takes from each side.
BLOCK = 512

Similar = Callable[[list[bytes]], np.ndarray]


def merge_equal_buckets(paths: DataFrame) -> DataFrame:
    """``bucket, item, size`` from ``path, item`` rows: buckets of two items or more.

    Paths with the same items become one bucket, told by a checksum of the
    items that doesn't depend on their order.
    """
    sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("item")).alias("_sum")) \
        .where("size > 1").select("path", "size", F.xxhash64("_sum", "size").alias("bucket"))
    return paths.join(sizes, "path").select("bucket", "item", "size").distinct()


def _compare(cell: list[dict], similar: Similar) -> list[tuple[int, int, int]]:
    """Links of one cell: per linked item its number of links and the smallest item it is joined to."""
    bucket, one, other = cell[0]["bucket"], cell[0]["one"], cell[0]["other"]
    blocks = np.array([row["block"] for row in cell])
    open_pairs = np.ones((len(cell), len(cell)), bool) if one == other else blocks[:, None] != blocks[None, :]
    np.fill_diagonal(open_pairs, False)
    # A pair that also shares a lower bucket is compared there.
    lower: dict[int, list[int]] = {}
    for i, row in enumerate(cell):
        for b in row["buckets"]:
            if b < bucket:
                lower.setdefault(b, []).append(i)
    for together in lower.values():
        if len(together) > 1:
            open_pairs[np.ix_(together, together)] = False
    if not open_pairs.any():
        return []
    linked = similar([row["payload"] for row in cell]) & open_pairs
    counts = linked @ np.array([row["weight"] for row in cell], np.int64)
    items = np.array([row["item"] for row in cell], np.int64)
    found = np.flatnonzero(linked.any(axis=1))
    linked, labels = linked[np.ix_(found, found)] | np.eye(len(found), dtype=bool), items[found]
    while True:
        new = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1) if len(found) else labels
        if (new == labels).all():
            break
        labels = new
    return [(int(items[i]), int(counts[i]), int(label)) for i, label in zip(found, labels, strict=True)]


def _in_cells(placed: DataFrame, compare: Callable[[list[dict]], list[tuple[int, ...]]], names: tuple[str, ...]) -> DataFrame:
    """What ``compare`` makes of the items of each cell, a pair of blocks of one bucket, in columns of longs.

    ``placed`` has a row for each item and bucket, with the bucket's number of
    ``blocks``. Buckets over ``BLOCK`` items have several, and each pair of
    blocks is compared by itself, so no task holds a whole large bucket.
    """
    cells = ["bucket", "one", "other"]
    cut = placed.withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")) \
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"one": F.least("block", "k"), "other": F.greatest("block", "k")}).drop("blocks", "k")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell: list[dict] = []
        made: list[tuple[int, ...]] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    yield from batch.slice(start, BLOCK).to_pylist()

        def batch_of(made: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made, strict=True)], names=list(names))

        def key(row: dict) -> tuple:
            return row["bucket"], row["one"], row["other"]

        for row in rows():
            if cell and key(cell[0]) != key(row):
                made += compare(cell)
                cell = []
                if len(made) > 10_000:
                    yield batch_of(made)
                    made = []
            cell.append(row)
        if cell:
            made += compare(cell)
        if made:
            yield batch_of(made)

    return cut.repartition(*cells).sortWithinPartitions(*cells).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _blocks(size: Column) -> Column:
    return F.ceil(size / F.lit(BLOCK)).cast("int")


def keep_likely(spark: SparkSession, sketches: DataFrame, members: DataFrame, likely: Similar) -> DataFrame:
    """The members of buckets that resemble another one there, going by short sketches.

    ``sketches`` has ``item`` and ``sketch`` (binary), and ``likely`` gives the
    matrix of pairs that may be linked. Only the items left need their whole
    payloads compared, and buckets that are equal by now become one.
    """
    def compare(cell: list[dict]) -> list[tuple[int, ...]]:
        if len(cell) < 2:
            return []
        near = likely([row["sketch"] for row in cell])
        np.fill_diagonal(near, False)
        return [(cell[i]["bucket"], cell[i]["item"]) for i in np.flatnonzero(near.any(axis=1))]

    placed = members.select("item", "bucket", _blocks(F.col("size")).alias("blocks")).join(sketches.select("item", "sketch"), "item")
    found = stored(spark, _in_cells(placed, compare, ("path", "item")).distinct(), "likely-members")
    return merge_equal_buckets(found)


def link_items(spark: SparkSession, items: DataFrame, members: DataFrame, similar: Similar) -> DataFrame:
    """``item, n_links, component`` for every item linked to another.

    ``items`` has ``item`` (long), ``weight`` and ``payload`` (binary);
    ``members`` comes from ``merge_equal_buckets``. ``similar`` gives the
    matrix of links between payloads. A pair counts once, however many buckets
    it shares. ``n_links`` adds up the weights of linked items.
    """
    lists = members.groupBy("item").agg(F.sort_array(F.collect_list(
        F.struct("bucket", _blocks(F.col("size")).alias("blocks")))).alias("ms"))
    placed = items.join(lists, "item").select(
        "item", "weight", "payload", F.col("ms.bucket").alias("buckets"), F.explode("ms").alias("m")) \
        .select("item", "weight", "payload", "buckets", "m.bucket", "m.blocks")
    found = stored(spark, _in_cells(placed, lambda cell: _compare(cell, similar), ("item", "n_links", "label")), "bucket-links")
    components = connected_components(spark, found.select(F.col("item").alias("a"), F.col("label").alias("b")))
    return found.groupBy("item").agg(F.sum("n_links").alias("n_links")).join(components, "item")
