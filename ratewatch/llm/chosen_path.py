"""Near-duplicate documents by a chosen-path join of their word n-grams.

Every document is a set of shingles, runs of five words. In each run of the
join a set picks a few of its shingles by a shared hash, so similar sets pick
some in common, and documents that picked the same shingle meet in a bucket.
Small buckets are compared pair by pair. A large one, such as that of a widely
quoted line, is split again by a second picked shingle and then a third, which
parts documents with nothing else in common. Each bucket picks anew, so what one
run misses another finds, and documents that pick nothing stay together. A bucket
that is mostly one group of near copies isn't split, as no split would part them. Runs
repeat until the chance of missing a pair is below a target.

Splits and a first comparison take a sample of each set, chosen by a shared hash
as well. Whole sets are only compared where the samples have much in common.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.buckets import keep_likely, link_items, merge_equal_buckets
from ratewatch.llm.cap_filters import grouped_rows
from ratewatch.llm.pieces import PieceEncoder
from ratewatch.llm.texts import map_texts, stored
from ratewatch.operators.joins import join_small

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
# Shingles picked on average: in each run, and at each further split of a large bucket.
PICKS = 1.25
SPLIT_PICKS = 2.5
SPLITS = 2
# Documents of a bucket that are compared without a further split.
LARGE = 1000
MOST_WORDS = 500_000
# Shingles in a set's sample on average, and the share of the smaller sample that a pair must have in common to be
# compared as a whole. Of similar sets it is 0.8 or more on average, six standard deviations above.
SAMPLE = 64
SAMPLE_SHARED = 0.5
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def runs_for(recall: float, similarity: float) -> int:
    """Runs until a pair just similar enough is missed with probability below 1 - recall.

    Both of a pair pick each shared shingle with probability ``PICKS`` over the
    larger set's size, and at least ``similarity`` of that set is shared.
    Each split keeps such a pair together with at least the chance below,
    independently for each bucket the pair shares.
    """
    survives = (1 - math.exp(-SPLIT_PICKS * similarity)) ** SPLITS
    return math.ceil(-math.log(1 - recall) / (PICKS * similarity * survives))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def shingles(text: str, words: int = WORDS, known: dict[str, int] | None = None) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, ignoring case; a shorter text is one run.

    The hashes have 32 bits: two sets seem to share too much by one part in
    four billion for each shingle of the other, whatever their size. ``known``
    keeps the hashes of words from one call to the next.
    """
    known = {} if known is None else known
    if len(known) > MOST_WORDS:
        known.clear()
    own = text.lower().split()
    for word in own:
        if word not in known:
            known[word] = xxhash.xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, own), np.uint64, len(own))
    if not len(hashes):
        return np.zeros(0, np.uint32)
    width = min(words, len(hashes))
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        runs = _mix(runs + hashes[k:k + len(runs)] + np.uint64(k + 1))
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


def picked(values: np.ndarray, salt: int, picks: float) -> np.ndarray:
    """The shingles whose salted hash is low enough to pick ``picks`` of a set on average."""
    hashes = _mix(values.astype(np.uint64) + np.uint64(salt))
    return hashes[hashes < np.uint64(min(2**64 - 1, int(picks / len(values) * 2**64)))].astype(np.int64)


def sample(values: np.ndarray) -> np.ndarray:
    """The shingles whose hash is low enough to take ``SAMPLE`` of a set on average; all of a smaller set."""
    if len(values) <= SAMPLE:
        return values
    return values[_mix(values.astype(np.uint64) + np.uint64(1 << 63)) < np.uint64(int(SAMPLE / len(values) * 2**64))]


def lowest(values: np.ndarray) -> int:
    """The shingle with the lowest hash; most near copies have the same one."""
    return int(values[_mix(values.astype(np.uint64) + np.uint64(1 << 63)).argmin()])


def split_path(values: np.ndarray, path: int) -> np.ndarray:
    """The paths by which a set goes on from a large bucket.

    The bucket's own path salts the picks. Sets without a pick share one path.
    """
    if not len(values):
        values = np.zeros(1, np.uint32)
    salt = int(_mix(np.array([path % 2**64], np.uint64))[0])
    further = picked(values, salt, SPLIT_PICKS)
    return further if len(further) else _mix(np.array([salt ^ 1], np.uint64)).astype(np.int64)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, lows, paths = [], [], []
        for row in batch.to_pylist():
            own = np.frombuffer(row["sketch"], "<u4")
            for path in row["paths"]:
                paths.append(split_path(own, path))
                items.append(np.full(len(paths[-1]), row["item"], np.int64))
                lows.append(np.full(len(paths[-1]), row["low"], np.int64))
        if items:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (items, lows, paths)],
                                             names=["item", "low", "path"])


def _to_split(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """The paths of large buckets of which no more than half have the same lowest shingle."""
    large = stored(spark, paths.groupBy("path").count().where(F.col("count") > LARGE).select("path"), "large-paths")
    alike = join_small(paths, large, "path", "left_semi").groupBy("path", "low").count()
    return stored(spark, alike.groupBy("path").agg(F.max("count").alias("most"), F.sum("count").alias("size"))
                  .where("2 * most <= size").select("path"), "split-paths")


def _in_common(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each pair of sets shares, and the sets' sizes."""
    sets = [np.frombuffer(p, "<u4") for p in payloads]
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], columns[shared]
    _, columns = np.unique(columns, return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        low, high = np.searchsorted(columns, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[rows[low:high], columns[low:high] - start] = 1
        common += block @ block.T
    return common, sizes


def _likely(samples: list[bytes]) -> np.ndarray:
    common, sizes = _in_common(samples)
    return common >= SAMPLE_SHARED * np.minimum(sizes[:, None], sizes[None, :])


def _jaccard(payloads: list[bytes], least: float) -> np.ndarray:
    common, sizes = _in_common(payloads)
    return common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-6 * sizes[:, None]


def link_documents(spark: SparkSession, documents: DataFrame, similarity: float = SIMILARITY,
                   recall: float = RECALL, row: str | None = None) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_links, component_id, kept, row``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity``. ``n_links`` counts each document's partners,
    copies included; ``component_id`` is the smallest id reachable by links,
    and one row with it is kept. Documents with equal sets are compared as
    one. Null, empty and blank texts link with nothing. ``row`` names a column
    of distinct longs that tells rows apart; without one they are numbered.
    """
    runs = runs_for(recall, similarity)
    # Every task fills its own copy, so none is left for the steps that follow in the same Python workers.
    known: dict[str, int] = {}

    def compute(texts: list[str]) -> dict:
        PieceEncoder.forget_last()
        made: dict[str, list] = {name: [] for name in columns}
        for text in texts:
            own = shingles(text, known=known)
            made["shingles"].append(own.astype("<u4").tobytes())
            made["sketch"].append(sample(own).astype("<u4").tobytes())
            made["low"].append(lowest(own) if len(own) else None)
            made["key"].append(hashlib.md5(made["shingles"][-1]).digest() if len(own) else None)
            first = [picked(own, run << 33, PICKS) + run for run in range(runs)] if len(own) else []
            made["picks"].append(np.concatenate(first).astype("<i8").tobytes() if first else b"")
        return made

    columns = dict.fromkeys(("key", "shingles", "sketch", "picks"), "binary") | {"low": "long"}
    rows = stored(spark, map_texts(documents.select("doc_id", "text", (F.col(row) if row else F.monotonically_increasing_id()).alias("row")),
                                   compute, columns, keep=("doc_id", "row")), "shingles")
    classes = rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("row").alias("item"), F.count(F.lit(1)).alias("weight"))
    firsts = stored(spark, rows.select("row", "picks", "sketch", "low").join(
        classes.select(F.col("item").alias("row"), "item", "weight"), "row"), "shingle-classes")

    # Each picked hash as the hexadecimal text of its eight bytes.
    text = F.hex("picks")
    picks = F.transform(F.sequence(F.lit(0), (F.length(text) / 16).cast("int") - 1), lambda i: text.substr(i * 16 + 1, F.lit(16)))
    paths = firsts.where(F.length("picks") > 0).select("item", "low", F.explode(picks).alias("pick")) \
        .select("item", "low", F.xxhash64("pick").alias("path"))
    final = None
    for _ in range(SPLITS):
        paths = stored(spark, paths, "paths")
        large = _to_split(spark, paths)
        if large.isEmpty():
            break
        small = join_small(paths, large, "path", "left_anti").select("item", "low", "path")
        final = small if final is None else final.unionByName(small)
        # Equal buckets of different runs are split apart from each other, as each is a new chance.
        split = join_small(paths, large, "path", "left_semi").groupBy("item").agg(F.collect_list("path").alias("paths"))
        paths = split.join(firsts.select("item", "low", "sketch"), "item") \
            .mapInArrow(_split, "item long, low long, path long")
    else:
        paths = stored(spark, paths, "paths")
    members = merge_equal_buckets(paths if final is None else final.unionByName(paths))
    members = keep_likely(spark, firsts, members, _likely)
    compared = rows.select(F.col("row").alias("item"), F.col("shingles").alias("payload")).join(
        firsts.select("item", "weight"), "item")
    linked = link_items(spark, compared, members, lambda payloads: _jaccard(payloads, similarity))
    return grouped_rows(rows.select("doc_id", "row", "key").join(classes, "key", "left"), linked, "doc_id")


def keep_one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns unchanged."""
    numbered = stored(spark, documents.select(F.struct("*").alias("_own"), F.monotonically_increasing_id().alias("_row")),
                      "numbered")
    groups = link_documents(spark, numbered.select("_own.doc_id", "_own.text", "_row"), row="_row")
    return numbered.join(groups.where("kept").select(F.col("row").alias("_row")), "_row").select("_own.*")
