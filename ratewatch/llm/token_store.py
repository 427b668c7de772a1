"""Token ids in directly addressable codes, so that any token can be read without decoding a block.

Each id is cut into chunks of 8 bits. Level 0 holds the low chunk of every id.
A bitmap tells which ids continue, and level 1 holds the next chunk of those
only, and so on. The place of an id's chunk on the next level is the number
of continuing ids before it, its rank. A directory keeps the rank at every
64th bit, so a lookup counts the bits of one machine word at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.llm.library import library_encoder
from ratewatch.operators.joins import join_small

BITS = 8
WORD = 64
# Tokens after which a segment, one row of the stored table, is closed.
SEGMENT_TOKENS = 1 << 20


class Level(NamedTuple):
    """One level of chunks; the last level has no bitmap."""

    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray


def encode_levels(ids: np.ndarray) -> list[Level]:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> BITS
        goes_on = more > 0
        if not goes_on.any():
            return [*levels, Level(rest.astype(np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
        padded = np.zeros(-(-len(rest) // WORD) * WORD, np.uint8)
        padded[:len(rest)] = goes_on
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bitmap))[:-1]]).astype(np.uint32)
        levels.append(Level((rest & ((1 << BITS) - 1)).astype(np.uint8), bitmap, ranks))
        rest = more[goes_on]


def read_ids(levels: Sequence[Level], at: np.ndarray) -> np.ndarray:
    """The ids at these positions, each found by rank alone."""
    found = np.zeros(len(at), np.uint32)
    who, at = np.arange(len(at)), np.asarray(at, np.int64)
    for k, level in enumerate(levels):
        found[who] |= level.chunks[at].astype(np.uint32) << np.uint32(BITS * k)
        if not len(level.bitmap):
            break
        word, bit = at // WORD, (at % WORD).astype(np.uint64)
        own = level.bitmap[word]
        goes_on = (own >> bit) & np.uint64(1) == 1
        before = np.bitwise_count(own & ((np.uint64(1) << bit) - np.uint64(1)))
        who, at = who[goes_on], (level.ranks[word] + before)[goes_on].astype(np.int64)
    return found


def write_token_store(documents: DataFrame, tokenizer: str, end_id: int, path: str,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text and write the ids, in ascending order of ``doc_id``.

    Each text's ids are followed by ``end_id``; a null or empty text has that
    one alone. Null ids of documents come first; rows that share an id are
    in a fixed order. Rows of the table at ``path`` are segments: ``part`` and
    ``segment`` give their order, ``doc_ids`` and ``lengths`` their documents,
    and ``chunks``, ``bitmaps`` and ``ranks`` the levels of the codes. The
    table is ordinary Parquet, so any store that Spark writes to will do.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        segment, doc_ids, ids, tokens = 0, [], [], 0

        def close() -> pa.RecordBatch:
            levels = encode_levels(np.frombuffer(b"".join(ids), "<u4"))
            row = {"segment": segment, "doc_ids": doc_ids, "lengths": [len(i) // 4 for i in ids], "tokens": tokens,
                   "chunks": [v.chunks.tobytes() for v in levels], "bitmaps": [v.bitmap.tobytes() for v in levels],
                   "ranks": [v.ranks.tobytes() for v in levels]}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema({
                "segment": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                "tokens": pa.int64(), "chunks": pa.list_(pa.binary()), "bitmaps": pa.list_(pa.binary()),
                "ranks": pa.list_(pa.binary())}))

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = encoder(part.column("text").to_pylist())
                for doc_id, own in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    tokens += len(ids[-1]) // 4
                    if tokens >= segment_tokens:
                        yield close()
                        segment, doc_ids, ids, tokens = segment + 1, [], [], 0
        if doc_ids:
            yield close()

    # Spark samples the range keys on the driver, so a text's hash stands for it there.
    key = F.xxhash64("text")
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", key) \
        .sortWithinPartitions("doc_id", key, "text")
    ordered.mapInArrow(encode, "segment long, doc_ids array<long>, lengths array<long>, tokens long, "
                               "chunks array<binary>, bitmaps array<binary>, ranks array<binary>") \
        .withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids, read back: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids in all documents before. Only the totals of
    the parts, one row for each task that wrote, are put in order together.
    """
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("_tokens").over(earlier.orderBy("part")), F.lit(0)).alias("_start"))
    segments = stored.select("part", "segment", "tokens").join(parts, "part").select(
        "part", "segment", (F.col("_start") + F.coalesce(F.sum("tokens").over(
            earlier.partitionBy("part").orderBy("segment")), F.lit(0))).alias("_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                levels = [Level(np.frombuffer(c, np.uint8), np.frombuffer(b, "<u8"), np.frombuffer(r, np.uint32))
                          for c, b, r in zip(row["chunks"], row["bitmaps"], row["ranks"], strict=True)]
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = read_ids(levels, np.arange(lengths.sum())).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["_start"] + ends - lengths), "n_tokens": pa.array(lengths),
                    "ids": pa.array([ids[end - n:end].tobytes() for n, end in zip(lengths, ends, strict=True)],
                                    pa.binary())})

    return join_small(stored, segments, ["part", "segment"], "inner").drop("part", "segment", "tokens") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
