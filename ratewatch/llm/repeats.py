"""Find stretches of text that repeat with a period, and collapse them to one period.

A run is a stretch of consecutive words in which words a period apart are the
same, at least four periods and six words long, and as long as it can be.
Periods are searched by octave (1, 2-3, 4-7, ...). For each octave a document
is cut into overlapping tiles that a run of four such periods fits into; each
tile is solved by itself, and fragments of a run that crosses tiles are
shuffled by document and period and stitched together. A document of up to
``TILE`` words is a single tile, and its tiles of all octaves are the same.

Within a tile, anchors stand every p words for the octave from p. A run holds
an anchor from which the next 2p words come again one period later, so
comparing hashes of such windows finds all of them in one pass over the tile.
The Z-function at the first and the last such window, how far both copies go
on alike, then gives the exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratewatch.llm.texts import stored
from ratewatch.operators.joins import join_small

# Words of a tile; longer tiles hold periods from an eighth of it.
TILE = 1 << 16
ROWS = 512
LEAST_WORDS, LEAST_PERIODS = 6, 4
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str) -> list[bytes]:
    """Words as UTF-8; only the space and the ASCII controls from tab to carriage return part them."""
    return text.encode().split()


def _boundary_z(words: np.ndarray, start: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``start`` on, in direction ``step``, equal those a period later; ``most`` at most."""
    found = np.empty(len(start), np.int64)
    rows = max(1, (1 << 20) // most)
    for i in range(0, len(start), rows):
        at = start[i:i + rows, None] + step * np.arange(most)
        later = at + period[i:i + rows, None]
        same = (at >= 0) & (later < len(words))
        same &= words[np.where(same, at, 0)] == words[np.where(same, later, 0)]
        found[i:i + rows] = np.where(same.all(axis=1), most, same.argmin(axis=1))
    return found


def periodic_stretches(texts: list[list[bytes]], least: int = 1, most: int | None = None) -> list[np.ndarray]:
    """Text, first word, end and smallest period of every run in ``texts``, for periods of ``least`` to ``most`` - 1.

    Texts are searched together, each ended by a value found nowhere else.
    """
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    words = np.empty(sizes.sum(), np.uint64)
    ends = np.cumsum(sizes) - 1
    for own, end in zip(texts, ends, strict=True):
        words[end - len(own):end] = np.fromiter(map(hash, own), np.int64, len(own)).view(np.uint64)
    words[ends] = np.arange(len(texts), dtype=np.uint64) * np.uint64(2654435761) + np.uint64(97)
    numbers, windows, p = np.arange(len(texts)), words, 1
    made = []
    while True:
        wide = sizes > max(LEAST_WORDS, LEAST_PERIODS * p)
        if not wide.all():
            held = np.repeat(wide, sizes)
            words, windows, numbers, sizes = words[held], windows[held], numbers[wide], sizes[wide]
        if not len(sizes) or (most is not None and p >= most):
            break
        # Hashes of the 2p words from each place; those past the end hold a value found nowhere else.
        mixed = windows * np.uint64(0x9E3779B97F4A7C15)
        windows = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.roll(windows, -p)
        if p >= least:
            blocks = np.resize(windows, (len(windows) // p + 2, p))
            anchors, later = np.nonzero(blocks[1:] == blocks[:-1, :1])
            # With a shorter period there, the octave's own is only a multiple of it.
            own = ~(blocks[anchors, 1:] == blocks[anchors, :1]).any(axis=1) & ((anchors + 1) * p + later < len(words))
            anchors, period = anchors[own], p + later[own]
            if len(anchors):
                new = np.flatnonzero(np.r_[True, (np.diff(anchors) > 1) | (np.diff(period) != 0)])
                first, last, period = anchors[new] * p, anchors[np.r_[new[1:], len(anchors)] - 1] * p + 2 * p, period[new]
                start = first - _boundary_z(words, first - 1, period, -1, p)
                end = last + period + _boundary_z(words, last, period, 1, p)
                text = np.searchsorted(np.cumsum(sizes), start, side="right")
                start, end = start - (np.cumsum(sizes) - sizes)[text], end - (np.cumsum(sizes) - sizes)[text]
                enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
                made.append(np.stack([numbers[text], start, end, period])[:, enough])
        p *= 2
    return list(np.concatenate(made, axis=1)) if made else [np.empty(0, np.int64)] * 4


def _without_repeats(words: list[bytes], runs: list[dict]) -> str:
    """The words outside all runs and in their first periods, joined by spaces."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join(compress(words, kept) if runs else words).decode()


def _tiles(documents: DataFrame, tile: int) -> DataFrame:
    """``doc_id, _text, first, least, most, text``: the tiles of each document, those of long ones dealt out anew.

    Periods below an eighth of ``tile`` share tiles; each octave above has its
    own, eight of its largest periods long. Neighbours overlap by half.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("_text")]
    short = F.length("text") < 2 * tile
    whole = documents.where(short).select(*key, F.lit(0).cast("long").alias("first"), F.lit(1).cast("long").alias("least"),
                                          F.lit(None).cast("long").alias("most"), "text")
    split = documents.where(~short).select(*key, F.regexp_extract_all("text", F.lit(f"({WORD})"), 1).alias("words"))
    n = F.size("words")
    top = F.greatest(F.lit(0), F.floor(F.log2(n * 2 / F.lit(tile))).cast("int") + 1)
    octaves = split.withColumn("up", F.explode(F.sequence(F.lit(0), top))) \
        .withColumn("size", F.pow(F.lit(2), F.col("up")).cast("long") * F.lit(tile))
    half = (F.col("size") / 2).cast("long")
    firsts = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0).cast("long"), n - half - 1), half)
    placed = octaves.withColumn("first", F.explode(firsts))
    cut = placed.select("doc_id", "_text", "first",
                        F.when(F.col("up") == 0, F.lit(1)).otherwise(F.col("size") / 16).cast("long").alias("least"),
                        (F.col("size") / 8).cast("long").alias("most"),
                        F.array_join(F.slice("words", F.col("first").cast("int") + 1, F.col("size").cast("int")), " ").alias("text"))
    return whole.unionByName(cut.repartition("doc_id", "first", "least"))


def find_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, _text, start, length, period``: every run of every text, words counted from 0.

    ``_text`` is the text's ``xxhash64``, which tells rows with the same
    ``doc_id`` apart. Null and short texts have no runs.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                spans: dict[tuple, list[int]] = {}
                for i, span in enumerate(zip(part["least"].to_pylist(), part["most"].to_pylist(), strict=True)):
                    spans.setdefault(span, []).append(i)
                for span, rows in spans.items():
                    some = part.take(pa.array(rows))
                    text, start, end, period = periodic_stretches([words_of(t) for t in some["text"].to_pylist()], *span)
                    own = some.select(["doc_id", "_text"]).take(pa.array(text))
                    first = some["first"].to_numpy()[text]
                    yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, (first + start, first + end, period))],
                                                     names=["doc_id", "_text", "start", "stop", "period"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    fragments = _tiles(documents, tile).mapInArrow(solve, f"doc_id {kind}, _text long, start long, stop long, period long")
    # Fragments of one run share a period of words or more; different runs of one period don't.
    group = Window.partitionBy("doc_id", "_text", "period").orderBy("start", "stop")
    reach = F.max("stop").over(group.rowsBetween(Window.unboundedPreceding, -1))
    new = fragments.withColumn("new", F.coalesce(F.col("start") + F.col("period") > reach, F.lit(True)).cast("int"))
    return new.withColumn("run", F.sum("new").over(group.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("doc_id", "_text", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")) \
        .select("doc_id", "_text", "start", (F.col("stop") - F.col("start")).alias("length"), "period")


def collapse_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, runs, collapsed`` per document: its runs by start and period, and its text without their repeats.

    Of each run only the first period stays, as far as no other run drops it.
    The words that stay are joined by single spaces. Null texts have no runs
    and an empty collapsed text; repeated rows stay repeated.
    """
    runs = find_runs(documents, tile).groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    runs = stored(documents.sparkSession, runs, "runs")
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    joined = join_small(hashed, runs, hashed["doc_id"].eqNullSafe(runs["_doc"]) & (hashed["_hash"] == runs["_hash"])) \
        .select("doc_id", "text", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                texts = [_without_repeats(words_of(text or ""), own) for text, own in zip(
                    part["text"].to_pylist(), part["runs"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["runs"], pa.array(texts, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return joined.mapInArrow(collapse, StructType([*joined.drop("text").schema, StructField("collapsed", StringType())]))


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document how many runs it has, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run is the one with most periods to its length, the
    first one among equals, then the one of the shortest period.
    ``exponent_milli`` gives its periods in thousandths, rounded down.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
