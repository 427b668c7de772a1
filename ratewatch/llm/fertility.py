"""Quality rules from how a public vocabulary splits a text.

Prose in a language gives a steady number of characters per token, few tokens
that spell out single bytes, and a broad mix of tokens. Keyboard noise, lists
of symbols, shouting and repeated lines fall outside. What is usual differs by
language, so each language's own documents set its bands. A language with few
documents is held to what is usual in its script.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.pieces import PieceEncoder
from ratewatch.llm.texts import map_texts, stored
from ratewatch.operators.joins import join_small

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MEASURES = ("chars_per_token", "byte_share", "entropy")
# How many quartile ranges beyond the median a measure may lie, below and above.
WIDTHS = {"chars_per_token": (5.0, 8.0), "byte_share": (None, 12.0), "entropy": (4.0, None)}
# A quartile range counts as at least this share of the median.
LEAST_SPREAD = 0.02
# Upper edges lie at least here: one character of four bytes is no fault in the shortest text.
LEAST_HIGH = {"byte_share": 0.08}
# Documents that a language needs for bands of its own.
LEAST_DOCUMENTS = 100
# The bands of a script with n documents are wider by this over n, as their quartiles are less sure.
FEW = 10


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceEncoder, np.ndarray]:
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)

    def encode(texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 10_000):
            # The model puts a space before each string itself.
            part = [text.removeprefix(" ") for text in texts[start:start + 10_000]]
            for ids in model.encode(part, num_threads=1):
                yield np.array(ids, "<i4").tobytes()

    # Workers keep their pieces while later steps run in the same executor, so these are bounded lower.
    return PieceEncoder(encode, b"".join, most_bytes=60 << 20), np.array([model.is_byte(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=100_000)
def _script_of(letter: str) -> str:
    return unicodedata.name(letter, "").split(" ")[0] if letter.isalpha() else ""


def script(text: str) -> str:
    """The script that most of a text's distinct letters belong to, as their Unicode names begin; empty without letters."""
    counts = Counter(map(_script_of, set(text)))
    del counts[""]
    return max(counts, key=lambda name: (counts[name], name), default="")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three which the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    marked = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            marked[i:i + 3] = b"\1\1\1"
    return sum(marked)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(lines) - len(set(lines))


def measure_texts(documents: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """Word counts, tokeniser measures and script of every whole text, beside the columns ``keep``.

    ``model`` is a sentencepiece file with byte fallback. A text without
    tokens has null measures.
    """
    def compute(texts: list[str]) -> dict:
        encoder, is_byte = _encoder(model)
        made: dict[str, list] = {name: [] for name in columns}
        for text, ids in zip(texts, encoder(texts), strict=True):
            words = WORDS.findall(text)
            values: list = [len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                            repeated_words(words)]
            if words and ids:
                counts = np.bincount(np.frombuffer(ids, "<i4"), minlength=len(is_byte))
                tokens = len(ids) // 4
                share = counts[counts > 0] / tokens
                values += [len(text) / tokens, counts[is_byte].sum() / tokens, -(share * np.log2(share)).sum()]
            else:
                values += [None, None, None]
            values.append(script(text))
            for name, value in zip(made, values, strict=True):
                made[name].append(value)
        return made

    columns = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "long")
    columns |= dict.fromkeys(MEASURES, "double") | {"script": "string"}
    return map_texts(documents, compute, columns, keep)


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(spark: SparkSession, measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to stored measures, and drops ``script``.

    The bands of a language are its median plus and minus some quartile
    ranges (``WIDTHS``), over its distinct measurements that pass the base
    rules, so that many copies of one text count once. A language with few
    documents takes the bands of all documents in the text's script, and a
    text without letters those of all documents. Null is a language of its own.
    """
    measured = measured.withColumn("base_failed", base_failed())
    usual = measured.where(~F.col("base_failed")).select("lang", "script", "n_words", *MEASURES).distinct()
    quartiles = usual.groupingSets([["lang"], ["script"], []], "lang", "script").agg(
        F.grouping_id("lang", "script").alias("_set"), F.count(F.lit(1)).alias("_documents"),
        *(F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"_{m}") for m in MEASURES))
    by_language = F.col("_set") == 1
    edges = []
    for name, (below, above) in WIDTHS.items():
        q = F.col(f"_{name}")
        spread = F.greatest(q[2] - q[0], LEAST_SPREAD * q[1]) * F.when(by_language, 1.0).otherwise(1 + FEW / F.col("_documents"))
        for side, width, sign in (("low", below, -1), ("high", above, 1)):
            if width is not None:
                edges.append(F.greatest(q[1] + sign * width * spread, F.lit(LEAST_HIGH.get(name) if sign > 0 else None))
                             .alias(f"{name}_{side}"))
    bands = stored(spark, quartiles.select("_set", "_documents", "lang", "script", F.struct(*edges).alias("bands")), "quality-bands")
    languages = bands.where(by_language & (F.col("_documents") >= LEAST_DOCUMENTS)) \
        .select(F.col("lang").alias("_lang"), F.col("bands").alias("_own"))
    scripts = bands.where((F.col("_set") == 3) | (F.col("_set") == 2) & (F.col("script") != "")) \
        .select(F.coalesce("script", F.lit("")).alias("_script"), F.col("bands").alias("_shared"))
    joined = join_small(measured, languages, measured["lang"].eqNullSafe(languages["_lang"]))
    joined = join_small(joined, scripts, joined["script"] == scripts["_script"]) \
        .withColumn("_bands", F.coalesce("_own", "_shared"))
    inside = F.lit(True)
    for name, widths in WIDTHS.items():
        for side, width in zip(("low", "high"), widths, strict=True):
            if width is not None:
                edge = F.col(f"_bands.{name}_{side}")
                inside &= F.col(name) >= edge if side == "low" else F.col(name) <= edge
    return joined.select(*(c for c in measured.columns if c != "script"),
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def assess_quality(spark: SparkSession, documents: DataFrame, model: str) -> DataFrame:
    """Every document's counts, measures and verdict, one row each.

    Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    return judge(spark, stored(spark, measure_texts(documents, model), "text-measures"))


def keep_good(spark: SparkSession, documents: DataFrame, model: str) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    own = {c: f"_own_{i}" for i, c in enumerate(documents.columns) if c not in ("text", "lang")}
    renamed = documents.withColumnsRenamed(own)
    judged = judge(spark, stored(spark, measure_texts(renamed, model, tuple(renamed.columns)), "text-measures"))
    return judged.where("kept").select(*(F.col(own.get(c, c)).alias(c) for c in documents.columns))
