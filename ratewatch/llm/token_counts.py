"""Token counts of whole texts by a compiled finite-state transducer."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.pieces import PieceEncoder
from ratewatch.llm.texts import map_texts
from ratewatch.llm.transducer import load_transducer

# How byte-level vocabularies split text into words before they merge bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_SPACE = re.compile(r"(?<=\S) (?=\S)")
CHUNK_CHARS = 1 << 16
# Words whose counts are kept per Python process.
MOST_WORDS = 200_000


class StateMap(NamedTuple):
    """What a chunk of text does to the transducer, whatever state it is entered in.

    At a single space between words the transducer returns to its start
    state. So the entry state matters only to the ``head`` before the first
    such space, and the exit state only depends on the ``tail`` from the last
    one on. ``inner`` tokens lie between. A chunk without such a space is all
    head, and its tail is None.
    """

    head: str
    inner: int = 0
    tail: str | None = None


def state_map(chunk: str, count: Callable[[str], int]) -> StateMap:
    """The state map of a chunk that may begin and end anywhere."""
    first = _SPACE.search(chunk)
    if first is None:
        return StateMap(chunk)
    last = chunk.rfind(" ")
    while not _SPACE.match(chunk, last):
        last = chunk.rfind(" ", 0, last)
    start = first.start()
    return StateMap(chunk[:start], count(chunk[start:last]) if last > start else 0, chunk[last:])


def compose(a: StateMap, b: StateMap, count: Callable[[str], int]) -> StateMap:
    """The map of two adjacent chunks; associative."""
    if a.tail is None:
        return state_map(a.head + b.head, count) if b.tail is None else _prepend(a.head, b, count)
    joint = a.tail + b.head
    if b.tail is None:
        return StateMap(a.head, a.inner, joint)
    return StateMap(a.head, a.inner + count(joint) + b.inner, b.tail)


def _prepend(text: str, b: StateMap, count: Callable[[str], int]) -> StateMap:
    left = state_map(text + b.head, count)
    if left.tail is None:
        return b._replace(head=left.head)
    return StateMap(left.head, left.inner + count(left.tail) + b.inner, b.tail)


def scan(maps: list[StateMap], count: Callable[[str], int]) -> list[StateMap]:
    """Prefix scan: the maps of the first 1, 2, 3, ... chunks, in a logarithmic number of sweeps."""
    step = 1
    while step < len(maps):
        maps = [m if i < step else compose(maps[i - step], m, count) for i, m in enumerate(maps)]
        step *= 2
    return maps


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceEncoder:
    transducer = load_transducer(path)
    specials = list(transducer.automaton.specials)
    between = re.compile("|".join(map(re.escape, specials))) if specials else None

    count_word = lru_cache(maxsize=MOST_WORDS)(transducer.count)

    def count(text: str) -> int:
        parts = between.split(text) if between else [text]
        return len(parts) - 1 + sum(sum(map(count_word, WORDS.findall(part))) for part in parts)

    return PieceEncoder(lambda texts: map(count, texts), sum, specials)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a byte-level vocabulary file of the ``tokenizers``
    library. The counts equal the length of its encoding without added
    special tokens; a special token's own string inside a text counts as that
    one token. Null and empty texts have no tokens. Texts of any length are
    counted chunk by chunk, and repeated rows give repeated rows.
    """
    def compute(texts: list[str]) -> dict:
        counter = _counter(tokenizer)
        tokens = counter(text if len(text) <= CHUNK_CHARS else "" for text in texts)
        for i, text in enumerate(texts):
            if len(text) > CHUNK_CHARS:
                tokens[i] = _count_chunked(text, lambda part: counter([part])[0])
        return {"n_tokens": tokens}

    counted = map_texts(documents.withColumn("_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")),
                        compute, {"n_tokens": "long"}, keep=("doc_id", "_bytes"))
    return counted.select("doc_id", F.col("_bytes").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > F.lit(limit)).alias("over_limit"))


def _count_chunked(text: str, count: Callable[[str], int], size: int = CHUNK_CHARS) -> int:
    chunks = [text[i:i + size] for i in range(0, len(text), size)] or [""]
    whole = scan([state_map(chunk, count) for chunk in chunks], count)[-1]
    return count(whole.head) + whole.inner + (count(whole.tail) if whole.tail else 0)
