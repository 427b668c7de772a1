"""Byte-pair encoding and decoding of whole texts on a compiled token automaton."""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from ratewatch.llm.pieces import PieceEncoder
from ratewatch.llm.texts import map_texts
from ratewatch.llm.transducer import load_transducer

# How the lower-case vocabularies with marked word ends split text; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Words whose tokens are kept per Python process.
MOST_WORDS = 200_000


def _normalise(text: str) -> str:
    if text.isascii():
        return text.lower()
    # Letter by letter: lower() on a whole word would write a last sigma differently.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    transducer = load_transducer(path)
    automaton = transducer.automaton
    special = re.compile("(" + "|".join(map(re.escape, automaton.specials)) + ")") if automaton.specials else None

    @lru_cache(maxsize=MOST_WORDS)
    def encode_word(word: str) -> bytes:
        return array("I", transducer.encode(word)).tobytes()

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            parts: list[bytes] = []
            for part in special.split(text) if special else [text]:
                if part in automaton.specials:
                    parts.append(array("I", [automaton.specials[part]]).tobytes())
                else:
                    parts += map(encode_word, WORDS.findall(_normalise(part)))
            yield parts[0] if len(parts) == 1 else b"".join(parts)

    return PieceEncoder(encode, b"".join, list(automaton.specials), most_bytes=56 << 20)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every whole text encoded and decoded again: ``doc_id, n_tokens, ids, decoded``.

    ``tokenizer`` is a vocabulary file of the ``tokenizers`` library that
    lower-cases text and marks word ends. ``ids`` holds little-endian
    unsigned 32-bit integers, the same as the library's without added special
    tokens. ``decoded`` is the text those ids stand for: the labels along the
    automaton's path, separated by spaces, special tokens included. Null,
    empty and blank texts give no ids and an empty text.
    """
    def compute(texts: list[str]) -> dict:
        encoded = _encoder(tokenizer)(texts)
        label = load_transducer(tokenizer).automaton.labels.__getitem__
        return {"n_tokens": [len(ids) // 4 for ids in encoded], "ids": encoded,
                "decoded": [" ".join(map(label, array("I", ids))) for ids in encoded]}

    return map_texts(documents, compute, {"n_tokens": "long", "ids": "binary", "decoded": "string"})
