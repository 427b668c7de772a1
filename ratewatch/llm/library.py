"""Token ids as the ``tokenizers`` library gives them."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

from ratewatch.llm.pieces import PieceEncoder

# Memory for each of the two tables of pieces that a worker keeps.
PIECE_BYTES = 200 << 20


@lru_cache(maxsize=2)
def library_encoder(path: str, piece_bytes: int = PIECE_BYTES) -> PieceEncoder:
    """Ids of texts as unsigned 32-bit integers (little-endian, as Spark's machines are), without added tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 10_000):
            for e in tokenizer.encode_batch_fast(texts[start:start + 10_000], add_special_tokens=False):
                yield array("I", e.ids).tobytes()

    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return PieceEncoder(encode, b"".join, specials, most_bytes=piece_bytes)
