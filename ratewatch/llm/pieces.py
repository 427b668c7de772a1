"""Encode whole texts from values kept per space-separated piece.

A few hundred thousand pieces make up most of any text, so tokenising each
distinct piece once is much less work than tokenising each text. The places
where a text may be cut without changing its tokens are the spaces beside a
character that isn't white space: tokenisers that split words as the
byte-level ones do start a new word at each of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from sys import getsizeof
from typing import Any

_CUT = re.compile(r"(?<=\S) | (?=\S)")
_UNCUT = re.compile(r"\s (?:\s|\Z)")
# Characters of text split at a time.
GROUP_CHARS = 2_000_000
# Memory for the pieces of a table, of which a Python process keeps two, and what an entry takes beside its contents.
MOST_BYTES = 110 << 20
ENTRY_BYTES = 110


def safe_chunks(text: str, size: int = GROUP_CHARS) -> Iterator[str]:
    """A text in chunks of about ``size`` characters, cut only where its tokens allow it."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def pieces(chunk: str) -> list[str]:
    """The first piece, then the others without the space that each starts with."""
    return _CUT.split(chunk) if _UNCUT.search(chunk) else chunk.split(" ")


def _size(item: tuple[str, Any]) -> int:
    return ENTRY_BYTES + getsizeof(item[0]) + getsizeof(item[1])


class PieceEncoder:
    """Values of texts, joined from the values of their pieces.

    ``encode`` gives the values of a list of strings; ``join`` joins the
    values of adjacent pieces. A text that holds one of ``specials``, strings
    which the tokeniser takes out before it splits words, is encoded whole.

    Python workers outlive their tasks, so a process keeps the pieces of one
    encoder only, the last one used, and those within ``most_bytes``.
    """

    _last: PieceEncoder | None = None

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], join: Callable[[Iterable[Any]], Any],
                 specials: Sequence[str] = (), most_bytes: int = MOST_BYTES) -> None:
        self._encode, self._join, self._most = encode, join, most_bytes
        self._special = re.compile("|".join(map(re.escape, specials))) if specials else None
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, Any] = {}
        self._older: dict[str, Any] = {}
        self._bytes = 0

    def kept_bytes(self) -> int:
        """Memory that the pieces kept take."""
        return sum(map(_size, [*self._known.items(), *self._older.items()]))

    @classmethod
    def forget_last(cls) -> None:
        """Free the pieces that an earlier step left in this process, for steps that need the memory themselves."""
        if cls._last is not None:
            cls._last._forget()
            cls._last = None

    def _learn(self, split: list[list[str]]) -> None:
        """Make sure that the values of all these pieces are known.

        When the table is full it becomes the older one, from which pieces
        still in use are carried over, so rare ones drop out.
        """
        wanted = set().union(*split)
        if self._bytes > self._most:
            self._known, self._older, self._bytes = {}, self._known, 0
        new = []
        for piece in wanted - self._known.keys():
            value = self._older.get(piece)
            if value is None:
                new.append(piece)
            else:
                self._known[piece] = value
                self._bytes += _size((piece, value))
        for item in zip(new, self._encode([" " + piece for piece in new]), strict=True):
            self._known[item[0]] = item[1]
            self._bytes += _size(item)

    def _group(self, chunks: list[str]) -> Iterator[Any]:
        split = [pieces(chunk) for chunk in chunks]
        firsts = self._encode([own.pop(0) for own in split])
        self._learn(split)
        for first, rest in zip(firsts, split, strict=True):
            yield self._join([first, *map(self._known.__getitem__, rest)])
        if self._bytes > 2 * self._most:
            # One group of texts alone went far beyond the bound.
            self._forget()

    def __call__(self, texts: Iterable[str | None]) -> list[Any]:
        """One value per text, in order; null counts as empty."""
        if PieceEncoder._last is not self:
            self.forget_last()
            PieceEncoder._last = self
        parts: list[list[Any]] = []
        waiting: list[tuple[int, str]] = []
        chars = 0

        def encode_waiting() -> None:
            for (i, _), value in zip(waiting, self._group([chunk for _, chunk in waiting]), strict=True):
                parts[i].append(value)
            waiting.clear()

        for i, text in enumerate(texts):
            parts.append([])
            if text and self._special and self._special.search(text):
                parts[i].extend(self._encode([text]))
                continue
            for chunk in safe_chunks(text or ""):
                waiting.append((i, chunk))
                chars += len(chunk)
                if chars >= GROUP_CHARS:
                    encode_waiting()
                    chars = 0
        if waiting:
            encode_waiting()
        return [own[0] if len(own) == 1 else self._join(own) for own in parts]
