"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.library import PIECE_BYTES, library_encoder
from ratewatch.llm.texts import map_texts

# Pieces packed together in one task; each such group leaves one or two sequences part empty.
GROUP_PIECES = 200_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    Columns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    unsigned 32-bit integers. Only documents over the capacity are cut. A null
    or empty text is one piece with the end id alone. ``piece_bytes`` bounds
    the memory for known words in each worker; less of it takes more time.
    """
    end = end_id.to_bytes(4, "little")

    def compute(texts: list[str]) -> dict:
        made: dict[str, list] = {name: [] for name in ("row", "piece", "start", "length", "ids")}
        for row, ids in enumerate(library_encoder(tokenizer, piece_bytes)(texts)):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                for name, value in zip(made, (row, piece, at // 4, len(part) // 4, part), strict=True):
                    made[name].append(value)
        return made

    return map_texts(documents, compute, {"piece": "int", "start": "long", "length": "long", "ids": "binary"})


class BestFit:
    """Open sequences by remaining capacity, under a segment tree of which capacities occur.

    ``place`` finds the smallest remaining capacity that still holds a piece
    in time logarithmic in the capacity, however many sequences are open.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._open: dict[int, list[int]] = defaultdict(list)
        self._count = [0] * (2 * self._leaves)

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """Smallest capacity of at least ``length`` that an open sequence has left."""
        node, count = length + self._leaves, self._count
        if count[node]:
            return length
        while node > 1:
            if not node & 1 and count[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - self._leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        room = self._tightest(length)
        if room is None:
            sequence, room = self.opened, self.capacity
            self.opened += 1
        else:
            sequence = self._open[room].pop()
            self._change(room, -1)
        if room > length:
            self._open[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.capacity - room


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces by best-fit decreasing.

    Pieces are dealt evenly, whatever their document, into groups of about
    ``group_pieces``, and each task packs its group from the longest piece to
    the shortest. Rows stream through, so a task keeps only its open
    sequences. ``pieces`` is counted first and should be a stored table; its
    other columns are kept. Every ``length`` must be from 1 to ``capacity``.
    Sequences fill from offset 0 without gaps; their ids are unique, not dense.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([offset for _, offset in placed], pa.int64())], names=schema.names)

    order = [F.desc("length"), *(c for c in ("doc_id", "piece") if c in pieces.columns)]
    return pieces.repartition(groups).sortWithinPartitions(*order).mapInArrow(pack, schema)
