"""Repair the turn structure of conversations with the cheapest edits.

A conversation should open with an optional system turn and go on in pairs of
a user's and an assistant's turn. Turns can be kept, given the role that fits,
deleted, or inserted without text; a dynamic programme finds the cheapest
edits. It runs backwards, from what the rest of a conversation costs, but the
edits are told forwards. Instead of the costs at every turn, only those at the
ends of blocks are stored, and a block's own are computed again when the walk
reaches it. Blocks grow by one turn each, so a conversation of n turns has
about the square root of 2n blocks, none longer than that and ``LEAST``.

Both passes stream over turns sorted within partitions: a task holds one block
of a conversation at a time, however long the conversation is. A conversation
stays in one task, since its digest can only be made in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Turns of a conversation's last block.
LEAST = 64
# Rows handed back to Spark at a time.
BATCH = 1000
SPACES = " \t\n\v\f\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1

# A conversation's states: nothing yet, after a system, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[int, int, int, int]
# Order of rows within a conversation. Rows of one turn are taken by role, then text.
ORDER = ["conv_id", "turn", "role", "head", "digest"]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs when turns may be inserted first; two in a row are the most that help."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


# What the end of a conversation costs: it may be empty or end after an assistant's turn.
END = _with_inserts([0, 99, 99, 0])


def _options(turn: str, after: Costs, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in order of their initials, with the cost of all that follows and the new state.

    ``turn`` is the role's initial, in upper case when its text is unfinished.
    """
    unfinished = UNFINISHED * turn.isupper()
    yield "D", DELETE + after[state], state
    kept = KEEPS.get(turn.lower(), {}).get(state)
    if kept is not None:
        yield "K", unfinished + after[kept], kept
    yield "R", REROLE + unfinished + after[NEXT[state]], NEXT[state]


@lru_cache(maxsize=4096)
def costs_before(turn: str, after: Costs) -> Costs:
    """Cheapest cost from before a turn, per state, given the costs from after it.

    Only differences matter, so the cost from the start is set to 0. That
    leaves few different vectors, and each is computed once.
    """
    costs = _with_inserts([min(cost for _, cost, _ in _options(turn, after, state)) for state in range(4)])
    return tuple(cost - costs[START] for cost in costs)


@lru_cache(maxsize=16384)
def edits_of(turn: str, after: Costs, state: int) -> tuple[str, int]:
    """Cheapest edits from before a turn to after it, the first in ASCII order among equals, and the new state."""
    made = ""
    while True:
        costs = _with_inserts([min(cost for _, cost, _ in _options(turn, after, s)) for s in range(4)])
        options = list(_options(turn, after, state))
        options.insert(1, ("I", INSERT + costs[NEXT[state]], NEXT[state]))
        edit, _, state = next(option for option in options if option[1] == costs[state])
        made += edit
        if edit != "I":
            return made, state


class Turn(NamedTuple):
    """What the repair does at one place: the edits' initials, and the turn as it was (None when inserted)."""

    edit: str
    turn: int | None
    role: str
    text: str
    fault: str | None
    new_role: str | None


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _map_conversations(turns: DataFrame, compute: Callable[[Iterator[tuple]], Iterable[dict]],
                       columns: dict[str, str]) -> DataFrame:
    """Rows that ``compute`` makes from each conversation's rows, which lie together and in order."""
    schema = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    schema = StructType([turns.schema["conv_id"], *schema])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ({"conv_id": conversation, **row} for conversation, rows in groupby(_rows(batches), key=lambda r: r[0])
                for row in compute(rows))
        while some := list(islice(made, BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return turns.mapInArrow(run, schema)


def _blocks(turns: Iterator[tuple]) -> Iterator[dict]:
    """Blocks of a conversation from its turns, last to first: where each starts, what it holds, the costs after it."""
    block: list[tuple] = []
    size, after = LEAST, END
    costs = after

    def made() -> dict:
        _, turn, role, head, digest, _ = block[-1]
        return {"turn": turn, "role": role, "head": head, "digest": digest, "after": list(after),
                "turns": "".join(row[5] for row in reversed(block)), "digests": b"".join(row[4] for row in reversed(block))}

    for row in turns:
        if len(block) == size:
            yield made()
            block, size, after = [], size + 1, costs
        block.append(row)
        costs = costs_before(row[5], costs)
    yield made()


def _walk(rows: Iterable[tuple]) -> Iterator[Turn]:
    """The repair of one conversation from its turns and blocks in order."""
    state, waiting, costs = START, [], []
    for _, turn, role, _, digest, text, fault, turns, digests, after in rows:
        if turns is not None:
            # Costs after each turn of the block, the first turn's last.
            costs = [tuple(after)]
            for symbol in reversed(turns[1:]):
                costs.append(costs_before(symbol, costs[-1]))
            waiting = [(symbol, digests[16 * i:16 * i + 16]) for i, symbol in enumerate(turns)]
            waiting.reverse()
            continue
        if fault != "blank" and not (waiting and waiting[-1][1] == digest):
            fault = "duplicate"
        if fault in ("blank", "duplicate"):
            yield Turn("D", turn, role, text, fault, None)
            continue
        edits, new = edits_of(waiting.pop()[0], costs.pop(), state)
        for _ in edits[:-1]:
            state = NEXT[state]
            yield Turn("I", None, "", "", None, NAMES[state])
        state = new
        new_role = {"D": None, "K": role, "R": NAMES.get(state)}[edits[-1]]
        yield Turn(edits[-1], turn, role, text, fault, new_role)
    while state not in (START, ASSISTANT):
        state = NEXT[state]
        yield Turn("I", None, "", "", None, NAMES[state])


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(64)).alias("head"),
                        F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("digest"), text.alias("text"),
                        fault.alias("fault"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns and blocks of each conversation in one partition, in order, each block before its first turn."""
    rows = _prepared(turns)
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    symbol = F.when(F.col("fault").isNull(), initial).otherwise(F.upper(initial))
    # The first of equal turns; the others are duplicates and always deleted, like blank ones.
    live = rows.where("fault is null or fault <> 'blank'").groupBy("conv_id", "role", "head", "digest", symbol.alias("symbol")) \
        .agg(F.min(F.struct("turn")).alias("first")) \
        .select("conv_id", F.col("first.turn").alias("turn"), "role", "head", "digest", "symbol")
    blocks = _map_conversations(live.repartition("conv_id").sortWithinPartitions(*(F.col(c).desc() for c in ORDER)), _blocks, {
        "turn": "long", "role": "string", "head": "string", "digest": "binary", "turns": "string", "digests": "binary",
        "after": "array<long>"})
    return rows.unionByName(blocks, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions(*ORDER, F.col("turns").isNull())


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its edit, and the turns to insert.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Null roles and texts are read as one space; turns without a number come
    first. Per place of a conversation, counted by ``step`` from 0: ``edit`` (K
    keep, R new role, D delete, I insert), the original ``turn``, ``role``,
    ``text`` and ``fault`` (blank, duplicate or truncated), and ``new_role``
    (null when deleted). A role is told by its first letter.
    """
    def repair(rows: Iterator[tuple]) -> Iterator[dict]:
        return ({"step": step, **turn._asdict()} for step, turn in enumerate(_walk(rows)))

    return _map_conversations(_in_order(turns), repair, {
        "step": "long", "edit": "string", "turn": "long", "role": "string", "text": "string", "fault": "string",
        "new_role": "string"})


def _summary(repair: Iterable[Turn]) -> dict:
    """Faults, costs and digest of one conversation, its text passed through piece by piece."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = distinct = 0
    first = last = None
    before = None
    audit, digest, empty = [], hashlib.sha256(), True
    for t in repair:
        audit.append(t.edit)
        if t.edit != "I":
            if t.fault:
                counts[t.fault] += 1
            if before is not None and before + t.role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = t.role[:1]
            if t.turn is not None and t.turn != last:
                distinct += 1
                first, last = t.turn if first is None else first, t.turn
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[t.edit]
        if t.edit != "D":
            cost += UNFINISHED * (t.fault == "truncated")
            digest.update(f"{'' if empty else chr(10)}{t.new_role}:{t.text}".encode())
            empty = False
    gaps = 0 if first is None else last - first + 1 - distinct
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, what its repair costs and does, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles don't follow each other. ``audit`` lists the edits of
    ``repair_turns``. The digest covers the repaired ``role:text``, joined by
    line breaks. ``conversations`` may name (``conv_id``) conversations that get
    a row even if no turn of theirs is left: zeros and the digest of nothing.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = _map_conversations(_in_order(turns), lambda rows: [_summary(_walk(rows))],
                                dict.fromkeys(counts, "long") | {"audit": "string", "repaired_sha256": "string"})
    if conversations is None:
        return report
    known = conversations.select(F.col("conv_id").alias("_known")).distinct()
    return known.join(report, known["_known"].eqNullSafe(report["conv_id"]), "left").select(
        F.col("_known").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
