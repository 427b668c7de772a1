"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ratewatch.llm import conversations
from ratewatch.llm.conversations import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def _cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, first audit in ASCII order and repaired lines of (role, text) rows, by uniform-cost search over edit strings."""
    faults, seen = [], set()
    for role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        state = i, roles[-2:] if len(roles) > 1 else roles
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for name in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + name[0], (*lines, f"{name}:")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, lines))
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                heapq.heappush(heap, (cost + late, audit + "K", i + 1, roles + (role[:1] or "x"), (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, roles + name[0], (*lines, f"{name}:{text}")))
    raise AssertionError


def _random_rows(rng: random.Random, n: int) -> list[tuple[str, str]]:
    texts = ["Fine.", "Well!", "cut off", " \t", "", "So? ", "more", "Good.\n"]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(texts) + rng.choice(["", "", " A.", " B.", " C"])) for _ in range(n)]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    cases = {i: _random_rows(rng, rng.randint(1, 9)) for i in range(250)}
    rows = [(i, turn, role, text, "x") for i, case in cases.items() for turn, (role, text) in enumerate(case)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(cases)
    for i, case in cases.items():
        cost, audit, lines = _cheapest(case)
        assert (found[i].cost, found[i].audit) == (cost, audit), case
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_long_conversation_in_many_blocks(spark):
    rng = random.Random(8)
    case = [(role, f"{text} {i // 3}" + rng.choice(["", "."])) for i, (role, text) in enumerate(_random_rows(rng, 3000))]
    rows = [(1, turn, role, text, None) for turn, (role, text) in enumerate(case)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    cost, audit, lines = _cheapest(case)
    found = repair_report(turns).first()
    assert (found.cost, found.audit) == (cost, audit)
    steps = repair_turns(turns).orderBy("step").collect()
    assert [f"{r.new_role}:{r.text}" for r in steps if r.new_role is not None] == lines
    assert sum(1 for _ in conversations._blocks(iter([(1, 0, "user", "", b"", "u")] * 3000))) < 45


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 4, "user", "Hello.", None), (1, 4, "user", "Hello.", None), (1, 7, "assistant", "Hi.", None),
            (2, 1, "user", None, None), (None, 1, "user", "Who?", None), (None, 2, "assistant", "Me.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert set(found) == {1, 2, 3, None}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].illegal) == (2, 1, 1, 2)
    assert (found[1].cost, found[1].audit) == (6, "DKDK")
    assert (found[2].cost, found[2].audit, found[2].gaps) == (3, "D", 0)
    empty = hashlib.sha256(b"").hexdigest()
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (0, "", empty)
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert repair_report(turns.limit(0)).count() == 0
    assert repair_turns(turns.limit(0)).count() == 0
