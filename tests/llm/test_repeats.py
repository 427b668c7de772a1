"""Periodic runs against a direct search of every period."""

from __future__ import annotations

import random
import re

from ratewatch.llm.repeats import collapse_runs, find_runs

WORDS = "the of water stone and light".split()


def _direct(text: str) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing all words at all distances."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(text: str, runs: list[tuple[int, int, int]]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def _texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words: list[str] = []
        while len(words) < rng.randint(0, 300):
            piece = rng.choices(WORDS[:rng.randint(1, 6)], k=rng.randint(1, 30))
            words += piece * rng.choice([1, 1, 2, 4, 5, 9]) + piece[:rng.randint(0, len(piece))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in words))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = _texts(1, 300)
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(900, None, None), (901, "", None), (902, " \n ", None),
                                                               (903, "é  é  é  é  é  é ", None)]
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        runs = _direct(text or "")
        assert sorted((r.start, r.length, r.period) for r in found[i].runs) == runs
        assert found[i].collapsed == _collapsed(text or "", runs)
    assert [tuple(r) for r in found[903].runs] == [(0, 1, 6)]


def test_runs_across_tiles(spark):
    texts = _texts(2, 40) + [" ".join(["a"] * 900), " ".join((WORDS + ["b"] * 50) * 17)]
    rows = [(i, text) for i, text in enumerate(texts)]
    found: dict[int, list] = {i: [] for i, _ in rows}
    for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string"), tile=32).collect():
        found[r.doc_id].append((r.start, r.length, r.period))
    for i, text in rows:
        assert sorted(found[i]) == _direct(text)


def test_repeated_rows_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b " * 9), (1, "a b " * 9), (1, "c " * 8), (None, "d " * 8), (None, None)],
                                      "doc_id long, text string")
    found = sorted((str(r.doc_id), r.collapsed, len(r.runs)) for r in collapse_runs(documents).collect())
    assert found == [("1", "a b", 1), ("1", "a b", 1), ("1", "c", 1), ("None", "", 0), ("None", "d", 1)]
    assert collapse_runs(documents.limit(0)).count() == 0
