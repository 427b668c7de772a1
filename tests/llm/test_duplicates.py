"""Near-duplicate texts and vectors, components and shared lines against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratewatch.llm import buckets, cap_filters, chosen_path
from ratewatch.llm.cap_filters import link_vectors
from ratewatch.llm.chosen_path import keep_one_of_each, link_documents, shingles
from ratewatch.llm.components import connected_components
from ratewatch.llm.line_spread import remove_boilerplate


def _expected(ids: list, linked: np.ndarray) -> dict:
    """Links and smallest reachable id of each row, from the full matrix of links."""
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label[None, :], label[:, None]).min(axis=1)
    return {i: (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label, strict=True)}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["w%d" % i for i in range(400)]
    quoted = " ".join(rng.choices(words, k=12))
    made: list[str | None] = [None, "", " \n", "two words", "Two  words"]
    for size in (1, 1, 2, 3, 40):
        base = rng.choices(words, k=90)
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(90)] = "changed%d" % rng.randrange(10**6)
            made += [" ".join(own)] * rng.choice([1, 1, 2])
    return made + [quoted + " " + " ".join(rng.choices(words, k=60)) for _ in range(60)]


def _similar(texts: list[str | None]) -> np.ndarray:
    sets = [set(shingles(t or "").tolist()) for t in texts]
    linked = np.array([[bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    np.fill_diagonal(linked, False)
    return linked


@pytest.mark.parametrize("small", [False, True])
def test_documents_are_linked_as_by_brute_force(spark, texts, monkeypatch, small):
    if small:  # large buckets are split, and compared in blocks
        monkeypatch.setattr(chosen_path, "LARGE", 20)
        monkeypatch.setattr(buckets, "BLOCK", 16)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    rows = link_documents(spark, table, recall=0.9999).collect()
    expected = _expected(list(range(len(texts))), _similar(texts))
    assert {r.doc_id: (r.n_links, r.component_id) for r in rows} == expected
    assert sorted(r.doc_id for r in rows if r.kept) == sorted({c for _, c in expected.values()})


def test_large_groups_of_near_copies_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "LARGE", 20)
    rng = random.Random(11)
    rows, groups, size = [], 30, 30
    for group in range(groups):
        base = [f"g{group}w{i}" for i in range(100)]
        rows += [(group * size + i, " ".join([*base, f"copy{i}"])) for i in range(size)]
    rng.shuffle(rows)
    found = link_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_links for r in found) >= 0.99 * groups * size * (size - 1)
    assert sum(r.kept for r in found) <= groups + 1


def test_only_buckets_of_different_texts_are_split(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "LARGE", 20)
    rows = [(i, 5 if i < 25 else i, 1) for i in range(30)] + [(i, i, 2) for i in range(30)] + [(i, i, 3) for i in range(9)]
    found = chosen_path._to_split(spark, spark.createDataFrame(rows, "item long, low long, path long")).collect()
    assert [r.path for r in found] == [2]


def test_samples_keep_similar_sets():
    rng = np.random.default_rng(4)
    for size in (40, 70, 300, 5000):
        for _ in range(300):
            whole = np.unique(rng.integers(0, 2**32, size, np.uint32))
            part = whole[rng.random(len(whole)) < 0.82]
            other = np.unique(rng.integers(0, 2**32, size, np.uint32))
            near = chosen_path._likely([chosen_path.sample(s).tobytes() for s in (whole, part, other)])
            assert near[0, 1] and not near[0, 2] and not near[1, 2]


def test_rounded_vectors_keep_near_ones():
    rng = np.random.default_rng(4)
    for dimension in (1, 2, 8, 64, 700):
        units = rng.standard_normal((400, dimension)) ** 3
        units[200:] = units[:200] + rng.uniform(0, 0.6, (200, 1)) * np.abs(units[:200]).max(axis=1, keepdims=True) * rng.standard_normal((200, dimension))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = cap_filters._likely([row.tobytes() for row in cap_filters.sketch(units)], 0.9)
        assert near[units @ units.T >= 0.9].all()


def test_sets_without_a_pick_go_on_together():
    sets = [np.arange(1, 101 + extra, dtype=np.uint32) for extra in range(3)]
    further = [[chosen_path.split_path(own, path).tolist() for own in sets] for path in range(500)]
    assert all(paths for of_path in further for paths in of_path)
    assert sum(bool(set(a) & set(b) & set(c)) for a, b, c in further) >= 480
    assert len({p for of_path in further for p in of_path[0]}) == sum(len(of_path[0]) for of_path in further)


def test_one_of_each_group_stays_with_all_columns(spark, texts):
    table = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    left = keep_one_of_each(spark, table)
    assert left.columns == table.columns
    groups = {c for _, c in _expected(list(range(len(texts))), _similar(texts)).values()}
    assert abs(left.count() - len(groups)) <= 1


def test_vectors_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 24))
    vectors = np.concatenate([base, base[:80] + 0.3 * rng.standard_normal((80, 24)), base[:9], 3 * base[:4]])
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    values = [*vectors.tolist(), *odd]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)], "vec_id long, embedding array<double>, item int")
    rows = {r.vec_id: r for r in link_vectors(spark, table).collect()}
    assert len(rows) == len(values)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(rows[i].n_links for i in range(len(vectors)))
    assert 0.95 * linked.sum() <= found <= linked.sum()
    assert all(rows[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    for i in range(len(vectors), len(values)):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True)


def test_components_of_long_chains(spark):
    rng = random.Random(3)
    names = rng.sample(range(1000), 90)
    edges = [(names[i], names[i + 1]) for i in range(89) if i not in (30, 60)] + [(7000, 7000)]
    found = {r.item: r.component for r in connected_components(
        spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    for part in (names[:31], names[31:61], names[61:]):
        assert {found[n] for n in part} == {min(part)}
    assert len(found) == 90


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\nMenu \nnine\n\nlast {i}" if i < 9 else f"own {i}\nMenu", f"site{i}", 0) for i in range(12)]
    rows += [(100 + i, "repeated\nrepeated", "site0", 0) for i in range(30)]
    rows += [(None, None, None, 0), (200, "", None, 0), (201, "Menu", None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    found = {r.doc_id: r for r in remove_boilerplate(table, sites=10).collect()}
    assert len(found) == len(rows)
    assert found[0].text == "own 0\nnine\n\nlast 0" and found[0].removed_lines == 1
    assert found[11].text == "own 11" and found[11].n_chars == 6
    assert found[100].text == "repeated\nrepeated"
    assert found[None].text is None and found[200].text == "" and found[201].text == ""


def test_line_ends_and_tabs_do_not_tell_lines_apart(spark):
    rows = [(i, f"own {i}\r\n\r\n\tFooter\u00a0\r\nlast {i}" if i % 2 else f"own {i}\n\nFooter\nlast {i}", f"site{i}") for i in range(24)]
    rows = [row for row in rows if row[0] % 2 or row[0] < 8]
    found = {r.doc_id: r.text for r in remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), sites=12).collect()}
    assert found[0] == "own 0\n\nlast 0" and found[1] == "own 1\r\n\r\nlast 1"


def test_comparing_documents_leaves_no_words_in_memory(spark, monkeypatch):
    """A task's function is run as a worker does, from its pickled form, on 50,000 invented words."""
    import gc
    import tracemalloc

    from pyspark import cloudpickle

    class Seen(Exception):
        pass

    def once(documents, compute, *_, **__):
        raise Seen(cloudpickle.dumps(compute))

    monkeypatch.setattr(chosen_path, "map_texts", once)
    with pytest.raises(Seen) as seen:
        chosen_path.link_documents(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    tracemalloc.start()
    try:
        cloudpickle.loads(seen.value.args[0])([" ".join(f"word{i}" for i in range(50_000))])
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
