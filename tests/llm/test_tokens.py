"""Token counts, encoding, packing and the token store against the tokenizers library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewatch.llm.bpe import encode_texts
from ratewatch.llm.packing import BestFit, pack_best_fit, token_pieces
from ratewatch.llm.texts import stored, vocabulary
from ratewatch.llm.token_counts import _count_chunked, _counter, count_tokens
from ratewatch.llm.token_store import encode_levels, read_ids, read_token_store, write_token_store

# Parts of invented texts: white space of all kinds, special tokens' strings, letters that change with case.
PARTS = ["a", "the", "Hello", " ", "  ", "\n", " \n ", "\t", "\x85", "\xa0", "　", "<|endoftext|>", "é", "é",
         "Σ", "ΑΣ", "İ", "中文", "\U0001f600", "'s", "12", ".", "--", "\x00", "ß", "_", "²", "aaaa"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)]
    return [None, "", " ", "x" * 70_000, "one two  three\n" * 6000, *made, *made[:5]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i if i else None, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length int")


def test_counts_equal_the_library(documents, texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = {r.doc_id or 0: r for r in count_tokens(documents, vocabulary("byte_bpe_50k.json")).collect()}
    for i, text in enumerate(texts):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i][1:] == (len((text or "").encode()), tokens, tokens > 512)


def test_chunks_may_end_anywhere(texts):
    counter = _counter(vocabulary("byte_bpe_50k.json"))
    for size in (1, 3, 11):
        for text in texts[5:150]:
            assert _count_chunked(text, lambda part: counter([part])[0], size) == counter([text])[0]


def test_encoding_and_decoding_equal_the_library(documents, texts):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    found = {r.doc_id or 0: r for r in encode_texts(documents, vocabulary("word_bpe_49k.json")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(np.frombuffer(found[i].ids, "<u4")) == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_best_fit_takes_the_tightest_sequence():
    packer = BestFit(10)
    assert [packer.place(n) for n in (7, 6, 4, 3, 10)] == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0)]
    rng = random.Random(1)
    packer, rooms = BestFit(50), {}
    for n in sorted((rng.randint(1, 50) for _ in range(500)), reverse=True):
        fits = [room for room in rooms.values() if room >= n]
        sequence, offset = packer.place(n)
        assert 50 - offset == (min(fits) if fits else 50)
        rooms[sequence] = 50 - offset - n


def test_packed_pieces_cover_every_document(spark, documents, texts):
    pieces = stored(spark, token_pieces(documents, vocabulary("word_bpe_49k.json"), 1, 64), "test-pieces")
    packed = pack_best_fit(pieces, 64, group_pieces=2000).collect()
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids, places = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r.doc_id or 0, r.piece)):
        assert row.start == len(ids[row.doc_id or 0])
        ids[row.doc_id or 0] += np.frombuffer(row.ids, "<u4").tolist()
        places[row.sequence_id].append((row.offset, row.length))
    for i in range(0, len(texts), 7):
        assert ids[i] == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= sum(r.length for r in packed) / 64 + 4


def test_any_token_is_read_by_its_position():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, np.uint32), np.arange(3), rng.integers(0, 2 ** rng.integers(1, 33, 5000)), np.full(64, 2**32 - 1)):
        at = rng.permutation(len(ids))
        assert (read_ids(encode_levels(ids), at) == ids[at]).all()


def test_token_store_round_trip(spark, documents, texts, scratch_dir):
    write_token_store(documents, vocabulary("byte_bpe_50k.json"), 0, f"{scratch_dir}/store", segment_tokens=5000)
    rows = read_token_store(spark, f"{scratch_dir}/store").orderBy("start").collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert [r.doc_id or 0 for r in rows] == list(range(len(texts)))
    start = 0
    for row, text in zip(rows, texts, strict=True):
        assert row.start == start
        start += row.n_tokens
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_empty_tables(spark, documents, scratch_dir):
    none = documents.limit(0)
    assert count_tokens(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert pack_best_fit(token_pieces(none, vocabulary("word_bpe_49k.json"), 1)).count() == 0
    write_token_store(none, vocabulary("byte_bpe_50k.json"), 0, f"{scratch_dir}/empty")
    assert read_token_store(spark, f"{scratch_dir}/empty").count() == 0


def test_pieces_kept_stay_within_their_bytes():
    """Long invented words, far more than the bound; a second encoder takes the place of the first."""
    from ratewatch.llm.pieces import PieceEncoder
    made = [PieceEncoder(lambda texts: [t.encode() for t in texts], b"".join, most_bytes=1 << 20) for _ in range(2)]
    texts = [" ".join(f"{i}-{j}" * 40 for j in range(20)) for i in range(3000)]
    for i in range(0, len(texts), 100):
        assert made[0](texts[i:i + 100]) == [t.encode() for t in texts[i:i + 100]]
        assert made[0].kept_bytes() < 5 << 20
    assert made[0].kept_bytes() > 0
    assert made[1](["one more"]) == [b"one more"] and made[0].kept_bytes() == 0


def test_comparing_documents_frees_the_pieces_of_earlier_steps(spark, monkeypatch):
    from ratewatch.llm import chosen_path
    from ratewatch.llm.pieces import PieceEncoder
    encoder = PieceEncoder(lambda texts: [t.encode() for t in texts], b"".join)
    encoder(["three short words"])
    assert encoder.kept_bytes() > 0

    class Seen(Exception):
        pass

    def once(documents, compute, *_, **__):
        compute(["other words"])
        raise Seen

    monkeypatch.setattr(chosen_path, "map_texts", once)
    with pytest.raises(Seen):
        chosen_path.link_documents(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert encoder.kept_bytes() == 0


def test_packing_keeps_known_words_within_the_bytes_given(spark, monkeypatch):
    """30,000 invented words, which take several times the bound."""
    from ratewatch.llm import packing
    from ratewatch.llm.pieces import PieceEncoder
    tasks = []
    monkeypatch.setattr(packing, "map_texts", lambda documents, compute, *_: tasks.append(compute))
    for most in ({"piece_bytes": 1 << 20}, {}):
        packing.token_pieces(None, vocabulary("word_bpe_49k.json"), 1, **most)
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(300)]
    made, kept = [], []
    for compute in tasks:
        made.append([compute(texts[i:i + 20]) for i in range(0, len(texts), 20)])
        kept.append(PieceEncoder._last.kept_bytes())
    assert made[0] == made[1]
    assert kept[0] < 3 << 20 < kept[1]
