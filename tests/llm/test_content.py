"""Quality rules, personal data, licence notices and the pipeline on small invented tables."""

from __future__ import annotations

import random
import re
import time

import pytest

import corpus_pipeline
from ratewatch.llm.fertility import assess_quality, repeated_lines, repeated_words
from ratewatch.llm.licenses import known_wordings, scan_licenses
from ratewatch.llm.pii import TRAINING_STEPS, find_spans, luhn, mask, number_of_other_kind, pattern_spans, training_windows
from ratewatch.llm.tagger import Tagger
from ratewatch.llm.texts import vocabulary

WORDS = "the of water stone and light over under long river is was house green old with from their people year".split()


def _prose(rng: random.Random, words: int = 120) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "ly", "s", "er", ","]) for _ in range(words)) + "."


def test_repeats():
    assert repeated_words("a b c x a b c".split()) == 6
    assert repeated_words("a a a a".split()) == 4
    assert repeated_words(["a", "b"]) == 0
    assert repeated_lines("x\n\n \n \nx\ny\nx") == 2


def test_noise_is_rejected_and_prose_kept(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng), "en") for i in range(200)]
    noise = ["".join(rng.choices("#$%&*{}~^zxqj", k=6)) for _ in range(120)]
    rows += [(900, " ".join(noise), "en"), (901, None, "en"), (902, "", None), (903, "short", "en"),
             (904, _prose(rng), None), (905, "the same again " * 40, "en")]
    found = {r.doc_id: r for r in assess_quality(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model")).collect()}
    assert sum(found[i].kept for i in range(200)) >= 198
    assert not any(found[i].kept for i in (900, 901, 902, 903, 905)) and found[904].kept
    assert found[905].base_failed and not found[900].base_failed


def test_a_rare_character_is_no_fault_where_texts_have_none(spark):
    rng = random.Random(21)
    rows = [(i, _prose(rng), "en") for i in range(150)]
    # A control character is spelled out as a byte.
    rows += [(900 + i, _prose(rng, 60) + "\n" + _prose(rng, 60), "en") for i in range(5)]
    found = {r.doc_id: r for r in assess_quality(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model")).collect()}
    assert all(found[i].byte_share == 0 for i in range(150))
    assert all(found[900 + i].byte_share > 0 and found[900 + i].kept for i in range(5))


def test_noise_is_rejected_in_languages_with_few_documents(spark):
    rng = random.Random(22)
    rows = [(i, _prose(rng), "en" if i < 150 else "nl") for i in range(160)]
    # Invented noise, and invented texts in a script that hardly occurs.
    rows += [(900 + i, " ".join("".join(rng.choices("#$%&*{}~^zxqj", k=6)) for _ in range(120)), lang)
             for i, lang in enumerate(["nl", "xx", None])]
    rows += [(910 + i, " ".join("".join(rng.choices("абвгдежзиклмнопрсту", k=rng.randint(2, 8))) for _ in range(120)), "ru")
             for i in range(6)]
    found = {r.doc_id: r for r in assess_quality(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model")).collect()}
    assert not any(found[i].kept or found[i].base_failed for i in (900, 901, 902))
    assert all(found[i].kept for i in [*range(150, 160), *range(910, 916)])


def _by_regex(text: str) -> list:
    """The same spans by one plain pattern for each kind."""
    def digits(t: str) -> str:
        return re.sub("[^0-9]", "", t)

    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(digits(m[0])) <= 15]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(6)
    # Invented fragments that make near misses of all kinds.
    parts = ["a", "x.y", "@", "b.c", "_", "-", ".", "1", "25", "255", "256", "0001", "+1", " ", "(", ")", "4111111111111111", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        assert pattern_spans(text) == _by_regex(text), text


def test_tagger_learns_and_parts_what_patterns_cannot():
    rng = random.Random(1)
    contexts = [_prose(rng, 20) for _ in range(60)] + ["version 2.0 of 2024, page 17 "]
    tagger = Tagger(9)
    tagger.fit(*training_windows(contexts), 260)
    codes, tags = training_windows(contexts, 400, seed=77)
    found = tagger.decode(codes)
    assert (found == tags)[tags > 0].mean() > 0.9 and (found > 0)[tags == 0].mean() < 0.02
    # Invented numbers: a phone and a card side by side, which the patterns read as one.
    text = "the river is +1 (269) 555-3296 4111111111111111 and the old house. " + "the green water " * 30
    (base, spans), (none, empty) = find_spans([text, ""], tagger)
    assert base == [] and none == empty == []
    assert ("card", text.index("4111"), text.index(" and the old")) in spans
    assert "4111" not in mask(text, spans)


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    rng = random.Random(2)
    made = Tagger(9)
    made.fit(*training_windows([_prose(rng, 20) for _ in range(60)] + ["version 2.0 of 2024, page 17 "]), TRAINING_STEPS)
    return made


def test_numbers_of_other_kinds_are_left_alone(tagger):
    rng = random.Random(31)
    others = [number_of_other_kind(rng) for _ in range(600)]
    texts = [f"{_prose(rng, 15)} {other} {_prose(rng, 15)}" for other in others]
    marked = [o for o, (_, spans) in zip(others, find_spans(texts, tagger), strict=True) if spans]
    assert len(marked) <= 0.03 * len(others), marked
    # Invented phone numbers without a country code, which only the tagger finds.
    phones = [f"{_prose(rng, 15)} ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)} {_prose(rng, 15)}" for _ in range(300)]
    assert sum(any(s[0] == "phone" for s in spans) for _, spans in find_spans(phones, tagger)) >= 0.9 * len(phones)


def test_long_logs_take_linear_time(tagger):
    # An invented access log of 10 million characters.
    log = "".join(f"10.{i % 256}.{i // 256 % 256}.7 - GET /page/{i} user{i}@mail.example.com\n" for i in range(190_000))
    start = time.monotonic()
    (base, spans), = find_spans([log], tagger)
    assert sum(s[0] == "ip" for s in base) == sum(s[0] == "email" for s in base) == 190_000 and len(spans) >= len(base)
    assert pattern_spans("@" * 1_000_000 + "a@b.c") == [("email", 1_000_000, 1_000_005)]
    assert time.monotonic() - start < 120


def test_license_notices(spark):
    rng = random.Random(9)
    wordings = known_wordings()
    rows = [(i, _prose(rng, i % 150) + "\n" + notice.upper().replace(" ", "  ") + "\n" + _prose(rng, 300))
            for i, (_, notice) in enumerate(wordings)]
    rows += [(-1, None), (-2, ""), (-3, "MIT License"), (-4, _prose(rng, 2000)), (-5, "licensed under the old river house")]
    found = scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {(r.doc_id, r.license) for r in found if r.containment == 1}
    expected = set(enumerate(name for name, _ in wordings))
    # Full texts of licences also quote notices of others.
    quoting = {i for i, (_, notice) in enumerate(wordings) if len(notice.split()) > 900}
    assert expected <= whole and {i for i, _ in whole - expected} <= quoting
    assert all(r.doc_id >= 0 for r in found)


def test_license_notices_in_other_words(spark):
    # Invented notices, each with the one licence it names.
    notices = {
        "Licensed under the MIT License": "mit",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This project is licensed under the GNU General Public License, version 3": "gpl-3.0",
        "Our code is distributed under the GNU General Public License v2": "gpl-2.0",
        "released under the terms of the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "It is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or any later version.": "agpl-3.0",
        "The data are available under the CC0 1.0 Universal dedication": "cc0-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "Licensed under CC BY 4.0.": "cc-by-4.0",
        "The code is licensed under the GNU GPL v3.": "gpl-3.0",
        "Released under the MIT License.": "mit",
    }
    rows = [(i, f"A river. {text} The old house.") for i, text in enumerate(notices)]
    found = scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(notices.values()))


def test_pipeline_stages_keep_the_table_and_act(spark):
    rng = random.Random(12)
    text = _prose(rng)
    rows = [(i, _prose(rng) + "\nShared footer of the site", "en", f"s{i % 12}", 0, "x") for i in range(150)]
    rows += [(500, text, "en", "s1", 0, "x"), (501, text, "en", "s2", 0, "x"), (502, None, None, None, None, None),
             (503, _prose(rng) + " write to someone@mail.example.com now", "en", "s3", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert 502 not in left and len({500, 501} & set(left)) == 1
    assert all("Shared footer" not in r.text and r.kept == "x" and r.n_chars == len(r.text) for r in left.values() if r.doc_id < 500)
    assert "<email>" in left[503].text and "someone" not in left[503].text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(left)
