"""Find and mask personal data: mail addresses, network addresses, card and phone numbers.

Fixed patterns find spans in their usual form. A character-level tagger, trained
on labelled spans set into the corpus's own text, adds those that the patterns
can't part from what stands beside them, such as a phone number followed by a
card number, and phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.tagger import WINDOW, Tagger, character_codes
from ratewatch.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]")
# Half of each window is context for the other half.
STRIDE = WINDOW // 2
# Texts of the corpus that the tagger's training windows are made from, and how many windows.
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 3000
TRAINING_STEPS = 260


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p and len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)


def _addresses(text: str, start: int, stop: int) -> Iterator[re.Match]:
    """Mail addresses between two places, in time linear in their distance."""
    at = text.find("@", start, stop)
    while at >= 0:
        # An address holds one @, so its name begins after the last one.
        name = text[start:at]
        first = at - (len(name) - len(name.rstrip(_LOCAL)))
        match = _EMAIL.match(text, first, stop) if first < at else None
        if match:
            yield match
        start = match.end() if match else at + 1
        at = text.find("@", start, stop)


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by kind in the order of ``KINDS``, then by start; time is linear in the text."""
    found: list[Span] = [("email", *m.span()) for m in _addresses(text, 0, len(text))]
    for match in _DOTTED.finditer(text):
        parts = match[0].split(".")
        start = match.start()
        for i in range(0, len(parts) - 3, 4):
            own = ".".join(parts[i:i + 4])
            if _is_ip(own):
                found.append(("ip", start, start + len(own)))
            start += len(own) + 1
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _random(letters: str, n: int, rng: random.Random) -> str:
    return "".join(rng.choice(letters) for _ in range(n))


def example(kind: str, rng: random.Random) -> str:
    """An invented span, for training."""
    def number(n: int) -> str:
        return _random("0123456789", n, rng)

    def name() -> str:
        return _random("abcdefghijklmnoprstuvw", rng.randint(2, 9), rng)

    if kind == "email":
        host = rng.choice(["mail", "post", ""]) + name() + rng.choice(["", number(1)])
        return name() + rng.choice(["", ".", "_"]) + rng.choice(["", number(2)]) + "@" + host + rng.choice(
            [".com", ".org", ".example.com", ".co.uk", ".de"])
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        body = rng.choice("3456") + number(rng.choice([13, 14, 14, 14]))
        digits = next(body + d for d in "0123456789" if luhn(body + d))
        gap = rng.choice(["", "", " ", "-"])
        return gap.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    form = rng.choice(["+1 ({}) {}-{}", "+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "+49 {} {}{}", "+1{}{}{}", "{} {} {}"])
    return form.format(number(3), number(3), number(4))


def number_of_other_kind(rng: random.Random) -> str:
    """An invented number that isn't personal, for training: a time, a book or an order."""
    def number(n: int) -> str:
        return _random("0123456789", n, rng)

    day = f"{rng.randint(1950, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return rng.choice([
        day, f"{day} {rng.randint(0, 23):02}:{number(1)}0:{number(1)}5", f"{day} - {day}", f"{day[8:]}.{day[5:7]}.{day[:4]}",
        f"ISBN 978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"ISBN 978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        f"ISBN 979{number(10)}", f"ISBN {number(1)}-{number(3)}-{number(5)}-{number(1)}",
        f"order {day[:4]}-{number(6)}", f"order no. {number(rng.randint(6, 12))}", f"Order #{number(3)}-{number(7)}-{number(7)}",
        f"invoice {number(4)}-{number(4)}-{number(2)}"])


def training_windows(contexts: list[str], windows: int = TRAINING_WINDOWS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of windows in which invented spans and other numbers stand among real text.

    Tag 0 is text; kind k has tag 1 + 2k for its first character and 2 + 2k for the rest.
    """
    rng = random.Random(seed)
    codes, tags = [], []
    for _ in range(windows):
        text, own = "", []
        while len(text) < 3 * WINDOW:
            context = rng.choice(contexts)
            start = rng.randrange(max(1, len(context) - 10))
            part = context[start:start + rng.randint(0, 50)] + rng.choice([" ", " ", ": ", "\n"])
            text, own = text + part, own + [0] * len(part)
            if rng.random() < 0.3:
                part = number_of_other_kind(rng) + rng.choice([" ", ", ", ". ", "\n"])
                text, own = text + part, own + [0] * len(part)
            for _ in range(rng.choice([0, 1, 2, 2])):
                k = rng.randrange(len(KINDS))
                span = example(KINDS[k], rng)
                after = rng.choice([" ", " ", ", ", ". ", "\n", "###"])
                text += span + after
                own += [1 + 2 * k] + [2 + 2 * k] * (len(span) - 1) + [0] * len(after)
        start = rng.randrange(2 * WINDOW)
        codes.append(character_codes(text)[start:start + WINDOW])
        tags.append(own[start:start + WINDOW])
    return np.array(codes), np.array(tags)


def train_tagger(documents: DataFrame, texts: int = TRAINING_TEXTS) -> Tagger:
    """A tagger trained among texts of this corpus.

    At most ``texts`` short extracts, chosen by their hash, serve as context;
    those that may hold a span themselves are left out. Only hashes low enough
    to be among them are looked at first, so that few rows leave the tasks.
    """
    extract = F.regexp_extract("text", r"(?s)[0-9].{0,90}", 0)
    extracts = documents.select(extract.alias("digits"), F.substring("text", 1, 90).alias("start")) \
        .where(F.length("digits") > 0).withColumn("hash", F.xxhash64("digits", "start"))
    share = min(1.0, 20 * texts / max(1, documents.count()))
    for part in dict.fromkeys((share, 1.0)):
        sample = extracts.where(F.col("hash") <= min(2**63 - 1, int(part * 2**64) - 2**63)) \
            .orderBy("hash", "digits", "start").limit(texts).collect()
        if len(sample) == texts:
            break
    contexts = [t for row in sample for t in (row["digits"], row["start"])
                if "@" not in t and not any(len(_digits(m[0])) > 6 for m in _LOOSE_PHONE.finditer(t))]
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(*training_windows([*contexts, "The text of a page, version 2.0 of 2024, goes on and on. "]), TRAINING_STEPS)
    return tagger


def _windows(codes: np.ndarray) -> np.ndarray:
    """Starts of the windows with an @ or four digits in them or half a window around.

    Every kind of span has one or the other, so no other window needs tagging.
    Windows begin half a window before the text and overlap by half.
    """
    digit, at = (codes >= ord("0")) & (codes <= ord("9")), codes == ord("@")
    halves = -(-len(codes) // STRIDE) or 1
    weight = np.zeros(halves * STRIDE, np.int32)
    weight[:len(codes)] = digit + 4 * at
    near = np.convolve(weight.reshape(halves, STRIDE).sum(axis=1), np.ones(4, np.int32))[1:halves + 2]
    return (np.flatnonzero(near >= 4) - 1) * STRIDE


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    Every character gets its tag from the window in whose middle half it lies,
    so a span that crosses windows is read as one.
    """
    quarter = STRIDE // 2
    codes = [character_codes(text) for text in texts]
    starts = [_windows(own) for own in codes]
    tags = [np.zeros(len(own) + 2 * WINDOW, np.int8) for own in codes]
    places = [(i, start) for i, own in enumerate(starts) for start in own]
    for first in range(0, len(places), 4096):
        group = places[first:first + 4096]
        batch = np.full((len(group), WINDOW), ord("\n"), np.int16)
        for row, (i, start) in zip(batch, group, strict=True):
            own = codes[i][max(start, 0):start + WINDOW]
            row[max(-start, 0):max(-start, 0) + len(own)] = own
        for (i, start), row in zip(group, tagger.decode(batch), strict=True):
            tags[i][WINDOW + start + quarter:WINDOW + start + quarter + STRIDE] = row[quarter:quarter + STRIDE]
    return [list(_runs(own[WINDOW:WINDOW + len(text)])) for own, text in zip(tags, texts, strict=True)]


def _runs(tags: np.ndarray) -> Iterator[Span]:
    inside = np.flatnonzero(tags)
    if not len(inside):
        return
    kinds, first = (tags[inside] - 1) // 2, tags[inside] % 2 == 1
    new = np.concatenate([[True], (np.diff(inside) > 1) | (np.diff(kinds) != 0) | first[1:]])
    for run in np.split(np.arange(len(inside)), np.flatnonzero(new)[1:]):
        yield KINDS[kinds[run[0]]], int(inside[run[0]]), int(inside[run[-1]]) + 1


def _checked(text: str, kind: str, start: int, end: int) -> Span | None:
    """A tagged span with its exact bounds, or None if it can't be of its kind.

    The tagger says where to look, out to the ends of the letters and digits
    there; the bounds come from the form of the kind.
    """
    least, most = start - WINDOW, end + WINDOW
    while start > max(least, 0) and text[start - 1].isalnum():
        start -= 1
    while end < min(most, len(text)) and text[end].isalnum():
        end += 1
    if kind == "card":
        match, valid = _CARD.search(text, start, end), _is_card
    elif kind == "phone":
        match, valid = _LOOSE_PHONE.search(text, start, end), lambda t: 9 <= len(_digits(t)) <= 15
    elif kind == "ip":
        match, valid = re.compile(r"[0-9]+(?:\.[0-9]+){3}").search(text, start, end), _is_ip
    else:
        match, valid = next(_addresses(text, start, end), None), bool
    if match is None or not valid(match[0]):
        return None
    whole = match.start() == 0 or not text[match.start() - 1].isalnum()
    whole &= match.end() == len(text) or not text[match.end()].isalnum()
    return (kind, *match.span()) if whole else None


def find_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the spans of the fixed patterns, and those with the tagger's added."""
    for text, tagged in zip(texts, tagged_spans(texts, tagger), strict=True):
        base = pattern_spans(text)
        spans = list(base)
        taken = bytearray(len(text) if tagged else 0)
        for _, start, end in base if tagged else ():
            taken[start:end] = b"\1" * (end - start)
        for span in tagged:
            own = _checked(text, *span)
            if own and taken.find(1, own[1], own[2]) < 0:
                spans.append(own)
                taken[own[1]:own[2]] = b"\1" * (own[2] - own[1])
        yield base, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Personal data of every whole text: ``doc_id``, counts by kind, ``base_spans`` and ``spans``.

    Spans are written ``kind:start:end`` in code points, the end exclusive,
    by kind and start. ``base_spans`` and the counts are those of the fixed
    patterns; ``spans`` has the tagger's as well. Null and empty texts have none.
    """
    tagger = tagger or train_tagger(documents)

    def compute(texts: list[str]) -> dict:
        made: dict[str, list] = {name: [] for name in columns}
        for base, spans in find_spans(texts, tagger):
            for kind in KINDS:
                made[f"n_{kind}"].append(sum(s[0] == kind for s in base))
            made["base_spans"].append(_written(base))
            made["spans"].append(_written(spans))
        return made

    columns = dict.fromkeys([f"n_{kind}" for kind in KINDS], "long") | {"base_spans": "string", "spans": "string"}
    return map_texts(documents, compute, columns)


def mask_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, such as ``<email>``.

    Where spans of two kinds overlap, all their characters go. Other columns
    stay as they are, and null texts stay null; ``n_chars`` is brought up to date.
    """
    tagger = tagger or train_tagger(documents)

    def compute(texts: list[str]) -> dict:
        return {"_masked": [mask(text, spans) for text, (_, spans) in zip(texts, find_spans(texts, tagger), strict=True)]}

    masked = map_texts(documents, compute, {"_masked": "string"}, tuple(documents.columns))
    text = F.when(F.col("text").isNotNull(), F.col("_masked"))
    out = {"text": text}
    if "n_chars" in documents.columns:
        out["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    return masked.select(*(out.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns))


def mask(text: str, spans: list[Span]) -> str:
    """A text without these spans' characters."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
