"""Find licence notices in texts by MinHash bands over overlapping windows."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
CONTAINMENT = 0.8
# One hash a band: a window is retrieved if it agrees with a template in any band.
BANDS = 24

TEXTS = Path(__file__).parent / "license_texts"

# What each licence is called. A family's plain name stands for any version.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache 2.0"],
    "bsd": ["BSD License", "BSD-style License"],
    "bsd-2-clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "cc0-1.0": ["CC0 1.0", "CC0 License", "CC0 1.0 Universal", "Creative Commons Zero License", "Creative Commons CC0 1.0 Universal"],
    "isc": ["ISC License"],
    "mit": ["MIT License", "MIT Licence", "MIT/Expat License", "MIT Software License", "Expat License"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License v2.0", "MPL 2.0"],
    "unlicense": ["Unlicense", "Unlicense License"],
}
for _kind, _title in {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
                      "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                      "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"cc-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"Creative Commons {_title} 4.0 International License",
                                f"Creative Commons {_title} 4.0 License", f"Creative Commons {_title} 4.0"]
GNU = {"gpl": ("General Public License", ("2.0", "3.0")), "lgpl": ("Lesser General Public License", ("2.1", "3.0")),
       "agpl": ("Affero General Public License", ("3.0",))}
for _short, (_title, _versions) in GNU.items():
    NAMES[_short] = [f"GNU {_title}", f"GNU {_short}", f"{_short} License"]
    for _version in _versions:
        NAMES[f"{_short}-{_version}"] = [
            name for v in dict.fromkeys((_version, _version.removesuffix(".0")))
            for name in (f"GNU {_title}, version {v}", f"GNU {_title} v{v}", f"GNU {_title} {v}", f"GNU {_short} version {v}",
                         f"GNU {_short} v{v}", f"GNU {_short}v{v}", f"{_short} version {v}", f"{_short} v{v}", f"{_short}v{v}", f"{_short} {v}")]

VERBS = ("licensed", "released", "distributed", "published", "provided", "available", "covered", "offered", "shared")

# Headers and grants by which works state their terms, and the short licences in full.
GRANTS = {
    "apache-2.0": ["Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
    "bsd-3-clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
                  "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
}
for _short, (_title, _versions) in GNU.items():
    _header = (f"is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} as published by "
               "the Free Software Foundation")
    GRANTS[_short] = [_header]
    for _version in _versions:
        GRANTS[f"{_short}-{_version}"] = [f"{_header}, either version {_version.removesuffix('.0')} of the License, or (at your "
                                          "option) any later version."]


def _notices(name: str) -> list[str]:
    """The ways to put a work under a licence of this name, in five words or more."""
    count = len("".join(c if c.isalnum() else " " for c in name).split())
    made = [f"under the terms of the {name}"]
    for link in ("under the", "under a", "under"):
        start = f"{link} {name}"
        if len(link.split()) + count >= WORDS:
            made.append(start)
        elif len(link.split()) + count == WORDS - 1:
            made += [f"{verb} {start}" for verb in VERBS]
        elif len(link.split()) + count == WORDS - 2:
            made += [f"is {verb} {start}" for verb in VERBS]
    return made


def known_wordings() -> list[tuple[str, str]]:
    """Each licence's name with one of its wordings: short notices, grants and full texts."""
    found = [(license, notice) for license, names in NAMES.items() for name in names for notice in _notices(name)]
    found += [(license, grant) for license, grants in GRANTS.items() for grant in grants]
    return found + [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of the runs of five words, by position."""
    def runs(w: Column) -> Column:
        last = F.size(w) - F.lit(WORDS)
        return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WORDS)))))
    return _let(words, runs)


def _band_masks() -> list[int]:
    """For each band a mask; the lowest hash under it is the band's MinHash.

    The masks differ in their top bits, so each band orders the hashes anew.
    """
    rng = random.Random(17)
    step = 2 ** 64 // BANDS
    return [i * step + rng.randrange(step) - 2 ** 63 for i in range(BANDS)]


def _lowest(shingles: Column, mask: int) -> Column:
    return F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(F.lit(mask)))).bitwiseXOR(F.lit(mask))


def _bands(shingles: Column) -> Column:
    return F.array(*(_lowest(shingles, mask) for mask in _band_masks()))


def _windows(positions: Column, half: int) -> Column:
    """The windows of one class that hold any of these positions; each holds two half windows."""
    halves = F.flatten(F.transform(positions, lambda i: F.array(F.floor(i / half), F.floor(i / half) - 1)))
    return F.transform(F.array_distinct(halves), lambda k: F.struct(
        F.lit(half).alias("half"), (k * half).cast("int").alias("start")))


def _without_lesser(found: Column) -> Column:
    """The matches of a document whose word runs don't all belong to a better match of another licence.

    A notice of one licence often holds most of another's, such as those of
    two versions, and only the one that explains more of the text counts. A
    family's plain name, such as gpl, gives way to a version matched as well, such as gpl-3.0.
    """
    def rank(m: Column) -> Column:
        return F.struct(F.size(m["runs"]).alias("n"), m["containment"].alias("share"))

    return F.filter(found, lambda m: ~F.exists(found, lambda n: (
        n["license"].startswith(F.concat(m["license"], F.lit("-"))) & (n["containment"] >= m["containment"])) | (
        (n["license"] != m["license"]) & (rank(n) > rank(m)) & (F.size(F.array_except(m["runs"], n["runs"])) == 0))))


def scan_licenses(spark: SparkSession, documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence notices of every whole text: ``doc_id, license, containment, first_word``.

    One row for each document and licence with a wording of which a window
    holds at least ``containment`` of the word runs, with the best share and
    the word at which that window begins. ``templates`` pairs licences with
    wordings of at least five words each, by default ``known_wordings()``.
    Where a better match of another licence covers all of a match, only the
    better one counts. The templates' sizes fall into classes, and each class has
    windows twice as long as its largest template, beginning every half
    window, so that a whole notice lies in one window. A notice makes up a
    fifth of its window at least, so 24 bands of one hash retrieve it with
    probability over 0.99. Case and punctuation don't matter. Null and empty
    texts hold none, and repeated rows of a document give one row.
    """
    wordings = [(i, *wording) for i, wording in enumerate(templates or known_wordings())]
    known = spark.createDataFrame(wordings, "template int, license string, notice string") \
        .select("template", "license", F.array_distinct(_shingles(_words(F.col("notice")))).alias("own")) \
        .select("template", "license", "own", _bands(F.col("own")).alias("bands"),
                F.pow(F.lit(2), F.ceil(F.log2(F.size("own")))).cast("int").alias("half")).collect()
    lowest = sorted({h for row in known for h in row["bands"]})
    halves = sorted({row["half"] for row in known})
    bands = spark.createDataFrame([(row["template"], row["half"], i, h) for row in known for i, h in enumerate(row["bands"])],
                                  "template int, half int, band int, low bigint")
    owns = spark.createDataFrame([(row["template"], row["license"], row["own"]) for row in known],
                                 "template int, license string, own array<bigint>")

    shingled = documents.select("doc_id", _shingles(_words(F.col("text"))).alias("shingles"))
    # Only a window that holds some template's lowest hash can agree with it in a band.
    hits = shingled.select("doc_id", "shingles", _let(F.col("shingles"), lambda s: F.filter(
        F.transform(s, lambda h, i: F.when(h.isin(lowest), i)), lambda i: i.isNotNull())).alias("hits"))
    starts = F.flatten(F.array(*(_windows(F.col("hits"), half) for half in halves)))
    windows = hits.select("doc_id", "shingles", F.explode(starts).alias("at")).where("at.start >= 0") \
        .select("doc_id", "at.half", "at.start", F.slice("shingles", F.col("at.start") + 1, 2 * F.col("at.half")).alias("window"))
    retrieved = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "low")) \
        .join(F.broadcast(bands), ["half", "band", "low"]).join(F.broadcast(owns), "template")
    matches = retrieved.select("doc_id", "template", "license", "start", F.size("own").alias("size"),
                               F.array_intersect("own", "window").alias("runs")) \
        .withColumn("containment", F.size("runs") / F.col("size")).where(F.col("containment") >= containment) \
        .groupBy("doc_id", "template", "license") \
        .agg(F.max(F.struct("containment", (-F.col("start")).alias("at"), "runs")).alias("best")) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("license", "best.*")).alias("found"))
    return matches.select("doc_id", F.explode(_without_lesser(F.col("found"))).alias("m")) \
        .groupBy("doc_id", "m.license").agg(F.max(F.struct("m.containment", "m.at")).alias("best")) \
        .select("doc_id", "license", "best.containment", (-F.col("best.at")).alias("first_word"))
