"""Boilerplate removal whatever the columns are called and whether or not the session is in ANSI mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewatch.llm.line_spread import remove_boilerplate


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counts_and_clashing_names(spark, ansi):
    rows = [(i, f"own line {i}\nAll rights reserved.", f"site{i}") for i in range(12)] + [(20, "one\ntwo", "site0"), (21, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("row", "id", "keys", "kept", "a.b", "removed_lines"):
        documents = documents.withColumn(name, F.lit(name))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = {r.doc_id: r for r in remove_boilerplate(documents).collect()}
        assert remove_boilerplate(documents.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert all((found[i].text, found[i].removed_lines) == (f"own line {i}", 1) for i in range(12))
    assert (found[20].text, found[20].removed_lines) == ("one\ntwo", 0)
    assert (found[21].text, found[21].removed_lines, found[21]["a.b"]) == (None, 0, "a.b")
