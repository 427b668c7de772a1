"""Payload parsing against the fixed two-field schema, including malformed text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ratewatch.functions.records import (
    data_count,
    device_token,
    parse_payload,
    record_data,
    with_parsed,
)
from ratewatch.operators.windows import global_window_counts, timed_tokens

# (payload, device_token, data, data_count); made up for the test.
CASES = [
    ('{"device_token":"a","data":["x","y"]}', "a", ["x", "y"], 2),
    ('{"device_token":"a","data":[]}', "a", [], 0),
    ('{"device_token":"b"}', "b", None, None),
    ('{"data":["x"]}', None, ["x"], 1),
    ('{"device_token":null,"data":null}', None, None, None),
    ('{"device_token":42,"data":[1,{"k":2},null]}', "42", ["1", '{"k":2}', None], 3),
    ('{"device_token":"c","data":"oops"}', "c", None, None),
    ('{"data":"oops","device_token":"c"}', "c", None, None),
    ('{"device_token":"","data":["x"],"extra":1}', "", ["x"], 1),
    ('{"device_token":"None"}', "None", None, None),
    ('{"DEVICE_TOKEN":"a"}', None, None, None),
    ("not json", None, None, None),
    ('{"device_token":"d","data":["x"', None, None, None),
    ('[{"device_token":"a"}]', None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ('{"device_token": " Ab\\t", "data": ["\\u00e9tat=ok"]}\n', " Ab\t", ["état=ok"], 1),
]


def test_parse_fields(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "payload string")
    got = df.select("payload", device_token("payload").alias("t"), record_data("payload").alias("d"),
                    data_count(record_data("payload")).alias("n")).collect()
    assert len(got) == len(CASES)
    for row, (payload, tok, data, n) in zip(got, CASES):
        assert row["t"] == tok, payload
        assert row["d"] == data, payload
        assert row["n"] == n, payload


def test_parsed_struct_keeps_every_row(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "payload string")
    assert df.select(parse_payload("payload")).count() == len(CASES)


def test_global_count_counts_records_with_a_token(spark):
    # One window: 8 records carry a token; 16 is records and 6 is distinct tokens.
    df = spark.createDataFrame([(c[0],) for c in CASES[:16]], "payload string") \
        .withColumn("arrival_ts", F.lit("2024-01-01 00:00:10").cast("timestamp"))
    g = global_window_counts(timed_tokens(df), 1).collect()
    assert [r["accumulate"] for r in g] == [8]


def test_parsing_matches_python_json_on_odd_table(spark, odd_dir):
    """Brute force: every odd payload parsed by Python's json agrees with Spark
    wherever the text is one JSON object with a string or integer token."""
    from ratewatch.sources.tables import read_table
    rows = read_table(spark, odd_dir, "device_records").select(
        "payload", device_token("payload").alias("t"), record_data("payload").alias("d")).collect()
    checked = 0
    for r in rows:
        p = r["payload"]
        try:
            obj = json.loads(p) if p else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["t"] is None and r["d"] is None, p
            continue
        tok = obj.get("device_token")
        if tok is None:
            assert r["t"] is None
        elif isinstance(tok, str):
            assert r["t"] == tok
        elif isinstance(tok, int) and not isinstance(tok, bool):
            assert r["t"] == str(tok)
        data = obj.get("data")
        if not isinstance(data, list):
            assert r["d"] is None
        else:
            assert len(r["d"]) == len(data)
            for got, want in zip(r["d"], data):
                if want is None:
                    assert got is None
                elif isinstance(want, str):
                    assert got == want
        checked += 1
    assert checked > 1000


def test_text_cut_anywhere_has_no_token_and_no_data(spark):
    """Both fields read together: a truncated object keeps neither (payload made up for the test)."""
    whole = '{"device_token":"abc","data":["x",{"k":[1,2]},"y"],"fw":{"v":"1"}}'
    df = spark.createDataFrame([(whole[:i],) for i in range(len(whole))], "payload string")
    rows = with_parsed(df).select("_parsed.device_token", "_parsed.data").collect()
    assert all(r.device_token is None and r.data is None for r in rows)
