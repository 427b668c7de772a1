"""Parsing of the record payload.

A payload is meant to be ``{"device_token": string, "data": [string, ...]}``.
It is parsed against that fixed schema with ``from_json``; no mode is set,
so malformed text gives nulls and the row stays. Spark's parser gives:

* a field of the wrong type is null while the other field survives;
* a JSON number in ``device_token`` becomes its text (``42`` -> ``"42"``);
* ``data`` elements become text (objects as their JSON, JSON null as null);
* keys are case-sensitive and extra keys are ignored;
* null, empty, truncated text, plain text or a top-level array give both
  fields null.

Only the fields a query uses are parsed: Catalyst prunes the ``from_json``
schema, so a count by token never materialises ``data``. A query that needs
both fields parses once into a struct column (``with_parsed``) and reads the
fields from it; Catalyst does not inline a parse that is used twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed two-field schema every payload is read against.
RECORD_SCHEMA = "device_token STRING, data ARRAY<STRING>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(payload: Column | str = "payload") -> Column:
    """The payload parsed into ``struct<device_token: string, data: array<string>>``."""
    return F.from_json(_col(payload), RECORD_SCHEMA)


def device_token(payload: Column | str = "payload") -> Column:
    """The payload's ``device_token`` exactly as sent, or null."""
    return parse_payload(payload).getField("device_token")


def record_data(payload: Column | str = "payload") -> Column:
    """The payload's ``data`` list, or null when missing, null or not a list."""
    return parse_payload(payload).getField("data")


def parse_whole(payload: Column | str = "payload") -> Column:
    """The payload parsed for reading both fields; null when it is not one JSON object.

    Read as a whole struct, text cut inside ``data`` would keep the token that
    stands before the cut.
    """
    return F.when(is_json_object(payload), parse_payload(payload))


def with_parsed(df, payload: str = "payload", name: str = "_parsed"):
    """``df`` with the parsed payload as one struct column ``name`` (one parse per row)."""
    return df.withColumn(name, parse_whole(payload))


def data_count(data: Column | str = "data") -> Column:
    """Number of elements of ``data``, null elements included; null for null data.

    ``array_size`` is used rather than ``size``: the latter gives -1 for a
    null list when ANSI mode is off.
    """
    return F.array_size(_col(data))


def is_json_object(payload: Column | str = "payload") -> Column:
    """True when the payload is one JSON object (null, empty, plain text,
    truncated text and top-level arrays are not)."""
    return F.json_object_keys(_col(payload)).isNotNull()


def token_key(token: Column | str = "device_token") -> Column:
    """Text used after ``device#`` in a state id: the token, or ``None`` for null."""
    return F.coalesce(_col(token), F.lit("None"))


def state_id(token: Column | str = "device_token") -> Column:
    """State key of a device: ``device#<token>``, ``device#None`` for a null token."""
    return F.concat(F.lit("device#"), token_key(token))
