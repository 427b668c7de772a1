"""Table schemas, batch and streaming readers, and sinks."""

from ratewatch.sources.tables import (
    BREAKER_SETTINGS_SCHEMA,
    BREAKER_STATE_SCHEMA,
    DEVICE_RECORDS_SCHEMA,
    EVENTS_SCHEMA,
    STATE_WRITES_SCHEMA,
    STREAM_OFFSETS_SCHEMA,
    read_table,
)

__all__ = [
    "BREAKER_SETTINGS_SCHEMA",
    "BREAKER_STATE_SCHEMA",
    "DEVICE_RECORDS_SCHEMA",
    "EVENTS_SCHEMA",
    "STATE_WRITES_SCHEMA",
    "STREAM_OFFSETS_SCHEMA",
    "read_table",
]
