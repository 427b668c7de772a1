"""Time encodings: epoch seconds, epoch-aligned windows and UTC calendar fields.

All results are independent of the session time zone. Window bounds and
stamps are whole epoch seconds (BIGINT); windows are half-open and aligned to
1970-01-01 00:00:00 UTC, as Spark's ``window`` aligns them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, rounding down (toward the earlier second)."""
    return F.unix_seconds(_col(ts))


def window_begin(ts: Column | str, minutes: int) -> Column:
    """Epoch second at which the ``minutes``-long window holding ``ts`` starts."""
    size = int(minutes) * 60
    seconds = F.unix_seconds(_col(ts))
    return seconds - F.pmod(seconds, F.lit(size))


def window_struct(ts: Column | str, minutes: int) -> Column:
    """Spark's tumbling ``window`` struct (``start``, ``end``) of ``minutes`` length."""
    check_window_minutes(minutes)
    return F.window(_col(ts), f"{int(minutes)} minutes")


def check_window_minutes(minutes) -> int:
    """Window lengths must be a positive whole number of minutes."""
    if isinstance(minutes, bool) or not float(minutes).is_integer() or float(minutes) <= 0:
        raise ValueError(f"window length must be a positive whole number of minutes, got {minutes!r}")
    return int(minutes)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86400 * MICROS)).cast("int"))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch second."""
    s = _col(seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int"))


def truncate_instant(ts: Column | str, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` after the epoch (UTC)."""
    size = int(seconds) * MICROS
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def iso_utc_from_seconds(seconds: Column | str) -> Column:
    """Epoch seconds formatted ``yyyy-MM-ddTHH:mm:ss`` in UTC.

    Built from day and second-of-day arithmetic, so no local wall-clock time
    (ambiguous in the hour a daylight-saving change repeats) is involved.
    """
    s = _col(seconds)
    of_day = F.pmod(s, F.lit(86400))
    day = F.date_from_unix_date(((s - of_day) / F.lit(86400)).cast("int"))
    clock = F.format_string("%02d:%02d:%02d", (of_day / 3600).cast("int"),
                            (F.pmod(of_day, F.lit(3600)) / 60).cast("int"), F.pmod(of_day, F.lit(60)).cast("int"))
    return F.concat(day.cast("string"), F.lit("T"), clock)


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP)."""
    c = _col(ts)
    whole = F.unix_timestamp(c)  # NTZ input is read as UTC, truncated to the second
    frac = (F.date_part(F.lit("SECOND"), c) * F.lit(MICROS)).cast("bigint") % F.lit(MICROS)
    return F.timestamp_micros(whole * F.lit(MICROS) + frac)
