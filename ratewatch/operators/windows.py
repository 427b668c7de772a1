"""Tumbling-window counts per device and for all devices (the ``db`` scope).

Inputs are *timed tokens*: a DataFrame with a TIMESTAMP column (default
``time``) and a nullable ``device_token``. Windows come from Spark's
``window`` function, so the same code groups a batch DataFrame and a
streaming one (where the window key lets the watermark evict state).

Every count here is a hash aggregate with a map-side partial step, so a hot
device costs one partial row per input partition, not one task holding all of
its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.records import device_token, parse_whole, token_key
from ratewatch.functions.timefn import check_window_minutes, epoch_seconds, window_begin, window_struct

TIME = "time"
TOKEN = "device_token"


def timed_tokens(records: DataFrame, *, time_col: str = "arrival_ts",
                 payload_col: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """``(time, device_token)`` of raw records; only the token is parsed."""
    return records.select(*keep, F.col(time_col).alias(TIME), device_token(payload_col).alias(TOKEN))


def timed_records(records: DataFrame, *, time_col: str = "arrival_ts",
                  payload_col: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """``(time, device_token, data)`` of raw records, each payload parsed once."""
    parsed = records.select(*keep, F.col(time_col).alias(TIME), parse_whole(payload_col).alias("_p"))
    return parsed.select(*keep, TIME, F.col("_p.device_token").alias(TOKEN), F.col("_p.data").alias("data"))


def _bounds(window: Column | str = "window") -> list[Column]:
    w = F.col(window) if isinstance(window, str) else window
    return [epoch_seconds(w.getField("start")).alias("window_begin"),
            epoch_seconds(w.getField("end")).alias("window_end")]


def device_window_counts(timed: DataFrame, minutes: int, *, time_col: str = TIME,
                         token_col: str = TOKEN) -> DataFrame:
    """Records per window and token; null tokens form one group.

    Columns: window_begin, window_end, device_token, accumulate.
    """
    agg = (timed.groupBy(window_struct(time_col, minutes).alias("window"), F.col(token_col).alias(TOKEN))
           .agg(F.count(F.lit(1)).alias("accumulate")))
    return agg.select(*_bounds(), TOKEN, "accumulate")


def global_window_counts(timed: DataFrame, minutes: int, *, time_col: str = TIME,
                         token_col: str = TOKEN) -> DataFrame:
    """Records with a non-null token per window (0 for an all-null window).

    This is a record count, not a count of distinct devices. Columns:
    window_begin, window_end, accumulate, last_time (latest record time).
    """
    agg = (timed.groupBy(window_struct(time_col, minutes).alias("window"))
           .agg(F.count(token_col).alias("accumulate"), F.max(time_col).alias("last_time")))
    return agg.select(*_bounds(), "accumulate", "last_time")


def window_token_lists(timed: DataFrame, minutes: int, *, time_col: str = TIME,
                       token_col: str = TOKEN) -> DataFrame:
    """All tokens seen in each window, one entry per record, nulls skipped, sorted.

    The list is built from per-(window, token) counts, so the shuffle carries
    one row per device and window instead of one per record; only the final
    list (which is the result itself) is assembled per window.
    Columns: window_begin, window_end, device_token_list.
    """
    counts = device_window_counts(timed, minutes, time_col=time_col, token_col=token_col)
    repeated = F.when(F.col(TOKEN).isNotNull(),
                      F.array_repeat(F.col(TOKEN), F.col("accumulate").cast("int")))
    return (counts.groupBy("window_begin", "window_end")
            .agg(F.sort_array(F.flatten(F.collect_list(repeated))).alias("device_token_list")))


def scope_window_counts(timed: DataFrame, minutes: int, *, time_col: str = TIME,
                        token_col: str = TOKEN, split_none: bool = False) -> DataFrame:
    """Counts of both scopes from one aggregate over one scan.

    ``GROUPING SETS ((window), (window, key))`` gives the ``db`` row of each
    window and one row per device key; Spark runs it as Expand -> partial
    aggregate -> one shuffle -> final aggregate, in batch and in streaming.

    The key of a device row is its ``device#`` text: ``None`` for a null
    token, so a null token and the literal token ``None`` share a key
    (``split_none=True`` keeps them as separate rows instead). Per group it
    returns the records with and without a token and the latest time of
    each, which is what the state rows need to settle that collision.

    Columns: window, scope ('db' | 'device'), key, n_token, n_null,
    t_token, t_null.
    """
    tok = F.col(token_col)
    key = tok if split_none else token_key(tok)
    df = timed.select(window_struct(time_col, minutes).alias("window"),
                      F.col(time_col).alias("_t"), tok.alias("_tok"), key.alias("key"))
    no_tok = F.col("_tok").isNull()
    agg = df.groupingSets([["window"], ["window", "key"]], "window", "key").agg(
        F.grouping("key").alias("_g"),
        F.count("_tok").alias("n_token"),
        F.count_if(no_tok).alias("n_null"),
        F.max(F.when(~no_tok, F.col("_t"))).alias("t_token"),
        F.max(F.when(no_tok, F.col("_t"))).alias("t_null"),
    )
    return agg.select("window", F.when(F.col("_g") == 1, F.lit("db")).otherwise(F.lit("device")).alias("scope"),
                      "key", "n_token", "n_null", "t_token", "t_null")


def multi_window_counts(timed: DataFrame, minutes_list: Sequence[int], *, time_col: str = TIME,
                        token_col: str = TOKEN) -> DataFrame:
    """Per-device record counts at several window sizes from one shuffle.

    Each record is expanded into one (size, window) pair per size before the
    partial aggregate. Spark allows one ``window`` call per operator, so the
    bounds come from epoch arithmetic, which aligns the same way. Columns: window_minutes, window_begin, device_token,
    accumulate.
    """
    pairs = [F.struct(F.lit(check_window_minutes(m)).alias("window_minutes"),
                      window_begin(time_col, m).alias("window_begin"))
             for m in minutes_list]
    exploded = timed.where(F.col(time_col).isNotNull()).select(
        F.explode(F.array(*pairs)).alias("w"), F.col(token_col).alias(TOKEN))
    return (exploded.groupBy(F.col("w.window_minutes").alias("window_minutes"),
                             F.col("w.window_begin").alias("window_begin"), TOKEN)
            .agg(F.count(F.lit(1)).alias("accumulate")))


def data_element_totals(timed: DataFrame, minutes: int, *, time_col: str = TIME,
                        token_col: str = TOKEN, data_col: str = "data") -> DataFrame:
    """Per window and token: records, data elements carried, records without data.

    Columns: window_begin, device_token, records, elements, null_data_records.
    """
    agg = (timed.groupBy(window_struct(time_col, minutes).alias("window"), F.col(token_col).alias(TOKEN))
           .agg(F.count(F.lit(1)).alias("records"),
                F.coalesce(F.sum(F.array_size(data_col)), F.lit(0)).cast("bigint").alias("elements"),
                F.count_if(F.col(data_col).isNull()).alias("null_data_records")))
    return agg.select(epoch_seconds(F.col("window.start")).alias("window_begin"), TOKEN,
                      "records", "elements", "null_data_records")
