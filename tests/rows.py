"""Row normalisation for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, (dt.datetime, dt.date)) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dict):
        return tuple((k, norm_value(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = list(v.tolist() if hasattr(v, "tolist") else v)
        return tuple(sorted(str(norm_value(i)) for i in items))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(norm_value(x) for x in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _instant_free(df):
    """Replace times by epoch microseconds so collecting ignores every time zone."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def conv(col, dtype):
        if isinstance(dtype, T.TimestampType):
            return F.unix_micros(col)
        if isinstance(dtype, T.DateType):
            return F.unix_date(col).cast("bigint") * F.lit(86_400_000_000)
        if isinstance(dtype, T.StructType):
            return F.when(col.isNull(), F.lit(None)).otherwise(
                F.struct(*[conv(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
        return col
    return df.select(*[conv(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def spark_rows(df) -> list[tuple]:
    """Collect a Spark DataFrame as normalised rows."""
    d = _instant_free(df)
    cols = d.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in d.collect()], columns=cols)
    return rows_of(pdf)
