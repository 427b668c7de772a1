"""Sinks: Parquet tables written so that a retried write is harmless.

A written table also cuts a plan's lineage: what is read back no longer
depends on the plan that produced it, so a lost executor costs a re-read,
not a recomputation of everything upstream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewatch.operators.joins import join_small


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` (a new location for each run)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in the same order."""
    write_table(df, path, partition_by=partition_by)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Writing a micro-batch under its batch id this way is idempotent: a replay
    of the batch replaces its own rows, other batches stay, and an empty
    batch touches nothing.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def append_run(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    """Add the rows to a table that many runs write to, under the time of this run.

    Nothing stored is changed or removed; ``read_latest_runs`` shows each
    batch as the last run that held it wrote it.
    """
    (df.withColumn("run", F.lit(time.time_ns())).write.mode("append")
     .partitionBy("run", partition_col).parquet(path))


def read_latest_runs(spark: SparkSession, path: str, like: DataFrame, partition_col: str = "batch_id") -> DataFrame:
    """Rows written by ``append_run``, with the columns of ``like``: each batch from its latest run only."""
    stored = spark.read.schema(StructType([*like.schema, StructField("run", LongType())])).parquet(path)
    latest = stored.groupBy(partition_col).agg(F.max("run").alias("run"))
    return join_small(stored, latest, [partition_col, "run"], "left_semi").select(*like.columns)


def by_batch_ranges(df: DataFrame, batch_col: str = "batch_id", key_col: str = "id") -> DataFrame:
    """Range-partition rows by (batch, key) before a write partitioned by batch.

    Each task then holds a contiguous run of batches, so a whole log writes
    about one file per batch instead of one per task and batch; a very large
    batch is still split across tasks by key.
    """
    return df.repartitionByRange(batch_col, key_col)
