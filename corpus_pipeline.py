"""Prepare a corpus for training: judge, clean, de-duplicate, mask and pack its documents.

``run(spark, data_dir)`` applies the stages to the table ``documents``. Each
stage is written to the shared folder as Parquet and read back, so a later
failure doesn't repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.llm.chosen_path import keep_one_of_each
from ratewatch.llm.fertility import keep_good
from ratewatch.llm.jobs import documents, pack_documents
from ratewatch.llm.line_spread import remove_boilerplate
from ratewatch.llm.pii import mask_personal_data
from ratewatch.llm.texts import stored, vocabulary


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(spark, docs, vocabulary("piece_bpe_32k.model"))


def boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many sources share."""
    return remove_boilerplate(docs, count_column=None)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(spark, docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    # Executors still hold memory of the stages before, so fewer known words are kept than when packing alone.
    return pack_documents(spark, docs, piece_bytes=40 << 20)


STAGES = [("quality rules", quality), ("line dedup", boilerplate), ("n-gram Jaccard join", near_duplicates),
          ("personal data", personal_data), ("best-fit packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; returns where each piece of the remaining documents lies."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
