"""The corpus jobs over stored tables: each takes a session and the folder of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm.bpe import encode_texts
from ratewatch.llm.cap_filters import link_vectors
from ratewatch.llm.chosen_path import link_documents
from ratewatch.llm.fertility import assess_quality
from ratewatch.llm.library import PIECE_BYTES
from ratewatch.llm.licenses import scan_licenses
from ratewatch.llm.line_spread import remove_boilerplate
from ratewatch.llm.neighbours import nearest_vectors
from ratewatch.llm.packing import pack_best_fit, token_pieces
from ratewatch.llm.pii import find_personal_data
from ratewatch.llm.texts import stored, vocabulary
from ratewatch.llm.token_counts import count_tokens
from ratewatch.llm.token_store import read_token_store, write_token_store
from ratewatch.session import new_run_dir, table_path

WORD_END_ID = 1
BYTE_END_ID = 0


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of texts."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    encoded = encode_texts(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(spark, documents(spark, data_dir))


def pack_documents(spark: SparkSession, docs: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Tokenise documents, keep a checksum of each piece's ids and pack the pieces."""
    pieces = token_pieces(docs, vocabulary("word_bpe_49k.json"), WORD_END_ID, piece_bytes=piece_bytes)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(stored(spark, narrow, "token-pieces"))


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids in order of document, read them back and give a checksum of each document's."""
    path = new_run_dir(spark, "token-store")
    write_token_store(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), BYTE_END_ID, path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, tokeniser measures and verdict of the quality rules per document."""
    return assess_quality(spark, documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(documents(spark, data_dir)).select("doc_id", "text", "removed_lines")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings at a cosine of 0.9."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return link_vectors(spark, embeddings).select("vec_id", "n_links", "component_id", "kept")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored embeddings nearest to every twentieth one, by inner product."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(spark, embeddings.where("vec_id % 20 = 0"), embeddings, 20)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents, on runs of five words at a similarity of 0.8."""
    return link_documents(spark, documents(spark, data_dir)).select("doc_id", "n_links", "component_id", "kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return scan_licenses(spark, documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts, a checksum of the patterns' spans, and all spans."""
    found = find_personal_data(documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.encode("base_spans", "UTF-8"), 256).alias("base_sha256"), "spans")
