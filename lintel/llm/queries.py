"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from lintel.llm import (
    embeddings,
    jaccard,
    lines,
    packing,
    pieces,
    quality,
    sharding,
    templates,
)
from lintel.llm.columns import text_or_empty
from lintel.llm.token_counts import count_tokens
from lintel.llm.workers import resolve_vocabulary_path
from lintel.sources.parquet import read_table
from lintel.storage import Folder, create_run_folder

COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOKEN_LIMIT = 1024
N_SHARDS = 24
SEQUENCE_TOKENS = 4096
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_table(Folder(spark, data_dir), "documents")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, plus the removed line numbers and count."""
    deduped_df = lines.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.withColumn("n_removed", size("removed_lines").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    vocab_path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), vocab_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and failed rules."""
    quality_df = quality.assess_quality(read_documents(spark, data_dir))
    leading_columns = ["doc_id", *quality.COUNT_COLUMNS[:5], "base_failed", "kept"]
    return quality_df.select(
        *leading_columns, *quality_df.drop(*leading_columns).columns
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and position. Set `out_dir` to persist slot maps across runs."""
    slot_map_folder = (
        Folder(spark, out_dir) if out_dir else create_run_folder(spark, "shard-maps")
    )
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(documents, N_SHARDS, slot_map_folder).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and its connected component's representative."""
    return embeddings.find_near_duplicate_vectors(
        read_table(Folder(spark, data_dir), "embeddings")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard.find_similar_documents(read_documents(spark, data_dir))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    vocab_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks_df = packing.tokenize_pieces(documents, vocab_path, SEQUENCE_TOKENS, END_ID)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    extracted_df = templates.extract_main_text(
        read_table(Folder(spark, data_dir), "pages")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode_documents(
        read_documents(spark, data_dir), model_path, verify=True
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))
