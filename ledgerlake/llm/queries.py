"""The operators of this subpackage applied to the tables of a folder.

Every function takes the session and the folder and returns its operator's
result for the whole table. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (bpe, chat, compression, decontaminate, hilbert, line_chunks, passages, ranked_search,
                            sequences, simhash, token_files, url_rules)

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's file, read on the driver only."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_json())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that several documents share, and which copies to remove."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s.stop - s.start)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of every document."""
    return compression.quality(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training sample for each of its speakers."""
    return chat.perspectives(_table(spark, data_dir, "conversations"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in the token files, and their checksum."""
    return token_files.token_file_index(_table(spark, data_dir, "documents"), tokenizer_json())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the groups of lines that an earlier one holds."""
    return line_chunks.line_report(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document on a curve over its metadata."""
    return hilbert.shard_documents(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, and the checksum of its ids."""
    packed = sequences.pack_documents(_table(spark, data_dir, "documents"), tokenizer_json(name=BYTE_TOKENIZER), end_id=1)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, by the words they share."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
