"""The corpus operators applied to the stored tables of a folder, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm.benchmark_leaks import find_leaks
from tallywick.llm.blocks import stored
from tallywick.llm.chat_windows import describe_windows, format_windows
from tallywick.llm.importance import rank_by_importance
from tallywick.llm.mixing import copies_per_document
from tallywick.llm.personal_data import find_personal_data
from tallywick.llm.quality_rules import measure_quality
from tallywick.llm.repeated_spans import remove_repeated_spans
from tallywick.llm.secret_scan import find_secrets
from tallywick.llm.set_join import near_duplicate_groups
from tallywick.llm.sharding import assign_shards
from tallywick.llm.token_files import token_digests
from tallywick.llm.toxicity import held_out, score_toxicity, train_toxicity
from tallywick.sources.tables import read_table


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return measure_quality(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90, short_segment=2)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document; no shard exceeds 16 MB of text."""
    documents = read_table(spark, tables_dir, "documents")
    return assign_shards(documents, max_bytes=16 << 20).select("doc_id", "shard", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice or more."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents")).drop("kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and in which sentences."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(documents, train_toxicity(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 1, 2, 3 in turn."""
    copies = copies_per_document(read_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files, with their checksum.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_path)


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which quarter of the documents to draw so that the sample reads like the benchmark texts, and in which order."""
    return rank_by_importance(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def conversation_windows(conversations: DataFrame) -> DataFrame:
    """Write ``conversations`` as training windows and describe, for each one, what the written windows hold."""
    return describe_windows(stored(format_windows(conversations), "chat-windows"))
