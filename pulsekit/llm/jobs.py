"""The corpus jobs: each reads its tables under a folder and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm import archives, decontamination, exact_dedup, filter_audit, language_model, near_dedup, packing, passage_dedup, suffix_dedup, token_alignment, token_output, toxicity, window_packing
from pulsekit.session import work_dir
from pulsekit.sources import read_table
from pulsekit.streaming.slots import stream_path


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in ``folder``, by default the word-level one in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.packing_report(read_table(spark, tables_dir, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_report(read_table(spark, tables_dir, "pages"), work_dir(spark, f"archives/{uuid.uuid4().hex}"))


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_output.token_matrices(read_table(spark, tables_dir, "documents"), tokenizer_file())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suffix_dedup.repeated_bytes_report(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passage_dedup.repeated_passages_report(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_model.language_model_report(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_alignment.alignment_report(read_table(spark, tables_dir, "documents"), tokenizer_file(name="byte_bpe_50k.json"),
                                            tokenizer_file(name="piece_bpe_32k.model"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_packing.window_report(read_table(spark, tables_dir, "documents"), tokenizer_file(name="byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_audit.filter_interactions(spark, stream_path(tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                            work_dir(spark, f"audits/{uuid.uuid4().hex}"))
