"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before kept and is written as a table before the
next one starts, so a lost executor repeats one stage at most.  Stages that read
texts in Python get them in small batches, so memory doesn't grow with their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.decontamination import drop_contaminated
from pulsekit.llm.exact_dedup import drop_exact_duplicates
from pulsekit.llm.jobs import tokenizer_file
from pulsekit.llm.near_dedup import drop_near_duplicates
from pulsekit.llm.packing import pack_documents
from pulsekit.llm.toxicity import drop_toxic
from pulsekit.session import limit_arrow_batches, materialize
from pulsekit.sources import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [("toxicity", toxicity), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup), ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed token pieces of the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
