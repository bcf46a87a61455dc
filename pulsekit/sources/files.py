"""Delimited text files: reading with declared schemas and writing report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sink_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = True) -> str:
    """Write a report as delimited text, replacing what a previous run wrote at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").csv(path, header=header)
    return path


def sink_text(df: DataFrame, column: str, path: str) -> str:
    """Write one text column (such as a report digest) as plain text, replacing a previous run's file."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)
    return path
