"""Removing repeated byte strings with a depth-limited radix sort of suffixes.

Of every string of ``length`` bytes only the first occurrence stays: the one in
the smallest ``doc_id``, and there the earliest.  Each bucket of candidate
suffixes is ordered by most-significant-digit passes of eight bytes.  A suffix
that is alone with its digits leaves at once, and no pass looks further than
``length`` bytes, so the groups that remain are exactly the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.repeats import Units, Windows, batches_of, kept_texts, per_text, removal, repeats, spans_of
from pulsekit.llm.text_arrays import byte_values, masked_runs, text_buffer

LENGTH = 100
_GRAM = 32
_DIGIT = 8


def _bytes(column: pa.Array) -> Units:
    data, offsets = text_buffer(column)
    places = np.arange(len(data) + 1)
    return Units(byte_values(data), offsets, places[:-1], places[1:], data)


def radix_groups(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix, shared by those in the same ``group`` with equal first ``length`` bytes; -1 if alone."""
    padded = np.concatenate([data, np.zeros(_DIGIT, np.uint8)])
    digits = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    out, left = np.full(len(starts), -1), np.arange(len(starts))
    for depth in range(0, length, _DIGIT):
        digit = digits[starts[left] + depth].astype(np.uint64) >> np.uint64(8 * max(0, depth + _DIGIT - length))
        order = np.lexsort((digit, group))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(group[order]) != 0) | (digit[order][1:] != digit[order][:-1])
        number = np.cumsum(new) - 1
        shared = np.bincount(number)[number] > 1
        left, group = left[order[shared]], number[shared]
        if not len(left):
            break
    out[left] = group
    return out


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``n_bytes``, the removed ``spans`` of its UTF-8 text and the ``kept`` bytes in a row.

    Null texts are empty, and nothing is removed from texts shorter than ``length``.
    """
    def groups(windows: Windows) -> np.ndarray:
        return radix_groups(windows.units.data, windows.starts, windows.minimiser, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            data, first = text_buffer(batch.column("text"))
            gone = removal(batch, first, length)
            low, high = masked_runs(gone, first)
            edges = np.concatenate([[0], np.cumsum(per_text(~gone, first))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), spans_of(low, high, first), kept_texts(data[~gone], edges)],
                                             names=["doc_id", "n_bytes", "spans", "kept"])

    found = repeats(docs, _bytes, groups, length, min(_GRAM, length), within=True, unit_bytes=1)
    return found.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """``remove_repeated_bytes`` with the kept bytes as a digest."""
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
