"""Removing passages that an earlier document already holds, by super-k-mers.

A passage window is ``length`` consecutive words.  Windows in a row that share
a minimiser travel as one packed string to the minimiser's bucket, are unpacked
there and sorted, so that equal windows stand together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.repeats import Units, Windows, batches_of, kept_texts, per_text, removal, repeats, spans_of
from pulsekit.llm.text_arrays import NOT_SPACE, masked_runs, ragged_range, span_hashes, text_buffer, word_spans

LENGTH = 50
_GRAM = 6
_BLOCK = 200_000


def _words(column: pa.Array) -> Units:
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    return Units(span_hashes(data, starts, ends), first, starts, ends, data)


def sorted_groups(words: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A number for each window, shared by those in the same ``group`` with the same ``length`` words; -1 if alone.

    Groups are sorted a block at a time, so the unpacked windows stay small.
    """
    numbers = np.unique(words, return_inverse=True)[1].astype(">u4")
    out, order, done = np.full(len(starts), -1), np.argsort(group, kind="stable"), 0
    bounds = np.flatnonzero(np.diff(group[order], append=-1)) + 1
    low = 0
    while low < len(order):
        high = bounds[min(np.searchsorted(bounds, low + _BLOCK), len(bounds) - 1)]
        block = order[low:high]
        windows = np.empty((len(block), length + 1), ">u4")
        windows[:, 0] = group[block]
        windows[:, 1:] = numbers[starts[block][:, None] + np.arange(length)]
        _, number, copies = np.unique(windows.view(f"V{4 * length + 4}").reshape(-1), return_inverse=True, return_counts=True)
        shared = copies[number] > 1
        out[block[shared]] = done + number[shared]
        done, low = done + len(copies), high
    return out


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``n_words``, the removed ``spans`` of words and the ``kept`` words joined by one space.

    Only windows that also start in a document with a smaller ``doc_id`` are
    removed.  Null texts have no words.
    """
    def groups(windows: Windows) -> np.ndarray:
        return sorted_groups(windows.units.values, windows.starts, windows.minimiser, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            units = _words(batch.column("text"))
            gone = removal(batch, units.first, length)
            low, high = masked_runs(gone, units.first)
            sizes = (units.ends - units.starts + 1)[~gone]
            text = np.append(units.data, np.uint8(0x20))[ragged_range(units.starts[~gone], sizes)]
            text[np.cumsum(sizes) - 1] = 0x20
            edges = np.concatenate([[0], np.cumsum(per_text((units.ends - units.starts + 1) * ~gone, units.first))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(units.first)), spans_of(low, high, units.first), kept_texts(text, edges)],
                                             names=["doc_id", "n_words", "spans", "kept"])

    found = repeats(docs, _words, groups, length, min(_GRAM, length), within=False, unit_bytes=8)
    cut_texts = found.mapInArrow(cut, "doc_id long, n_words long, spans array<struct<start:long,end:long>>, kept binary")
    return cut_texts.withColumn("kept", F.rtrim(F.col("kept").cast("string")))


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """``remove_repeated_passages`` with the removed words as a count and the kept ones as a digest."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
