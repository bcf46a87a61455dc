"""Finding windows of text that an earlier document already holds.

A unit is a byte or a word, and a window is a fixed number of consecutive
units.  Equal windows have the same minimiser, the smallest hash of the short
grams inside them.  Consecutive windows around one occurrence of a minimiser form a run, so a
corpus has one run for some tens of its windows:

1. every run sends its minimiser, a digest of its content and its place; repeats
   within a batch are settled there, so a frequent passage makes no hot key;
2. a run whose whole content starts earlier elsewhere is a repeat as it stands;
   one whose minimiser nobody else has is unique;
3. only for the rest, one run per distinct content, the text itself travels to
   the bucket of its minimiser, where the caller's operator compares windows;
4. a minimiser with more than ``CROWD`` such runs, as a short phrase in many
   different surroundings has, would fill its bucket: its windows are spread by
   their digests instead, so that equal ones still meet.

Rows with the same ``doc_id`` count as one document; a null ``doc_id`` comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.text_arrays import covered, masked_runs, mix, ragged_range, run_hashes, running_minima, split_batches
from pulsekit.session import materialize

_BATCH = 3 << 20
_BUCKET = 8 << 20
#: Runs of one minimiser that are compared in one task at most.
CROWD = 10_000
#: Low bits that hold a gram's place while minimisers are sought, so that the first of equal grams wins.
_PLACE = np.uint64((1 << 24) - 1)
_FIRST = np.iinfo(np.int64).min
_RANGE = "doc long, text_key long, start long, n long"


class Units(NamedTuple):
    """The units of a column of texts: a hash of each, the first one of every text, and where each stands."""
    values: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


class Windows(NamedTuple):
    """Windows to compare: their first units, the bucket's minimiser number and the run that each belongs to."""
    units: Units
    starts: np.ndarray
    minimiser: np.ndarray
    run: np.ndarray


def after_first(group: np.ndarray, owner: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each item comes after the smallest (owner, place) of its group."""
    order = np.lexsort((place, owner, group))
    begins = np.ones(len(order), bool)
    begins[1:] = group[order][1:] != group[order][:-1]
    first = order[np.flatnonzero(begins)][np.cumsum(begins) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (owner[order] != owner[first]) | (place[order] != place[first])
    return later


def _runs(split: Callable[[pa.Array], Units], window: int, gram: int, within: bool):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH):
            units = split(batch.column("text"))
            count = np.maximum(np.diff(units.first) - window + 1, 0)
            starts = ragged_range(units.first[:-1], count)
            if not len(starts):
                continue
            grams = run_hashes(units.values, gram)
            ranked = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64) & _PLACE
            lowest = running_minima(ranked, window - gram + 1)[starts]
            lowest = starts + ((lowest - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
            at = np.flatnonzero(np.diff(lowest, prepend=-1))
            content = np.add.reduceat(run_hashes(units.values, window)[starts], at)
            row = np.repeat(np.arange(batch.num_rows), count)[at]
            rows, start, key = pa.array(row), starts[at] - units.first[row], grams[lowest[at]]
            owner = batch.column("doc").to_numpy(zero_copy_only=False)[row]
            repeat = after_first(content, owner, start if within else np.zeros(len(start), np.int64))
            # nothing else depends on these runs, so they needn't meet at their minimiser
            key[repeat] = mix(key[repeat] + owner[repeat].view(np.uint64) + start[repeat].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(rows), batch.column("text_key").take(rows), pa.array(start), pa.array(np.diff(np.append(at, len(starts)))),
                 pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(repeat)],
                names=["doc", "text_key", "start", "n", "minimiser", "content", "known"])
    return runs


def _payloads(split: Callable[[pa.Array], Units], window: int):
    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH):
            units = split(batch.column("text"))
            runs = batch.column("runs")
            row = pa.array(np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False)))
            runs = runs.flatten()
            start, n = (runs.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n"))
            first = units.first[row.to_numpy()] + start
            low, high = units.starts[first], units.ends[first + n + window - 2]
            edges = np.concatenate([[0], np.cumsum(high - low)])
            text = units.data[ragged_range(low, high - low)]
            payload = pa.Array.from_buffers(pa.large_binary(), len(low), [None, pa.py_buffer(edges), pa.py_buffer(text)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(row), batch.column("text_key").take(row), runs.field("start"), runs.field("n"),
                                              runs.field("minimiser"), payload], names=["doc", "text_key", "start", "n", "minimiser", "payload"])
    return payloads


def _spread(split: Callable[[pa.Array], Units], window: int, within: bool):
    """The windows of runs with their digests; ranges of those with an earlier equal in the batch are settled here."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH // 3):
            units = split(batch.column("text"))
            runs = batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            start, n, minimiser = (runs.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "minimiser"))
            run, place = np.repeat(np.arange(len(n)), n), ragged_range(start, n)
            content = run_hashes(units.values, window)[units.first[row[run]] + place]
            doc, text_key = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "text_key"))
            known = after_first(content, doc[run], place if within else np.zeros(len(place), np.int64))
            low, high = masked_runs(known, np.concatenate([[0], np.cumsum(n)]))
            left = np.flatnonzero(~known)
            at, size = np.concatenate([left, low]), np.concatenate([np.ones(len(left), np.int64), high - low])
            # settled ranges meet nothing, so their place spreads them
            content[low] = mix(content[low] + doc[run[low]].view(np.uint64) + place[low].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (doc[run[at]], text_key[run[at]], place[at], size, minimiser[run[at]], content[at].view(np.int64), known[at])],
                names=["doc", "text_key", "start", "n", "minimiser", "content", "known"])
    return spread


def _later(split: Callable[[pa.Array], Units], groups: Callable[[Windows], np.ndarray], within: bool):
    """Runs of windows in a bucket that are equal to an earlier one."""
    def later(table: pa.Table) -> pa.Table:
        units = split(table["payload"])
        doc, start, n = (table[c].to_numpy() for c in ("doc", "start", "n"))
        run = np.repeat(np.arange(len(n)), n)
        windows = Windows(units, ragged_range(units.first[:-1], n), np.unique(table["minimiser"].to_numpy(), return_inverse=True)[1][run], run)
        group = groups(windows)
        shared = np.flatnonzero(group >= 0)
        group, owner = group[shared], doc[run[shared]]
        place = start[run[shared]] + windows.starts[shared] - units.first[run[shared]] if within else np.zeros(len(shared), np.int64)
        repeat = np.zeros(len(run), bool)
        repeat[shared] = after_first(group, owner, place)
        low, high = masked_runs(repeat, np.concatenate([[0], np.cumsum(n)]))
        rows = run[low]
        return pa.table({"doc": doc[rows], "text_key": table["text_key"].to_numpy()[rows],
                         "start": start[rows] + low - (np.cumsum(n) - n)[rows], "n": high - low})
    return later


def repeats(docs: DataFrame, split: Callable[[pa.Array], Units], groups: Callable[[Windows], np.ndarray], window: int, gram: int,
            within: bool, unit_bytes: int) -> DataFrame:
    """``doc``, ``text`` and the ``ranges`` (first window, number) whose windows start earlier elsewhere.

    ``groups`` numbers the windows that have an equal in their bucket and gives
    -1 to others.  ``within`` also counts earlier places in the same document.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)).alias("doc"), F.xxhash64("text").alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    described = f"{_RANGE}, minimiser long, content long, known boolean"
    runs = docs.mapInArrow(_runs(split, window, gram, within), described)
    place = F.struct("doc", F.col("start") if within else F.lit(0).cast("long").alias("start"))
    group, same = Window.partitionBy("minimiser"), Window.partitionBy("minimiser", "content")
    repeat = F.col("known") | (place > F.min(place).over(same))
    runs = (runs.repartition("minimiser").sortWithinPartitions("minimiser", "content")
            .withColumn("several", F.min("content").over(group) != F.max("content").over(group))
            .withColumn("repeat", repeat).withColumn("crowded", F.count(F.when(~F.col("repeat"), 1)).over(group) > CROWD))
    runs = materialize(runs.where("several or repeat").select("doc", "text_key", "start", "n", "minimiser", "repeat", "crowded"))

    def with_texts(chosen: str) -> DataFrame:
        chosen_runs = runs.where("not repeat").where(chosen).groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "n", "minimiser")).alias("runs"))
        return docs.join(chosen_runs, ["doc", "text_key"])

    sizes = {r[0]: r[1] for r in runs.where("not repeat").groupBy("crowded").agg(F.sum((F.col("n") + window) * unit_bytes)).collect()}
    compared = (with_texts("not crowded").mapInArrow(_payloads(split, window), f"{_RANGE}, minimiser long, payload binary")
                .withColumn("bucket", F.expr(f"pmod(minimiser, {sizes.get(False, 0) // _BUCKET + 1})"))
                .groupBy("bucket").applyInArrow(_later(split, groups, within), _RANGE))
    found = runs.where("repeat").select("doc", "text_key", "start", "n").unionByName(compared)
    if True in sizes:
        windows = with_texts("crowded").mapInArrow(_spread(split, window, within), described)
        found = found.unionByName(windows.withColumn("repeat", repeat).where("repeat").select("doc", "text_key", "start", "n"))
    ranges = found.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return docs.join(ranges, ["doc", "text_key"], "left").select(
        F.when(F.col("doc") != _FIRST, F.col("doc")).alias("doc_id"), "text", F.coalesce("ranges", F.array().cast("array<struct<start:long,n:long>>")).alias("ranges"))


def removal(batch: pa.RecordBatch, first: np.ndarray, window: int) -> np.ndarray:
    """Which units of a batch's texts are covered by its ``ranges``."""
    ranges = batch.column("ranges")
    row = np.repeat(np.arange(batch.num_rows), ranges.value_lengths().to_numpy(zero_copy_only=False))
    ranges = ranges.flatten()
    start = first[row] + ranges.field("start").to_numpy(zero_copy_only=False)
    return covered(start, start + ranges.field("n").to_numpy(zero_copy_only=False) + window - 1, int(first[-1]))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the units of each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches small enough to hold several values per byte."""
    return split_batches(batches, _BATCH)


def kept_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from its bytes and offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def spans_of(low: np.ndarray, high: np.ndarray, first: np.ndarray) -> pa.Array:
    """Half-open ranges of units as one list per text, counted from the text's first unit."""
    row = np.searchsorted(first, low, side="right") - 1
    inner = pa.StructArray.from_arrays([pa.array(low - first[row]), pa.array(high - first[row])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(low, first).astype(np.int32)), inner).cast(SPANS)
