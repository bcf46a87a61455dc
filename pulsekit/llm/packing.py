"""Best-fit packing of documents into fixed-length sequences by minimum bin slack.

Each sequence takes the longest piece left and then the combination of other
available lengths that fills the rest best, found by subset-sum dynamic
programming over bitsets.  Which piece of a length is used makes no difference,
so the search works on the number of pieces of each length: at most
``capacity`` counters, whatever the size of the corpus.  A combination is
applied as often as the counters allow before the next one is sought.

The pieces themselves are placed where they lie: every task numbers its pieces
within their length, running totals per task turn these into numbers over the
whole corpus, and the plan maps each number to a sequence and an offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.llm.tokens import WordEncoder
from pulsekit.llm.text_arrays import split_batches
from pulsekit.session import materialize

CAPACITY = 4096
PIECE = "doc_id long, piece int, start long, length long, ids binary"


def _fullest(room: int, lengths: list[int], counts: dict[int, int]) -> list[tuple[int, int]]:
    """(length, times) of available pieces with the largest total up to ``room``; longer lengths are tried first."""
    within, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        left, block = min(counts[length], room // length), 1
        while left:
            times = min(block, left)
            grown = (reached | reached << length * times) & within
            if grown != reached:
                steps.append((length, times, reached))
                reached = grown
            left, block = left - times, block * 2
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return list(used.items())


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Row by row, the next ``repeats * times`` pieces of ``length`` fill sequences
    from ``sequence`` on, ``times`` to each, starting at ``offset``.
    """
    counts = {k: v for k, v in counts.items() if v}
    lengths, rows, sequence = sorted(counts, reverse=True), [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        fill = dict(_fullest(capacity - longest, [x for x in lengths if counts[x] and x <= capacity - longest], counts))
        counts[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        repeats, offset = min(counts[x] // n for x, n in fill.items()), 0
        for length, times in sorted(fill.items(), reverse=True):
            rows.append((length, times, repeats, sequence, offset))
            counts[length] -= times * repeats
            offset += length * times
        sequence += repeats
        lengths = [x for x in lengths if counts[x]]
    return pd.DataFrame(rows, columns=["length", "times", "repeats", "sequence", "offset"], dtype="int64")


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and each row's number among the task's rows of its length."""
    seen: dict[int, int] = {}
    task = TaskContext.get().partitionId()
    for batch in batches:
        lengths = pd.Series(batch.column("length").to_numpy(zero_copy_only=False))
        numbers = lengths.groupby(lengths).cumcount() + lengths.map(seen).fillna(0).astype("int64")
        for length, n in lengths.value_counts().items():
            seen[length] = seen.get(length, 0) + int(n)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int64)), pa.array(numbers.to_numpy(np.int64))],
                                         names=[*batch.schema.names, "_task", "_number"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is between 1 and ``capacity``.

    Columns named ``sequence_id``, ``offset``, ``_task`` or ``_number`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_task", "_number")
    numbered = T.StructType([*pieces.schema, T.StructField("_task", T.LongType()), T.StructField("_number", T.LongType())])
    pieces = materialize(pieces.mapInArrow(_number, numbered))
    per_task = pieces.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    totals = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("_count")).collect()}
    if totals and not 0 < min(totals) <= max(totals) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = plan_sequences(totals, capacity)
    plan["first"] = (plan["times"] * plan["repeats"]).groupby(plan["length"]).cumsum() - plan["times"] * plan["repeats"]
    steps = {length: part.drop(columns="length").to_numpy(np.int64).T for length, part in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for value, rows in length.groupby(length).indices.items():
            times, _, sequence, offset, first = steps[value]
            n = number.to_numpy()[rows]
            step = np.searchsorted(first, n, side="right") - 1
            n = n - first[step]
            out[rows, 0] = sequence[step] + n // times[step]
            out[rows, 1] = offset[step] + n % times[step] * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "_task", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    placed = pieces.join(offsets, ["length", "_task"]).withColumn("_place", place("length", F.col("_number") + F.col("_before")))
    return placed.select(*[pieces[c] for c in pieces.columns[:-2]], "_place.*")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of ``capacity`` ids where it is longer.

    ``ids`` holds little-endian unsigned 32-bit values.  A null text is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_path).encode
        for batch in split_batches(batches, 1 << 19):
            ids, bounds = encode(batch.column("text"), end_id)
            sizes = np.diff(bounds)
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            edges = np.concatenate([[0], np.cumsum(length) * 4])
            packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), packed.cast(pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs`` with their ids, sequence and offset."""
    return pack(token_pieces(docs, tokenizer_path, end_id, capacity), capacity)


def packing_report(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """``pack_documents`` with each piece's ids as a checksum."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
