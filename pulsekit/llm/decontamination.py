"""Benchmark decontamination with an FM-index per shard of the training texts.

Words are maximal runs of digits, ASCII letters (lower-cased) and non-ASCII
characters.  A window is ``window`` consecutive words of a benchmark item, or
the whole item when it has fewer.  Every document word inside any occurrence of
a window is hit.

A few megabytes of documents are one shard.  Only runs of words that all occur
in the benchmark can hold a window, so the index covers those runs, separated
by a sentinel; no other word can take part in a match.  The shard's suffix array gives its
Burrows-Wheeler transform, a wavelet tree answers rank queries on it, and all
windows are searched backward at once.  Matching suffixes are located by
walking back to the nearest sampled position, and overlapping occurrences merge
into spans.

Texts never leave their task: the only data sent round is the benchmark, whose
size is checked against ``max_benchmark_bytes``; a larger one is refused, to
be applied in several calls.  Null texts have no words.  Repeated item ids are
merged; passages of items without an id are hits too, but name no item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.llm.text_arrays import ALPHANUMERIC, LOWER, covered, masked_runs, ragged_range, span_hashes, split_batches, text_buffer, word_spans

WINDOW = 10
_SAMPLE_EVERY = 8
_SHARD = 4 << 20


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; ``text`` ends with a unique smallest symbol."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while len(text) and rank.max() < len(text) - 1:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        step *= 2
    return order


class WaveletTree:
    """Counts of a symbol before a position, from one bit vector per level of the symbols' binary form."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones = bits, []
        for level in reversed(range(bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``position``."""
        start = np.zeros(len(symbol), np.int64)
        for level, ones in zip(reversed(range(self.bits)), self.ones):
            zeros = len(ones) - 1 - int(ones[-1])
            up = ((symbol >> level) & 1) == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            position = np.where(up, zeros + ones[position], position - ones[position])
        return position - start


class FMIndex:
    """Backward search and location of word sequences in one text of word numbers; 0 is the separator."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text + 1, [0]])
        order = suffix_array(text)
        before = text[order - 1]
        self.before = before
        self.tree = WaveletTree(before, max(1, int(text.max()).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % _SAMPLE_EVERY == 0, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern; patterns are right-aligned rows."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.before))
        for step in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = patterns[live, -step] + 1
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest sampled one."""
        positions, steps, rows = np.zeros(len(rows), np.int64), 0, rows.copy()
        left = np.arange(len(rows))
        while len(left):
            found = self.sampled[rows[left]]
            done = found >= 0
            positions[left[done]] = found[done] + steps
            left = left[~done]
            symbol = self.before[rows[left]]
            rows[left] = self.first[symbol] + self.tree.rank(symbol, rows[left])
            steps += 1
        return positions


class Windows:
    """The distinct windows of a benchmark with the items that each comes from."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        data, offsets = text_buffer(pa.array(texts, pa.large_string()))
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        self.vocabulary, words = np.unique(span_hashes(data, starts, ends), return_inverse=True)
        rows: dict[tuple, set[str | None]] = {}
        for item, low, high in zip(item_ids, first[:-1], first[1:]):
            for start in range(low, max(high - window, low) + 1 if high > low else low):
                rows.setdefault(tuple((words[start:min(start + window, high)] + 1).tolist()), set()).add(item)
        self.items = [sorted(x - {None}) for x in rows.values()]
        self.lengths = np.array([len(x) for x in rows], np.int64)
        self.patterns = np.zeros((len(rows), window), np.int64)
        for i, x in enumerate(rows):
            self.patterns[i, window - len(x):] = x

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the benchmark's vocabulary, counted from 1; 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, first word) of every occurrence in the texts whose words begin at ``first``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.lengths):
            return none
        starts, ends = masked_runs(words > 0, first)
        long = ends - starts >= self.lengths.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return none
        # each run is followed by a separator, which no window contains
        origin = ragged_range(starts, sizes + 1)
        text = words[np.minimum(origin, len(words) - 1)]
        text[np.cumsum(sizes + 1) - 1] = 0
        index = FMIndex(text)
        low, high = index.search(self.patterns, self.lengths)
        which = np.repeat(np.arange(len(low)), high - low)
        return which, origin[index.locate(ragged_range(low, high - low))]


def _found(windows: Windows, column: pa.Array) -> tuple[np.ndarray, ...]:
    """The words of a column (text offsets, starts, ends, first of each text), then the window and first word of every occurrence."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    return offsets, starts, ends, first, *windows.occurrences(windows.numbers(span_hashes(data, starts, ends)), first)


def _scan(windows: Windows, id_type: pa.DataType):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SHARD):
            offsets, starts, ends, first, which, at = _found(windows, batch.column("text"))
            hit = covered(at, at + windows.lengths[which], len(starts))
            hits = np.concatenate([[0], np.cumsum(hit)])
            low, high = masked_runs(hit, first)
            row = np.searchsorted(first, low, side="right") - 1
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for r, a, b in zip(row.tolist(), starts[low].tolist(), ends[high - 1].tolist()):
                spans[r].append({"start": a - int(offsets[r]), "end": b - int(offsets[r])})
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            pairs = np.unique(np.stack([np.searchsorted(first, at, side="right") - 1, which]), axis=1)
            for r, w in pairs.T.tolist():
                items[r].update(windows.items[w])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), pa.array(np.diff(first)), pa.array(hits[first[1:]] - hits[first[:-1]]),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_words", "n_hit", "items", "spans"])
    return scan


def _windows(benchmark: DataFrame, window: int, max_benchmark_bytes: int) -> Windows:
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of at most {max_benchmark_bytes}")
    rows = items.collect()
    return Windows([r[0] for r in rows], [r[1] for r in rows], window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_benchmark_bytes: int = 256 << 20) -> DataFrame:
    """Per document: its words, how many lie inside benchmark windows, the items found and the byte spans to remove.

    ``benchmark`` is the evaluation set, held by every task; the job refuses one
    beyond ``max_benchmark_bytes``, to be applied in several calls instead.
    """
    windows = _windows(benchmark, window, max_benchmark_bytes)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", span)])
    return docs.select("doc_id", "text").mapInArrow(_scan(windows, pa.int64()), schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the found items as a count and a digest."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_benchmark_bytes: int = 256 << 20) -> DataFrame:
    """The documents without any benchmark window, with all their columns.

    Every row is judged by its own text, whatever other rows have its ``doc_id``.
    """
    windows = _windows(benchmark, window, max_benchmark_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SHARD):
            *_, first, _, at = _found(windows, batch.column("text"))
            kept = np.ones(batch.num_rows, bool)
            kept[np.searchsorted(first, at, side="right") - 1] = False
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(clean, docs.schema)
