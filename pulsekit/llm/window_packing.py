"""Packing tokens into windows of fixed length with as few cuts as the lengths allow.

Every window takes the longest piece left and then the multiset of other
lengths that comes closest to the window's end, found by subset-sum dynamic
programming over bitsets and counted by walking the bitsets back.  A window
that no combination fills waits for the pieces of later texts; only at the end
of a task, or when very many pieces wait, is a piece cut to fill it.  The last
tokens of a task fill windows whose lengths are powers of two, which need no
padding either.  Tasks pack on their own, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.segments import SegmentEncoder
from pulsekit.llm.text_arrays import split_batches

CAPACITY = 2048
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PLAN_AT = 1 << 20  # tokens gathered before windows are planned
_WAITING = 1 << 19  # tokens that may wait for a better fit


def closest_fill(room: int, available: list[tuple[int, int]]) -> dict[int, int]:
    """How many pieces of each length add up to the largest total within ``room``.

    ``available`` lists (length, count).  Bit t of a layer tells whether the
    lengths so far can add up to t; the counts are read off the layers backwards.
    """
    within, layers, reached = (1 << room + 1) - 1, [], 1
    for length, count in available:
        if reached >> room:
            break
        if length > room:
            continue
        layers.append((length, reached))
        copies, limit = 1, min(count, room // length) + 1
        while copies < limit:
            step = min(copies, limit - copies)
            reached |= reached << step * length & within
            copies += step
    total, counts = reached.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> total & 1:
            total -= length
            counts[length] = counts.get(length, 0) + 1
    return counts


class Packer:
    """Pieces that wait for a window, by length, and the windows made so far."""

    def __init__(self, capacity: int, first_window: int):
        self.capacity, self.window = capacity, first_window
        self.waiting: dict[int, list] = defaultdict(list)
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take in a document; its whole windows are returned at once and its rest waits."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield self._row((doc_id, start, ids[start:start + self.capacity], len(ids)), 0)
            self.window += 1
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.tokens += len(piece[2])

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _row(self, piece: tuple, offset: int) -> tuple:
        doc_id, start, ids, doc_tokens = piece
        return doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.window, offset

    def _fill(self, longest: int, size: int) -> tuple[dict[int, int], int]:
        """The best window with a piece of length ``longest``: (pieces of each length, room left)."""
        others = [(n, len(self.waiting[n]) - (n == longest)) for n in sorted(self.waiting, reverse=True)]
        fill = closest_fill(size - longest, others)
        fill[longest] = fill.get(longest, 0) + 1
        return fill, size - sum(n * k for n, k in fill.items())

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield self._row(piece, offset)
            offset += len(piece[2])
        self.window += 1

    def fill_whole(self) -> Iterator[tuple]:
        """Every window that uncut pieces fill to the end."""
        for longest in sorted(self.waiting, reverse=True):
            while longest in self.waiting:
                fill, room = self._fill(longest, self.capacity)
                if room:
                    break
                yield from self._close([self._take(n) for n, k in fill.items() for _ in range(k)])

    def fill_cutting(self, leave: int) -> Iterator[tuple]:
        """Full windows until at most ``leave`` tokens wait; one piece is cut where no combination fits."""
        while self.tokens > leave:
            size = self.capacity if self.tokens >= self.capacity else 1 << self.tokens.bit_length() - 1
            longest = max((n for n in self.waiting if n <= size), default=0)
            fill, room = self._fill(longest, size) if longest else ({}, size)
            pieces = [self._take(n) for n, k in fill.items() for _ in range(k)]
            if room:
                doc_id, start, ids, doc_tokens = self._take(max(self.waiting))
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                self._wait((doc_id, start + room, ids[room:], doc_tokens))
            yield from self._close(pieces)


def _batches(rows: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names=names)


def pack_windows(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of ``docs`` with their ids (little-endian unsigned 32-bit), window and place in it.

    Each document is its text's ids followed by ``end_id``; a null or empty text
    is that id alone.  Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, other columns are ignored, and an empty table gives no
    pieces.  ``sequence_id`` is unique but not gapless.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SegmentEncoder(tokenizer_path).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows() -> Iterator[tuple]:
            planned = 0
            for batch in split_batches(batches, 1 << 21):
                ids, bounds = encode(batch.column("text"), end_id)
                for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    yield from packer.add(doc_id, ids[bounds[i]:bounds[i + 1]])
                if packer.tokens > planned + _PLAN_AT:
                    yield from packer.fill_whole()
                    yield from packer.fill_cutting(_WAITING)
                    planned = packer.tokens
            yield from packer.fill_whole()
            yield from packer.fill_cutting(0)

        yield from _batches(rows())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def window_report(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """``pack_windows`` with each piece's ids as a checksum."""
    return pack_windows(docs, tokenizer_path, end_id, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
