"""Packed token matrices for training: ids, segment lengths and position resets.

Documents are tokenised, cut losslessly where they exceed a row, and packed by
best-fit decreasing: longest first, each piece goes to the open row with the
least room that still holds it.  A segment tree over the rooms finds that row.
Each task packs its own pieces block by block, so memory doesn't grow with the
corpus; a block's loss is at most its last rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pulsekit.llm.packing import CAPACITY, token_pieces

MATRIX = ("sequence_id long, n_tokens int, doc_ids array<long>, starts array<long>, segment_ends array<int>, "
          "input_ids binary, position_ids binary")


class Rooms:
    """Open rows by the room they have left, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(row, room) with the smallest room of at least ``length``, taken out; None if there is none."""
        node = length + self.size
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.size
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each row, by best-fit decreasing."""
    rooms, rows = Rooms(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, room = rooms.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        rooms.add(row, room - length)
    return rows


def token_matrices(docs: DataFrame, tokenizer_path: str, end_id: int = 1, pad_id: int = 0, capacity: int = CAPACITY,
                   block_tokens: int = 1 << 21) -> DataFrame:
    """Rows of ``capacity`` little-endian unsigned 32-bit ids, padded with ``pad_id``.

    ``segment_ends`` are the cumulative lengths of a row's segments; segment i
    holds the ids of ``doc_ids[i]`` from ``starts[i]`` on.  ``position_ids``
    begin again at 0 with every segment and are 0 in the padding.
    """
    def rows(pieces: list[tuple], task: int, done: int) -> pa.RecordBatch:
        found: dict[str, list] = {name: [] for name in ("sequence_id", "n_tokens", "doc_ids", "starts", "segment_ends", "input_ids", "position_ids")}
        for i, row in enumerate(best_fit(np.array([p[2] for p in pieces], np.int64), capacity)):
            ends = np.cumsum([pieces[p][2] for p in row])
            positions = np.zeros(capacity, "<u4")
            positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - [pieces[p][2] for p in row], [pieces[p][2] for p in row])
            padding = np.full(capacity - ends[-1], pad_id, "<u4").tobytes()
            values = (task << 33 | done + i, int(ends[-1]), [pieces[p][0] for p in row], [pieces[p][1] for p in row], ends.tolist(),
                      b"".join(pieces[p][3] for p in row) + padding, positions.tobytes())
            for column, value in zip(found.values(), values):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(found.values(), (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                                                            pa.list_(pa.int32()), pa.binary(), pa.binary()))], names=list(found))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done, held, pieces = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            for piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "length", "ids"))):
                pieces.append(piece)
                held += piece[2]
                if held >= block_tokens:
                    yield (out := rows(pieces, task, done))
                    done, held, pieces = done + out.num_rows, 0, []
        if pieces:
            yield rows(pieces, task, done)

    return token_pieces(docs, tokenizer_path, end_id, capacity).mapInArrow(packed, MATRIX)
