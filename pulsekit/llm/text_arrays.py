"""NumPy views of Arrow text columns: bytes, words, word hashes.

Tasks receive texts as Arrow columns.  These helpers read the column's own
buffers, so splitting and hashing run over whole batches without making a
Python object per text or word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: ASCII white space as the tokenisation rules define it: space and 0x09-0x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, ASCII letters in lower case, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_LONG_WORD = 4096
_CHUNK = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; text i is bytes[offsets[i]:offsets[i+1]].  A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``word_bytes`` within each text: (starts, ends, first word of each text plus the total)."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand.

    Spans are sorted and disjoint.  A polynomial hash comes from differences of
    one running sum, in pieces of a few MB; the rare overlong span is hashed on its own.
    """
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > _LONG_WORD)
    power = np.multiply.accumulate(np.full(_CHUNK + _LONG_WORD, _BASE))
    inverse = np.multiply.accumulate(np.full(_CHUNK + _LONG_WORD, _BASE_INVERSE))
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(starts, low + _CHUNK))
        a, b = starts[i:j] - low, np.minimum(ends[i:j] - low, _CHUNK + _LONG_WORD)
        sums = np.zeros(int(b[-1]) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:low + len(sums) - 1]] * power[:len(sums) - 1], out=sums[1:])
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    for k in long:
        out[k] = xxhash.xxh64_intdigest(data[starts[k]:ends[k]].tobytes())
    return mix(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive 64-bit values, from two overlapping shorter runs at a time."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    out, size, factor = values, 1, int(_BASE)
    while size < length:
        step = min(size, length - size)
        out = out[:-step] * np.uint64(factor) + out[step:]
        factor = (factor * factor + 2) % (1 << 64)
        size += step
    return mix(out)


def running_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each run of ``length`` consecutive values."""
    out, size = values, 1
    while size < length and len(out):
        step = min(size, length - size)
        out = np.minimum(out[:-step], out[step:])
        size += step
    return out


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for lengths[0] values, then the same for every other pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in any of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def masked_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of True that don't cross ``offsets``: (starts, ends)."""
    return word_spans(mask.view(np.uint8), offsets, np.arange(256) > 0)[:2]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def split_batches(batches, size: int, column: str = "text"):
    """The same rows in batches of about ``size`` bytes of text at most, so that a task's arrays stay small; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
