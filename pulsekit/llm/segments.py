"""Texts as runs of known segments, so that a tokenizer sees each distinct segment once.

A segment begins at a space or line feed that follows a visible character.  The
tokenizers used here never join the two sides of such a place, so a text's
tokens are its segments' tokens in a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from pulsekit.llm.text_arrays import ragged_range, span_hashes, text_buffer

_REMEMBERED = 8_000_000  # values held for known segments before starting afresh

_BREAK = np.zeros(256, bool)
_BREAK[[0x20, 0x0A]] = True
_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0x85]] = False
#: First two bytes of the three-byte characters among which Unicode's spaces lie.
_SPACE_BLOCKS = [0xE19A, 0xE280, 0xE281, 0xE380]


#: ASCII letters and digits, and ASCII marks that never share a token with them (an apostrophe does).
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def segment_spans(data: np.ndarray, offsets: np.ndarray, marks_apart: bool = False, whole: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first segment of each text plus the total).

    ``marks_apart`` also cuts between a letter or digit and a punctuation mark,
    for tokenizers that split words there, but never within one of the strings ``whole``.
    """
    visible = _VISIBLE[data]
    lead = np.flatnonzero(data[:-1] == 0xC2)
    visible[lead[data[lead + 1] == 0xA0] + 1] = False
    lead = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    visible[lead[np.isin(data[lead].astype(np.int32) << 8 | data[lead + 1], _SPACE_BLOCKS)] + 2] = False
    start = _BREAK[data]
    start[1:] &= visible[:-1]
    if marks_apart:
        start[1:] |= _MARK[data[1:]] & _WORD[data[:-1]]
    text = data.tobytes() if whole else b""
    for unit in whole:
        at = text.find(unit)
        while at >= 0:
            start[at + 1:at + len(unit)] = False
            at = text.find(unit, at + len(unit))
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, offsets)


class Ragged:
    """Rows of different lengths in one flat array that grows by whole blocks."""

    def __init__(self, dtype):
        self.values, self.starts, self.lengths = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def take(self, rows: np.ndarray) -> np.ndarray:
        return self.values[ragged_range(self.starts[rows], self.lengths[rows])]


class SegmentNumbers:
    """Numbers distinct segments from 0 and hands the new ones of each call to ``learn``.

    ``learn`` returns how many values it now holds; beyond a fixed number,
    ``forget`` is called and numbering starts again with the next batch.
    """

    def __init__(self, learn: Callable[[list[bytes]], int], forget: Callable[[], None]):
        self.learn, self.forget, self.held = learn, forget, 0
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.held > _REMEMBERED:
            self.forget()
            self.hashes, self.numbers, self.held = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        codes, distinct = pd.factorize(span_hashes(data, starts, ends))
        at = np.empty(len(distinct), np.int64)
        at[codes] = np.arange(len(codes))
        order = np.argsort(distinct)
        numbers = np.empty(len(distinct), np.int64)
        numbers[order] = self._find(distinct[order])
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = len(self.hashes) + np.arange(len(new))
            text = data.tobytes()
            self.held = self.learn([text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            new = new[np.argsort(distinct[new])]
            at = np.searchsorted(self.hashes, distinct[new])
            self.hashes, self.numbers = np.insert(self.hashes, at, distinct[new]), np.insert(self.numbers, at, numbers[new])
        return numbers[codes]


def joinable(segment: str) -> bool:
    """Whether a segment keeps its tokens between other segments: it starts with a break and ends visibly."""
    return segment[0] in " \n" and not segment[-1].isspace()


class SegmentEncoder:
    """Token ids of whole texts by a byte-level tokenizer file that splits words at white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.lengths = token_bytes(self.tokenizer)
        self.special = tuple(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known = SegmentNumbers(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.ids = Ragged(np.uint32)

    def _learn(self, segments: list[bytes]) -> int:
        texts = [s.decode("utf-8", "replace") for s in segments]
        joined = np.fromiter(map(joinable, texts), bool, len(texts))
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        run = "".join([texts[i] for i in np.flatnonzero(joined)])
        single = self.tokenizer.encode_batch_fast([run, *(texts[i] for i in np.flatnonzero(~joined))], add_special_tokens=False)
        ids = np.array(single[0].ids, np.uint32)
        edges = np.cumsum([len(segments[i]) for i in np.flatnonzero(joined)])
        counts = np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), edges, side="right"), prepend=0)
        lengths = np.concatenate([counts, [len(s.ids) for s in single[1:]]]).astype(np.int64)
        values = np.concatenate([ids, *(np.array(s.ids, np.uint32) for s in single[1:])])
        back = np.argsort(order)
        self.ids.extend(values[ragged_range((np.cumsum(lengths) - lengths)[back], lengths[back])], lengths[back])
        return len(self.ids.values)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts of a column, each followed by ``end_id``; nulls are empty."""
        data, offsets = text_buffer(column)
        starts, ends, first = segment_spans(data, offsets, marks_apart=True, whole=self.special)
        rows = self.known.number(data, starts, ends)
        bounds = np.concatenate([[0], np.cumsum(self.ids.lengths[rows])])[first]
        return np.insert(self.ids.take(rows), bounds[1:], end_id), bounds + np.arange(len(bounds))


def token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id of a byte-level tokenizer stands for: its entry has one character a byte."""
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        lengths[number] = len(token)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        lengths[number] = len(token.content.encode())
    return lengths
