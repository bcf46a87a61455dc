"""Token ids of whole texts, encoding each distinct word once.

Meant for tokenizers that drop white space and never join an ASCII letter,
digit or punctuation mark with a neighbour of another of these kinds.  A text's
ids are then its words' ids in a row.  Apostrophes and non-ASCII characters
never end a word here, as they can belong to a longer unit.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsekit.llm.text_arrays import NOT_SPACE, ragged_range, span_hashes, text_buffer

_MAX_WORDS = 500_000

#: 0 white space, 1 letters, 2 digits, 3 other ASCII characters, 4 apostrophe and non-ASCII
_KIND = np.where(NOT_SPACE, 3, 0).astype(np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[0x30:0x3A] = 2
_KIND[[0x27, *range(0x80, 0x100)]] = 4


class WordEncoder:
    """Encodes texts with a tokenizer file and remembers the ids of the words it has seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[str, str] = {}
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word's ids are noted, -1 for words not seen yet."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        order = np.argsort(hashes)
        found = np.empty(len(hashes), np.int64)
        found[order] = np.searchsorted(self.hashes, hashes[order])
        return np.where(self.hashes[np.minimum(found, len(self.hashes) - 1)] == hashes, found, -1)

    def _letter(self, character: str) -> str:
        if character not in self.letters:
            self.letters[character] = self.byte_level.pre_tokenize_str(character)[0][0]
        return self.letters[character]

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of distinct words; plain Latin words skip the tokenizer's normaliser and splitter, which leave them whole."""
        model, out, rest = self.tokenizer.model, [], []
        for i, raw in enumerate(words):
            word = raw.decode("utf-8", "replace")
            lower = word.lower()
            if lower.isalpha() and (word.isascii() or max(word) < "\u0250" and unicodedata.is_normalized("NFC", word)):
                out.append([t.id for t in model.tokenize(lower if word.isascii() else "".join(map(self._letter, lower)))])
            else:
                out.append([])
                rest.append((i, word))
        for (i, _), encoding in zip(rest, self.tokenizer.encode_batch_fast([w for _, w in rest], add_special_tokens=False)):
            out[i] = encoding.ids
        return out

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        text = data.tobytes()
        encoded = self._encode([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        new_starts = len(self.ids) + np.cumsum(lengths) - lengths
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, new_starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of the texts of a column, each followed by ``end_id`` if given; nulls are empty."""
        data, offsets = text_buffer(column)
        kind = _KIND[data]
        start = kind > 0
        start[1:] &= (kind[:-1] == 0) | (kind[1:] != 4) & (kind[:-1] != 4) & ((kind[1:] != kind[:-1]) | (kind[1:] == 2))
        start[offsets[:-1][np.diff(offsets) > 0]] |= kind[offsets[:-1][np.diff(offsets) > 0]] > 0
        starts = np.flatnonzero(start)
        first = np.searchsorted(starts, offsets)
        # a word ends where the next begins, less the white space between
        gap = np.flatnonzero(kind == 0)
        limits = np.append(starts[1:], len(data))[:len(starts)]
        following = np.append(gap, len(data))[np.searchsorted(gap, starts)]
        ends = np.minimum(limits, following)
        ends = np.minimum(ends, np.repeat(offsets[1:], np.diff(first)))
        hashes = span_hashes(data, starts, ends)
        inverse, distinct = pd.factorize(hashes)
        at = np.empty(len(distinct), np.int64)
        at[inverse] = np.arange(len(hashes))
        if len(self.hashes) > _MAX_WORDS:
            self._forget()
        known = self._rows(distinct) >= 0
        if not known.all():
            self._learn(data, distinct[~known], starts[at[~known]], ends[at[~known]])
        row = self._rows(distinct)[inverse]
        lengths = self.lengths[row]
        ids = self.ids[ragged_range(self.starts[row], lengths)]
        ends_of = np.concatenate([[0], np.cumsum(lengths)])[first]
        return self._finish(data, offsets, ids, ends_of, end_id)

    def _finish(self, data, offsets, ids, bounds, end_id) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that spell out a special token whole, and add the end ids."""
        whole, text = {}, data.tobytes()
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                if row not in whole:
                    content = text[offsets[row]:offsets[row + 1]].decode("utf-8", "replace")
                    whole[row] = np.array(self.tokenizer.encode(content, add_special_tokens=False).ids, np.uint32)
                at = text.find(token, at + 1)
        if whole:
            parts = [whole.get(r, ids[bounds[r]:bounds[r + 1]]) for r in range(len(offsets) - 1)]
            ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids.astype(np.uint32), bounds
