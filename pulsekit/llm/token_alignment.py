"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers split the same bytes, and byte offsets where both end a token
cut a text into groups.  All tokens of a group are linked with each other.

The corpus is read once and turned into an inverted index.  Documents are taken
in blocks of bounded size; for each pair of linked ids a block holds one
compressed bitmap of the documents with the pair and planes with the bits of
its number of links in them.  Bitmaps of different blocks cover different
documents, so a pair's document count is the sum of their population counts.
The counts then go back to the blocks, whose postings add them up per document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsekit.llm.segments import Ragged, SegmentNumbers, joinable, segment_spans, token_bytes
from pulsekit.llm.text_arrays import ragged_range, split_batches, text_buffer
from pulsekit.session import materialize

SPACE_MARK = "\u2581"  # stands for a space in the second tokenizer's pieces
_BLOCK_PAIRS = 6_000_000  # (pair, document) entries gathered before a block is closed
_BLOCK_DOCS = 1 << 16
_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
_INDEX = ("block long, a int, b int, documents int, links long, bitmap binary, planes binary, "
          "number int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
_SCORES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first position, length) of each run of equal values in a sorted array."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


class SegmentAligner:
    """Groups and linked pairs of distinct text segments; a text's are those of its segments in a row."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = token_bytes(self.a)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_values = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes = np.array([len(v) for v in self.b_values])
        letters = {chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(letters.values()))}
        vocabulary = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_values = [bytes(letters[c] for c in vocabulary.get(i, "")) for i in range(len(self.a_bytes))]
        numbers = [str(i) for i in range(max(len(self.a_values), len(pieces)))]
        self.text = np.array([n + end for end in ",|;" for n in numbers], object)
        self.digits = np.tile([len(n) + 1 for n in numbers], 3)
        self.lead = [len(ids) for ids in self._encode(" a")]
        self.known = SegmentNumbers(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.pairs, self.times = Ragged(np.int64), Ragged(np.int64)
        self.totals = np.zeros((0, 5), np.int64)  # tokens of a, tokens of b, groups, links, unfit
        self.groups: list[str] = []

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text that starts with a space, or None if they don't spell it out."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:], num_threads=1)
        raw = text.encode()
        if b"".join([self.a_values[i] for i in a]) != raw or b"".join([self.b_values[i] for i in b]) != raw:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def _learn(self, segments: list[bytes]) -> int:
        texts = [s.decode("utf-8", "replace") for s in segments]
        fit = [joinable(t) and SPACE_MARK not in t for t in texts]
        together, alone = [i for i, f in enumerate(fit) if f], [i for i, f in enumerate(fit) if not f]
        # a known first segment takes the leading space that the second tokenizer adds
        encoded = self._encode(" a" + "".join([texts[i] for i in together]))
        if encoded is None:
            together, alone, encoded = [], list(range(len(texts))), self._encode(" a")
        a, b, order, sizes, unfit = [encoded[0]], [encoded[1]], together, [len(segments[i]) for i in together], []
        for i in alone:
            encoded = self._encode(" a" + texts[i])
            if encoded is None:
                unfit.append(i)
                continue
            a.append(encoded[0][self.lead[0]:])
            b.append(encoded[1][self.lead[1]:])
            sizes.append(len(segments[i]))
            order.append(i)
        self._align(np.concatenate(a), np.concatenate(b), np.array(order + unfit), np.array([2, *sizes]), len(segments))
        return 3 * len(self.pairs.values)

    def _align(self, a: np.ndarray, b: np.ndarray, order: np.ndarray, sizes: np.ndarray, count: int) -> None:
        """Note groups and pairs of the segments ``order``, whose tokens follow that of one leading segment; those without size are unfit."""
        ends_a, ends_b, ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b]), np.cumsum(sizes)
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        segment = np.searchsorted(ends, both)
        n = len(sizes)
        per_a, per_b = np.bincount(group_a, minlength=len(both)), np.bincount(group_b, minlength=len(both))
        totals = np.zeros((count + 1, 5), np.int64)
        totals[:n, 0], totals[:n, 1] = (np.bincount(segment, x, n) for x in (per_a, per_b))
        totals[:n, 2], totals[:n, 3] = np.bincount(segment, minlength=n), np.bincount(segment, per_a * per_b, n)
        totals[n:, 4] = 1
        # the groups' text: ids of a, then of b, each with the mark that follows it
        tokens, side = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
        group = np.concatenate([group_a, group_b])
        place = np.argsort(group * 2 + side, kind="stable")
        last = np.append((np.diff(group[place]) != 0) | (np.diff(side[place]) != 0), True)
        code = tokens[place] + np.where(last, 1 + side[place], 0) * (len(self.text) // 3)
        written = "".join(self.text[code])
        edges = np.concatenate([[0], np.cumsum(self.digits[code])])[np.cumsum(np.concatenate([[0], totals[:n, 0] + totals[:n, 1]]))].tolist()
        # distinct pairs of each group with their number of links
        a_key, b_key = np.sort(group_a << 32 | a), np.sort(group_b << 32 | b)
        (a_first, a_times), (b_first, b_times) = _runs(a_key), _runs(b_key)
        b_of_group = np.bincount(b_key[b_first] >> 32, minlength=len(both))
        b_start = np.cumsum(b_of_group) - b_of_group
        own = a_key[a_first] >> 32
        left = np.repeat(np.arange(len(own)), b_of_group[own])
        right = ragged_range(b_start[own], b_of_group[own])
        pair = (a_key[a_first][left] & 0xFFFFFFFF) << 32 | b_key[b_first][right] & 0xFFFFFFFF
        in_segment = segment[own[left]]
        # rows in the order in which the segments came
        row = np.argsort(order)
        at = np.bincount(in_segment, minlength=count + 1)
        start = np.cumsum(at) - at
        take = ragged_range(start[1:][row], at[1:][row])
        self.pairs.extend(pair[take], at[1:][row])
        self.times.extend((a_times[left] * b_times[right])[take], at[1:][row])
        self.totals = np.concatenate([self.totals, totals[1:][row]])
        texts = [written[s:e] for s, e in zip(edges[1:], edges[2:])] + [""] * (count + 1 - n)
        self.groups += [texts[i] for i in row.tolist()]

    def align(self, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text (tokens of a, tokens of b, groups, links) and its groups' digest; then (pair, text, links) entries."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        filled = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())))
        data, offsets = text_buffer(filled)
        starts, ends, first = segment_spans(data, offsets)
        rows = self.known.number(data, starts, ends)
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        totals = np.stack([np.bincount(document, x, len(offsets) - 1) for x in self.totals[rows].T], axis=1).astype(np.int64)
        unfit = totals[:, 4] > 0
        totals[unfit] = 0
        digests, numbers = [], rows.tolist()
        for i, (s, e) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            text = "" if unfit[i] else "".join([self.groups[r] for r in numbers[s:e]])[:-1]
            digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
        keep = ~unfit[document]
        rows, document = rows[keep], document[keep]
        # a segment that a text repeats is expanded once
        key = np.sort(document << 32 | rows)
        at, repeats = _runs(key)
        rows, document = key[at] & 0xFFFFFFFF, key[at] >> 32
        lengths = self.pairs.lengths[rows]
        return totals[:, :4], digests, self.pairs.take(rows), np.repeat(document, lengths), self.times.take(rows) * np.repeat(repeats, lengths)


_TIMES_BITS = 13  # links of one entry; a larger number takes several entries


def _sparse(documents: np.ndarray, size: int) -> np.ndarray:
    """Which document sets are kept as two-byte numbers, being smaller than one bit for each of the block's ``size`` documents."""
    return 2 * documents < -(-size // 8)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _bits(positions: np.ndarray, size: int) -> np.ndarray:
    """``size`` bytes with the bits at ``positions`` set."""
    bits = np.zeros(size * 8, bool)
    bits[positions] = True
    return np.packbits(bits)


def write_postings(keys: np.ndarray, size: int) -> dict[str, pa.Array]:
    """Postings of one block: ``keys`` hold pair, document and links from high to low bits; ``size`` documents are numbered from 0."""
    keys = np.sort(keys)
    at, _ = _runs(keys >> _TIMES_BITS)
    links = np.add.reduceat(keys & (1 << _TIMES_BITS) - 1, at) if len(at) else np.zeros(0, np.int64)
    pair, document = keys[at] >> _TIMES_BITS + 16, keys[at] >> _TIMES_BITS & 0xFFFF
    first, documents = _runs(pair)
    member = np.repeat(np.arange(len(first)), documents)
    rank = np.arange(len(pair)) - first[member]

    sparse = _sparse(documents, size)
    sizes = np.where(sparse, 2 * documents, -(-size // 8))
    starts = np.cumsum(sizes) - sizes
    bitmap = _bits((starts[member] * 8 + document)[~sparse[member]], int(sizes.sum()))
    low = (starts[member] + 2 * rank)[sparse[member]]
    bitmap[low], bitmap[low + 1] = document[sparse[member]] & 255, document[sparse[member]] >> 8

    largest = np.maximum.reduceat(links, first) if len(first) else links
    number = np.where(largest > 1, np.ceil(np.log2(largest + 1.0)), 0).astype(np.int64)  # planes; none if every document has one link
    width = -(-documents // 8)
    plane = np.cumsum(number * width) - number * width
    positions = [np.zeros(0, np.int64)]
    for k in range(int(number.max(initial=0))):
        chosen = (links >> k & 1 > 0) & (number[member] > 0)
        positions.append((plane[member] + k * width[member])[chosen] * 8 + rank[chosen])
    planes = _bits(np.concatenate(positions), int((number * width).sum()))
    total = np.add.reduceat(links, first) if len(first) else links
    return {"pair": pair[first], "documents": documents, "links": total,
            "bitmap": _binary(bitmap, sizes), "planes": _binary(planes, number * width)}


def read_postings(documents: np.ndarray, bitmaps: pa.Array, planes: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, document, links) of every posting, from the columns that ``write_postings`` makes."""
    data, offsets = text_buffer(bitmaps)
    sparse = _sparse(documents, size)
    low = ragged_range(offsets[:-1][sparse] // 1, 2 * documents[sparse])
    numbers = data[low].view("<u2") if len(low) else np.zeros(0, np.uint16)
    dense = np.unpackbits(data[ragged_range(offsets[:-1][~sparse], np.diff(offsets)[~sparse])]).reshape(int((~sparse).sum()), -1)
    row, document = np.nonzero(dense)
    row = np.concatenate([np.repeat(np.flatnonzero(sparse), documents[sparse]), np.flatnonzero(~sparse)[row]])
    document = np.concatenate([numbers.astype(np.int64), document])
    order = np.argsort(row, kind="stable")
    row, document = row[order], document[order]
    rank = np.arange(len(row)) - (np.cumsum(documents) - documents)[row]

    data, offsets = text_buffer(planes)
    bits, width = np.unpackbits(data), -(-documents // 8)
    number = np.diff(offsets) // np.maximum(width, 1)
    links = np.where(number[row] > 0, 0, 1)
    for k in range(int(number.max(initial=0))):
        chosen = np.flatnonzero(number[row] > k)
        links[chosen] += bits[(offsets[:-1][row[chosen]] + k * width[row[chosen]]) * 8 + rank[chosen]].astype(np.int64) << k
    return row, document, links


class _Block:
    """Documents and (pair, document, links) entries gathered until the block is full."""

    def __init__(self, number: int):
        self.number, self.size, self.entries = number, 0, 0
        self.documents: list[pa.RecordBatch] = []
        self.keys: list[np.ndarray] = []

    def rows(self, b_size: int) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}[f.split()[1]])
                            for f in _INDEX.split(", ")])

        def batch(columns: dict, rows: int) -> pa.RecordBatch:
            columns["block"] = np.full(rows, self.number)
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns and not isinstance(columns[f.name], pa.Array)
                                               else columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

        for columns in self.documents:
            yield batch(columns, len(columns["number"]))
        postings = write_postings(np.concatenate(self.keys) if self.keys else np.zeros(0, np.int64), self.size)
        pair = postings.pop("pair")
        whole = batch(postings | {"a": pair // b_size, "b": pair % b_size}, len(pair))
        for start in range(0, len(pair), 20_000):
            yield whole.slice(start, 20_000)


def pair_index(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The inverted index of ``docs``, stored: a row for each block and pair, and a row for each document."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = SegmentAligner(byte_level_path, pieces_path)
        b_size, limit = len(aligner.b_bytes), (1 << _TIMES_BITS) - 1
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in split_batches(batches, 1 << 20):
            totals, digests, pairs, document, links = aligner.align(batch.column("text"))
            if block.size and (block.size + batch.num_rows > _BLOCK_DOCS or block.entries + len(pairs) > _BLOCK_PAIRS):
                yield from block.rows(b_size)
                block = _Block(block.number + 1)
            columns = dict(zip(_DOCUMENT[1:], totals.T)) | {"groups_sha256": digests, "doc_id": batch.column("doc_id"),
                                                           "number": block.size + np.arange(batch.num_rows)}
            block.documents.append(columns)
            key = ((pairs >> 32) * b_size + (pairs & 0xFFFFFFFF) << 16 | document + block.size) << _TIMES_BITS
            whole = links // limit
            block.keys += [key + links % limit, np.repeat(key, whole) + limit]
            block.size, block.entries = block.size + batch.num_rows, block.entries + len(pairs)
        yield from block.rows(b_size)

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX))


def linked_pairs(index: DataFrame) -> DataFrame:
    """Every pair of linked ids with its documents and links over the corpus; ``best`` marks an ``a``'s most frequent partners."""
    pairs = index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", "links", (F.col("documents") == F.col("most")).alias("best"))


def _score(index: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the counts of one block's pairs over its postings."""
    posting = pc.is_valid(index.column("a"))
    documents, postings = index.filter(pc.invert(posting)).sort_by("number"), index.filter(posting)
    count = postings.column("documents").to_numpy().astype(np.int64)
    row, document, links = read_postings(count, postings.column("bitmap").combine_chunks(), postings.column("planes").combine_chunks(), len(documents))
    key = [t.column("a").to_numpy().astype(np.int64) << 32 | t.column("b").to_numpy().astype(np.int64) for t in (postings, pairs)]
    order = np.argsort(key[1])
    found = order[np.searchsorted(key[1], key[0], sorter=order)]
    sums = np.zeros((2, len(documents)), np.int64)
    best = pairs.column("best").to_numpy()[found][row]
    np.add.at(sums[0], document[best], links[best])
    np.add.at(sums[1], document, links * pairs.column("documents").to_numpy()[found][row])
    out = documents.select([*_DOCUMENT, "groups_sha256"])
    return out.add_column(5, "n_best", pa.array(sums[0])).add_column(6, "count_sum", pa.array(sums[1]))


def alignment_report(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Per document its tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts the links to the partner that most documents link with the
    same ``a`` id (ties included), ``count_sum`` adds the pairs' document counts
    over all links, and ``groups_sha256`` digests the groups' ids.  A text that is
    null or empty, or that the tokens don't spell out, has zeros and an empty
    digest.  Every row counts as a document, repeated ones too; a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    index = pair_index(docs, byte_level_path, pieces_path)
    counts = materialize(linked_pairs(index))
    scores = index.where("a IS NOT NULL").select("block", "a", "b").join(counts.select("a", "b", "documents", "best"), ["a", "b"]).toDF("a", "b", "in_block", "documents", "best")
    return index.groupBy("block").cogroup(scores.groupBy("in_block")).applyInArrow(_score, _SCORES)
