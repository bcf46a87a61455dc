"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct 5-word shingles.  Every shingle drops
points at exponential distances onto ``REGISTERS`` registers; a register keeps
its smallest point on a logarithmic scale.  Sketches of two sets merge by the
larger register, and registers of similar sets are often equal, so documents
that agree in a band of registers are candidates.

Candidates are compared in two steps.  Each bucket first links its members to
two of them, which joins a group of copies with few comparisons; then only
members that are still in different components are compared with each other,
and of those only pairs whose parity bits can agree with the required similarity.
Every link is confirmed: a joint likelihood of the registers and the known set
sizes drops hopeless pairs, and the shingles themselves decide the rest.

Documents with equal shingle sets are one node of the graph, so exact copies
cost nothing.  Documents without words, null texts included, have an empty set
and are never linked; with fewer than five words the whole sequence is the one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.components import components
from pulsekit.llm.text_arrays import LOWER, NOT_SPACE, mix, ragged_range, run_hashes, span_hashes, split_batches, text_buffer, word_spans
from pulsekit.session import materialize

WORDS = 5
SIMILARITY = 75
REGISTERS = 128
BANDS = 32
_BASE = 1.001
_SHIFT = 5000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BATCH = 1 << 20
#: How much less likely the required similarity may be than the likeliest one, as a natural logarithm: five standard deviations.
_MARGIN = 12.5
#: Signature bits that may differ; at the required similarity 32 of 256 do, with a deviation of 6.3.
_BITS_APART = 64
#: Words of 64 parity bits; two sets differ in at least as many shingles as parity bits.
_PARITY_WORDS = 16


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each text in a row, offsets)."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    runs = run_hashes(words, WORDS)
    sets = [np.unique(runs[a:b - WORDS + 1]) if b - a >= WORDS else run_hashes(words[a:b], b - a) if b > a else words[:0]
            for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


def sketch(elements: np.ndarray, first: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The registers of each set; ``first`` holds the sets' offsets.  Empty sets have zeros.

    A point further away than ``reach`` can't be the smallest of a filled
    register, so most shingles stop at their first one.
    """
    size = np.diff(first)
    smallest = np.full((len(size), registers), np.inf)
    left, reach = np.flatnonzero(size), (np.log(registers) + 5) / np.maximum(size, 1)
    while len(left):
        row, state = np.repeat(left, size[left]), elements[ragged_range(first[left], size[left])]
        distance = np.zeros(len(row))
        while len(row):
            state = mix(state + _STEP)
            distance = distance - np.log1p((state >> np.uint64(11)) * -(2.0 ** -53)) / registers
            near = distance <= reach[row]
            row, state, distance = row[near], state[near], distance[near]
            register = (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(smallest.reshape(-1), row * registers + register, distance)
        left = left[np.isinf(smallest[left]).any(axis=1)]
        reach[left] *= 2
    scale = np.floor(_SHIFT - np.log(smallest) / np.log(_BASE))
    return np.where(size[:, None] > 0, np.clip(scale, 1, 65535), 0).astype("<u2")


def parity(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bits of each set that say whether an odd number of its elements fell on them, as 64-bit words."""
    words = np.zeros((len(first) - 1, _PARITY_WORDS), np.uint64)
    place = (elements >> np.uint64(6)) % np.uint64(_PARITY_WORDS)
    row = np.repeat(np.arange(len(words)), np.diff(first))
    np.bitwise_xor.at(words.reshape(-1), row * _PARITY_WORDS + place.astype(np.int64), np.uint64(1) << (elements & np.uint64(63)))
    return words


def plausible(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets with these registers and sizes may be at least this similar, by the registers' joint likelihood."""
    u = left_size / (left_size + right_size)
    v = 1 - u
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - more - less
    most = np.minimum(u / v, v / u)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = (-np.log1p(-np.clip(x, 0, 1) * (_BASE - 1) / _BASE) / np.log(_BASE) for x in (u - v * j, v - u * j))
        return sum(n * np.log(np.clip(p, 1e-9, 1)) for n, p in ((more, above), (less, below), (same, 1 - above - below)))

    grid = np.array([likelihood(most * step / 64) for step in range(65)])
    best = grid.argmax(axis=0) * most / 64
    asked = likelihood(np.minimum(similarity, most))
    return (most >= similarity - 1e-9) & ((best >= similarity) | (asked >= grid.max(axis=0) - _MARGIN))


def _matrix(column: pa.Array) -> np.ndarray:
    return text_buffer(column)[0].view("<u2").reshape(len(column), -1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH):
        elements, first = shingles(batch.column("text"))
        registers = sketch(elements, first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + _STEP))])
        node = mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)
        bits = np.packbits(np.concatenate([mix(registers.astype(np.uint64)) >> np.uint64(k) & np.uint64(1) for k in (0, 1)], axis=1).astype(bool), axis=1)
        packed = pa.Array.from_buffers(pa.binary(2 * REGISTERS), len(node), [None, pa.py_buffer(registers.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(first)), pa.array(node), packed,
             *[pa.array(list(x.view(np.int64)), pa.list_(pa.int64())) for x in (bits, parity(elements, first))]],
            names=["doc_id", "text_key", "n_shingles", "node", "registers", "bits", "parity"])


def _keep_plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = [batch.column(c).to_numpy() for c in ("a_size", "b_size")]
            keep = plausible(_matrix(batch.column("a_registers")), _matrix(batch.column("b_registers")), *sizes, SIMILARITY / 100)
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def _keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH, "a_text"):
        (left, a), (right, b) = shingles(batch.column("a_text")), shingles(batch.column("b_text"))
        common = np.array([len(np.intersect1d(left[a[i]:a[i + 1]], right[b[i]:b[i + 1]], assume_unique=True)) for i in range(batch.num_rows)], np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(100 * common >= SIMILARITY * (np.diff(a) + np.diff(b) - common)))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of nodes ``a``, ``b`` whose shingle sets are similar enough."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{new}") for c, new in (("n_shingles", "size"), ("registers", "registers"), ("text", "text"))
                                                         if c in table.columns])

    known = nodes.select("node", "n_shingles", "registers")
    pairs = materialize(pairs.join(side(known, "a"), "a").join(side(known, "b"), "b").mapInArrow(_keep_plausible, "a long, b long"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "sample.*"), "node")
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_key"] == wanted["text_key"])).select("node", "text").dropDuplicates(["node"])
    texts = materialize(texts)
    return pairs.join(side(texts, "a"), "a").join(side(texts, "b"), "b").mapInArrow(_keep_similar, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, ``text_key`` and ``n_shingles``, with the same ``root`` for those linked directly or through others."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = materialize(docs.mapInArrow(_sketches, "doc_id long, text_key long, n_shingles long, node long, registers binary, bits array<long>, parity array<long>"))
    nodes = materialize(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("sample"), *[F.first(c).alias(c) for c in ("n_shingles", "registers", "bits", "parity")]))

    width = 2 * REGISTERS // BANDS
    bands = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])).alias("band")
    members = nodes.select("node", bands)
    ends = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    stars = members.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("end")).where("node <> end")
    links = materialize(_confirmed(stars.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct(), nodes, docs))

    members = nodes.join(components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"), bands)
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members = materialize(members.join(mixed, "band").join(nodes.select("node", "n_shingles", "bits", "parity"), "node"))

    def apart(column: str, words: int) -> Column:
        return sum(F.bit_count(F.col(f"x.{column}")[i].bitwiseXOR(F.col(f"y.{column}")[i])) for i in range(words))

    most = (100 - SIMILARITY) * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    across = members.alias("x").join(members.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root"))
                                     & ((100 + SIMILARITY) * apart("parity", _PARITY_WORDS) <= most) & (apart("bits", 2 * REGISTERS // 64) <= _BITS_APART))
    across = across.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().join(links, ["a", "b"], "left_anti")
    roots = components(links.unionByName(_confirmed(across, nodes, docs)))

    return sketches.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its set size, the smallest ``doc_id`` it is linked with directly or through others, and whether it is that one."""
    found = _grouped(docs)
    smallest = found.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id"))
    return found.join(smallest, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``, with all its columns.

    A null ``doc_id`` comes last here.  Rows are told apart by ``doc_id`` and
    text, so others with the same ``doc_id``, or without one, are not touched.
    """
    found = _grouped(docs).where("n_shingles > 0").withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    first = found.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("root", "first")
    gone = materialize(found.join(first, "root").where("place > first").select("doc_id", "text_key").distinct())
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_key"]), "left_anti")
