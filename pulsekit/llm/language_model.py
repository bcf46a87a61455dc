"""Log-probabilities of texts from context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision a tree over the preceding
``DEPTH`` bytes keeps how often 0 and 1 followed; a node's estimate is the
Krichevsky-Trofimov one, and every context mixes the estimates of all depths by
how well each has coded the training texts.  A context that training never saw
adds nothing, so the mix ends at the deepest one seen.

The tree is worked out per gram, that is per context with the byte after it, so
scoring a text is one lookup for each byte.  At most ``COMMON`` grams and words,
the most frequent ones, are sent to all tasks, whose size that bounds; all others
are joined, so every count of the corpus takes part whatever its size.

Grams and words are dealt out to slots.  A row holds many of one slot, sorted and
compressed: with a row for each, the shuffles would outgrow the texts.

Texts are lower-cased (A-Z).  The end of a text is coded too, so an empty or null one costs its end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.repeats import per_text
from pulsekit.llm.text_arrays import LOWER, NOT_SPACE, mix, ragged_range, span_hashes, split_batches, text_buffer, word_spans
from pulsekit.session import materialize

DEPTH = 6
COMMON = 1 << 20
_TOP = 2
_BATCH = 1 << 20
_HELD = 1_500_000
_SLOTS = 256
_PACKED = "slot int, size long, data binary"
_SMALL = 1 << 12


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series, eight steps up from ``x``."""
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(np.prod([x + i for i in range(8)], axis=0))


_HALVES, _WHOLES = (_log_gamma(np.arange(_SMALL) + x) for x in (0.5, 1.0))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The natural logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    small = zeros + ones < _SMALL
    a, b = (np.where(small, x, 0).astype(np.int64) for x in (zeros, ones))
    out = _HALVES[a] + _HALVES[b] - np.log(np.pi) - _WHOLES[a + b]
    a, b = zeros[~small], ones[~small]
    out[~small] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - np.log(np.pi) - _log_gamma(a + b + 1.0)
    return out


def _weigh(zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(weighted log-probability of each node, its own estimate's share), where its children ``coded`` the same decisions."""
    own = log_kt(zeros, ones)
    if coded is None:
        return own, np.ones(own.shape)
    weighted = np.log(0.5) + np.logaddexp(own, coded)
    return weighted, np.exp(np.log(0.5) + own - weighted)


def _mix(above: tuple, count: np.ndarray, total: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One depth more: (part of a decision's probability that is settled, the probability if no deeper node was seen, weight left to deeper ones)."""
    settled, mixed, left = above
    estimate = (count + 0.5) / (total + 1)
    return settled + left * share * estimate, np.where(total > 0, settled + left * estimate, mixed), left * (1 - share)


_NOTHING = 0.0, 0.5, 1.0


def _depths(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth from ``DEPTH`` to ``_TOP``: (distinct grams of that context, their counts, where each gram of the depth before lies among them)."""
    out = []
    for depth in range(DEPTH, _TOP - 1, -1):
        grams, at = np.unique(grams & (1 << 8 * depth + 8) - 1, return_inverse=True)
        counts = np.bincount(at, counts, len(grams))
        out.append((grams, counts, at))
    return out


def _levels(depths: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The nodes that decide one bit, for each depth: (first gram of each, node of each gram, zeros, ones, weighted log-probability, share)."""
    first = weighted = None
    for grams, counts, at in depths:
        below = None if first is None else at[first]
        new = np.diff(grams >> 8 - bit, prepend=-1) != 0
        first, node = np.flatnonzero(new), np.cumsum(new) - 1
        ones = np.bincount(node, counts * (grams >> 7 - bit & 1), len(first))
        zeros = np.bincount(node, counts, len(first)) - ones
        weighted, share = _weigh(zeros, ones, None if below is None else np.bincount(node[below], weighted, len(first)))
        yield first, node, zeros, ones, weighted, share


def _subtree(grams: np.ndarray, counts: np.ndarray, above: np.ndarray | None = None) -> np.ndarray:
    """``_mix`` of each gram's eight decisions from two-byte contexts on, given that of shorter ones by last byte, node and bit."""
    depths = _depths(grams, counts)
    out = np.empty((3, len(grams), 8))
    for bit in range(8):
        short = depths[-1][0]
        state = _NOTHING if above is None else above[:, short >> 8 & 0xFF, 1 << bit | (short & 0xFF) >> 8 - bit, short >> 7 - bit & 1]
        levels = list(_levels(depths, bit))
        for i in range(len(depths) - 1, -1, -1):
            (_, node, zeros, ones, _, share), at = levels[i], depths[i][2]
            state = _mix(state, np.where(depths[i][0] >> 7 - bit & 1, ones[node], zeros[node]), (zeros + ones)[node], share[node])
            state = [x[at] for x in state]
        out[:, :, bit] = state
    return out.reshape(3, -1)


def _packed(keys: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns of 64-bit values, the first sorted, as one compressed string."""
    columns = np.stack([np.diff(keys, prepend=0), *(x.view(np.int64) for x in others)])
    return pa.compress(columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, *types: type) -> list[np.ndarray]:
    """The columns that ``_packed`` was given, of these types after the first."""
    columns = np.frombuffer(pa.decompress(data, 8 * size * (1 + len(types)), "zstd"), np.uint8).reshape(1 + len(types), 8, size).transpose(0, 2, 1)
    keys, *others = np.ascontiguousarray(columns).view(np.int64)[:, :, 0]
    return [np.cumsum(keys), *(x.view(t) for x, t in zip(others, types))]


def _by_slot(gram: bool, keys: np.ndarray, *others: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Packed rows of these grams or words, one for each slot; a two-byte context stays in one slot."""
    order = np.argsort(keys)
    spread = mix((keys[order] >> 8 & (1 << 8 * _TOP) - 1 if gram else keys[order]).astype(np.uint64)) % np.uint64(_SLOTS)
    slots = spread.astype(np.int16) + _SLOTS * gram
    order = order[np.argsort(slots, kind="stable")]
    bounds = np.cumsum(np.bincount(slots, minlength=2 * _SLOTS))
    for slot in np.unique(slots).tolist():
        part = order[bounds[slot - 1] if slot else 0:bounds[slot]]
        yield slot, len(part), _packed(keys[part], *(x[part] for x in others))


def _rows(rows: Iterator[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _packed_rows(rows: Iterator[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return _rows(rows, slot=pa.int32(), size=pa.int64(), data=pa.binary())


def _each(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of packed batches, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i].as_py() for c in columns)


class _Sums:
    """Sums of values under 64-bit keys, added up whenever twice as many are held as the last time."""

    def __init__(self):
        self.parts, self.held, self.least = [], 0, 0

    def add(self, keys: np.ndarray, *values: np.ndarray) -> bool:
        """Whether so many distinct keys are held that they should be taken."""
        self.parts.append((keys, *values))
        self.held += len(keys)
        if self.held > 2 * max(_HELD, self.least):
            self._merge()
        return self.least > _HELD

    def _merge(self) -> None:
        keys, *values = (np.concatenate(x) for x in zip(*self.parts))
        code, distinct = pd.factorize(keys)
        self.parts = [(distinct, *(np.bincount(code, x, len(distinct)) for x in values))]
        self.held = self.least = len(distinct)

    def take(self) -> tuple[np.ndarray, ...]:
        self._merge()
        out, = self.parts
        self.__init__()
        return out


def _items(column: pa.Array) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """(whether grams, key of each, first of each text): the words with the end as key 0, then the grams."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    yield False, np.insert(span_hashes(data, starts, ends).view(np.int64), first[1:], 0), first + np.arange(len(first))
    spaced = np.zeros(len(data) + DEPTH * len(offsets) + 8, np.uint8)
    size, begin = np.diff(offsets), offsets[:-1] + DEPTH * np.arange(len(offsets) - 1)
    spaced[ragged_range(begin + DEPTH, size)] = data
    eight = np.ndarray(len(spaced) - 7, ">u8", spaced, strides=(1,))
    grams = (eight[ragged_range(begin, size + 1)].astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))).astype(np.int64)
    yield True, grams, offsets + np.arange(len(offsets))


def _slot_sums(batches: Iterator[pa.RecordBatch], *types: type) -> Iterator[tuple]:
    """(slot, keys, sums) of packed rows, where those of a slot follow each other."""
    for slot, rows in groupby(_each(batches, "slot", "size", "data"), lambda r: r[0]):
        sums = _Sums()
        for _, size, data in rows:
            sums.add(*_unpacked(data, size, *types))
        yield slot, *sums.take()


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of words and grams, summed over the task; grams of other texts appear with 0."""
    held = {False: _Sums(), True: _Sums()}

    def taken(gram: bool) -> pa.RecordBatch:
        keys, counts = held[gram].take()
        return _packed_rows(_by_slot(gram, keys, counts.astype(np.int64)))

    for batch in split_batches(batches, _BATCH):
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        for gram, keys, first in _items(batch.column("text")):
            times = np.repeat(learn, np.diff(first))
            if not gram:
                keys, times = keys[times], times[times]
            code, distinct = pd.factorize(keys)
            if held[gram].add(distinct, np.bincount(code, times, len(distinct))):
                yield taken(gram)
    for gram in held:
        if held[gram].parts:
            yield taken(gram)


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each slot over all tasks."""
    for slot, keys, counts in _slot_sums(batches, np.int64):
        order = np.argsort(keys)
        counts = counts[order].astype(np.int64)
        yield _rows([(slot, len(keys), _packed(keys[order], counts), int(counts.sum()))], slot=pa.int32(), size=pa.int64(), data=pa.binary(), total=pa.int64())


def _rank(counts: np.ndarray) -> np.ndarray:
    """Classes of frequency, eight for each doubling."""
    return (8 * np.log2(counts + 1)).astype(np.int64)


def _ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for size, data in _each(batches, "size", "data"):
        rank, items = np.unique(_rank(_unpacked(data, size, np.int64)[1]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(rank), pa.array(items)], names=["rank", "items"])


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes of two-byte contexts counted and coded, by their last byte and place in the next one."""
    for size, data in _each(batches, "size", "data"):
        depths = _depths(*_unpacked(data, size, np.int64))
        for bit in range(8):
            *_, (first, _, zeros, ones, weighted, _) = _levels(depths, bit)
            grams = depths[-1][0][first]
            yield pa.RecordBatch.from_arrays([pa.array(grams & 0xFF00 | 1 << bit | (grams & 0xFF) >> 8 - bit), pa.array(zeros), pa.array(ones), pa.array(weighted)],
                                             names=["node", "zeros", "ones", "coded"])


def _short_contexts(counts: DataFrame) -> np.ndarray:
    """``_mix`` of contexts of no and one byte, by last byte, node and bit."""
    top = (counts.where(F.col("slot") >= _SLOTS).mapInArrow(_summary, "node long, zeros double, ones double, coded double").groupBy("node")
           .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded")).toPandas())  # at most 256 x 255 nodes
    split, coded = np.zeros((256, 256, 2)), np.zeros((256, 256))
    split.reshape(-1, 2)[top["node"]] = top[["zeros", "ones"]]
    coded.reshape(-1)[top["node"]] = top["coded"]
    weighted, share = _weigh(split[..., 0], split[..., 1], coded)
    every = split.sum(axis=0)
    _, none = _weigh(every[:, 0], every[:, 1], weighted.sum(axis=0, where=split.any(axis=-1)))
    state = _mix(_NOTHING, every, every.sum(axis=-1, keepdims=True), none[:, None])
    return np.stack(np.broadcast_arrays(*_mix(state, split, split.sum(axis=-1, keepdims=True), share[..., None])))


def _values(short: np.ndarray):
    """Adds to each count the log10 probability of a gram's last byte after the others, or a word's smoothed count."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, size, data in _each(batches, "slot", "size", "data"):
            keys, counts = _unpacked(data, size, np.int64)
            value = np.log10(counts + 1) if slot < _SLOTS else np.log10(_subtree(keys, counts, short)[1]).reshape(-1, 8).sum(axis=1)
            yield _packed_rows([(slot, size, _packed(keys, counts, value))])
    return values


def _at_least(rank: int):
    """The grams and words of this class of frequency and above."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, size, data in _each(batches, "slot", "size", "data"):
            keys, counts, values = _unpacked(data, size, np.int64, float)
            kept = _rank(counts) >= rank
            yield _packed_rows([(slot, int(kept.sum()), _packed(keys[kept], values[kept]))])
    return frequent


def _common(counts: DataFrame, model: DataFrame) -> dict[bool, tuple[pd.Index, np.ndarray]]:
    """(keys, values) of the most frequent words and grams, ``COMMON`` at most."""
    ranks = counts.mapInArrow(_ranks, "rank long, items long").groupBy("rank").agg(F.sum("items").alias("items")).orderBy(F.desc("rank")).toPandas()
    within = ranks["rank"][ranks["items"].cumsum() <= COMMON]
    parts = {False: [(np.zeros(0, np.int64), np.zeros(0))], True: [(np.zeros(0, np.int64), np.zeros(0))]}
    if len(within):
        for slot, size, data in _each(model.mapInArrow(_at_least(int(within.min())), _PACKED).toArrow().to_batches(), "slot", "size", "data"):
            parts[slot >= _SLOTS].append(_unpacked(data, size, float))
    return {gram: (pd.Index(np.concatenate([k for k, _ in p])), np.concatenate([v for _, v in p])) for gram, p in parts.items()}


def _score(common):
    """Rows with the sums over each text's common items, and packed rows of all other items with their text's row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, others = common.value, {False: [], True: []}

        def packed(gram: bool) -> pa.RecordBatch:
            rest = _packed_rows(_by_slot(gram, *(np.concatenate(x) for x in zip(*others[gram]))))
            others[gram].clear()
            return pa.RecordBatch.from_arrays([*(pa.nulls(rest.num_rows, t) for t in own.schema.types[:6]), *rest.columns], names=own.schema.names)

        for batch in split_batches(batches, _BATCH):
            rows, columns = batch.column("row").to_numpy(), [batch.column("row"), batch.column("doc_id")]
            for gram, keys, first in _items(batch.column("text")):
                known, values = tables[gram]
                at = known.get_indexer(keys)
                found = at >= 0
                columns += [pa.array(np.diff(first)), pa.array(per_text(found.astype(np.int64), first)),
                            pa.array(per_text(np.append(values, 0.0)[at], first))]
                other = np.flatnonzero(~found)
                others[gram].append((keys[other], rows[np.searchsorted(first, other, side="right") - 1]))
            own = pa.RecordBatch.from_arrays([*columns[:5], columns[7], *(pa.nulls(len(rows), t) for t in (pa.int32(), pa.int64(), pa.binary()))],
                                             names=["row", "doc_id", "n_tokens", "n_known", "words", "bytes", "slot", "size", "data"])
            yield own
            for gram in others:
                if sum(len(k) for k, _ in others[gram]) > _HELD:
                    yield packed(gram)
        for gram in others:
            if others[gram]:
                yield packed(gram)
    return score


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed sums over the other items of each text.  A slot's values come before the items to look up in it."""
    sums, at_slot, known, values = _Sums(), None, None, None
    for slot, model, size, data in _each(batches, "slot", "model", "size", "data"):
        if model:
            at_slot, (known, _, values) = slot, _unpacked(data, size, np.int64, float)
        elif slot == at_slot:
            keys, rows = _unpacked(data, size, np.int64)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = known[at] == keys
            value, word = values[at[found]], np.full(found.sum(), slot < _SLOTS)
            if sums.add(rows[found], word, value * word, value * ~word):
                yield _packed_rows(_by_slot(False, *sums.take()))
    if sums.parts:
        yield _packed_rows(_by_slot(False, *sums.take()))


def _text_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, *columns in _slot_sums(batches, float, float, float):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["row", "more_known", "more_words", "more_bytes"])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of all ``docs`` by a model of those for which ``learn`` holds.

    ``score`` is the log10 probability of the text.  ``base_score`` is that of
    its words by their smoothed frequency alone, for comparison: ``n_known`` of
    its ``n_tokens`` words, the end included, occur among the ``train_tokens``.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)  # packed rows are small for the work they hold
    text = F.coalesce("text", F.lit("")).alias("text")
    counts = docs.select(F.coalesce(learn, F.lit(True)).alias("learn"), text).mapInArrow(_tally, _PACKED)
    counts = materialize(counts.repartition(tasks, "slot").sortWithinPartitions("slot").mapInArrow(_total, _PACKED + ", total long"))
    total, distinct = counts.where(F.col("slot") < _SLOTS).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    model = materialize(counts.repartition(tasks, "slot").mapInArrow(_values(_short_contexts(counts)), _PACKED))

    scored = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        _score(spark.sparkContext.broadcast(_common(counts, model))),
        "row long, doc_id long, n_tokens long, n_known long, words double, bytes double, " + _PACKED)
    scored = materialize(scored)
    rest = (model.withColumn("model", F.lit(True)).unionByName(scored.where("row is null").select("slot", "size", "data", F.lit(False).alias("model")))
            .repartition(tasks, "slot").sortWithinPartitions("slot", F.desc("model"))
            .mapInArrow(_look_up, _PACKED).repartition(tasks, "slot").sortWithinPartitions("slot")
            .mapInArrow(_text_sums, "row long, more_known double, more_words double, more_bytes double"))
    sums = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.where("row is not null").join(rest, "row", "left").select(
        "doc_id", "n_tokens", sums("n_known", "more_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (sums("words", "more_words") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), sums("bytes", "more_bytes").alias("score"))


def language_model_report(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """``score_texts`` by a model that doesn't learn from one fold of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
