"""Exact deduplication through a cuckoo-filter index of live text digests.

Each document is reduced to the SHA-256 digest of its text.  Copies within an
Arrow batch are merged first, so a text with very many copies sends one row per
batch to its partition, never one per copy.  Each partition then keeps an index
of the digests that are live: a cuckoo filter answers most lookups from short
fingerprints, and every hit is verified against the full digest stored for
that slot.  Deleting a digest frees its slot; when no slot can be found for a
new one, the filter doubles and is refilled from the stored digests.

Of equal texts the row with the largest ``doc_id`` stays.  A null text equals
an empty one.  A null ``doc_id`` is smaller than any other.  Rows that repeat
both ``doc_id`` and text are the same document and share one verdict; where
documents are dropped, one of these rows stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.text_arrays import mix, text_buffer
from pulsekit.session import materialize

SLOTS = 4
_NO_ID = np.iinfo(np.int64).min
ENTRY = "digest binary, keep_id long, copies long"


class DigestIndex:
    """Live 32-byte digests with the id that stays and the number of copies."""

    def __init__(self, buckets: int = 1024, max_kicks: int = 200):
        self.max_kicks = max_kicks
        self.digests = np.zeros((0, 4), np.uint64)
        self.keep_ids = np.zeros(0, np.int64)
        self.copies = np.zeros(0, np.int64)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.fingerprints = np.zeros((buckets, SLOTS), np.uint16)
        self.rows = np.full((buckets, SLOTS), -1, np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (digests[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return prints, (digests[:, 0] & np.uint64(len(self.rows) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.rows) - 1)).astype(np.int64)

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bucket * SLOTS + slot, stored row) of each digest, -1 where it isn't live."""
        prints, first = self._places(digests)
        at, rows = np.full(len(digests), -1), np.full(len(digests), -1)
        for buckets in (first, self._other(prints, first)):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.fingerprints[buckets, slot] == prints)
                stored = self.rows[buckets[hit], slot]
                same = (self.digests[stored] == digests[hit]).all(axis=1)
                at[hit[same]], rows[hit[same]] = buckets[hit[same]] * SLOTS + slot, stored[same]
        return at, rows

    def _place(self, rows: np.ndarray) -> bool:
        """Give each stored row a slot, moving others to their second bucket; False when some find none."""
        prints, buckets = self._places(self.digests[rows])
        rng = np.random.default_rng(len(self.rows))
        for kick in range(self.max_kicks):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.fingerprints[buckets, slot] == 0)
                    won = free[np.unique(buckets[free], return_index=True)[1]]
                    self.fingerprints[buckets[won], slot], self.rows[buckets[won], slot] = prints[won], rows[won]
                    left = np.ones(len(rows), bool)
                    left[won] = False
                    prints, buckets, rows = prints[left], buckets[left], rows[left]
                buckets = self._other(prints, buckets)
            if not len(rows):
                return True
            turn = np.unique(buckets, return_index=True)[1]
            slot = rng.integers(0, SLOTS, len(turn))
            where = buckets[turn], slot
            out_prints, out_rows = self.fingerprints[where], self.rows[where]
            self.fingerprints[where], self.rows[where] = prints[turn], rows[turn]
            prints[turn], rows[turn] = out_prints, out_rows
            buckets[turn] = self._other(out_prints, buckets[turn])
        return False

    def insert(self, digests: np.ndarray, keep_ids: np.ndarray, copies: np.ndarray) -> None:
        """Add copies of distinct digests; a digest that is live already keeps its largest id and adds up its copies."""
        _, rows = self.find(digests)
        live = rows >= 0
        self.keep_ids[rows[live]] = np.maximum(self.keep_ids[rows[live]], keep_ids[live])
        self.copies[rows[live]] += copies[live]
        new = np.arange(len(self.copies), len(self.copies) + int((~live).sum()))
        self.digests = np.concatenate([self.digests, digests[~live]])
        self.keep_ids = np.concatenate([self.keep_ids, keep_ids[~live]])
        self.copies = np.concatenate([self.copies, copies[~live]])
        grown = len(self.rows)
        while len(self.copies) > 0.9 * grown * SLOTS:
            grown *= 2
        fits = grown == len(self.rows) and self._place(new)
        while not fits:
            grown = max(grown, len(self.rows) * 2)
            self._clear(grown)
            fits = self._place(np.flatnonzero(self.copies > 0))

    def delete(self, digests: np.ndarray) -> None:
        """Forget digests with all their copies; those that aren't live are ignored."""
        at, rows = self.find(digests)
        at, rows = at[rows >= 0], rows[rows >= 0]
        self.fingerprints.reshape(-1)[at] = 0
        self.rows.reshape(-1)[at] = -1
        self.copies[rows] = 0


def _merged(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests of a batch with the largest id and the number of copies of each."""
    data, _ = text_buffer(batch.column("digest"))
    keys, group = np.unique(data.view("V32"), return_inverse=True)
    ids = batch.column("keep_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    largest = np.full(len(keys), _NO_ID)
    np.maximum.at(largest, group, ids)
    copies = np.zeros(len(keys), np.int64)
    np.add.at(copies, group, batch.column("copies").to_numpy(zero_copy_only=False))
    return np.frombuffer(keys.tobytes(), np.uint64).reshape(-1, 4), largest, copies


def _entries(digests: np.ndarray, ids: np.ndarray, copies: np.ndarray, **more) -> pa.RecordBatch:
    binary = pa.Array.from_buffers(pa.binary(32), len(ids), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_pydict({"digest": binary, "keep_id": pa.array(ids, mask=ids == _NO_ID), "copies": copies, **more})


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _entries(*_merged(batch))


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = DigestIndex()
    for batch in batches:
        deleted = batch.column("deleted").to_numpy(zero_copy_only=False)
        for change, rows in ((index.insert, ~deleted), (index.delete, deleted)):
            if rows.any():
                found = _merged(batch.filter(pa.array(rows)))
                change(*found if change == index.insert else found[:1])
    live = np.flatnonzero(index.copies > 0)
    for part in np.array_split(live, len(live) // 50_000 + 1):
        yield _entries(index.digests[part], index.keep_ids[part], index.copies[part])


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the hex SHA-256 of each whole text."""
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def live_digests(docs: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index after adding ``docs``: one row per live digest with ``keep_id`` and ``copies``.

    ``index`` is an earlier result to go on from; ``deleted`` has a ``digest``
    column of texts to forget after the additions.
    """
    rows = digests(docs).select(F.unhex("text_sha256").alias("digest"), F.col("doc_id").cast("long").alias("keep_id"),
                                F.lit(1).cast("long").alias("copies")).mapInArrow(_merge_batches, ENTRY)
    if index is not None:
        rows = rows.unionByName(index)
    rows = rows.withColumn("deleted", F.lit(False))
    if deleted is not None:
        rows = rows.unionByName(deleted.select("digest", F.lit(None).cast("long").alias("keep_id"),
                                               F.lit(0).cast("long").alias("copies"), F.lit(True).alias("deleted")))
    return rows.repartition("digest").sortWithinPartitions("deleted").mapInArrow(_live, ENTRY)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its digest, the id that stays, the number of equal texts and whether it is kept."""
    live = live_digests(docs).select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    return digests(docs).join(live, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row for each text, with all their columns.

    The rows to drop are written as a small table first, so Spark broadcasts
    them only if their real size allows it and shuffles otherwise.
    """
    copies = exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    gone = materialize(copies.where("not kept or n > 1"))
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (digest == gone["text_sha256"])
    single, repeated = docs.join(gone, same, "left_anti"), gone.where("kept")
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, same, "left_semi").withColumn("_text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return single.unionByName(again.dropDuplicates(["doc_id", "_text_sha256"]).drop("_text_sha256"))
