"""How five quality filters overlap, and what each removes in every order of application.

Documents are read as a stream of file batches.  Each document gets a mask of
the filters it fails; whether it repeats an earlier text depends on documents
of other batches, so the stream keeps the smallest id of every text as keyed
state.  When a smaller id arrives, the counts of the documents that held the
place before are retracted and booked again as repeats.  What remains at the end
are counters for each part, mask and label, from which all orders are computed.
"""

from __future__ import annotations

import itertools
import json
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import materialize

#: Letters of the filters in the order of their mask bits; the last one is settled by the stream.
FILTERS = "ABCDE"
REPEATED, GOOD, TOXIC = 16, 32, 64
FILES_PER_BATCH = 100
_TEXTS_PER_KEY = 64  # texts whose state is kept and updated together
_ROWS = "key long, digest string, doc_id long, settled boolean, part string, code int, n long"
_COUNTS = "part string, code int, n long"


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: few words, few distinct words, many capitals, code marks."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * capitals.cast("long") > 3 * F.char_length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge a batch's rows: copies of a smaller id in the same batch are repeats whatever comes later."""
    for f in frames:
        least = f["doc_id"].where(~f["settled"], other=2**63 - 1).groupby(f["digest"]).transform("min")
        repeated = ~f["settled"] & (f["doc_id"] > least)
        f["code"] |= repeated * REPEATED
        f["settled"] |= repeated
        done = f[f["settled"]].groupby(["part", "code"], as_index=False).agg(key=("key", "first"), n=("n", "sum"))
        held = f[~f["settled"]].groupby(["key", "digest", "doc_id", "part", "code"], as_index=False)["n"].sum()
        yield pd.concat([held.assign(settled=False), done.assign(settled=True, digest="", doc_id=0)])[["key", "digest", "doc_id", "settled", "part", "code", "n"]].astype(
            {"key": "int64", "doc_id": "int64", "code": "int32", "n": "int64", "settled": bool})


def _book(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new documents cause.

    The state holds, for each text of the key, its smallest id and the counts
    of the documents with that id.
    """
    texts = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for f in frames:
        for digest, doc_id, settled, part, code, n in zip(*(f[c].tolist() for c in ("digest", "doc_id", "settled", "part", "code", "n"))):
            if settled:
                changes[part, code] += n
                continue
            least, held = texts.get(digest, (doc_id, []))
            if doc_id > least:
                changes[part, code | REPEATED] += n
                continue
            if doc_id < least:
                for p, c, times in held:
                    changes[p, c] -= times
                    changes[p, c | REPEATED] += times
                held = []
            same = next((h for h in held if h[:2] == [part, code]), None)
            if same:
                same[2] += n
            else:
                held.append([part, code, n])
            texts[digest] = (doc_id, held)
            changes[part, code] += n
    if texts:
        state.update((json.dumps(texts),))
    yield pd.DataFrame([(p, c, n) for (p, c), n in changes.items() if n], columns=["part", "code", "n"])


def count_masks(spark: SparkSession, documents_path: str, labels: DataFrame, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Documents of each part, mask and label, from all files at ``documents_path`` that ``out_dir`` has not seen yet and those before.

    ``out_dir`` keeps the stream's progress, its state and one table of changes
    for each batch of files, written anew if the batch is repeated.
    """
    changes, layout = os.path.join(out_dir, "changes"), os.path.join(out_dir, "layout")
    # the number of keys follows the first run's documents and then stays, as the state is stored by key
    spark.read.schema("doc_id long").option("recursiveFileLookup", "true").parquet(documents_path).agg(
        F.ceil((F.count(F.lit(1)) + 1) / _TEXTS_PER_KEY).alias("keys")).write.mode("ignore").parquet(layout)
    keys = spark.read.parquet(layout).first()[0]
    marks = materialize(labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_labelled")).agg(
        (F.when(F.max(F.when(F.col("quality") == 1, 1)) == 1, GOOD).otherwise(0)
         + F.when(F.max(F.when(F.col("toxic") == 1, 1)) == 1, TOXIC).otherwise(0)).alias("_marks")))
    text = F.coalesce("text", F.lit(""))
    docs = (spark.readStream.schema("doc_id long, text string, lang string").option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(documents_path)
            .select("doc_id", F.sha2(text, 256).alias("digest"), F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("_fails")))
    rows = docs.join(marks, docs["doc_id"] == marks["_labelled"], "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(keys)).alias("key"), "digest", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.isnull("doc_id").alias("settled"), "part",
        (F.col("_fails") + F.coalesce("_marks", F.lit(0))).cast("int").alias("code"), F.lit(1).cast("long").alias("n"))
    booked = rows.mapInPandas(_settle, _ROWS).groupBy("key").applyInPandasWithState(
        _book, _COUNTS, "texts string", "append", "NoTimeout")

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "code").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(os.path.join(changes, f"batch={number}"))

    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(os.path.join(changes, "batch=-1"))
    (booked.writeStream.foreachBatch(store).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(_COUNTS).parquet(changes).groupBy("part", "code").agg(F.sum("n").alias("n"))


def interaction_report(counts: DataFrame) -> DataFrame:
    """What the filter at each step of every order keeps and removes, from the counters of ``count_masks``."""
    orders = [("".join(order), step + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:step]))
              for order in itertools.permutations(FILTERS) for step, letter in enumerate(order)]
    steps = counts.sparkSession.createDataFrame(orders, "filter_order string, step int, own int, before int")
    fails, gone = F.col("code").bitwiseAND(F.col("own")) > 0, F.col("code").bitwiseAND(F.col("before")) > 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    report = materialize(counts.crossJoin(F.broadcast(steps)).groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("code").bitwiseAND(31) == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & (F.col("code").bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(fails & ~gone & (F.col("code").bitwiseAND(TOXIC) > 0)).alias("toxic_lost")))
    shares = report.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "own"]).drop("own")


def filter_interactions(spark: SparkSession, documents_path: str, labels: DataFrame, out_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row for each part (language), order of the filters and step.

    A null text is empty and a null language is the part ''.  A document repeats
    another if a smaller id has the same text; rows with the smallest id of their
    text don't, however often they occur, and a row without an id neither repeats
    nor is repeated.  Any label row of a document counts.  Without documents there
    are no rows.
    """
    return interaction_report(count_masks(spark, documents_path, labels, out_dir, files_per_batch))
