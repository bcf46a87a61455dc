"""Toxicity scores from a linear classifier over character n-grams.

Features are the presence of hashed n-grams of the lower-cased text.  Each is
scaled by its naive Bayes log-count ratio between toxic and clean training
texts before a logistic regression weighs them, so n-grams that say nothing
about the label stay near zero however common they are.

Training reads at most ``max_rows`` labelled documents, the same ones on every
run; scoring reads every whole text and takes nothing but the text.  A null text
is empty and gets the score that the intercept gives.  Labels that are null are
ignored, and a document labelled more than once is toxic if any label says so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.text_arrays import LOWER, split_batches, text_buffer
from pulsekit.session import materialize

SIZES = (4, 5, 6)
BITS = 20
REJECT_FROM = 0.7
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH = 1 << 18


def present(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; with ``known``, only of features it marks."""
    padded = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))
    found = []
    for size in SIZES:
        low = np.uint64(64 - 8 * size)
        # the size is part of the hashed value through the shift
        feature = (((eight << low) + np.uint64(size)) * _MULTIPLIER >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.arange(len(data)) if known is None else np.flatnonzero(known[feature])
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + size <= offsets[text + 1]
        found.append(text[whole] << BITS | feature[at[whole]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & (1 << BITS) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that have each feature, summed over the task."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in split_batches(batches, _BATCH):
        text, feature = present(*text_buffer(batch.column("text")))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
        for label in (0, 1):
            np.add.at(counts[label], feature[toxic[text] == label], 1)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["feature", "clean", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_texts: int = 5, min_ratio: float = 1.0,
        penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """(weight of each feature, intercept), learnt from labelled ``docs``.

    N-grams in fewer than ``min_texts`` training texts, or whose log-count
    ratio is below ``min_ratio``, have weight 0.  Without both labels among
    the training rows every text gets the share of toxic ones as its score.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    training = materialize(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic"))
    totals = {r[0] > 0: r[1] for r in training.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(False, 0), totals.get(True, 0)
    weights = np.zeros(1 << BITS)
    if not clean or not toxic:
        return weights, float(np.log((toxic + 1) / (clean + 1)))

    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(clean + 2))
    telling = (training.mapInArrow(_count, "feature long, clean long, toxic long").groupBy("feature")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(F.col("clean") + F.col("toxic") >= min_texts).select("feature", ratio.alias("ratio"))
               .where(F.abs("ratio") >= min_ratio).toPandas().sort_values("feature"))
    if telling.empty:
        return weights, float(np.log(toxic / clean))
    features, ratios = telling["feature"].to_numpy(), telling["ratio"].to_numpy()
    known = np.zeros(1 << BITS, bool)
    known[features] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH):
            text, feature = present(*text_buffer(batch.column("text")), known)
            column = np.searchsorted(features, feature)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.float64()), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(column.astype(np.int32)))],
                names=["label", "columns"])

    @F.udf(VectorUDT())
    def scaled(columns):
        return SparseVector(len(ratios), columns, ratios[columns])

    # written before the vectors are made, so that no task needs two Python workers
    listed = materialize(training.mapInArrow(rows, "label double, columns array<int>"))
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=60).fit(listed.select("label", scaled("columns").alias("features")))
    weights[features] = model.coefficients.toArray() * ratios
    return weights, float(model.intercept)


def _probabilities(column: pa.Array, table: np.ndarray, intercept: float) -> np.ndarray:
    text, feature = present(*text_buffer(column), table != 0)
    total = intercept + np.bincount(text, table[feature], minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """``doc_id`` and the toxicity score of every text, from 0 to 1."""
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probabilities(batch.column("text"), model.value, intercept))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the fold whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores from a model that has not seen the labels of the held-out fold, and the resulting predictions."""
    weights, intercept = fit(docs, labels.where(~held_out()))
    return score(docs, weights, intercept).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents that score below ``reject_from``, with all their columns.

    Every row is judged by its own text, whatever other rows have its ``doc_id``.
    """
    weights, intercept = fit(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.RecordBatch.from_arrays([texts], names=["text"])], _BATCH)
        return pa.array(np.concatenate([np.zeros(0), *[_probabilities(part.column("text"), model.value, intercept) for part in parts]]))

    return docs.where(toxic("text") < reject_from)
