"""The corpus pipeline's stages over small texts made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsekit.session import ARROW_BATCH_BYTES


@pytest.fixture()
def unlimited(spark):
    before = spark.conf.get(ARROW_BATCH_BYTES, None)
    spark.conf.unset(ARROW_BATCH_BYTES)
    yield spark
    spark.conf.unset(ARROW_BATCH_BYTES)
    if before is not None:
        spark.conf.set(ARROW_BATCH_BYTES, before)


@pytest.fixture()
def batch_sizes(monkeypatch):
    """Lets the near-duplicate stage return the size of each batch that Python gets."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", lambda docs: docs.mapInArrow(sizes, "size long"))


def _long_texts(spark):
    return spark.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 10_000).alias("text"))


def test_long_texts_reach_python_in_small_batches(unlimited, batch_sizes):
    sizes = [r[0] for r in corpus_pipeline.near_dedup(unlimited, _long_texts(unlimited), "").collect()]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5_000_000


def test_a_batch_size_set_for_the_session_stays(unlimited, batch_sizes):
    unlimited.conf.set(ARROW_BATCH_BYTES, "1m")
    assert max(r[0] for r in corpus_pipeline.near_dedup(unlimited, _long_texts(unlimited), "").collect()) < 1_500_000
