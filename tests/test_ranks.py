"""Exact distributed quantiles and prefix sums against NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.operators.ranks import prefix_sums, quantiles


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_quantiles_match_numpy(spark, batch):
    rng = random.Random(11)
    rows = [(g, rng.choice([None, float(rng.randint(0, 30)), rng.random()])) for g in "abcd" for _ in range(300)]
    rows += [("e", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        lin = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9}).collect()}
        low = {r.g: r for r in quantiles(df, ["g"], "v", {"q9": 0.9}, method="lower_index").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for g in "abcde":
        vals = np.sort([v for k, v in rows if k == g and v is not None])
        assert lin[g].n == len(vals)
        for name, q in (("q1", 0.25), ("med", 0.5), ("q9", 0.9)):
            assert getattr(lin[g], name) == pytest.approx(np.quantile(vals, q))
        assert low[g].q9 == vals[min(int(np.floor(0.9 * len(vals))), len(vals) - 1)]


def test_lower_index_example(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v double")
    assert quantiles(df, [], "v", {"q": 0.9}, method="lower_index").first().q == 10.0


def test_prefix_sums(spark):
    rows = [("a", i, float(i % 3)) for i in range(50)] + [("b", i, 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, k long, w double")
    got = {(r.g, r.k): (r.w_before, r.w_total) for r in prefix_sums(df, ["g"], "k", ["w"], partitions=6).collect()}
    for g in "ab":
        run = 0.0
        total = sum(w for gg, _, w in rows if gg == g)
        for gg, k, w in sorted(r for r in rows if r[0] == g):
            assert got[(g, k)] == (run, total)
            run += w


def test_hot_group_spread_over_partitions(spark):
    # One group holds two thirds of the rows with many repeats; it must span
    # several range partitions and batches and still give exact results.
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 2000))) for _ in range(6000)]
    rows += [(g, float(rng.randint(0, 50))) for g in ("x", "y") for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = {r.g: r for r in quantiles(df, ["g"], "v", {"med": 0.5, "q9": 0.9}).collect()}
        counts = df.groupBy("g", "v").count().withColumnRenamed("count", "w")
        ranked = prefix_sums(counts.selectExpr("g", "v", "cast(w as double) as w"), ["g"], "v", ["w"], partitions=8)
        # Premise: ranging (g, v) over 8 partitions spreads the hot group's values.
        spread = (counts.repartitionByRange(8, "g", "v").select("g", F.spark_partition_id().alias("p"))
                  .distinct().where("g = 'hot'").count())
        before = {(r.g, r.v): r.w_before for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert spread > 1
    for g in ("hot", "x", "y"):
        vals = np.sort([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        assert got[g].med == pytest.approx(np.quantile(vals, 0.5))
        assert got[g].q9 == pytest.approx(np.quantile(vals, 0.9))
        for v in np.unique(vals)[::97]:
            assert before[(g, float(v))] == float((vals < v).sum())
