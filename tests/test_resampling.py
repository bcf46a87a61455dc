"""Seeded bootstrap and A/A draws: reproducible, within their statistical bounds."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.resampling import index_units, repeated_draws
from pulsekit.plans import experiments as E


def units(spark, n=300, seed=5):
    rng = random.Random(seed)
    rows = []
    for arm in (1, 2, 3):
        for u in range(n):
            views = rng.randint(1, 40)
            rows.append((arm, arm * 100000 + u, sum(rng.random() < 0.2 for _ in range(views)), views))
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.col("likes") / F.col("views"))


def test_bootstrap_reproducible_and_bounded(spark):
    u = units(spark).where("exp_group in (1, 2)")
    reps = E.poisson_bootstrap(u, replicates=400, seed=9)
    again = E.poisson_bootstrap(u, replicates=400, seed=9)
    assert reps.exceptAll(again).count() == 0
    stats = {r.exp_group: r for r in reps.groupBy("exp_group").agg(F.avg("ctr").alias("m"),
                                                                   F.stddev("ctr").alias("s")).collect()}
    pooled = {r.exp_group: r for r in u.groupBy("exp_group").agg(
        F.sum("likes").alias("l"), F.sum("views").alias("v")).collect()}
    for arm, p in pooled.items():
        g = p.l / p.v
        se = math.sqrt(sum((r.likes - g * r.views) ** 2 for r in u.where(F.col("exp_group") == arm).collect())) / p.v
        assert abs(stats[arm].m - g) <= 0.01 * g
        assert abs(stats[arm].s - se) <= 0.15 * se


def test_draws_are_distinct_and_reproducible(spark):
    u = units(spark, n=50)
    d = repeated_draws(u.where("exp_group in (2, 3)"), "exp_group", "user_id", "ctr", 20, 30, seed=1)
    per = d.groupBy("replicate", "exp_group").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("k"))
    assert per.where("n != 20 or k != 20").count() == 0
    assert per.count() == 60
    again = repeated_draws(u.where("exp_group in (2, 3)"), "exp_group", "user_id", "ctr", 20, 30, seed=1)
    assert d.exceptAll(again).count() == 0


def test_dense_index(spark):
    u = units(spark, n=40)
    idx = index_units(u, "exp_group", "user_id")
    for r in idx.groupBy("exp_group").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"),
                                          F.count_distinct("idx").alias("k")).collect():
        assert (r.lo, r.hi, r.k) == (0, 39, 40)


def twin_arms(spark, n, seed=8):
    """Arms 2 and 3 hold the same multiset of values, so they truly do not differ."""
    rng = random.Random(seed)
    rows = []
    for u in range(n):
        views = rng.randint(1, 40)
        likes = sum(rng.random() < 0.2 for _ in range(views))
        rows += [(2, 200000 + u, likes, views), (3, 300000 + u, likes, views)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.col("likes") / F.col("views"))


def test_aa_false_positive_rate(spark):
    # Samples of 100 from arms of 5000: the finite-population effect is negligible.
    p = E.aa_test(twin_arms(spark, 5000), 2, 3, replicates=2000, size=100, seed=3)
    assert p.where("p_value < 0 or p_value > 1").count() == 0
    fpr = p.agg(F.avg((F.col("p_value") < 0.05).cast("double"))).first()[0]
    assert abs(fpr - 0.05) <= 0.02
    cal = E.aa_calibration(p).collect()
    assert len(cal) == 50 and sum(r.in_bin for r in cal) == 2000


def test_size_above_arm_is_an_error(spark):
    with pytest.raises(ValueError):
        E.aa_test(units(spark, n=30), 2, 3, replicates=5, size=31).collect()


def test_aa_jobs_compare_the_hash_split_in_september(spark, scratch):
    # Made-up users, all of one stored group.  A draw of six takes whole arms, so every replicate gives the test of the full arms.
    split = {2: [], 3: []}
    for user in range(1, 200):
        group = int(hashlib.md5(f"{user}-exp_mess_1".encode()).hexdigest(), 16) % 4
        if len(split.get(group, range(6))) < 6:
            split[group].append(user)
    day, rows, values = dt.datetime(2026, 9, 30, 23), [], []
    for group, users in split.items():
        for i, user in enumerate(users):
            rows += [(user, "view", day)] * 10 + [(user, "like", day)] * (i % 4 + group) + [(user, "like", day + dt.timedelta(days=1))] * i
            values.append((group, user, (i % 4 + group) / 10))
    feed = spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz")
    feed.selectExpr("*", "1 AS exp_group").write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    want = E.stats.welch_test(spark.createDataFrame(values, "exp_group int, user_id long, ctr double"), "exp_group", "ctr", 2, 3).first().p_value
    got = E.aa_test_job(spark, scratch, replicates=3, size=6).collect()
    assert sorted(r.replicate for r in got) == [1, 2, 3] and all(math.isclose(r.p_value, want) for r in got)
    assert {r.replicates for r in E.aa_calibration_job(spark, scratch, replicates=3, size=6).collect()} == {3}
    with pytest.raises(ValueError):
        E.aa_test_job(spark, scratch, replicates=3, size=7)
