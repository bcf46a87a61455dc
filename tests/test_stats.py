"""Two-sample tests against closed-form values and brute-force counts."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from pulsekit.operators import stats

A = [1.0, 2.0, 3.0, 4.0, 5.0]
B = [2.0, 4.0, 6.0, 8.0, 10.0]


@pytest.fixture()
def ab(spark):
    return spark.createDataFrame([("a", x) for x in A] + [("b", x) for x in B], "arm string, v double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_welch(ab):
    r = one(stats.welch_test(ab, "arm", "v", "a", "b"))
    assert (r.n_a, r.n_b) == (5, 5)
    assert r.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    assert r.significant is False


def test_student(ab):
    r = one(stats.student_test(ab, "arm", "v", "a", "b"))
    assert r.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == 8
    assert r.p_value == pytest.approx(0.094350, abs=1e-6)


def test_levene(ab):
    r = one(stats.levene_test(ab, "arm", "v", "a", "b"))
    assert r.statistic == pytest.approx(2.057143, abs=1e-6)
    assert (r.df, r.df2) == (1.0, 8.0)
    assert r.p_value == pytest.approx(0.189404, abs=1e-6)


def test_mann_whitney(ab):
    r = one(stats.mann_whitney_test(ab, "arm", "v", "a", "b"))
    assert r.statistic == 5.0
    assert r.df is None
    assert r.p_value == pytest.approx(0.141238, abs=1e-6)


def test_superiority(ab):
    r = one(stats.superiority_probability(ab, "arm", "v", "a", "b"))
    assert r.probability == pytest.approx(4 / 25)
    assert r.different is True


def test_proportions(spark):
    df = spark.createDataFrame([("a", i < 10) for i in range(100)] + [("b", i < 20) for i in range(100)],
                               "arm string, s boolean")
    r = one(stats.proportions_z_test(df, "arm", "s", "a", "b"))
    assert r.statistic == pytest.approx(-1.980295, abs=1e-6)
    assert r.p_value == pytest.approx(0.047670, abs=1e-6)
    assert r.significant is True


def _midranks(values):
    order = sorted(values)
    ranks = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j] == order[i]:
            j += 1
        ranks[order[i]] = (i + 1 + j) / 2.0
        i = j
    return ranks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_tests_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # Values drawn from a small set so that ties are common; segments exercise ``by``.
    rows = [(seg, arm, float(rng.randint(0, 12))) for seg in ("x", "y") for arm in ("a", "b")
            for _ in range(rng.randint(20, 60))]
    rows += [("x", "a", None), ("y", "b", None)]
    df = spark.createDataFrame(rows, "seg string, arm string, v double").repartition(5)
    mw = {r.seg: r for r in stats.mann_whitney_test(df, "arm", "v", "a", "b", by=["seg"]).collect()}
    sp = {r.seg: r for r in stats.superiority_probability(df, "arm", "v", "a", "b", by=["seg"]).collect()}
    for seg in ("x", "y"):
        a = [v for s, arm, v in rows if s == seg and arm == "a" and v is not None]
        b = [v for s, arm, v in rows if s == seg and arm == "b" and v is not None]
        ranks = _midranks(a + b)
        u = sum(ranks[v] for v in a) - len(a) * (len(a) + 1) / 2
        assert mw[seg].statistic == pytest.approx(u)
        wins = sum(1 for x, y in itertools.product(a, b) if x > y)
        assert sp[seg].probability == pytest.approx(wins / (len(a) * len(b)))
        n = len(a) + len(b)
        ties = sum(c ** 3 - c for c in np.unique(a + b, return_counts=True)[1])
        sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
        z = (abs(u - len(a) * len(b) / 2) - 0.5) / sd
        assert mw[seg].p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), abs=1e-9)


def test_swapping_arms_flips_sign_and_u_adds_up(spark):
    rng = random.Random(7)
    rows = [("a", rng.gauss(0, 1)) for _ in range(40)] + [("b", rng.gauss(0.3, 2)) for _ in range(55)]
    df = spark.createDataFrame(rows, "arm string, v double")
    ab_ = one(stats.welch_test(df, "arm", "v", "a", "b"))
    ba_ = one(stats.welch_test(df, "arm", "v", "b", "a"))
    assert ab_.statistic == pytest.approx(-ba_.statistic)
    assert ab_.p_value == pytest.approx(ba_.p_value)
    ua = one(stats.mann_whitney_test(df, "arm", "v", "a", "b")).statistic
    ub = one(stats.mann_whitney_test(df, "arm", "v", "b", "a")).statistic
    assert ua + ub == pytest.approx(40 * 55)


def test_undefined_variance_gives_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "arm string, v double")
    r = one(stats.welch_test(df, "arm", "v", "a", "b"))
    assert r.statistic is None and r.p_value is None and r.significant is False
