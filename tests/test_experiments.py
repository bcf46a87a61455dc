"""Experiment jobs without reference SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import math
import struct
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsekit.operators import stats
from pulsekit.plans import activity, experiments as E, payments as P
from pulsekit.sources.tables import read_table


def welch(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return t, df


@pytest.fixture(scope="module")
def units(spark, sf001):
    return E.experiment_user_ctr(read_table(spark, sf001, "feed_actions"))


@pytest.fixture(scope="module")
def unit_rows(units):
    return units.collect()


def test_bucket_metrics_brute_force(units, unit_rows):
    got = {(r.exp_group, r.bucket): r for r in E.bucket_metrics(units, 50).collect()}
    groups = defaultdict(list)
    for r in unit_rows:
        groups[(r.exp_group, xxhash.xxh64_intdigest(struct.pack("<q", r.user_id), seed=0) % 50)].append(r)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert g.users == len(rows)
        views = sum(r.views for r in rows)
        assert g.bucket_ctr == (pytest.approx(sum(r.likes for r in rows) / views) if views else None)
        ctrs = sorted(r.ctr for r in rows if r.ctr is not None)
        assert g.ctr9 == (ctrs[min(int(0.9 * len(ctrs)), len(ctrs) - 1)] if ctrs else None)


def test_welch_job_matches_numpy(units, unit_rows):
    r = E.welch_t_test(units).first()
    a = [u.ctr for u in unit_rows if u.exp_group == 1 and u.ctr is not None]
    b = [u.ctr for u in unit_rows if u.exp_group == 2 and u.ctr is not None]
    t, df = welch(a, b)
    assert (r.n_a, r.n_b) == (len(a), len(b))
    assert r.statistic == pytest.approx(t) and r.df == pytest.approx(df)


def test_segment_tests_match_per_segment_welch(spark, sf001):
    feed = read_table(spark, sf001, "feed_actions")
    got = {(r.dimension, r.dimension_value): r for r in E.segment_ctr_tests(feed).collect()}
    rows = feed.where(F.col("exp_group").isin(1, 2)).select("exp_group", "user_id", "action", "gender",
                                                            "source").collect()
    counts = defaultdict(lambda: [0, 0])
    members = defaultdict(set)
    for r in rows:
        counts[(r.exp_group, r.user_id)][0 if r.action == "like" else 1] += r.action in ("like", "view")
        members[("gender", str(r.gender))].add((r.exp_group, r.user_id))
        members[("source", r.source)].add((r.exp_group, r.user_id))
    assert set(got) == set(members)
    for seg, users in members.items():
        a = [counts[u][0] / counts[u][1] for u in users if u[0] == 1 and counts[u][1] > 0]
        b = [counts[u][0] / counts[u][1] for u in users if u[0] == 2 and counts[u][1] > 0]
        t, _ = welch(a, b)
        assert got[seg].statistic == pytest.approx(t)


def test_pairwise_matches_single_tests(spark, sf001):
    units = E.experiment_user_ctr(read_table(spark, sf001, "feed_actions"), arms=None)
    pairs = E.pairwise_group_tests(units).collect()
    groups = sorted(r.exp_group for r in units.select("exp_group").distinct().collect())
    assert len(pairs) == len(groups) * (len(groups) - 1) // 2
    for r in pairs[:3]:
        single = E.welch_t_test(units, r.group_a, r.group_b).first()
        assert r.statistic == pytest.approx(single.statistic) and r.p_value == pytest.approx(single.p_value)


def test_report_equals_individual_tests(units):
    report = {(r.variant, r.test): r for r in E.ctr_experiment_report(units).collect()}
    assert len(report) == 9
    raw = report[("raw", "welch")]
    assert raw.statistic == pytest.approx(E.welch_t_test(units).first().statistic)
    assert report[("raw", "levene")].p_value == pytest.approx(E.levene_test(units).first().p_value)
    assert report[("raw", "mann_whitney")].statistic == pytest.approx(E.mann_whitney_test(units).first().statistic)
    assert report[("raw", "levene")].df == 1.0 and report[("raw", "mann_whitney")].df is None


def test_approx_quantiles_rank_error(units, unit_rows):
    for r in E.approx_arm_quantiles(units).collect():
        vals = sorted(u.ctr for u in unit_rows if u.exp_group == r.exp_group and u.ctr is not None)
        n = len(vals)
        for q, v in ((0.5, r.median_ctr), (0.9, r.ctr90)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, "returned value must be one of the arm's values"
            assert min(abs(i - q * (n - 1)) for i in ranks) <= max(1, 0.01 * n) + 1


def test_approx_weekly_audience_bounds(spark, sf001):
    feed = read_table(spark, sf001, "feed_actions")
    approx = {(r.week, r.os): r.users for r in activity.approx_weekly_audience(feed).collect()}
    exact_rows = (feed.select(F.trunc(F.to_date("time"), "week").alias("week"), "os", "user_id").collect())
    exact = defaultdict(set)
    for r in exact_rows:
        exact[(r.week, None)].add(r.user_id)
        if r.os is not None:
            exact[(r.week, r.os)].add(r.user_id)
    assert set(approx) == set(exact)
    for key, users in exact.items():
        n = len(users)
        if n <= 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_bootstrap_difference_bounds(units):
    reps = E.poisson_bootstrap(units, replicates=2000, seed=4)
    s = E.bootstrap_difference(reps).first()
    rows = units.collect()
    g, se = {}, {}
    for arm in (1, 2):
        us = [r for r in rows if r.exp_group == arm]
        views = sum(r.views for r in us)
        g[arm] = sum(r.likes for r in us) / views
        se[arm] = math.sqrt(sum((r.likes - g[arm] * r.views) ** 2 for r in us)) / views
    diff, sd = g[2] - g[1], math.sqrt(se[1] ** 2 + se[2] ** 2)
    assert s.replicates == 2000
    assert abs(s.mean_diff - diff) <= 0.2 * sd
    assert abs(s.p2_5 - (diff - 1.96 * sd)) <= 0.3 * sd and abs(s.p97_5 - (diff + 1.96 * sd)) <= 0.3 * sd
    phi = 0.5 * math.erfc(-(diff / sd) / math.sqrt(2))
    assert abs(s.share_positive - phi) <= 0.05


def test_payment_report_matches_single_tests(spark, sf001):
    pop = P.experiment_population(read_table(spark, sf001, "student_groups"),
                                  read_table(spark, sf001, "active_students"),
                                  read_table(spark, sf001, "student_checks"))
    rep = {(r.metric, r.test): r for r in P.payment_experiment_report(pop).collect()}
    assert set(rep) == {("arpu", "levene"), ("arpu", "student_t"), ("arppu", "levene"), ("arppu", "student_t"),
                        ("cr", "z_test")}
    assert rep[("arpu", "student_t")].statistic == pytest.approx(P.student_t_test(pop).first().statistic)
    z = P.proportions_z_test(pop).first()
    assert rep[("cr", "z_test")].statistic == pytest.approx(z.statistic) and rep[("cr", "z_test")].df is None
    active = pop.where("active").collect()
    a = [r.rev for r in active if r.grp == "A"]
    b = [r.rev for r in active if r.grp == "B"]
    lev = stats.levene_test(pop.where("active"), "grp", "rev", "A", "B").first()
    za = np.abs(np.array(a) - np.median(a))
    zb = np.abs(np.array(b) - np.median(b))
    n = len(a) + len(b)
    zbar = (za.sum() + zb.sum()) / n
    w = (n - 2) * (len(a) * (za.mean() - zbar) ** 2 + len(b) * (zb.mean() - zbar) ** 2) / (
        ((za - za.mean()) ** 2).sum() + ((zb - zb.mean()) ** 2).sum())
    assert lev.statistic == pytest.approx(w)
