"""The planned, watched and adjusted CTR experiment, over events made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pulsekit.plans import experiment_design as design
from pulsekit.plans.experiments import experiment_user_ctr, welch_t_test

START = dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def events():
    rng, rows = random.Random(9), []
    for user in range(60):
        taste = rng.random()
        for _ in range(rng.randint(1, 25)):
            day = rng.choice([0, 1, 3, 9, 30, 31, 33, 34])  # no events on the days between
            rows.append((user, 1 + user % 3, "like" if rng.random() < taste else "view", dt.datetime(2026, 9, 1, 5) + dt.timedelta(days=day)))
    return rows


@pytest.fixture(scope="module")
def feed(spark, events):
    return spark.createDataFrame(events, "user_id long, exp_group int, action string, time timestamp_ntz")


def _ctr(events, start, end, arms=(1, 2)):
    counts = {}
    for user, arm, action, time in events:
        if arm in arms and start <= time.date() <= end:
            counts.setdefault((arm, user), [0, 0])[action == "view"] += 1
    return {k: likes / views for k, (likes, views) in counts.items() if views}


def test_the_adjustment_is_a_regression_on_the_earlier_period(feed, events):
    late, end = START + dt.timedelta(days=30), START + dt.timedelta(days=40)
    now, past = _ctr(events, late, end), {u: c for (_, u), c in _ctr(events, START, late - dt.timedelta(days=1), (1, 2, 3)).items()}
    y, known = np.array(list(now.values())), [past[u] for _, u in now if u in past]
    x = np.array([past.get(u, np.mean(known)) for _, u in now])
    theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
    z, arm = y - theta * (x - x.mean()), np.array([a for a, _ in now])
    units = experiment_user_ctr(feed, late, end)
    got = {r.variant: r for r in design.cuped_ctr_test(units, feed, (START, late - dt.timedelta(days=1))).collect()}
    for variant, values in (("raw", y), ("adjusted", z)):
        r, a, b = got[variant], values[arm == 1], values[arm == 2]
        se = np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        assert (r.n_a, r.n_b) == (len(a), len(b))
        assert np.allclose([r.theta, r.variance, r.mean_diff, r.statistic], [theta, values.var(ddof=1), a.mean() - b.mean(), (a.mean() - b.mean()) / se])
    assert got["adjusted"].variance < got["raw"].variance
    nothing = {r.variant: r for r in design.cuped_ctr_test(units, feed.limit(0)).collect()}
    assert nothing["adjusted"].theta == 0 and nothing["adjusted"].statistic == nothing["raw"].statistic


def test_every_day_of_the_monitor_equals_the_test_up_to_that_day(feed):
    end = START + dt.timedelta(days=35)
    rows = {r.day: r for r in design.experiment_monitor(feed, START, end).collect()}
    assert sorted(rows) == [START + dt.timedelta(days=i) for i in range(36)]
    for day in (0, 2, 9, 33, 35):
        day = START + dt.timedelta(days=day)
        want = welch_t_test(experiment_user_ctr(feed, START, day)).first()
        got = rows[day]
        assert (got.n_a, got.n_b, got.significant) == (want.n_a, want.n_b, want.significant)
        assert np.allclose([got.statistic, got.df, got.p_value], [want.statistic, want.df, want.p_value], rtol=1e-8)


def test_unequal_arms_and_equal_values(spark):
    rows = [(u, 1 if u < 60 else 2, a, dt.datetime(2026, 9, 2)) for u in range(100) for a in ("view", "view", "view", "like")]
    feed = spark.createDataFrame(rows, "user_id long, exp_group int, action string, time timestamp_ntz")
    before, after = design.experiment_monitor(feed, START, "2026-09-02").orderBy("day").collect()
    assert (before.n_a, before.mean_diff, before.p_value, before.balance_p, before.significant) == (0, None, None, None, False)
    assert after.balance_p == pytest.approx(0.045500, abs=1e-6) and after.statistic is None and after.mean_diff == pytest.approx(0)


def test_detectable_effects_of_nested_periods(spark):
    # 800 users whose rates have mean 0.2 and a sample deviation of 0.1 within a thousandth
    rows = [(u, a, dt.datetime(2026, 9, 30 if u < 400 else 20)) for u in range(800) for a in ["view"] * 10 + ["like"] * (1 if u % 2 else 3)]
    plan = {r.weeks: r for r in design.experiment_plan(spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz"), "2026-10-01").collect()}
    assert (plan[1].users, plan[2].users, plan[8].users) == (400, 800, 800)
    assert plan[8].detectable == pytest.approx(0.028016, rel=1e-3) and plan[8].users_needed == pytest.approx(1569.776, rel=2e-3)
    assert plan[8].detectable_pct == pytest.approx(14.008, rel=1e-3)
    none = design.experiment_plan(spark.createDataFrame([], "user_id long, action string, time timestamp_ntz"), "2026-10-01").collect()
    assert len(none) == 8 and all((r.users, r.detectable, r.users_needed) == (0, None, None) for r in none)
