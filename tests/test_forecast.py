"""Forecast kernel recovers a planted trend and season; backtest folds never leak test days."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsekit.plans import forecast as FC
from pulsekit.sources import read_table


def series_frame(spark, days=120, horizon=14):
    start = dt.date(2026, 6, 1)
    rows = []
    rng = np.random.default_rng(0)
    for i in range(days + horizon):
        d = start + dt.timedelta(days=i)
        value = 1000 + 3 * i + 80 * (d.weekday() >= 5) + rng.normal(0, 5)
        rows.append(("s", d, float(value) if i < days else None, 0, 0, 0, float(value)))
    return spark.createDataFrame(rows, "series string, date date, value double, promo int, advert int, fall int, "
                                       "truth double"), start + dt.timedelta(days=days)


def test_recovers_trend_and_season(spark):
    frame, as_of = series_frame(spark)
    truth = {r.date: r.truth for r in frame.where(F.col("value").isNull()).collect()}
    preds = FC.views_forecast(frame.drop("truth"), as_of).collect()
    assert len(preds) == 14
    for r in preds:
        assert r.lower <= r.yhat <= r.upper
        assert abs(r.yhat - truth[r.date]) / truth[r.date] < 0.03


def test_splits_do_not_leak(spark):
    frame, _ = series_frame(spark, days=60)
    splits = FC.backtest_splits(frame.drop("truth"), min_train=30, step=1, horizon=14)
    assert splits.select("fold").distinct().count() == 60 - 30 - 14 + 1
    last_train = splits.where("role = 'train'").groupBy("window", "fold").agg(F.max("date").alias("t"))
    first_test = splits.where("role = 'test'").groupBy("window", "fold").agg(F.min("date").alias("s"),
                                                                           F.count("*").alias("h"))
    joined = last_train.join(first_test, ["window", "fold"])
    assert joined.where(F.col("t") >= F.col("s")).count() == 0
    assert joined.where("h != 14").count() == 0
    rolling = splits.where("window = 'rolling' and role = 'train'").groupBy("fold").count()
    assert rolling.where("count != 30").count() == 0


def event_frame(spark, days=120, horizon=14, effect=150.0):
    """A made-up series with a planted promo effect on every fourth pair of days."""
    start = dt.date(2026, 6, 1)
    rng = np.random.default_rng(1)
    rows = []
    for i in range(days + horizon):
        d = start + dt.timedelta(days=i)
        promo = int(i % 8 < 2)
        value = 500 + 2 * i + 40 * (d.weekday() >= 5) + effect * promo + rng.normal(0, 3)
        rows.append(("s", d, float(value) if i < days else None, promo, 0, 0))
    frame = spark.createDataFrame(rows, "series string, date date, value double, promo int, advert int, fall int")
    return frame, start + dt.timedelta(days=days)


def test_components_add_up_and_event_effect_is_recovered(spark):
    frame, as_of = event_frame(spark)
    parts = FC.forecast_components(frame, as_of).collect()
    assert len(parts) == 14
    for r in parts:
        assert abs(r.trend + r.seasonal + r.regression - r.yhat) < 1e-6 * max(1.0, abs(r.yhat))
    coefs = {r.regressor: r.coefficient
             for r in FC.regression_coefficients(FC.views_forecast_models(frame, as_of)).collect()}
    assert set(coefs) == set(FC.REGRESSORS)
    assert 0.85 * 150 < coefs["promo"] < 1.1 * 150
    assert abs(coefs["advert"]) < 1e-6 and abs(coefs["fall"]) < 1e-6


def smape(y, p):
    keep = ~((y == 0) & (p == 0))
    return float(np.mean(2 * np.abs(p - y)[keep] / (np.abs(p) + np.abs(y))[keep]))


def test_backtest_scores_match_a_direct_computation(spark):
    frame, _ = series_frame(spark, days=60)
    inputs = frame.drop("truth")
    splits = FC.backtest_splits(inputs, min_train=30, step=1, horizon=14)
    preds = FC.backtest_predictions(inputs, splits).toPandas()
    got = {(r.series, r.window): r for r in FC.forecast_backtest(inputs, min_train=30, horizon=14).collect()}
    values = inputs.where("value IS NOT NULL").toPandas().sort_values("date")
    for window in ("expanding", "rolling"):
        sub = preds[preds["window"] == window]
        y, p = sub["y"].to_numpy(), sub["p"].to_numpy()
        r = got[("s", window)]
        assert r.folds == 60 - 30 - 14 + 1
        assert abs(r.smape - smape(y, p)) < 1e-9
        assert abs(r.wmape - np.abs(p - y).sum() / np.abs(y).sum()) < 1e-9
        assert abs(r.mae - np.abs(p - y).mean()) < 1e-6
        assert abs(r.mse - ((p - y) ** 2).mean()) < 1e-3
        train = splits.where(f"window = '{window}' AND role = 'train'").toPandas()
        scales = []
        for _, dates in train.groupby("fold")["date"]:
            v = values[values["date"].isin(set(dates))]["value"].to_numpy()
            scales.append(np.mean(np.diff(v) ** 2))
        assert abs(r.rmsse - np.sqrt(((p - y) ** 2).mean() / np.mean(scales))) < 1e-6

    # One fold refitted directly with the kernel gives the same point forecasts.
    fold = splits.where("window = 'expanding' AND fold = 3").toPandas()
    train_dates = set(fold[fold["role"] == "train"]["date"])
    test_dates = sorted(fold[fold["role"] == "test"]["date"])
    tr = values[values["date"].isin(train_dates)]
    dow = pd.to_datetime(tr["date"]).dt.weekday.to_numpy()
    fdow = pd.to_datetime(pd.Series(test_dates)).dt.weekday.to_numpy()
    direct = FC.fit_predict(tr["value"].to_numpy(float), dow, np.zeros((len(tr), 3)), fdow,
                            np.zeros((len(test_dates), 3)), FC.DEFAULT_DAMPING, seed=0)
    spark_fold = preds[(preds["window"] == "expanding") & (preds["fold"] == 3)].sort_values("date")
    assert list(spark_fold["date"]) == test_dates
    assert np.allclose(spark_fold["p"].to_numpy(), direct["yhat"], rtol=1e-9)


def test_tuning_marks_the_lowest_error_and_agrees_with_the_backtest(spark):
    frame, _ = series_frame(spark, days=60)
    inputs = frame.drop("truth")
    tuned = FC.tune_damping(inputs, grid=[0.2, 0.8], min_train=30, horizon=14).collect()
    assert len(tuned) == 2 and sum(r.best for r in tuned) == 1
    best = [r for r in tuned if r.best][0]
    assert best.smape == min(r.smape for r in tuned)
    at_default = [r for r in tuned if r.damping == 0.8][0]
    backtest = [r for r in FC.forecast_backtest(inputs, min_train=30, horizon=14, damping=0.8).collect()
                if r.window == "expanding"][0]
    assert at_default.folds == backtest.folds and abs(at_default.smape - backtest.smape) < 1e-9


def test_holdout_covers_every_later_known_day(spark):
    frame, _ = series_frame(spark, days=60)
    inputs = frame.drop("truth")
    cutoff = dt.date(2026, 7, 15)
    out = FC.holdout_forecast(inputs, cutoff=cutoff).toPandas().sort_values("date")
    known = inputs.where("value IS NOT NULL").toPandas().sort_values("date")
    later = known[known["date"] >= cutoff]
    assert list(out["date"]) == list(later["date"])
    assert np.allclose(out["actual"].to_numpy(), later["value"].to_numpy())
    assert (out["lower"] <= out["yhat"]).all() and (out["yhat"] <= out["upper"]).all()


def naive(known, horizon=14):
    return np.tile(known[-7:], 2)[:horizon]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_keep_close_to_repeating_the_last_week(spark, data_root, scale):
    """With 14 known days held back, no series errs by more than 1.2 times the error of repeating the week before."""
    tables = os.path.join(data_root, scale)
    inputs, as_of = FC._inputs(spark, tables)
    cutoff = as_of - dt.timedelta(days=14)
    for series, rows in FC.holdout_forecast(inputs, cutoff).toPandas().sort_values("date").groupby("series"):
        known = inputs.where((F.col("series") == series) & (F.col("date") < cutoff)).orderBy("date").toPandas()["value"].to_numpy()
        actual = rows["actual"].to_numpy()
        assert smape(actual, rows["yhat"].to_numpy()) <= 1.2 * smape(actual, naive(known)), series

    feed = read_table(spark, tables, "feed_actions")
    frame = FC.segment_series(feed, as_of).toPandas()
    models = FC.segment_forecast_models(FC.segment_series(feed, cutoff), cutoff)
    predicted = {key: rows.sort_values("date")["yhat"].to_numpy() for key, rows in FC.segment_forecast(models).toPandas().groupby(FC.SEGMENT_KEYS)}
    errors = []
    for key, rows in frame.groupby(FC.SEGMENT_KEYS):
        values = rows.sort_values("date").set_index("date")["value"].dropna()
        known, actual = values[values.index < cutoff].to_numpy(), values[values.index >= cutoff].to_numpy()
        if len(known) >= 60 and known.mean() >= 5:
            errors.append((smape(actual, predicted[key]), smape(actual, naive(known))))
    ours, repeated = np.mean(errors, axis=0)
    assert ours <= 1.2 * repeated


def test_every_segment_gets_a_forecast_however_short(spark):
    day = dt.datetime(2026, 9, 1, 9)
    rows = [(u, "view", day + dt.timedelta(days=d), "iOS", "A") for u in range(3) for d in range(20)]
    rows += [(9, "like", day + dt.timedelta(days=19), None, "B"), (9, "like", day + dt.timedelta(days=19), "", "B")]
    feed = spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz, os string, country string")
    as_of = dt.date(2026, 9, 21)
    inputs = FC.segment_series(feed, as_of)
    got = FC.segment_forecast(FC.segment_forecast_models(inputs, as_of)).toPandas()
    assert {(d, v) for d, v in zip(got["dimension"], got["dimension_value"])} == {("os", "iOS"), ("os", ""), ("country", "A"), ("country", "B")}
    assert len(got) == 4 * 3 * 14 and not got.isna().any().any()
    assert ((got["lower"] <= got["yhat"]) & (got["yhat"] <= got["upper"]) & (got["lower"] >= 0)).all()
    steady = got[(got["dimension_value"] == "iOS") & (got["series"] == "dau")]
    assert np.allclose(steady["yhat"], 3, rtol=0.02)
