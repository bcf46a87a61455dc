"""Per-series daily forecasts: damped local trend, weekly seasonality, event regressors, backtests.

Spark builds the daily series from the events (aggregate, then densify the
calendar) and spreads the fits: every (series, fold, damping) group is one
``applyInPandas`` task holding that series' daily points only, so the number
of series, folds and grid values scales out across executors while each task
stays small.  Each fit returns one model row (parameters, final state and the
predictions as arrays); forecasts, components and coefficients are exploded
from those rows with built-in functions.

The model: y[t] = s[t] + r[t] + z[t], with an effect s for each weekday and r
for each event flag, estimated together by ridge regression over the whole
history, and a damped local trend on the remainder z (level l, slope b damped
by d):

    zhat[t] = l[t-1] + d*b[t-1]
    l[t]    = a*z[t] + (1-a)*zhat[t]
    b[t]    = c*(l[t] - l[t-1]) + (1-c)*d*b[t-1]

Smoothing weights (a, c) come from a deterministic grid that minimises the
one-step squared error; the 90% interval comes from a seeded residual
bootstrap of future paths.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.plans.activity import feed_daily
from pulsekit.plans.common import before, by_segment, date_lit, day_after_last, stack, to_date_value
from pulsekit.functions.dates import event_date
from pulsekit.sources.tables import read_table

# Dated events of the app's calendar used as 0/1 regressors: (first day, last day), inclusive.
DEFAULT_EVENTS = {
    "promo": ("2026-10-15", "2026-10-21"),
    "advert": ("2026-10-14", "2026-10-14"),
    "fall": ("2026-10-24", "2026-10-24"),
}
REGRESSORS = list(DEFAULT_EVENTS)
SEGMENT_KEYS = ["dimension", "dimension_value", "series"]
SEASON = 7
DEFAULT_DAMPING = 0.8
FOLDS_PER_TASK = 10
DEFAULT_CUTOFF = dt.date(2026, 11, 17)

_A_GRID = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7])
_C_GRID = np.array([0.01, 0.05, 0.1, 0.2, 0.4])
_WEEKDAY_RIDGE, _FLAG_RIDGE = 0.5, 0.1
_PATHS = 400


# --------------------------------------------------------------------------- inputs

def event_flags(date_col, events: dict | None = None) -> list:
    events = events or DEFAULT_EVENTS
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [d.between(date_lit(lo), date_lit(hi)).cast("int").alias(name) for name, (lo, hi) in events.items()]


def daily_series(feed: DataFrame, messages: DataFrame, as_of=None) -> DataFrame:
    """Long daily series (series, date, value) of feed DAU, views, likes and message rows before ``as_of``."""
    if as_of is not None:
        cut = F.lit(dt.datetime.combine(to_date_value(as_of), dt.time())).cast("timestamp_ntz")
        feed, messages = feed.where(F.col("time") < cut), messages.where(F.col("time") < cut)
    f = feed_daily(feed).select(
        "event_date", F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value"))
                                         for s in ("dau", "views", "likes")])))
    m = (messages.groupBy(event_date("time").alias("event_date"))
         .agg(F.count(F.lit(1)).cast("double").alias("value")).withColumn("series", F.lit("messages")))
    return f.unionByName(m).withColumnRenamed("event_date", "date")


def forecast_inputs(feed: DataFrame, messages: DataFrame, as_of, periods: int = 14,
                    events: dict | None = None) -> DataFrame:
    """Dense daily series up to ``as_of`` - 1 (missing days are 0), then ``periods`` future dates with NULL value."""
    as_of = to_date_value(as_of)
    values = daily_series(feed, messages, as_of)
    spans = values.groupBy("series").agg(F.min("date").alias("first"))
    last_known = date_lit(as_of - dt.timedelta(days=1))
    # One row per series; the calendar explodes to one row per series and day.
    grid = spans.select("series", F.explode(F.sequence(F.col("first"), date_lit(as_of + dt.timedelta(days=periods - 1))))
                        .alias("date"))
    out = grid.join(values, ["series", "date"], "left").select(
        "series", "date",
        F.when(F.col("date") <= last_known, F.coalesce(F.col("value"), F.lit(0.0))).alias("value"),
        *event_flags("date", events))
    return out


# --------------------------------------------------------------------------- numpy kernel

def _design(dow: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(dow)), np.eye(SEASON)[dow], flags])


def _smooth(z: np.ndarray, d: float, a: np.ndarray, c: np.ndarray):
    """Run the damped trend for every grid point at once; return errors and final states."""
    level, slope = np.full(len(a), z[:SEASON].mean()), np.zeros(len(a))
    errors = np.zeros((len(a), len(z)))
    for t, value in enumerate(z):
        pred = level + d * slope
        errors[:, t] = value - pred
        slope = c * (pred + a * errors[:, t] - level) + (1 - c) * d * slope
        level = pred + a * errors[:, t]
    return errors, level, slope


def fit_predict(y: np.ndarray, dow: np.ndarray, flags: np.ndarray, future_dow: np.ndarray,
                future_flags: np.ndarray, damping: float, seed: int) -> dict:
    """Fit one series of at least one day and predict the given future steps (consecutive days after the last point)."""
    n, h = len(y), len(future_dow)
    scale = float(np.mean(np.abs(y))) or 1.0
    known, ahead = _design(dow, flags), _design(future_dow, future_flags)
    penalty = np.diag([1e-6] + [_WEEKDAY_RIDGE] * SEASON + [_FLAG_RIDGE] * flags.shape[1])
    coef = np.linalg.solve(known.T @ known + penalty, known.T @ (y / scale))
    a, c = (grid.ravel() for grid in np.meshgrid(_A_GRID, _C_GRID, indexing="ij"))
    errors, level, slope = _smooth(y / scale - known @ coef, damping, a, c)
    resid = errors[:, min(SEASON, n - 1):]
    best = int(np.argmin((resid ** 2).sum(axis=1)))
    resid = resid[best]

    # Seeded residual bootstrap of whole future paths.
    shocks = np.random.default_rng(seed).choice(resid, size=(_PATHS, h))
    paths, lvl, slp = np.zeros((_PATHS, h)), np.full(_PATHS, level[best]), np.full(_PATHS, slope[best])
    for k in range(h):
        pred = lvl + damping * slp
        paths[:, k] = pred + shocks[:, k]
        slp = c[best] * (pred + a[best] * shocks[:, k] - lvl) + (1 - c[best]) * damping * slp
        lvl = pred + a[best] * shocks[:, k]
    # without shocks the slope only fades, whatever the smoothing weights
    trend = level[best] + slope[best] * np.cumsum(damping ** np.arange(1, h + 1))
    seasonal, regression = ahead[:, 1:SEASON + 1] @ coef[1:SEASON + 1], ahead[:, SEASON + 1:] @ coef[SEASON + 1:]
    steady = coef[0] + seasonal + regression
    yhat = trend + steady
    lower = np.minimum(np.quantile(paths, 0.05, axis=0) + steady, yhat)
    upper = np.maximum(np.quantile(paths, 0.95, axis=0) + steady, yhat)
    return {
        "alpha": float(a[best]), "beta": float(c[best]), "sigma": float(np.sqrt(np.mean(resid ** 2))) * scale,
        "intercept": float(coef[0] * scale), "season": [float(v * scale) for v in coef[1:SEASON + 1]],
        "coefficients": [float(v * scale) for v in coef[SEASON + 1:]],
        "level": float(level[best] * scale), "slope": float(slope[best] * scale),
        "yhat": yhat * scale, "lower": lower * scale, "upper": upper * scale,
        "trend": (coef[0] + trend) * scale, "seasonal": seasonal * scale, "regression": regression * scale,
    }


MODEL_SCHEMA = T.StructType([
    T.StructField("damping", T.DoubleType()), T.StructField("n_train", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()), T.StructField("beta", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("level", T.DoubleType()),
    T.StructField("slope", T.DoubleType()), T.StructField("season", T.ArrayType(T.DoubleType())),
    T.StructField("dates", T.ArrayType(T.DateType())), T.StructField("yhat", T.ArrayType(T.DoubleType())),
    T.StructField("lower", T.ArrayType(T.DoubleType())), T.StructField("upper", T.ArrayType(T.DoubleType())),
    T.StructField("trend", T.ArrayType(T.DoubleType())), T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("regression", T.ArrayType(T.DoubleType())),
])


def fit_models(frame: DataFrame, keys: Sequence[str], damping_col: str | None = None,
               damping: float = DEFAULT_DAMPING, regressors: Sequence[str] = REGRESSORS,
               tasks: Sequence[str] | None = None) -> DataFrame:
    """One fitted-model row per group of ``keys`` (and ``damping_col`` when given).

    ``frame`` has ``keys``, ``date``, ``value``, the regressor flags and
    ``is_train``; rows with ``is_train`` and a value are fitted, the others
    are predicted (they must be the days following the training days).

    Every group is a task of its own unless ``tasks`` names the columns that key
    the tasks; each task then fits its remaining key groups (such as a block of
    backtest folds) in turn, which keeps per-task overhead low.
    """
    keys = list(keys)
    outer = list(tasks or keys) + ([damping_col] if damping_col else [])
    inner = [k for k in keys if k not in outer]
    group_keys = keys + ([damping_col] if damping_col else [])
    key_fields = [frame.schema[k] for k in group_keys]
    schema = T.StructType(key_fields + [f for f in MODEL_SCHEMA.fields if f.name != "damping" or not damping_col])
    names = [f.name for f in schema.fields]
    regs = list(regressors)

    def fit_one(dates, values, is_train, weekday, flags, key_vals: dict, d: float) -> dict | None:
        train = is_train & ~np.isnan(values)
        future = ~is_train
        if not train.any():
            return None
        seed = int(hashlib.md5(repr(sorted((k, str(v)) for k, v in key_vals.items())).encode()).hexdigest()[:8], 16)
        res = fit_predict(values[train], weekday[train], flags[train], weekday[future], flags[future], d, seed)
        row = dict(key_vals)
        row.update({"n_train": int(train.sum()), "dates": list(dates[future])})
        if not damping_col:
            row["damping"] = d
        for name in ("alpha", "beta", "sigma", "intercept", "coefficients", "level", "slope", "season"):
            row[name] = res[name]
        for name in ("yhat", "lower", "upper", "trend", "seasonal", "regression"):
            row[name] = [float(v) for v in res[name]]
        return row

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        base = {k: pdf[k].iloc[0] for k in outer if k in group_keys}
        d = float(pdf[damping_col].iloc[0]) if damping_col else damping
        # Sort once by the inner keys and date, then fit each contiguous block.
        pdf = pdf.sort_values(inner + ["date"], kind="stable").reset_index(drop=True)
        dates = pdf["date"].to_numpy()
        values = pdf["value"].to_numpy(float)
        is_train = pdf["is_train"].to_numpy(bool)
        weekday = pd.to_datetime(pdf["date"]).dt.weekday.to_numpy()
        flags = pdf[regs].to_numpy(float).reshape(len(pdf), len(regs))
        if inner:
            key_arr = pdf[inner].to_numpy()
            change = np.ones(len(pdf), dtype=bool)
            change[1:] = (key_arr[1:] != key_arr[:-1]).any(axis=1)
            starts = np.flatnonzero(change)
        else:
            starts = np.array([0])
        bounds = list(starts) + [len(pdf)]
        rows = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            key_vals = dict(base, **{k: pdf[k].iloc[lo] for k in inner})
            row = fit_one(dates[lo:hi], values[lo:hi], is_train[lo:hi], weekday[lo:hi], flags[lo:hi], key_vals, d)
            if row is not None:
                rows.append(row)
        return pd.DataFrame(rows, columns=names)

    cols = list(dict.fromkeys(group_keys + outer + ["date", "value", "is_train", *regs]))
    # Fits are heavy on CPU and light on data: an explicit hash partitioning
    # keeps one task per group slot instead of letting the adaptive planner
    # coalesce the few megabytes of input into a single task.
    spark = frame.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (frame.select(*cols).repartition(slots, *outer)
            .groupBy(*outer).applyInPandas(fit, schema=schema))


def explode_predictions(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., date, yhat, lower, upper, trend, seasonal, regression) from model rows."""
    zipped = F.arrays_zip("dates", "yhat", "lower", "upper", "trend", "seasonal", "regression")
    return models.select(*keys, F.inline(zipped)).withColumnRenamed("dates", "date")


# --------------------------------------------------------------------------- forecasts

def _with_train_flag(inputs: DataFrame, cutoff) -> DataFrame:
    return inputs.withColumn("is_train", F.col("date") < date_lit(cutoff))


def views_forecast_models(inputs: DataFrame, as_of, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One fitted-model row per series, trained on dates before ``as_of``, predicting the rest of ``inputs``."""
    return fit_models(_with_train_flag(inputs, to_date_value(as_of)), ["series"], damping=damping)


def views_forecast(inputs: DataFrame, as_of, damping: float = DEFAULT_DAMPING) -> DataFrame:
    preds = explode_predictions(views_forecast_models(inputs, as_of, damping), ["series"])
    return preds.select("series", "date", "yhat", "lower", "upper")


def segment_series(feed: DataFrame, as_of, periods: int = 14, dimensions: Sequence[str] = ("os", "country"), events: dict | None = None) -> DataFrame:
    """``forecast_inputs`` of feed DAU, views and likes for every value of each dimension, from that value's rows alone.

    Users are first reduced to one row per day and value, so a hot segment is
    counted by many tasks.  A null value is no segment.
    """
    as_of = to_date_value(as_of)
    keys = ["dimension", "dimension_value"]
    rows = by_segment(before(feed, "time", as_of), dimensions).select(*keys, event_date("time").alias("date"), "user_id", "action")
    per_user = rows.groupBy(*keys, "date", "user_id").agg(F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
    daily = per_user.groupBy(*keys, "date").agg(F.count("user_id").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    grid = daily.groupBy(*keys).agg(F.min("date").alias("first")).select(
        *keys, F.explode(F.sequence("first", date_lit(as_of + dt.timedelta(days=periods - 1)))).alias("date"))
    filled = stack(grid.join(daily, [*keys, "date"], "left").na.fill(0), [*keys, "date"], ["dau", "views", "likes"], name="series")
    return filled.select(*keys, "series", "date", F.when(F.col("date") < date_lit(as_of), F.col("value")).alias("value"), *event_flags("date", events))


def segment_forecast_models(inputs: DataFrame, as_of, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One fitted-model row per segment and series, however short its history."""
    return fit_models(_with_train_flag(inputs, to_date_value(as_of)), SEGMENT_KEYS, damping=damping)


def segment_forecast(models: DataFrame) -> DataFrame:
    """The forecasts of the fitted segments; counts don't fall below 0."""
    return explode_predictions(models, SEGMENT_KEYS).select(*SEGMENT_KEYS, "date", *[F.greatest(c, F.lit(0.0)).alias(c) for c in ("yhat", "lower", "upper")])


def forecast_components(inputs: DataFrame, as_of, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Trend, seasonal and regression parts of each series' forecast, beside the point forecast."""
    preds = explode_predictions(views_forecast_models(inputs, as_of, damping), ["series"])
    return preds.select("series", "date", "trend", "seasonal", "regression", "yhat")


def regression_coefficients(models: DataFrame, regressors: Sequence[str] = REGRESSORS) -> DataFrame:
    """The fitted coefficient of each event regressor, per series."""
    names = F.array(*[F.lit(r) for r in regressors])
    return models.select("series", F.inline(F.arrays_zip(names.alias("regressor"),
                                                         F.col("coefficients").alias("coefficient"))))


# --------------------------------------------------------------------------- backtests

def backtest_splits(inputs: DataFrame, min_train: int = 30, step: int = 1, horizon: int = 14,
                    windows: Sequence[str] = ("expanding", "rolling")) -> DataFrame:
    """(series, window, fold, date, role) for every fold a dated value belongs to.

    Values are numbered 1..n per series by date (one row per day, so the
    series window is bounded by the calendar); each row is exploded into the
    folds it trains or tests.
    """
    known = inputs.where(F.col("value").isNotNull()).select("series", "date")
    w = Window.partitionBy("series").orderBy("date")
    pos = known.select("series", "date", F.row_number().over(w).alias("p"),
                       F.count(F.lit(1)).over(Window.partitionBy("series")).alias("n"))
    last_fold = F.floor((F.col("n") - horizon - min_train) / step)
    p = F.col("p")
    test_lo = F.greatest(F.ceil((p - horizon - min_train) / step), F.lit(0))
    test_hi = F.least(F.floor((p - 1 - min_train) / step), last_fold)
    parts = []
    for window in windows:
        train_lo = F.greatest(F.ceil((p - min_train) / step), F.lit(0))
        train_hi = last_fold if window == "expanding" else F.least(F.floor((p - 1) / step), last_fold)
        for role, lo, hi in (("train", train_lo, train_hi), ("test", test_lo, test_hi)):
            parts.append(pos.where(lo <= hi).select(
                "series", F.lit(window).alias("window"),
                F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("fold"), "date", F.lit(role).alias("role")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("series", "window", F.col("fold").cast("int").alias("fold"), "date", "role")


def backtest_predictions(inputs: DataFrame, splits: DataFrame, dampings: Sequence[float] | None = None,
                         damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Refit every (series, window, fold[, damping]) and return (keys..., date, y, p)."""
    framed = (splits.join(inputs, ["series", "date"], "inner")
              .withColumn("is_train", F.col("role") == "train").withColumn("_block", F.floor(F.col("fold") / FOLDS_PER_TASK)))
    keys, tasks = ["series", "window", "fold"], ["series", "window", "_block"]
    if dampings is not None:
        grid = inputs.sparkSession.createDataFrame([(float(d),) for d in dampings], "damping double")
        # The grid is a handful of values.
        framed = framed.crossJoin(F.broadcast(grid))
        models = fit_models(framed, keys, damping_col="damping", tasks=tasks)
        keys = keys + ["damping"]
    else:
        models = fit_models(framed, keys, damping=damping, tasks=tasks)
    preds = explode_predictions(models, keys).select(*keys, "date", F.col("yhat").alias("p"))
    actual = framed.where(~F.col("is_train")).select(*keys, "date", F.col("value").alias("y"))
    return preds.join(actual, [*keys, "date"], "inner")


def _scale(inputs: DataFrame, splits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean squared one-step change of each fold's training values, averaged over folds."""
    train = splits.where(F.col("role") == "train").join(inputs, ["series", "date"], "inner")
    w = Window.partitionBy("series", "window", "fold").orderBy("date")
    diffs = train.select("series", "window", "fold", (F.col("value") - F.lag("value").over(w)).alias("d"))
    per_fold = diffs.groupBy("series", "window", "fold").agg(F.avg(F.col("d") * F.col("d")).alias("s"))
    return per_fold.groupBy(*keys).agg(F.avg("s").alias("scale"))


def score_predictions(preds: DataFrame, keys: Sequence[str]) -> DataFrame:
    y, p = F.col("y"), F.col("p")
    both_zero = (y == 0) & (p == 0)
    return preds.groupBy(*keys).agg(
        F.count_distinct("fold").cast("int").alias("folds"),
        F.avg(F.when(~both_zero, 2 * F.abs(p - y) / (F.abs(p) + F.abs(y)))).alias("smape"),
        F.try_divide(F.sum(F.abs(p - y)), F.sum(F.abs(y))).alias("wmape"),
        F.avg(F.when(y != 0, F.abs(p - y) / F.abs(y))).alias("mape"),
        F.avg((p - y) * (p - y)).alias("mse"), F.avg(F.abs(p - y)).alias("mae"))


def forecast_backtest(inputs: DataFrame, min_train: int = 30, step: int = 1, horizon: int = 14,
                      damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Pooled sMAPE, WMAPE, MAPE, MSE, MAE and RMSSE of refits on every fold, per series and window."""
    splits = backtest_splits(inputs, min_train, step, horizon)
    scores = score_predictions(backtest_predictions(inputs, splits, damping=damping), ["series", "window"])
    scale = _scale(inputs, splits, ["series", "window"])
    return (scores.join(scale, ["series", "window"], "left")
            .select("series", "window", "folds", "smape", "wmape", "mape", "mse", "mae",
                    F.sqrt(F.try_divide(F.col("mse"), F.col("scale"))).alias("rmsse")))


DAMPING_GRID = [round(0.1 * i, 1) for i in range(1, 10)]


def tune_damping(inputs: DataFrame, grid: Sequence[float] = DAMPING_GRID, min_train: int = 30, step: int = 1,
                 horizon: int = 14) -> DataFrame:
    """Expanding-window sMAPE per (series, damping), all fits in one job; ``best`` marks the lowest."""
    splits = backtest_splits(inputs, min_train, step, horizon, windows=("expanding",))
    scores = score_predictions(backtest_predictions(inputs, splits, dampings=grid), ["series", "damping"])
    # (series, damping) rows: nine per series.
    w = Window.partitionBy("series").orderBy(F.col("smape").asc_nulls_last(), F.col("damping").asc())
    return scores.select("series", "damping", "folds", "smape", (F.row_number().over(w) == 1).alias("best"))


def holdout_forecast(inputs: DataFrame, cutoff=DEFAULT_CUTOFF, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Fit before ``cutoff``; predictions beside actual values for every later date with a value."""
    cutoff = to_date_value(cutoff)
    known = inputs.where(F.col("value").isNotNull())
    models = fit_models(_with_train_flag(known, cutoff), ["series"], damping=damping)
    preds = explode_predictions(models, ["series"])
    return (preds.join(known.select("series", "date", F.col("value").alias("actual")), ["series", "date"], "inner")
            .select("series", "date", "actual", "yhat", "lower", "upper"))


# --------------------------------------------------------------------------- jobs

def _inputs(spark, tables_dir, as_of=None, periods=14):
    """The daily series, written once: every fit, split and score of a job reads the same small table."""
    from pulsekit.session import materialize
    feed, messages = read_table(spark, tables_dir, "feed_actions"), read_table(spark, tables_dir, "message_actions")
    as_of = to_date_value(as_of) or day_after_last((feed, "time"), (messages, "time"))
    return materialize(forecast_inputs(feed, messages, as_of, periods)), as_of


def forecast_inputs_job(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 14) -> DataFrame:
    return _inputs(spark, tables_dir, as_of, periods)[0]


def views_forecast_job(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 14,
                       out_path: str | None = None) -> DataFrame:
    """Fit every series in parallel, store one model row per series, return the forecasts."""
    from pulsekit.session import output_dir
    inputs, as_of = _inputs(spark, tables_dir, as_of, periods)
    out_path = out_path or output_dir(spark, tables_dir, f"models/views_forecast/{as_of:%Y%m%d}")
    views_forecast_models(inputs, as_of).write.mode("overwrite").parquet(out_path)
    models = spark.read.parquet(out_path)
    return explode_predictions(models, ["series"]).select("series", "date", "yhat", "lower", "upper")


def segment_forecast_job(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 14, out_path: str | None = None) -> DataFrame:
    """Forecast every os and country, storing one model row per segment and series."""
    from pulsekit.session import materialize, output_dir
    feed = read_table(spark, tables_dir, "feed_actions")
    as_of = to_date_value(as_of) or day_after_last((feed, "time"))
    out_path = out_path or output_dir(spark, tables_dir, f"models/segment_forecast/{as_of:%Y%m%d}")
    segment_forecast_models(materialize(segment_series(feed, as_of, periods)), as_of).write.mode("overwrite").parquet(out_path)
    return segment_forecast(spark.read.parquet(out_path))


def forecast_components_job(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 14) -> DataFrame:
    inputs, as_of = _inputs(spark, tables_dir, as_of, periods)
    return forecast_components(inputs, as_of)


def regression_coefficients_job(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 14) -> DataFrame:
    inputs, as_of = _inputs(spark, tables_dir, as_of, periods)
    return regression_coefficients(views_forecast_models(inputs, as_of))


def backtest_splits_job(spark: SparkSession, tables_dir: str, min_train: int = 30, step: int = 1,
                        horizon: int = 14) -> DataFrame:
    return backtest_splits(_inputs(spark, tables_dir)[0], min_train, step, horizon)


def forecast_backtest_job(spark: SparkSession, tables_dir: str, min_train: int = 30, step: int = 1,
                          horizon: int = 14) -> DataFrame:
    return forecast_backtest(_inputs(spark, tables_dir)[0], min_train, step, horizon)


def tune_damping_job(spark: SparkSession, tables_dir: str, min_train: int = 30, step: int = 1,
                     horizon: int = 14) -> DataFrame:
    return tune_damping(_inputs(spark, tables_dir)[0], DAMPING_GRID, min_train, step, horizon)


def holdout_forecast_job(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return holdout_forecast(_inputs(spark, tables_dir)[0], cutoff)


# --------------------------------------------------------------------------- reference SQL
# Each constant states, for the default parameters of the matching job, what
# the job returns; the tests run it on DuckDB over the same tables.

FORECAST_INPUTS_SQL = """
WITH p AS (SELECT greatest((SELECT CAST(max(time) AS DATE) FROM feed_actions),
                           (SELECT CAST(max(time) AS DATE) FROM message_actions)) + 1 AS as_of),
     f AS (SELECT CAST(time AS DATE) AS date, CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
                  CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
                  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes
           FROM feed_actions WHERE CAST(time AS DATE) < (SELECT as_of FROM p) GROUP BY 1),
     v AS (SELECT date, series, value FROM f UNPIVOT (value FOR series IN (dau, views, likes))
           UNION ALL
           SELECT CAST(time AS DATE), 'messages', CAST(count(*) AS DOUBLE) FROM message_actions
           WHERE CAST(time AS DATE) < (SELECT as_of FROM p) GROUP BY 1),
     s AS (SELECT series, min(date) AS first FROM v GROUP BY 1),
     g AS (SELECT series, CAST(unnest(generate_series(CAST(first AS TIMESTAMP),
                                                      CAST((SELECT as_of FROM p) + 13 AS TIMESTAMP),
                                                      INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT g.series, g.date,
       CASE WHEN g.date < (SELECT as_of FROM p) THEN coalesce(v.value, 0.0) END AS value,
       CAST(g.date BETWEEN DATE '2026-10-15' AND DATE '2026-10-21' AS INTEGER) AS promo,
       CAST(g.date = DATE '2026-10-14' AS INTEGER) AS advert,
       CAST(g.date = DATE '2026-10-24' AS INTEGER) AS fall
FROM g LEFT JOIN v ON v.series = g.series AND v.date = g.date
"""

BACKTEST_SPLITS_SQL = f"""
WITH i AS (SELECT series, date FROM ({FORECAST_INPUTS_SQL}) WHERE value IS NOT NULL),
     pos AS (SELECT series, date, row_number() OVER (PARTITION BY series ORDER BY date) AS p,
                    count(*) OVER (PARTITION BY series) AS n FROM i),
     k AS (SELECT DISTINCT series, n FROM pos),
     folds AS (SELECT series, CAST(unnest(range(0, n - 14 - 30 + 1)) AS INTEGER) AS fold FROM k WHERE n >= 44)
SELECT pos.series, w.wname AS "window", folds.fold, pos.date,
       CASE WHEN pos.p > 30 + folds.fold THEN 'test' ELSE 'train' END AS role
FROM pos JOIN folds USING (series)
     CROSS JOIN (VALUES ('expanding'), ('rolling')) w(wname)
WHERE pos.p <= 30 + folds.fold + 14
  AND (w.wname = 'expanding' OR pos.p > folds.fold)
"""
