"""Small helpers shared by the jobs: date windows and defaults taken from data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_date_value(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def to_ts_value(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal (compares with ``timestamp_ntz`` columns and is pushed down)."""
    return F.lit(to_ts_value(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(to_date_value(value)).cast("date")


def between_dates(df: DataFrame, ts_col: str, start=None, end=None) -> DataFrame:
    """Rows whose timestamp falls on the dates ``start`` .. ``end`` inclusive.

    Written as a half-open range on the raw timestamp so the bound reaches the
    Parquet scan as a pushed filter.
    """
    if start is not None:
        df = df.where(F.col(ts_col) >= ts_lit(to_date_value(start)))
    if end is not None:
        df = df.where(F.col(ts_col) < ts_lit(to_date_value(end) + dt.timedelta(days=1)))
    return df


def before(df: DataFrame, ts_col: str, as_of=None) -> DataFrame:
    """Rows strictly before the start of ``as_of`` (a date) or before ``as_of`` (a timestamp)."""
    if as_of is None:
        return df
    return df.where(F.col(ts_col) < ts_lit(as_of))


def date_span(*frames_and_cols) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest calendar dates over (DataFrame, timestamp column) pairs, in one Spark job.

    Each table reduces to one row of (min, max); the rows are joined so the
    scans run as one job.  Dates are taken after the aggregates, not per row.
    """
    parts = [df.agg(F.to_date(F.min(F.col(col))).alias(f"_lo{i}"), F.to_date(F.max(F.col(col))).alias(f"_hi{i}"))
             for i, (df, col) in enumerate(frames_and_cols)]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)
    values = row.first()
    lows = [values[f"_lo{i}"] for i in range(len(parts)) if values[f"_lo{i}"] is not None]
    highs = [values[f"_hi{i}"] for i in range(len(parts)) if values[f"_hi{i}"] is not None]
    return (min(lows) if lows else None), (max(highs) if highs else None)


def last_date(*frames_and_cols) -> dt.date | None:
    """Latest calendar date over (DataFrame, timestamp column) pairs."""
    return date_span(*frames_and_cols)[1]


def day_after_last(*frames_and_cols) -> dt.date | None:
    last = last_date(*frames_and_cols)
    return None if last is None else last + dt.timedelta(days=1)


def by_segment(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row once for every dimension it has a value of, as (``dimension``, ``dimension_value``); a null value is no segment."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions])
    return df.select("*", F.inline(pairs)).where(F.col("dimension_value").isNotNull())


def stack(df: DataFrame, keys: list[str], columns: list[str], name: str = "metric",
          value: str = "value", cast: str = "double") -> DataFrame:
    """Wide to long: one row per key and listed column, values cast to one type."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in columns]
    return df.select(*keys, F.inline(F.array(*entries)))
