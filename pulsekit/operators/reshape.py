"""Generic reshaping and ranking operators shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``column`` equals its group's maximum (all ties kept).

    The maxima are one row per group of ``by``; without ``by`` that is one
    row, so it is broadcast.
    """
    by = list(by)
    best = df.groupBy(*by).agg(F.max(column).alias("_best"))
    joined = df.join(best, by, "inner") if by else df.crossJoin(F.broadcast(best))
    return joined.where(F.col(column) == F.col("_best")).drop("_best")


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (), bin_col: str = "bin") -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its overall range, every (group, bin) listed.

    A value falls in bin floor((x - lo) / width) + 1; the maximum goes to the
    last bin; when all values are equal they fall in bin 1.  Returns ``by``,
    bin, lower, upper and ``count``.
    """
    by = list(by)
    rated = df.where(F.col(value).isNotNull())
    rng = rated.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    # The range is one row.
    counts = rated.crossJoin(F.broadcast(rng)).groupBy(*by, b.alias(bin_col)).agg(F.count(F.lit(1)).alias("_n"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias(bin_col))
    if by:
        grid = rated.select(*by).distinct().crossJoin(grid)
    return (grid.crossJoin(F.broadcast(rng)).join(counts, [*by, bin_col], "left")
            .select(*by, bin_col, (F.col("_lo") + (F.col(bin_col) - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col(bin_col) * width).alias("upper"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, largest first, with their share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select(column, "count", (F.col("count") / F.col("_all")).alias("share"))
            .orderBy(F.desc("count"), F.asc(column)))
