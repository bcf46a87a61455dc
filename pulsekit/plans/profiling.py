"""Table profiles on arrival, describe-style numeric summaries and metric correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.ranks import quantiles
from pulsekit.plans.activity import daily_feed_metrics
from pulsekit.plans.common import stack
from pulsekit.sources.tables import read_table

FEED_METRICS = ["dau", "views", "likes", "ctr"]


def table_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: rows, non-NULL rows and distinct non-NULL values.

    ``key_ratio`` (distinct / rows) is given on the first column's row only:
    1.0 means the first column is a key.  One aggregate pass over the table.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("_rows").alias("rows"),
                     F.col(f"_nn{i}").alias("non_null"), F.col(f"_d{i}").alias("distinct_values"),
                     (F.try_divide(F.col(f"_d{i}").cast("double"), F.col("_rows")) if i == 0
                      else F.lit(None).cast("double")).alias("key_ratio"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated, exact) and max per numeric column."""
    long = stack(df, [], list(columns), name="column_name", value="value")
    base = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantiles(long, ["column_name"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return base.join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over rows where both are non-NULL.

    NULL when either side has zero variance or fewer than two rows.  All
    pairs come from one aggregate pass.
    """
    aggs, rows = [], []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
            aggs += [F.covar_samp(xs, ys).alias(f"_c{i}_{j}"), F.stddev_samp(xs).alias(f"_sx{i}_{j}"),
                     F.stddev_samp(ys).alias(f"_sy{i}_{j}")]
            denom = F.col(f"_sx{i}_{j}") * F.col(f"_sy{i}_{j}")
            r = F.when(denom > 0, F.try_divide(F.col(f"_c{i}_{j}"), denom))
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def daily_metric_correlations(feed: DataFrame, as_of=None) -> DataFrame:
    """Pearson correlation of every ordered pair of daily DAU, views, likes and CTR."""
    return correlations(daily_feed_metrics(feed, as_of), FEED_METRICS)


# --------------------------------------------------------------------------- jobs

def table_profile_job(spark: SparkSession, tables_dir: str, table: str = "shop_orders") -> DataFrame:
    return table_profile(read_table(spark, tables_dir, table))


def numeric_summary_job(spark: SparkSession, tables_dir: str, table: str = "order_lines",
                        columns: Sequence[str] = ("price", "freight_value")) -> DataFrame:
    return numeric_summary(read_table(spark, tables_dir, table), columns)


def daily_metric_correlations_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return daily_metric_correlations(read_table(spark, tables_dir, "feed_actions"), as_of)


# --------------------------------------------------------------------------- reference SQL

TABLE_PROFILE_SQL = """
WITH t AS (SELECT * FROM shop_orders)
SELECT * FROM (
  SELECT 'order_id' AS column_name, 1 AS position, count(*) AS rows, count(order_id) AS non_null,
         count(DISTINCT order_id) AS distinct_values, count(DISTINCT order_id) / count(*) AS key_ratio FROM t
  UNION ALL SELECT 'customer_id', 2, count(*), count(customer_id), count(DISTINCT customer_id), NULL FROM t
  UNION ALL SELECT 'order_status', 3, count(*), count(order_status), count(DISTINCT order_status), NULL FROM t
  UNION ALL SELECT 'order_purchase_timestamp', 4, count(*), count(order_purchase_timestamp),
                   count(DISTINCT order_purchase_timestamp), NULL FROM t
  UNION ALL SELECT 'order_approved_at', 5, count(*), count(order_approved_at), count(DISTINCT order_approved_at),
                   NULL FROM t
  UNION ALL SELECT 'order_delivered_carrier_date', 6, count(*), count(order_delivered_carrier_date),
                   count(DISTINCT order_delivered_carrier_date), NULL FROM t
  UNION ALL SELECT 'order_delivered_customer_date', 7, count(*), count(order_delivered_customer_date),
                   count(DISTINCT order_delivered_customer_date), NULL FROM t
  UNION ALL SELECT 'order_estimated_delivery_date', 8, count(*), count(order_estimated_delivery_date),
                   count(DISTINCT order_estimated_delivery_date), NULL FROM t)
"""

NUMERIC_SUMMARY_SQL = """
SELECT 'price' AS column_name, count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std,
       min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75, max(price) AS max FROM order_lines
UNION ALL
SELECT 'freight_value', count(freight_value), avg(freight_value), stddev_samp(freight_value), min(freight_value),
       quantile_cont(freight_value, 0.25), quantile_cont(freight_value, 0.5), quantile_cont(freight_value, 0.75),
       max(freight_value) FROM order_lines
"""

DAILY_METRIC_CORRELATIONS_SQL = """
WITH d AS (SELECT CAST(time AS DATE) AS event_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
                  CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
                  CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes
           FROM feed_actions GROUP BY 1),
     d2 AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM d),
     l AS (SELECT * FROM d2 UNPIVOT INCLUDE NULLS (v FOR m IN (dau, views, likes, ctr)))
SELECT a.m AS x, b.m AS y,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)))) END AS r
FROM l a JOIN l b ON a.event_date = b.event_date AND a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY 1, 2
"""
