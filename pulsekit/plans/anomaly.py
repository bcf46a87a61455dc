"""Fifteen-minute slot metrics and interquartile anomaly alerts.

Events are first aggregated to one row per slot (96 a day whatever the event
volume); the band windows then run per metric over slot rows only, so their
size grows with the time span scored, never with the number of events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.dates import slot_start
from pulsekit.plans.common import by_segment, stack, to_ts_value, ts_lit
from pulsekit.session import output_dir
from pulsekit.sources.tables import read_table

SLOT_METRICS = ["users_feed", "views", "likes", "ctr", "users_message", "messages_sent"]
SLOT_COLUMNS = ["ts", "users_feed", "views", "likes", "ctr", "users_message", "messages_sent", "date", "hm"]
ALERT_COLUMNS = ["metric", "ts", "current", "previous", "drop_pct", "up", "low"]


def finish_slots(feed_slots: DataFrame, message_slots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join per-slot feed and message counters and add CTR in percent, date and 'HH:mm'."""
    return (feed_slots.join(message_slots, [*by, "ts"], "left")
            .select(*by, "ts", "users_feed", "views", "likes",
                    F.bround(F.try_divide(F.col("likes") * 100.0, F.col("views")), 2).alias("ctr"),
                    F.coalesce(F.col("users_message"), F.lit(0)).cast("long").alias("users_message"),
                    F.coalesce(F.col("messages_sent"), F.lit(0)).cast("long").alias("messages_sent"),
                    F.to_date("ts").alias("date"), F.date_format("ts", "HH:mm").alias("hm")))


def slot_table(feed: DataFrame, messages: DataFrame, minutes: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """Slot metrics for every slot with feed rows in the given inputs, within each group of ``by``."""
    f = (feed.select(*by, slot_start("time", minutes).alias("ts"), "user_id", "action")
         .groupBy(*by, "ts").agg(F.count_distinct("user_id").alias("users_feed"),
                            F.count_if(F.col("action") == "view").alias("views"),
                            F.count_if(F.col("action") == "like").alias("likes")))
    m = (messages.select(*by, slot_start("time", minutes).alias("ts"), "user_id")
         .groupBy(*by, "ts").agg(F.count_distinct("user_id").alias("users_message"),
                            F.count(F.lit(1)).alias("messages_sent")))
    return finish_slots(f, m, by)


def slot_window(as_of, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """[midnight of the day before ``as_of``, start of the slot containing ``as_of``)."""
    as_of = to_ts_value(as_of)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())
    since_midnight = as_of - dt.datetime.combine(as_of.date(), dt.time())
    step = dt.timedelta(minutes=minutes)
    end = dt.datetime.combine(as_of.date(), dt.time()) + (since_midnight // step) * step
    return start, end


def slot_metrics(feed: DataFrame, messages: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Slots from the start of yesterday up to the last closed slot before ``as_of``."""
    start, end = slot_window(as_of, minutes)

    def cut(df):
        return df.where((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))

    return slot_table(cut(feed), cut(messages), minutes)


def iqr_bands(slots: DataFrame, a: float = 6.0, n: int = 4, centered: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Bands per (metric, ts): quartiles of the previous ``n`` rows widened by ``a`` IQRs, then smoothed.

    The raw band is NULL until ``n`` previous values exist.  Smoothing is the
    mean over rows -(n//2) .. (n-1)//2 when ``centered`` (one row ahead at
    n = 4), or over rows -(n//2) .. 0, which is what the newest row sees.
    """
    long = stack(slots, [*by, "ts"], SLOT_METRICS)
    w = Window.partitionBy(*by, "metric").orderBy("ts")
    prev = w.rowsBetween(-n, -1)
    q25 = F.percentile("value", 0.25).over(prev)
    q75 = F.percentile("value", 0.75).over(prev)
    full = F.count("value").over(prev) == n
    banded = long.select(*by, "metric", "ts", "value", F.lag("value").over(w).alias("previous"),
                         F.when(full, q75 + a * (q75 - q25)).alias("raw_up"),
                         F.when(full, q25 - a * (q75 - q25)).alias("raw_low"))
    smooth = w.rowsBetween(-(n // 2), (n - 1) // 2 if centered else 0)
    return banded.select(*by, "metric", "ts", "value", "previous", F.avg("raw_up").over(smooth).alias("up"),
                         F.avg("raw_low").over(smooth).alias("low"))


def alerts_from_bands(bands: DataFrame, by: Sequence[str] = (), margin: float = 0.0) -> DataFrame:
    """Rows whose value lies outside a non-NULL band by more than ``margin``, with the fall relative to the previous row."""
    outside = (F.col("value") > F.col("up") + margin) | (F.col("value") < F.col("low") - margin)
    drop = F.when(F.col("previous") != 0,
                  F.bround(F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("value"), F.col("previous"))), 2))
    return bands.where(outside).select(*by, "metric", "ts", F.col("value").alias("current"), "previous",
                                       drop.alias("drop_pct"), "up", "low")


def anomaly_replay(slots: DataFrame, a: float = 6.0, n: int = 4) -> DataFrame:
    """Every (metric, slot) that the alert rule would have flagged had it run after each slot."""
    return alerts_from_bands(iqr_bands(slots, a, n, centered=False))


def segment_anomaly_alerts(feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = ("os", "country"), a: float = 6.0, n: int = 4) -> DataFrame:
    """What :func:`anomaly_replay` finds in each value of each dimension on its own, in one job.

    A message belongs to its sender's segment.  A value within rounding error of a bound doesn't alert.
    """
    by = ["dimension", "dimension_value"]
    slots = slot_table(by_segment(feed, dimensions), by_segment(messages, dimensions), by=by)
    return alerts_from_bands(iqr_bands(slots, a, n, centered=False, by=by), by, margin=1e-9)


def slot_anomaly_alerts(slots: DataFrame, a: float = 6.0, n: int = 4) -> DataFrame:
    """Alerts for the latest slot only, judged as the 15-minute job judges it."""
    last = slots.agg(F.max("ts").alias("ts"))
    # One row.
    return anomaly_replay(slots, a, n).join(F.broadcast(last), "ts", "inner").select(*ALERT_COLUMNS)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One text message per alerting metric."""
    text = F.format_string("Metric %s at %s: current %s, previous %s, change %s%%, band %s .. %s",
                           F.col("metric"), F.date_format("ts", "yyyy-MM-dd HH:mm"),
                           F.col("current").cast("string"), F.coalesce(F.col("previous").cast("string"), F.lit("n/a")),
                           F.coalesce(F.col("drop_pct").cast("string"), F.lit("n/a")),
                           F.format_number("low", 2), F.format_number("up", 2))
    return alerts.select("metric", "ts", text.alias("message"))


def publish_alerts(alerts: DataFrame, path: str) -> None:
    """Write alert rows and their messages to the alert table (one folder per scoring run)."""
    alert_messages(alerts).join(alerts, ["metric", "ts"], "inner").write.mode("overwrite").parquet(path)


# --------------------------------------------------------------------------- jobs

def _tables(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_actions"), read_table(spark, tables_dir, "message_actions")


def default_as_of(feed: DataFrame) -> dt.datetime:
    """The time of the latest feed row: the moment a 15-minute run would see."""
    return feed.agg(F.max("time")).first()[0]


def slot_metrics_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    feed, messages = _tables(spark, tables_dir)
    return slot_metrics(feed, messages, as_of or default_as_of(feed))


def iqr_bands_job(spark: SparkSession, tables_dir: str, as_of=None, a: float = 6.0, n: int = 4) -> DataFrame:
    feed, messages = _tables(spark, tables_dir)
    return iqr_bands(slot_metrics(feed, messages, as_of or default_as_of(feed)), a, n).select(
        "metric", "ts", "value", "up", "low")


def slot_anomaly_alerts_job(spark: SparkSession, tables_dir: str, as_of=None, a: float = 6.0, n: int = 4,
                            out_path: str | None = None) -> DataFrame:
    """Score the latest closed slot, write alert rows and messages, return the alerts."""
    from pulsekit.session import output_dir
    feed, messages = _tables(spark, tables_dir)
    as_of = as_of or default_as_of(feed)
    alerts = slot_anomaly_alerts(slot_metrics(feed, messages, as_of), a, n)
    out_path = out_path or output_dir(spark, tables_dir, f"alerts/{to_ts_value(as_of):%Y%m%dT%H%M}")
    publish_alerts(alerts, out_path)
    return spark.read.parquet(out_path).select(*ALERT_COLUMNS)


def anomaly_replay_job(spark: SparkSession, tables_dir: str, a: float = 6.0, n: int = 4) -> DataFrame:
    feed, messages = _tables(spark, tables_dir)
    return anomaly_replay(slot_table(feed, messages), a, n)


def segment_anomaly_alerts_job(spark: SparkSession, tables_dir: str, a: float = 6.0, n: int = 4, out_path: str | None = None) -> DataFrame:
    """Replay the alert rule for every os and country, and write all alerts to one table."""
    out_path = out_path or output_dir(spark, tables_dir, "alerts/segments")
    segment_anomaly_alerts(*_tables(spark, tables_dir), a=a, n=n).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# --------------------------------------------------------------------------- reference SQL

SLOTS_SQL_TEMPLATE = """
WITH f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_feed,
                  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions {where} GROUP BY 1),
     m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_message,
                  count(*) AS messages_sent FROM message_actions {where} GROUP BY 1)
SELECT f.ts, users_feed, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE round_even(100.0 * likes / views, 2) END AS ctr,
       coalesce(users_message, 0) AS users_message, coalesce(messages_sent, 0) AS messages_sent,
       CAST(f.ts AS DATE) AS date, strftime(f.ts, '%H:%M') AS hm
FROM f LEFT JOIN m USING (ts)
"""

_AS_OF = """(SELECT max(time) FROM feed_actions)"""
_WINDOW = f"""WHERE time >= CAST(CAST({_AS_OF} AS DATE) - 1 AS TIMESTAMP)
              AND time < time_bucket(INTERVAL 15 MINUTE, {_AS_OF})"""

SLOT_METRICS_SQL = SLOTS_SQL_TEMPLATE.format(where=_WINDOW)

BANDS_SQL_TEMPLATE = """
WITH s AS ({slots}),
     l AS (SELECT * FROM (SELECT ts, CAST(users_feed AS DOUBLE) AS users_feed, CAST(views AS DOUBLE) AS views,
                                 CAST(likes AS DOUBLE) AS likes, ctr, CAST(users_message AS DOUBLE) AS users_message,
                                 CAST(messages_sent AS DOUBLE) AS messages_sent FROM s)
           UNPIVOT INCLUDE NULLS (value FOR metric IN (users_feed, views, likes, ctr, users_message, messages_sent))),
     q AS (SELECT metric, ts, value,
                  lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous,
                  count(value) OVER w4 AS c,
                  quantile_cont(value, 0.25) OVER w4 AS q25, quantile_cont(value, 0.75) OVER w4 AS q75
           FROM l WINDOW w4 AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
     r AS (SELECT *, CASE WHEN c = 4 THEN q75 + 6 * (q75 - q25) END AS raw_up,
                     CASE WHEN c = 4 THEN q25 - 6 * (q75 - q25) END AS raw_low FROM q)
SELECT metric, ts, value, previous,
       avg(raw_up) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND {ahead} FOLLOWING) AS up,
       avg(raw_low) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND {ahead} FOLLOWING) AS low
FROM r
"""

IQR_BANDS_SQL = f"""
SELECT metric, ts, value, up, low FROM ({BANDS_SQL_TEMPLATE.format(slots=SLOT_METRICS_SQL, ahead=1)})
"""

ALERTS_SQL_TEMPLATE = """
SELECT metric, ts, value AS current, previous,
       CASE WHEN previous = 0 OR previous IS NULL THEN NULL ELSE round_even(100.0 * (1 - value / previous), 2) END
         AS drop_pct, up, low
FROM ({bands}) WHERE value > up OR value < low
"""

ANOMALY_REPLAY_SQL = ALERTS_SQL_TEMPLATE.format(bands=BANDS_SQL_TEMPLATE.format(slots=SLOTS_SQL_TEMPLATE.format(where=""), ahead=0))

SLOT_ANOMALY_ALERTS_SQL = f"""
SELECT * FROM ({ALERTS_SQL_TEMPLATE.format(bands=BANDS_SQL_TEMPLATE.format(slots=SLOT_METRICS_SQL, ahead=0))})
WHERE ts = (SELECT max(ts) FROM ({SLOT_METRICS_SQL}))
"""
