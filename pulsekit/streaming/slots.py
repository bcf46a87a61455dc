"""Streaming fifteen-minute slot metrics and alerts with Structured Streaming.

Feed and message rows are read as file streams with declared schemas and
aggregated per 15-minute event-time window.  Each stream has its own watermark
(the largest event time it has seen minus the allowed lateness) and the slower
one counts, so neither table loses rows when the other runs ahead.  Once all
input is consumed, a clock row with the latest event time of both tables lets
the last slots close even if one table ended earlier.  In
append mode a slot is emitted once, when the watermark passes its end; the
file sink and the checkpoint make the output exactly-once across restarts.

Alerts are scored in ``foreachBatch``: each batch's newly closed slots are
stored under their batch id, scored against the last stored slots, and the
alerts are written under the same batch id.  A replayed batch overwrites its
own folders, so no slot or alert is ever written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.plans.anomaly import ALERTS_SQL_TEMPLATE, BANDS_SQL_TEMPLATE, SLOTS_SQL_TEMPLATE, ALERT_COLUMNS, SLOT_COLUMNS, anomaly_replay
from pulsekit.sources.schemas import SCHEMAS
from pulsekit.session import output_dir
from pulsekit.sources.tables import read_table, table_path

LATENESS = "3 days"
SLOT = "15 minutes"
FILES_PER_BATCH = 100
_EVENT = "event_ts timestamp, kind string, user_id long, is_view int, is_like int"


def stream_path(tables_dir: str, name: str) -> str:
    """What a file stream watches: a one-name glob, which matches a folder dataset or a single file alike."""
    return table_path(tables_dir, "{" + name) + "}"


def event_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A table read as a file stream, in stored order, with its declared schema.

    Files are found in nested folders too (a table landed in date folders),
    without inferring folder names as columns: event time is in the rows.
    """
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(stream_path(tables_dir, name)))


def tagged_events(feed: DataFrame, messages: DataFrame, clock: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Both streams as (event_ts, kind, user_id, is_view, is_like), each under its own watermark; ``clock`` rows advance both.

    Watermarks need a zone-aware timestamp, so the zone-less time is read as
    UTC wall time.
    """
    f = feed.select(F.col("time").cast("timestamp").alias("event_ts"), F.lit("feed").alias("kind"), "user_id",
                    (F.col("action") == "view").cast("int").alias("is_view"),
                    (F.col("action") == "like").cast("int").alias("is_like"))
    m = messages.select(F.col("time").cast("timestamp").alias("event_ts"), F.lit("message").alias("kind"),
                        "user_id", F.lit(0).alias("is_view"), F.lit(0).alias("is_like"))
    return f.unionByName(clock).withWatermark("event_ts", lateness).unionByName(m.unionByName(clock).withWatermark("event_ts", lateness))


def _slot_columns(agg: DataFrame) -> DataFrame:
    """Slots with feed rows, in ``slot_metrics`` columns."""
    with_ts = agg.where(F.col("_feed_rows") > 0).select(
        F.col("w.start").cast("timestamp_ntz").alias("ts"), "users_feed", "views", "likes", "users_message",
        "messages_sent")
    return with_ts.select("ts", "users_feed", "views", "likes",
                          F.bround(F.try_divide(F.col("likes") * 100.0, F.col("views")), 2).alias("ctr"),
                          "users_message", "messages_sent", F.to_date("ts").alias("date"),
                          F.date_format("ts", "HH:mm").alias("hm"))


def slot_stream(events: DataFrame, approx: bool = False) -> DataFrame:
    """Closed 15-minute slots with feed rows, in ``slot_metrics`` columns.

    Exact distinct users come from two chained event-time aggregations: the
    first keys on (slot, kind, user), so a busy slot's users are spread over
    all shuffle partitions and its state is one small row per user; the
    second folds those rows into per-slot counters.  Neither holds a slot's
    user set in one row.  With ``approx`` one aggregation merges HLL sketches
    instead, whose state is a few kilobytes per slot.
    """
    is_feed, is_message = F.col("kind") == "feed", F.col("kind") == "message"
    if approx:
        def users(cond):
            return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(cond, F.col("user_id")), 14)).cast("long")
        agg = (events.groupBy(F.window("event_ts", SLOT).alias("w"))
               .agg(users(is_feed).alias("users_feed"),
                    F.sum("is_view").cast("long").alias("views"), F.sum("is_like").cast("long").alias("likes"),
                    F.count_if(is_feed).alias("_feed_rows"),
                    users(is_message).alias("users_message"),
                    F.count_if(is_message).alias("messages_sent")))
        return _slot_columns(agg)
    per_user = (events.groupBy(F.window("event_ts", SLOT).alias("w"), "kind", "user_id")
                .agg(F.sum("is_view").cast("long").alias("views"), F.sum("is_like").cast("long").alias("likes"),
                     F.count(F.lit(1)).alias("rows")))
    # Each input row is one (slot, kind, user); NULL users are not counted as users.
    agg = (per_user.groupBy(F.window(F.window_time("w"), SLOT).alias("w"))
           .agg(F.count(F.when(is_feed, F.col("user_id"))).alias("users_feed"),
                F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"),
                F.sum(F.when(is_feed, F.col("rows"))).alias("_feed_rows"),
                F.count(F.when(is_message, F.col("user_id"))).alias("users_message"),
                F.coalesce(F.sum(F.when(is_message, F.col("rows"))), F.lit(0)).cast("long").alias("messages_sent")))
    return _slot_columns(agg)


def _closed_slots(spark: SparkSession, time, lateness: str) -> int:
    """The number of slots since 1970 that have ended once a stream has seen ``time``."""
    watermark = F.lit(time).cast("timestamp") - F.expr(f"INTERVAL '{lateness}'")
    return spark.range(1).select(F.floor(F.unix_timestamp(watermark) / (15 * 60))).first()[0]


def _consume(spark: SparkSession, tables_dir: str, out_dir: str, lateness: str, files_per_trigger: int, start) -> None:
    """Run the stream that ``start`` makes of the events until the available input is consumed and every due slot is closed."""
    clock_dir = os.path.join(out_dir, "clock")

    def tick(name: str, time) -> None:
        row = spark.createDataFrame([(name,)], "name string").select(
            F.lit(time).cast("timestamp").alias("event_ts"), F.lit("clock").alias("kind"), F.lit(None).cast("long").alias("user_id"),
            F.lit(0).alias("is_view"), F.lit(0).alias("is_like"))
        row.write.mode("ignore").parquet(os.path.join(clock_dir, name))

    def run() -> None:
        clock = spark.readStream.schema(_EVENT).option("recursiveFileLookup", "true").parquet(clock_dir)
        start(tagged_events(event_stream(spark, tables_dir, "feed_actions", files_per_trigger),
                            event_stream(spark, tables_dir, "message_actions", files_per_trigger), clock, lateness)).awaitTermination()

    tick("begin", "1970-01-01")
    run()
    ends = [read_table(spark, tables_dir, name).agg(F.max("time")).first()[0] for name in ("feed_actions", "message_actions")]
    last = max((end for end in ends if end is not None), default=None)
    # slots stay due only if the table that ended first holds the watermark in an earlier slot
    if last is not None and (None in ends or _closed_slots(spark, min(ends), lateness) < _closed_slots(spark, last, lateness)):
        tick(f"{last:%Y%m%dT%H%M%S%f}", last)
        run()


def run_slot_stream(spark: SparkSession, tables_dir: str, out_dir: str, approx: bool = False,
                    lateness: str = LATENESS, files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Append every closed slot once to ``out_dir/slots``; progress lives in ``out_dir/checkpoint``.

    Runs until the available input is consumed; rerunning resumes from the
    checkpoint without loss or duplicates.
    """
    slots_path = os.path.join(out_dir, "slots")
    _consume(spark, tables_dir, out_dir, lateness, files_per_trigger, lambda events: (
        slot_stream(events, approx).writeStream.format("parquet")
        .option("path", slots_path).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append").trigger(availableNow=True).start()))
    return slots_path


def _read_or_empty(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The stream's output table, or an empty one when no slot has been emitted yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path).select(*columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


_SLOT_SCHEMA = ("ts timestamp_ntz, users_feed long, views long, likes long, ctr double, users_message long, "
                "messages_sent long, date date, hm string")
_ALERT_SCHEMA = "metric string, ts timestamp_ntz, current double, previous double, drop_pct double, up double, low double"


def stream_slot_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the slot stream to the end of the available input and return the slot table."""
    out_dir = out_dir or output_dir(spark, tables_dir, "streams/slot_metrics")
    path = run_slot_stream(spark, tables_dir, out_dir)
    return _read_or_empty(spark, path, SLOT_COLUMNS, _SLOT_SCHEMA)


def stream_slot_metrics_approx(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`stream_slot_metrics` with sketch-based distinct user counts."""
    out_dir = out_dir or output_dir(spark, tables_dir, "streams/slot_metrics_approx")
    path = run_slot_stream(spark, tables_dir, out_dir, approx=True)
    return _read_or_empty(spark, path, SLOT_COLUMNS, _SLOT_SCHEMA)


def score_batch(spark: SparkSession, store: str, alerts_dir: str, a: float, n: int):
    """The ``foreachBatch`` handler: store the batch's slots, score them, write their alerts."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch_path = os.path.join(store, f"epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(batch_path)
        new = spark.read.parquet(batch_path)
        first_new = new.agg(F.min("ts")).first()[0]
        if first_new is None:
            return
        stored = spark.read.parquet(store)
        history = (stored.where((F.col("epoch") < epoch_id) & (F.col("ts") < F.lit(first_new)))
                   .drop("epoch").orderBy(F.desc("ts")).limit(n + n // 2))
        scored = anomaly_replay(history.unionByName(new), a, n).where(F.col("ts") >= F.lit(first_new))
        scored.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(os.path.join(alerts_dir, f"epoch={epoch_id}"))

    return handle


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          a: float = 6.0, n: int = 4, lateness: str = LATENESS, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Alerts for each newly closed slot, judged against the previously emitted slots."""
    out_dir = out_dir or output_dir(spark, tables_dir, "streams/anomaly_alerts")
    store, alerts_dir = os.path.join(out_dir, "slots"), os.path.join(out_dir, "alerts")
    _consume(spark, tables_dir, out_dir, lateness, files_per_trigger, lambda events: (
        slot_stream(events).writeStream.foreachBatch(score_batch(spark, store, alerts_dir, a, n))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("append").trigger(availableNow=True).start()))
    return _read_or_empty(spark, alerts_dir, ALERT_COLUMNS, _ALERT_SCHEMA)


# --------------------------------------------------------------------------- reference SQL
# What the streams have emitted once their input is consumed: every slot with
# feed rows whose end is at or before the largest event time minus 3 days.


_EMITTED = """
SELECT * FROM ({slots}) WHERE ts + INTERVAL 15 MINUTE <=
  greatest((SELECT max(time) FROM feed_actions), (SELECT max(time) FROM message_actions)) - INTERVAL 3 DAY
"""

STREAM_SLOT_METRICS_SQL = _EMITTED.format(slots=SLOTS_SQL_TEMPLATE.format(where=""))

STREAM_ANOMALY_ALERTS_SQL = ALERTS_SQL_TEMPLATE.format(bands=BANDS_SQL_TEMPLATE.format(slots=STREAM_SLOT_METRICS_SQL, ahead=0))
