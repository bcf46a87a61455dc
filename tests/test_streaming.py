"""The slot stream equals the batch slots it has closed, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pulsekit.plans import anomaly
from pulsekit.sources.schemas import SCHEMAS
from pulsekit.streaming import slots


def write_tables(spark, folder):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 10, 1)
    feed = [(rng.randint(1, 30), 1, rng.choice(["view", "view", "like"]),
             t0 + dt.timedelta(minutes=rng.randint(0, 6 * 24 * 60)), 0, 20, "X", None, "iOS", "ads", 1)
            for _ in range(3000)]
    msgs = [(rng.randint(1, 30), rng.randint(1, 30), t0 + dt.timedelta(minutes=rng.randint(0, 6 * 24 * 60)),
             "ads", 1, 0, 20, "X", None, "iOS") for _ in range(500)]
    spark.createDataFrame(feed, SCHEMAS["feed_actions"]).coalesce(1).write.parquet(
        os.path.join(folder, "feed_actions.parquet"))
    spark.createDataFrame(msgs, SCHEMAS["message_actions"]).coalesce(1).write.parquet(
        os.path.join(folder, "message_actions.parquet"))


def test_stream_matches_batch_and_restarts_cleanly(spark, scratch):
    tables = os.path.join(scratch, "tables")
    write_tables(spark, tables)
    out = os.path.join(scratch, "stream")
    first = slots.stream_slot_metrics(spark, tables, out)
    n = first.count()
    assert n > 0
    again = slots.stream_slot_metrics(spark, tables, out)
    assert again.count() == n
    assert again.groupBy("ts").count().where("count > 1").count() == 0
    feed = spark.read.parquet(os.path.join(tables, "feed_actions.parquet"))
    msgs = spark.read.parquet(os.path.join(tables, "message_actions.parquet"))
    batch = anomaly.slot_table(feed, msgs)
    last = feed.agg(F.max("time")).first()[0]
    closed = batch.where(F.col("ts") <= F.lit(last - dt.timedelta(days=3, minutes=15)))
    assert closed.exceptAll(again.select(*batch.columns)).count() == 0
    assert again.select(*batch.columns).exceptAll(batch).count() == 0

    alerts_dir = os.path.join(scratch, "alerts")
    alerts = slots.stream_anomaly_alerts(spark, tables, alerts_dir)
    replay = anomaly.anomaly_replay(again)
    assert alerts.exceptAll(replay).count() == 0 and replay.exceptAll(alerts).count() == 0
    assert slots.stream_anomaly_alerts(spark, tables, alerts_dir).count() == alerts.count()


def test_sketch_stream_counts_are_close_to_exact(spark, scratch):
    tables = os.path.join(scratch, "tables")
    write_tables(spark, tables)
    exact = {r.ts: r for r in slots.stream_slot_metrics(spark, tables, os.path.join(scratch, "exact")).collect()}
    approx = {r.ts: r for r in
              slots.stream_slot_metrics_approx(spark, tables, os.path.join(scratch, "approx")).collect()}
    assert set(approx) == set(exact) and exact
    for ts, e in exact.items():
        a = approx[ts]
        assert (a.views, a.likes, a.messages_sent) == (e.views, e.likes, e.messages_sent)
        assert abs(a.users_feed - e.users_feed) <= max(1, 0.02 * e.users_feed)
        assert abs(a.users_message - e.users_message) <= max(1, 0.02 * e.users_message)


def test_stream_over_many_files_with_late_rows(spark, scratch):
    # Made-up events over nine days, landed as five files in time order, with
    # rows up to a day late (inside the three-day lateness) mixed into each file.
    rng = random.Random(8)
    t0 = dt.datetime(2026, 10, 1)
    feed, msgs = [], []
    for part in range(5):
        for _ in range(400):
            minute = rng.randint(part * 2592, (part + 1) * 2592 - 1)
            if rng.random() < 0.2:
                minute = max(0, minute - rng.randint(0, 24 * 60))
            t = t0 + dt.timedelta(minutes=minute)
            feed.append((part, (rng.randint(1, 40), 1, rng.choice(["view", "like"]), t, 0, 20, "X", None,
                                "iOS", "ads", 1)))
            if rng.random() < 0.3:
                msgs.append((part, (rng.randint(1, 40), rng.randint(1, 40), t, "ads", 1, 0, 20, "X", None, "iOS")))
    tables = os.path.join(scratch, "tables")
    for name, rows in (("feed_actions", feed), ("message_actions", msgs)):
        for part in range(5):
            chunk = [r for p, r in rows if p == part]
            # Landed in one folder per part, as a table written in date folders would be.
            spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.parquet(
                os.path.join(tables, f"{name}.parquet", f"part={part:02d}"))
    got = slots.stream_slot_metrics(spark, tables, os.path.join(scratch, "out"))
    f = spark.createDataFrame([r for _, r in feed], SCHEMAS["feed_actions"])
    m = spark.createDataFrame([r for _, r in msgs], SCHEMAS["message_actions"])
    batch = anomaly.slot_table(f, m)
    last = max(r[3] for _, r in feed)
    closed = batch.where(F.col("ts") <= F.lit(last - dt.timedelta(days=3, minutes=15)))
    assert closed.count() > 100
    assert closed.exceptAll(got.select(*batch.columns)).count() == 0
    assert got.select(*batch.columns).exceptAll(closed).count() == 0
    alerts = slots.stream_anomaly_alerts(spark, tables, os.path.join(scratch, "alerts"), a=1.0, n=4)
    replay = anomaly.anomaly_replay(got, a=1.0, n=4)
    assert replay.count() > 0
    assert alerts.exceptAll(replay).count() == 0 and replay.exceptAll(alerts).count() == 0


def test_no_slot_is_lost_when_one_table_has_more_files(spark, scratch):
    tables = os.path.join(scratch, "tables")
    write_tables(spark, tables)
    ahead = os.path.join(scratch, "ahead")
    feed = spark.read.parquet(os.path.join(tables, "feed_actions.parquet"))
    for day in range(1, 8):  # files arrive in the order of their rows
        feed.where(F.dayofmonth("time") == day).coalesce(1).write.mode("append").parquet(os.path.join(ahead, "feed_actions.parquet"))
    msgs = spark.read.parquet(os.path.join(tables, "message_actions.parquet"))
    msgs.coalesce(1).write.parquet(os.path.join(ahead, "message_actions.parquet"))
    out = os.path.join(scratch, "out")
    slots.run_slot_stream(spark, ahead, out, files_per_trigger=1)
    got = slots.stream_slot_metrics(spark, ahead, out)
    batch = anomaly.slot_table(feed, msgs)
    last = feed.select("time").unionByName(msgs.select("time")).agg(F.max("time")).first()[0]
    closed = batch.where(F.col("ts") <= F.lit(last - dt.timedelta(days=3, minutes=15)))
    assert closed.count() == got.count() and closed.exceptAll(got.select(*batch.columns)).count() == 0
