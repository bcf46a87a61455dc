"""Activity reports on small hand-built event logs (the user ids and times are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pulsekit.plans import activity
from pulsekit.sources.schemas import SCHEMAS


def feed(spark, rows):
    full = [(u, 1, a, t, 0, 20, "X", None, "iOS", "ads", 1) for u, a, t in rows]
    return spark.createDataFrame(full, SCHEMAS["feed_actions"])


def messages(spark, rows):
    full = [(u, r, t, "ads", 1, 0, 20, "X", None, o) for u, r, t, o in rows]
    return spark.createDataFrame(full, SCHEMAS["message_actions"])


T0 = dt.datetime(2026, 10, 5, 12, 0)


def test_receive_only_users(spark):
    f = feed(spark, [])
    m = messages(spark, [(1, 2, T0, "iOS"), (1, 2, T0, "iOS")])
    rows = activity.user_daily_activity(f, m).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user_id, r.messages_sent, r.users_sent, r.messages_received) == (1, 2, 1, 0)
    kept = activity.user_daily_activity(f, m, keep_receive_only=True).collect()
    user2 = [r for r in kept if r.user_id == 2]
    assert len(user2) == 1 and user2[0].messages_received == 2 and user2[0].users_received == 1
    assert user2[0].os is None


def test_null_attributes_form_their_own_group(spark):
    f = feed(spark, [(5, "view", T0)]).withColumn("os", F.lit(None).cast("string"))
    m = messages(spark, [(5, 6, T0, None)])
    rows = activity.user_daily_activity(f, m).collect()
    assert len(rows) == 1 and rows[0].views == 1 and rows[0].messages_sent == 1


def test_weekly_audience_flow_example(spark):
    # Active in weeks 1, 2 and 4; the report date lies in week 6.
    monday = dt.datetime(2026, 9, 7, 10)
    f = feed(spark, [(1, "view", monday), (1, "view", monday + dt.timedelta(days=7)),
                     (1, "like", monday + dt.timedelta(days=21))])
    got = {(r.week, r.status): r.users for r in
           activity.weekly_audience_flow(f, since=monday.date(), as_of=monday.date() + dt.timedelta(days=37)).collect()}
    d = monday.date()
    assert got == {(d, "new"): 1, (d + dt.timedelta(days=7), "retained"): 1,
                   (d + dt.timedelta(days=14), "gone"): -1, (d + dt.timedelta(days=21), "new"): 1,
                   (d + dt.timedelta(days=28), "gone"): -1}


def test_slices_rerun_leaves_one_copy(spark, scratch):
    f = feed(spark, [(1, "view", T0), (2, "like", T0), (2, "view", T0 + dt.timedelta(days=1))])
    m = messages(spark, [(1, 2, T0, "iOS")])
    path = os.path.join(scratch, "slices")
    for _ in range(2):
        activity.publish_slices(activity.daily_slices(f, m, T0.date()), path)
    activity.publish_slices(activity.daily_slices(f, m, T0.date() + dt.timedelta(days=1)), path)
    activity.publish_slices(activity.daily_slices(f, m, T0.date()), path)
    table = activity.read_published(spark, path, T0.date(), T0.date() + dt.timedelta(days=1))
    per_day = {r.event_date: r.n for r in table.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    assert per_day == {T0.date(): 3, T0.date() + dt.timedelta(days=1): 3}
    os_row = table.where((F.col("event_date") == T0.date()) & (F.col("dimension") == "os")).first()
    assert (os_row.views, os_row.likes, os_row.messages_sent, os_row.users_sent) == (1, 1, 1, 1)


def test_day_over_day_without_previous_day(spark):
    f = feed(spark, [(1, "view", T0)])
    m = messages(spark, [])
    rows = {r.metric: r for r in activity.app_daily_report(f, m, T0.date() + dt.timedelta(days=1)).collect()}
    assert len(rows) == 7
    assert rows["views"].current == 1.0 and rows["views"].previous is None and rows["views"].change_pct is None
    assert rows["messages"].current == 0.0


def two_days(spark):
    y, p = T0, T0 - dt.timedelta(days=1)
    later = T0 + dt.timedelta(days=1)
    f = feed(spark, [(1, "view", y), (1, "like", y), (2, "view", y), (3, "view", y),
                     (1, "view", p), (2, "view", p), (9, "view", later)])
    m = messages(spark, [(1, 2, y, "iOS"), (1, 3, y, "iOS"), (2, 1, y, "iOS"), (1, 2, p, "iOS"),
                         (9, 9, later, "iOS")])
    return f, m


def test_app_daily_digest_text(spark):
    f, m = two_days(spark)
    report = activity.app_daily_report(f, m, dt.date(2026, 10, 6))
    rows = activity.app_daily_digest(report).collect()
    assert len(rows) == 1 and rows[0].report_date == dt.date(2026, 10, 5)
    assert rows[0].message == "\n".join([
        "messages: 3.00 (+200.00%)",
        "senders: 2.00 (+100.00%)",
        "receivers: 3.00 (+200.00%)",
        "dau: 3.00 (+50.00%)",
        "views: 3.00 (+50.00%)",
        "likes: 1.00 (no data)",
        "ctr: 0.33 (no data)",
    ])


def test_weekly_feed_report_digest_on_latest_day_only(spark):
    f, _ = two_days(spark)
    rows = {r.event_date: r for r in activity.weekly_feed_report(f, dt.date(2026, 10, 6)).collect()}
    assert set(rows) == {dt.date(2026, 10, 4), dt.date(2026, 10, 5)}
    assert rows[dt.date(2026, 10, 4)].message is None
    assert rows[dt.date(2026, 10, 5)].message == "Feed report for 2026-10-05\nDAU: 3\nViews: 3\nLikes: 1\nCTR: 0.333"


def test_a_day_without_rows_replaces_what_was_published(spark, scratch):
    import os

    from pulsekit.sources.schemas import SCHEMAS
    path, day = os.path.join(scratch, "slices"), T0.date()
    none = [spark.createDataFrame([], SCHEMAS[name]) for name in ("feed_actions", "message_actions")]
    some = spark.createDataFrame([(1, 1, "view", T0, 0, 20, "X", None, "iOS", "ads", 1)], SCHEMAS["feed_actions"])
    for feed, rows in ((none[0], 0), (some, 3), (none[0], 0)):
        activity.publish_slices(activity.daily_slices(feed, none[1], day), path, day)
        assert activity.read_published(spark, path, day).count() == rows


def test_an_emptied_day_has_no_rows_for_any_reader(spark, scratch):
    rows = [(1, 1, "view", dt.datetime(2026, 9, d, 8), 0, 30, "x", "y", "iOS", "ads", 1) for d in (1, 2, 3)]
    feed = spark.createDataFrame(rows, SCHEMAS["feed_actions"])
    messages = spark.createDataFrame([], SCHEMAS["message_actions"])
    path = os.path.join(scratch, "slices")
    activity.publish_slices(activity.daily_slices(feed, messages, "2026-09-01", "2026-09-03"), path, "2026-09-01", "2026-09-03")
    for _ in range(2):
        late = feed.where("day(time) <> 2")
        activity.publish_slices(activity.daily_slices(late, messages, "2026-09-02"), path, "2026-09-02")
        stored = spark.read.parquet(path)
        assert sorted({str(r.event_date) for r in stored.collect()}) == ["2026-09-01", "2026-09-03"]
        assert stored.count() == 6 and activity.read_published(spark, path, "2026-09-02").count() == 0


def test_the_morning_report_gives_each_value_with_its_change(spark):
    day = dt.date(2026, 11, 30)
    values = {"dau": (1250.0, 1000.0), "messages": (3.0, 0.0), "senders": (2.0, None), "receivers": (5.0, 5.0), "views": (99_999.0, 100_000.0),
              "likes": (0.0, 4.0), "ctr": (0.1825, 0.18325)}
    rows = [(m, day, current, previous, None) for m, (current, previous) in values.items()]
    report = spark.createDataFrame(rows, "metric string, report_date date, current double, previous double, change_pct double")
    row, = activity.app_report_digest(report).collect()
    assert row.report_date == day and row.message.split("\n") == [
        "*Ежедневный отчет* (за 2026-11-30):", "DAU: 1250 (+25.0% д/д)", "Отправлено сообщений: 3 (нет данных)", "Отправители: 2 (нет данных)",
        "Получатели: 5 (+0.0% д/д)", "Просмотры: 99999 (-0.0% д/д)", "Лайки: 0 (-100.0% д/д)", "CTR: 18.25% (-0.4% д/д)"]


def test_the_report_comes_with_the_daily_history(spark, sf001, scratch):
    digest = activity.app_report_digest_job(spark, sf001, out_dir=scratch).first()
    assert spark.read.text(os.path.join(scratch, "message")).count() == 8 == len(digest.message.split("\n"))
    history = spark.read.csv(os.path.join(scratch, "history"), header=True)
    assert history.columns == ["event_date", "messages", "senders", "receivers", "dau", "views", "likes", "ctr"]
    assert history.count() == activity.daily_app_metrics_job(spark, sf001).count()
