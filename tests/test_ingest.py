"""Loading event logs and landed files, over small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pulsekit.plans import ingest

EVENTS = "user_id long, time timestamp_ntz, os string"
DAY = dt.datetime(2026, 9, 1, 23, 59)


def test_a_resent_event_is_kept_once_on_its_own_date(spark, scratch):
    rows = [(1, DAY, None), (2, DAY + dt.timedelta(minutes=2), "iOS"), (1, DAY, None), (1, DAY, ""), (1, DAY, None), (1, DAY, "ios"), (1, DAY, "iOS")]
    log = spark.createDataFrame(rows, EVENTS)
    for _ in range(2):  # a rerun leaves one copy of each day
        report = {str(r.event_date): (r.table_name, r.rows_in, r.repeats, r.rows_kept) for r in ingest.event_log_ingest({"log": log}, scratch).collect()}
        assert report == {"2026-09-01": ("log", 6, 2, 4), "2026-09-02": ("log", 1, 0, 1)}
        curated = spark.read.parquet(os.path.join(scratch, "curated", "log"))
        assert sorted(map(str, (r[:3] for r in curated.collect()))) == sorted(map(str, set(rows)))
        repeats = spark.read.parquet(os.path.join(scratch, "repeats", "log")).collect()
        assert [(r.user_id, r.time, r.os, r.repeats, str(r.event_date)) for r in repeats] == [(1, DAY, None, 2, "2026-09-01")]


def test_a_later_log_replaces_only_its_own_days(spark, scratch):
    ingest.event_log_ingest({"log": spark.createDataFrame([(1, DAY, "a"), (2, DAY + dt.timedelta(days=1), "b")], EVENTS)}, scratch)
    ingest.event_log_ingest({"log": spark.createDataFrame([(3, DAY, "c")], EVENTS)}, scratch)
    assert sorted(r.user_id for r in spark.read.parquet(os.path.join(scratch, "curated", "log")).collect()) == [2, 3]


def test_events_are_not_grouped_before_they_are_dealt_out(spark, scratch):
    spark.createDataFrame([(1, DAY, "a"), (1, DAY, "a")], EVENTS).write.parquet(os.path.join(scratch, "log"))
    collapsed = ingest.collapse_retries(spark.read.parquet(os.path.join(scratch, "log")))
    assert [r.arrived for r in collapsed.collect()] == [2]
    plan = collapsed._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_unusable_lines_are_set_aside_with_a_reason(spark, scratch):
    # deliberately broken lines
    files = {"groups": "id;arm\n1; b \n2;A\n2;B\n3;C\n4.5;A\n;A\n7\n8;A;x\n",
             "groups_add": "who,where\n5,a\n",
             "active_studs": "student_id\n1\nbad\n99999999999999999999\n",
             "checks": "a;b\n1;9.5\n2;\n3;NaN\n4;Infinity\n5;1e400\n6;7d\n7;-1e2\n",
             "domains": '1,a.com\n2,\n3,""\nx,b.com\n4," c.com"\n'}
    paths = {}
    for name, text in files.items():
        paths[name] = os.path.join(scratch, name + ".csv")
        with open(paths[name], "w") as f:
            f.write(text)
    out = os.path.join(scratch, "tables")
    for _ in range(2):  # loading the same files again changes nothing
        counts = {r.file_name: (r.rows_in, r.rows_kept, r.rows_quarantined) for r in ingest.landed_files_ingest(spark, paths, out).collect()}
        assert counts == {"groups": (8, 3, 5), "groups_add": (1, 1, 0), "active_studs": (3, 1, 2), "checks": (7, 2, 5), "domains": (5, 2, 3)}
        rows = lambda kind, name: sorted(map(tuple, spark.read.parquet(os.path.join(out, kind, name)).collect()))
        assert rows("curated", "groups") == [(1, "B"), (2, "A"), (2, "B")]
        assert rows("curated", "checks") == [(1, 9.5), (7, -100.0)]
        assert rows("curated", "domains") == [(1, "a.com"), (4, " c.com")]
        assert dict(rows("quarantine", "groups")) == {"3;C": "grp: neither arm A nor B", "4.5;A": "student_id: no whole number", ";A": "student_id: no whole number",
                                                      "7": "wrong number of fields", "8;A;x": "wrong number of fields"}
