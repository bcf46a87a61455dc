"""Interquartile alert bands on hand-built slot series."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsekit.plans import anomaly
from pulsekit.sources import read_table


def slots(spark, views):
    t0 = dt.datetime(2026, 10, 1)
    rows = [(t0 + dt.timedelta(minutes=15 * i), 10, v, 1, 1.0, 1, 1, (t0 + dt.timedelta(minutes=15 * i)).date(), "00:00")
            for i, v in enumerate(views)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, users_feed long, views long, likes long, ctr double, "
                                       "users_message long, messages_sent long, date date, hm string")


def test_alert_example(spark):
    s = slots(spark, [10, 12, 11, 13, 12, 11, 13, 40])
    alerts = [r for r in anomaly.slot_anomaly_alerts(s).collect() if r.metric == "views"]
    assert len(alerts) == 1
    a = alerts[0]
    assert a.low == pytest.approx(5.5) and a.up == pytest.approx(18.5)
    assert a.current == 40 and a.previous == 13 and a.drop_pct == pytest.approx(-207.69)


def test_no_band_without_four_previous_rows(spark):
    s = slots(spark, [10, 12, 11, 500])
    assert anomaly.slot_anomaly_alerts(s).count() == 0
    bands = anomaly.iqr_bands(s).where("metric = 'views'").collect()
    assert all(r.up is None for r in bands)


def test_centered_bands_look_one_row_ahead(spark):
    s = slots(spark, [10, 12, 11, 13, 12, 11, 13, 40, 12])
    centered = {r.ts: r.up for r in anomaly.iqr_bands(s).where("metric = 'views'").collect()}
    trailing = {r.ts: r.up for r in anomaly.iqr_bands(s, centered=False).where("metric = 'views'").collect()}
    last_but_one = sorted(centered)[-2]
    assert centered[last_but_one] != trailing[last_but_one]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_segments_alerts_do_not_depend_on_other_segments(spark, data_root, folder):
    feed, messages = (read_table(spark, os.path.join(data_root, folder), n) for n in ("feed_actions", "message_actions"))
    got = anomaly.segment_anomaly_alerts(feed, messages).collect()
    countries = sorted({r.dimension_value for r in got if r.dimension == "country"})
    for dimension, value in (("os", "iOS"), ("country", countries[0])):
        alone = anomaly.anomaly_replay(anomaly.slot_table(feed.where(F.col(dimension) == value), messages.where(F.col(dimension) == value)))
        want = {(r.metric, r.ts, r.current, r.previous, r.drop_pct) for r in alone.collect() if max(r.current - r.up, r.low - r.current) > 1e-9}
        assert {(r.metric, r.ts, r.current, r.previous, r.drop_pct) for r in got if (r.dimension, r.dimension_value) == (dimension, value)} == want and want
