"""Cohort periods, floored durations and hypothesis sizing on small made-up orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulsekit.plans import marketplace as M
from pulsekit.sources.schemas import SCHEMAS


def orders(spark, rows):
    full = [(o, c, s, p, None, None, d, e) for o, c, s, p, d, e in rows]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def customers(spark, pairs):
    return spark.createDataFrame([(c, u, 1000, "city", "ST") for c, u in pairs], SCHEMAS["shop_customers"])


EST = dt.datetime(2023, 6, 1)


def test_cohort_periods_example(spark):
    o = orders(spark, [("o1", "c1", "delivered", dt.datetime(2023, 1, 31, 9), None, EST),
                       ("o2", "c2", "delivered", dt.datetime(2023, 2, 1, 9), None, EST),
                       ("o3", "c3", "delivered", dt.datetime(2023, 3, 2, 9), None, EST),
                       ("o4", "c4", "canceled", dt.datetime(2023, 1, 1, 9), None, EST)])
    c = customers(spark, [("c1", "p"), ("c2", "p"), ("c3", "p"), ("c4", "p")])
    rows = {r.order_id: r for r in M.delivered_order_cohorts(o, c).collect()}
    assert set(rows) == {"o1", "o2", "o3"}
    assert {r.cohort for r in rows.values()} == {dt.date(2023, 1, 1)}
    assert [rows[k].period for k in ("o1", "o2", "o3")] == [0, 0, 1]


def test_floored_delay_example(spark):
    e = dt.datetime(2024, 5, 10)
    o = orders(spark, [("a", "c", "delivered", dt.datetime(2024, 5, 1), e - dt.timedelta(hours=5), e),
                       ("b", "c", "delivered", dt.datetime(2024, 5, 1), e + dt.timedelta(hours=23), e),
                       ("c", "c", "delivered", dt.datetime(2024, 5, 1), e + dt.timedelta(hours=24), e)])
    lines = spark.createDataFrame([], SCHEMAS["order_lines"])
    facts = M.order_facts(o, customers(spark, [("c", "p")]), lines, since="2024-01-01")
    got = {r.order_id: r.delay for r in M.order_durations(facts).collect()}
    assert got == {"a": -1, "b": 0, "c": 1}
    seg = {r.order_id: r.segment for r in M.delivery_membership(M.order_durations(facts)).collect()}
    assert seg["a"] == "on_time" and seg["b"] == "on_time" and seg["c"] != "on_time"


def test_delivery_uplift_example(spark):
    freq = spark.createDataFrame([("on_time", 1, 9, 0.9, 9), ("on_time", 2, 1, 0.1, 2)],
                                 "segment string, k long, customers long, share double, orders long")
    b = spark.createDataFrame([(50,)], "b long")
    assert M._frequency_uplift(freq, "on_time", b).first().uplift == 5


def test_impact_scale_example(spark):
    df = spark.createDataFrame([(50,), (51,), (491,), (51151,), (-1,), (None,)], "u long")
    assert [r.i for r in df.select(M.impact_score("u").alias("i")).collect()] == [1, 2, 4, None, None, None]


def test_frequency_shares_sum_to_one(spark, sf001):
    freq = M.order_frequency_job(spark, sf001)
    for r in freq.groupBy("segment").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9
