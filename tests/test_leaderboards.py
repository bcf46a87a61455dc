"""Rankings against values worked out by hand, over small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pulsekit.operators.ranks import number_rows
from pulsekit.plans import leaderboards, rankings

DAY = dt.datetime(2026, 9, 1, 12)


def test_rows_are_numbered_in_a_mixed_order_over_many_partitions(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 0.5, 1.5, 2.5])) for i in range(500)]
    frame = spark.createDataFrame(rows, "id long, score double").repartition(7)
    got = {r.id: r.position for r in number_rows(frame, F.col("score").desc_nulls_last(), F.col("id"), partitions=5).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}
    assert number_rows(frame.limit(0), F.col("id")).count() == 0


def test_rarely_seen_posts_do_not_lead_by_chance(spark):
    views = [(u, 1, "view") for u in range(5)] + [(u, 2, "view") for u in range(15)]
    likes = [(0, 1, "like"), (1, 1, "like"), (2, 1, "like"), (0, 2, "like"), (99, 2, "like")]
    feed = spark.createDataFrame([(u, p, a, DAY + dt.timedelta(hours=u)) for u, p, a in views + likes], "user_id long, post_id long, action string, time timestamp_ntz")
    want = [(1, 1, dt.date(2026, 9, 1), 5, 3, 0.425), (2, 2, dt.date(2026, 9, 1), 15, 2, 0.1625)]
    for frame in (feed, feed.union(feed)):  # repeated rows change nothing
        assert sorted(map(tuple, leaderboards.post_engagement(frame).collect())) == want
    unseen = leaderboards.post_engagement(feed.where("action = 'like'")).collect()
    assert sorted((r.position, r.post_id, r.like_rate) for r in unseen) == [(1, 1, None), (2, 2, None)]


def test_equal_values_share_a_score(spark):
    ages, as_of = [10, 20, 20, 30, 40], dt.datetime(2026, 10, 11)
    rows = [(f"o{i}", f"p{i}", as_of - dt.timedelta(days=a, hours=-3)) for i, a in enumerate(ages)]
    rows += [("again", "p4", as_of - dt.timedelta(days=50)), ("late", "p4", as_of)]
    cohorts = spark.createDataFrame(rows, "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz")
    lines = spark.createDataFrame([("o0", 1.004), ("o0", 2.0), ("o1", 3.0), ("again", 9.0), ("late", 99.0)], "order_id string, price double")
    got = {r.customer_unique_id: r for r in leaderboards.rfm_segments(cohorts, lines, as_of.date()).collect()}
    assert [got[f"p{i}"].recency for i in range(5)] == ages
    assert [got[f"p{i}"].segment for i in range(5)] == ["513", "313", "311", "211", "155"]
    assert [got[f"p{i}"].money for i in range(5)] == [3.0, 3.0, 0.0, 0.0, 9.0]
    summary = {r.segment: (r.persons, r.money) for r in leaderboards.rfm_summary(leaderboards.rfm_segments(cohorts, lines, as_of.date())).collect()}
    assert summary["513"] == (1, 3.0) and sum(p for p, _ in summary.values()) == 5


def test_late_orders_are_shared_out_among_sellers(spark):
    def order(name, handed, delivered, status="delivered"):
        at = lambda days: None if days is None else DAY + dt.timedelta(days=days)
        return (name, name, status, DAY, DAY, at(handed), at(delivered), dt.datetime(2026, 9, 11), 1.0)
    facts = spark.createDataFrame(
        [order("late", 8, 12), order("slow_road", 0, 20), order("on_time", 3, 5), order("lost", None, None), order("open", 8, 12, "shipped")],
        "order_id string, customer_unique_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, items_price double")
    limit = DAY + dt.timedelta(days=4)
    lines = spark.createDataFrame([("late", "s1", limit, 2.0), ("late", "s1", DAY, 3.0), ("late", "s2", DAY + dt.timedelta(days=9), 1.0), ("slow_road", "s0", limit, 5.0),
                                   ("on_time", "s1", limit, 1.0), ("lost", "s0", limit, 1.0), ("open", "s3", limit, 1.0)],
                                  "order_id string, seller_id string, shipping_limit_date timestamp_ntz, price double")
    got = sorted(map(tuple, leaderboards.seller_handover_report(facts, lines).collect()))
    assert got == [(1, "s1", 2, 1, 0.5, 1, 6.0, 0.5), (2, "s2", 1, 1, 1.0, 0, 1.0, 1.0), (3, "s0", 2, 0, 0.0, 0, 6.0, 1.0)]


def test_the_domain_report_also_takes_a_list_file(spark, scratch):
    path = os.path.join(scratch, "list.csv")
    with open(path, "w") as f:
        f.write("1,a.com\n2,b.com\n3,long.name.org\n")
    report = rankings.domain_list_report_job(spark, scratch, os.path.join(scratch, "out"), path).collect()
    assert {(r.name, r.value) for r in report if r.report == "top_zones"} == {("com", 2), ("org", 1)}
