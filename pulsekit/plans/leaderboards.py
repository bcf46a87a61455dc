"""Rankings over whole tables: posts by engagement, sellers by late handovers, customers by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.ranks import number_rows, prefix_sums, value_counts
from pulsekit.plans.common import between_dates, before, day_after_last, to_date_value
from pulsekit.plans.marketplace import DEFAULT_SINCE, PERSON, delivered_order_cohorts, delivery_membership, order_durations, order_facts
from pulsekit.session import materialize, output_dir
from pulsekit.sources.tables import read_table


def post_engagement(feed: DataFrame, start=None, end=None, alpha: float = 5.0) -> DataFrame:
    """Posts by the share of their viewers who like them, smoothed toward the overall share.

    Each user counts once per post.  Events are first reduced to one row per
    post and user, which spreads a post that everybody sees over many tasks.
    """
    seen = lambda action: F.max((F.col("action") == action).cast("int"))
    per_user = between_dates(feed, "time", start, end).groupBy("post_id", "user_id").agg(
        F.min("time").alias("first"), seen("view").alias("viewed"), seen("like").alias("liked"))
    posts = materialize(per_user.groupBy("post_id").agg(
        F.to_date(F.min("first")).alias("first_seen"), F.sum("viewed").alias("viewers"), F.sum("liked").alias("likers")))
    overall = posts.agg(F.try_divide(F.sum("likers").cast("double"), F.sum("viewers")).alias("_g"))
    rate = F.round((F.col("likers") + alpha * F.col("_g")) / (F.col("viewers") + alpha), 9)
    rated = posts.crossJoin(F.broadcast(overall)).select("post_id", "first_seen", "viewers", "likers", rate.alias("like_rate"))
    return number_rows(rated, F.col("like_rate").desc_nulls_last(), F.col("post_id")).withColumn("position", F.col("position").cast("int"))


def seller_handover_report(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Sellers of delivered orders by how many of these reached the customer late because of the handover to the carrier.

    An order counts once for every seller with a line in it.  ``cumulative_share``
    is the part of all late orders that the sellers up to this position account for.
    """
    late = delivery_membership(order_durations(facts)).where(F.col("segment") == "late_handover").select("order_id", F.lit(1).alias("late"))
    orders = facts.where(F.col("order_status") == "delivered").select("order_id", "order_delivered_carrier_date").join(late, "order_id", "left")
    shares = lines.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("_limit"), F.sum("price").alias("_price"))
    sellers = orders.join(shares, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("late").alias("late_orders"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("_limit")).alias("missed_limit"), F.sum("_price").alias("revenue"))
    numbered = number_rows(sellers, F.col("late_orders").desc(), F.col("seller_id"))
    summed = prefix_sums(numbered, [], "position", ["late_orders"])
    return summed.select(F.col("position").cast("int").alias("position"), "seller_id", "orders", "late_orders",
                         (F.col("late_orders") / F.col("orders")).alias("late_share"), "missed_limit", "revenue",
                         F.try_divide(F.col("late_orders_before") + F.col("late_orders"), F.col("late_orders_total")).alias("cumulative_share"))


def _score(persons: DataFrame, badness: Column, name: str) -> DataFrame:
    """Fifths 1 (worst) to 5 of each distinct value: 1 + floor(5 * strictly worse persons / all persons)."""
    counts = value_counts(persons.withColumn("_good", -badness), [], "_good")
    ranked = prefix_sums(counts, [], "_good", ["cnt"])
    # one row per distinct value, stored, so that the planner broadcasts a short list and shuffles a long one
    return materialize(ranked.select((-F.col("_good")).alias(f"_{name}"), (1 + F.floor(5 * F.col("cnt_before") / F.col("cnt_total"))).cast("int").alias(name)))


def rfm_segments(cohorts: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and money of every buying customer before ``as_of``, each scored in fifths over all customers."""
    bought = before(cohorts, "order_purchase_timestamp", to_date_value(as_of))
    money = lines.groupBy("order_id").agg(F.sum("price").alias("_price"))
    persons = materialize(bought.join(money, "order_id", "left").groupBy(PERSON).agg(
        F.datediff(F.lit(to_date_value(as_of)).cast("date"), F.to_date(F.max("order_purchase_timestamp"))).alias("recency"),
        F.count(F.lit(1)).alias("frequency"), F.round(F.coalesce(F.sum("_price"), F.lit(0.0)), 2).alias("money")))
    scored = persons
    for name, badness in (("r", F.col("recency")), ("f", -F.col("frequency")), ("m", -F.col("money"))):
        scored = scored.join(_score(persons, badness, name), badness == F.col(f"_{name}")).drop(f"_{name}")
    return scored.select(PERSON, "recency", "frequency", "money", "r", "f", "m", F.concat("r", "f", "m").alias("segment"))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Persons and money per segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("persons"), F.sum("money").alias("money"))


# --------------------------------------------------------------------------- jobs over a data folder

def post_engagement_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return post_engagement(read_table(spark, tables_dir, "feed_actions"), start, end)


def seller_handover_report_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    orders, customers, lines = (read_table(spark, tables_dir, n) for n in ("shop_orders", "shop_customers", "order_lines"))
    return seller_handover_report(order_facts(orders, customers, lines, since), lines)


def rfm_segments_job(spark: SparkSession, tables_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Score the customers and write the summary per segment."""
    orders, customers, lines = (read_table(spark, tables_dir, n) for n in ("shop_orders", "shop_customers", "order_lines"))
    cohorts = materialize(delivered_order_cohorts(orders, customers))
    as_of = to_date_value(as_of) or day_after_last((cohorts, "order_purchase_timestamp"))
    segments = materialize(rfm_segments(cohorts, lines, as_of))
    rfm_summary(segments).write.mode("overwrite").parquet(out_path or output_dir(spark, tables_dir, "reports/rfm_summary"))
    return segments


# --------------------------------------------------------------------------- reference SQL

POST_ENGAGEMENT_SQL = """
WITH p AS (SELECT post_id, CAST(min(time) AS DATE) AS first_seen, count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
                  count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers FROM feed_actions GROUP BY 1),
     r AS (SELECT *, round((likers + 5 * (SELECT sum(likers) / sum(viewers) FROM p)) / (viewers + 5), 9) AS like_rate FROM p)
SELECT CAST(row_number() OVER (ORDER BY like_rate DESC NULLS LAST, post_id) AS INTEGER) AS position, * FROM r
"""

SELLER_HANDOVER_REPORT_SQL = """
WITH o AS (SELECT order_id, order_delivered_carrier_date AS handed, CAST(floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS BIGINT) AS delay,
                  CAST(floor(epoch(order_delivered_carrier_date - order_purchase_timestamp) / 86400) AS BIGINT) AS transfer
           FROM shop_orders WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2025-09-01'),
     l AS (SELECT order_id, seller_id, max(shipping_limit_date) AS lim, sum(price) AS price FROM order_lines GROUP BY 1, 2),
     s AS (SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE delay > 0 AND delay - transfer < 0) AS late_orders,
                  count(*) FILTER (WHERE handed > lim) AS missed_limit, sum(price) AS revenue FROM o JOIN l USING (order_id) GROUP BY 1)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, seller_id, orders, late_orders, late_orders / orders AS late_share, missed_limit, revenue,
       sum(late_orders) OVER w / nullif(sum(late_orders) OVER (), 0) AS cumulative_share
FROM s WINDOW w AS (ORDER BY late_orders DESC, seller_id)
"""

RFM_SEGMENTS_SQL = """
WITH o AS (SELECT order_id, customer_unique_id, order_purchase_timestamp AS t FROM shop_orders JOIN shop_customers USING (customer_id) WHERE order_status = 'delivered'),
     l AS (SELECT order_id, sum(price) AS price FROM order_lines GROUP BY 1),
     p AS (SELECT customer_unique_id, CAST(date_diff('day', CAST(max(t) AS DATE), (SELECT CAST(max(t) AS DATE) + 1 FROM o)) AS INTEGER) AS recency,
                  count(*) AS frequency, round(coalesce(sum(price), 0), 2) AS money FROM o LEFT JOIN l USING (order_id) GROUP BY 1),
     s AS (SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r,
                  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f,
                  CAST(1 + floor(5 * (rank() OVER (ORDER BY money) - 1) / count(*) OVER ()) AS INTEGER) AS m FROM p)
SELECT *, concat(r, f, m) AS segment FROM s
"""
