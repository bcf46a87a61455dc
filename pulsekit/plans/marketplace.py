"""Marketplace analytics: ingestion checks, cohorts, unit economics and hypothesis sizing.

Orders are reduced before they are joined: order lines are summed to one row
per order, a person's first purchase is a grouped minimum joined back (a
partial aggregate absorbs a person with very many orders, and the adaptive
skew join splits the join if one person is hot), and the retention tables are
keyed by (month, period), a few thousand rows at most.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.dates import floor_days_between, month_start
from pulsekit.operators.ranks import quantiles
from pulsekit.operators.reshape import rows_at_max, value_counts
from pulsekit.plans.common import ts_lit, to_date_value
from pulsekit.sources.tables import read_table

DEFAULT_SINCE = dt.date(2025, 9, 1)
PERIOD_DAYS = 30
PERSON = "customer_unique_id"


# --------------------------------------------------------------------------- ingestion

def _duplicated(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)


def flag_marketplace(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Each table with a ``reason`` column: NULL for rows kept, else why the row is set aside.

    Set aside: customers or orders whose id occurs more than once (all their
    rows), orders whose customer matches no customer record, order lines whose
    (order_id, order_item_id) repeats or whose order matches no order.
    Nothing else is rejected.
    """
    c_dup = _duplicated(customers, ["customer_id"]).withColumn("_dup", F.lit(True))
    c = customers.join(c_dup, "customer_id", "left").withColumn(
        "reason", F.when(F.col("_dup"), F.lit("duplicate customer_id"))).drop("_dup")

    o_dup = _duplicated(orders, ["order_id"]).withColumn("_dup", F.lit(True))
    known_customers = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    o = (orders.join(o_dup, "order_id", "left").join(known_customers, "customer_id", "left")
         .withColumn("reason", F.when(F.col("_dup"), F.lit("duplicate order_id"))
                     .when(F.col("_known").isNull(), F.lit("unknown customer_id")))
         .drop("_dup", "_known"))

    l_dup = _duplicated(lines, ["order_id", "order_item_id"]).withColumn("_dup", F.lit(True))
    known_orders = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    ln = (lines.join(l_dup, ["order_id", "order_item_id"], "left").join(known_orders, "order_id", "left")
          .withColumn("reason", F.when(F.col("_dup"), F.lit("duplicate order line"))
                      .when(F.col("_known").isNull(), F.lit("unknown order_id")))
          .drop("_dup", "_known"))
    return {"shop_customers": c.select(*customers.columns, "reason"),
            "shop_orders": o.select(*orders.columns, "reason"),
            "order_lines": ln.select(*lines.columns, "reason")}


def write_ingested(flagged: dict[str, DataFrame], out_dir: str) -> None:
    """Kept rows become curated tables; set-aside rows go to one quarantine table with their reason."""
    quarantine = None
    for name, df in flagged.items():
        df.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            os.path.join(out_dir, "curated", name))
        bad = df.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row"))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))


def marketplace_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the three marketplace tables with declared schemas, check them, write curated and quarantine tables."""
    from pulsekit.session import output_dir
    out_dir = out_dir or output_dir(spark, tables_dir, "marketplace")
    flagged = flag_marketplace(read_table(spark, tables_dir, "shop_customers"),
                               read_table(spark, tables_dir, "shop_orders"),
                               read_table(spark, tables_dir, "order_lines"))
    write_ingested(flagged, out_dir)
    curated = {n: spark.read.parquet(os.path.join(out_dir, "curated", n)) for n in flagged}
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    kept = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_kept")) for n, df in curated.items()]
    kept_df = kept[0].unionByName(kept[1]).unionByName(kept[2])
    bad = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (kept_df.join(bad, "table_name", "left")
            .select("table_name",
                    (F.col("rows_kept") + F.coalesce(F.col("rows_quarantined"), F.lit(0))).alias("rows_in"),
                    "rows_kept", F.coalesce(F.col("rows_quarantined"), F.lit(0)).alias("rows_quarantined")))


# --------------------------------------------------------------------------- cohorts

def delivered_order_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with the buying person, cohort month and 30-day period since the first purchase."""
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .select("order_id", "customer_id", "order_purchase_timestamp")
                 .join(customers.select("customer_id", PERSON), "customer_id", "inner")
                 .drop("customer_id"))
    first = delivered.groupBy(PERSON).agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    return (delivered.join(first, PERSON, "inner")
            .select("order_id", PERSON, "order_purchase_timestamp",
                    month_start("first_purchase").alias("cohort"),
                    F.floor(F.datediff(F.to_date("order_purchase_timestamp"), F.to_date("first_purchase"))
                            / F.lit(PERIOD_DAYS)).cast("int").alias("period")))


def cohort_retention(cohorts: DataFrame) -> DataFrame:
    """Distinct persons per (cohort, period) and their share of the cohort's period 0."""
    counts = cohorts.groupBy("cohort", "period").agg(F.count_distinct(PERSON).alias("customers"))
    # One row per (cohort, period): a few thousand rows, so the cohort window is small.
    base = F.max(F.when(F.col("period") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "period", "customers",
                         F.try_divide(F.col("customers").cast("double"), base).alias("retention"))


def cohort_retention_matrix(retention: DataFrame) -> DataFrame:
    """One row per cohort: retention at periods 0..P (0 for absent cells), with the cohort size."""
    max_period = retention.agg(F.max("period").alias("max_period"))
    per_cohort = retention.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "retention"))).alias("cells"),
        F.max(F.when(F.col("period") == 0, F.col("customers"))).alias("cohort_size"))
    return (per_cohort.crossJoin(F.broadcast(max_period))
            .select("cohort", "cohort_size",
                    F.transform(F.sequence(F.lit(0), F.col("max_period")),
                                lambda k: F.coalesce(F.element_at(F.col("cells"), k), F.lit(0.0)))
                    .alias("retention")))


def median_retention(retention: DataFrame, period: int = 1) -> DataFrame:
    """Interpolated median retention over cohorts that have a row at ``period``."""
    at = retention.where(F.col("period") == period)
    # One value per cohort month: a bounded input for the exact median.
    return at.agg(F.lit(period).alias("period"), F.count(F.lit(1)).alias("cohorts"),
                  F.median("retention").alias("median_retention"))


def best_cohort(retention: DataFrame, period: int = 3) -> DataFrame:
    """The cohort or cohorts with the highest retention at ``period`` (all ties)."""
    at = retention.where(F.col("period") == period).select("cohort", "retention")
    return rows_at_max(at, "retention").select("cohort", "retention")


def new_customers(cohorts: DataFrame) -> DataFrame:
    """New buying persons per month: the size of each monthly cohort."""
    return cohorts.groupBy("cohort").agg(F.count_distinct(PERSON).alias("new_customers"))


def _lines_per_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum("price").alias("items_price"),
                                         F.count(F.lit(1)).alias("n_lines"))


def monthly_marketplace_metrics(cohorts: DataFrame, lines: DataFrame) -> DataFrame:
    """GMV, buyers, orders, order lines and ARPPU per purchase month.

    Lines are summed per order before the join, so the join is one-to-one.
    ``order_lines`` counts matched lines, an order without lines counting 1.
    """
    joined = cohorts.join(_lines_per_order(lines), "order_id", "left")
    return (joined.groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.coalesce(F.sum("items_price"), F.lit(0.0)).alias("gmv"),
                 F.count_distinct(PERSON).alias("customers"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(F.coalesce(F.col("n_lines"), F.lit(1))).cast("long").alias("order_lines"))
            .withColumn("arppu", F.try_divide(F.col("gmv"), F.col("customers"))))


def repeat_purchase_split(cohorts: DataFrame) -> DataFrame:
    """Persons with exactly one delivered order against more than one, with shares summing to 1."""
    per_person = cohorts.groupBy(PERSON).agg(F.count_distinct("order_id").alias("n"))
    totals = per_person.agg(F.count_if(F.col("n") == 1).alias("one"), F.count_if(F.col("n") > 1).alias("repeat"),
                            F.count(F.lit(1)).alias("all"))
    rows = [F.struct(F.lit(b).alias("buyers"), F.col(b).alias("customers"),
                     F.try_divide(F.col(b).cast("double"), F.col("all")).alias("share")) for b in ("one", "repeat")]
    return totals.select(F.inline(F.array(*rows)))


def customer_lifetime(cohorts: DataFrame) -> DataFrame:
    """Per person: first and last delivered purchase and the floored whole days between them."""
    return (cohorts.groupBy(PERSON).agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                                        F.max("order_purchase_timestamp").alias("last_purchase"))
            .withColumn("lifetime_days", floor_days_between("first_purchase", "last_purchase")))


def marketplace_unit_economics(monthly: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Monthly ARPPU times the mean customer lifetime in days (a money-times-days figure)."""
    mean_life = lifetime.agg(F.avg("lifetime_days").alias("mean_lifetime_days"))
    return (monthly.crossJoin(F.broadcast(mean_life))
            .select("month", "gmv", "customers", "arppu", "mean_lifetime_days",
                    (F.col("arppu") * F.col("mean_lifetime_days")).alias("ltv")))


# --------------------------------------------------------------------------- hypotheses

def order_facts(orders: DataFrame, customers: DataFrame, lines: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Orders of every status purchased on or after ``since``, with person and summed item price."""
    recent = orders.where(F.col("order_purchase_timestamp") >= ts_lit(to_date_value(since)))
    return (recent.join(customers.select("customer_id", PERSON), "customer_id", "left")
            .join(_lines_per_order(lines).select("order_id", "items_price"), "order_id", "left")
            .select("order_id", PERSON, "order_status", "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date", "items_price"))


def order_status_counts(orders: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Orders per status purchased on or after ``since``, largest first, with shares."""
    recent = orders.where(F.col("order_purchase_timestamp") >= ts_lit(to_date_value(since)))
    return value_counts(recent, "order_status").select(
        "order_status", F.col("count").alias("orders"), "share")


def order_durations(facts: DataFrame) -> DataFrame:
    """Whole days (floored 24-hour units) to deliver, to approve, to hand over, and the delay."""
    purchase = "order_purchase_timestamp"
    return facts.select(
        "order_id", PERSON, "order_status",
        floor_days_between(purchase, "order_delivered_customer_date").alias("delivery_time"),
        floor_days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay"),
        floor_days_between(purchase, "order_delivered_carrier_date").alias("transfer_time"),
        floor_days_between(purchase, "order_approved_at").alias("time_for_approve"),
    ).withColumn("delivery_impact", F.col("delay") - F.col("transfer_time"))


def delivery_membership(durations: DataFrame) -> DataFrame:
    on_time = F.col("delay") <= 0
    late_handover = (F.col("delay") > 0) & (F.col("delivery_impact") < 0)
    return (durations.where((F.col("order_status") == "delivered") & F.col("delay").isNotNull())
            .withColumn("segment", F.when(on_time, F.lit("on_time"))
                        .when(late_handover, F.lit("late_handover")).otherwise(F.lit("late_other"))))


def approval_membership(durations: DataFrame) -> DataFrame:
    return (durations.where(F.col("order_status").isin("delivered", "shipped", "invoiced", "processing")
                            & F.col("time_for_approve").isNotNull())
            .withColumn("segment", F.when(F.col("time_for_approve") >= 1, F.lit("slow_approval"))
                        .otherwise(F.lit("fast_approval"))))


def delivery_segments(durations: DataFrame) -> DataFrame:
    """Orders, persons, late share and delivery-time statistics per delivery segment."""
    members = delivery_membership(durations)
    counts = members.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct(PERSON).alias("customers"),
        F.avg("delivery_time").alias("mean"), F.stddev_samp("delivery_time").alias("std"),
        F.min("delivery_time").alias("min"), F.max("delivery_time").alias("max"))
    qs = quantiles(members, ["segment"], "delivery_time", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    late = counts.agg(F.sum(F.when(F.col("segment") != "on_time", F.col("orders"))).alias("_late"))
    return (counts.join(qs, "segment", "left").crossJoin(F.broadcast(late))
            .select("segment", "orders", "customers",
                    F.when(F.col("segment") != "on_time", F.try_divide(F.col("orders").cast("double"),
                                                                       F.col("_late"))).alias("late_share"),
                    "mean", "std", F.col("min").cast("long").alias("min"), "q25", "median", "q75",
                    F.col("max").cast("long").alias("max")))


def approval_segments(durations: DataFrame) -> DataFrame:
    """Orders and persons per approval segment: slow (a day or more to approve) or fast."""
    return approval_membership(durations).groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct(PERSON).alias("customers"))


def order_frequency(durations: DataFrame) -> DataFrame:
    """Per segment and k: persons with exactly k orders in the segment, their share and k * persons."""
    members = (delivery_membership(durations).select("segment", "order_id", PERSON)
               .unionByName(approval_membership(durations).select("segment", "order_id", PERSON))
               .where(F.col(PERSON).isNotNull()))
    per_person = members.groupBy("segment", PERSON).agg(F.count(F.lit(1)).alias("k"))
    per_k = per_person.groupBy("segment", "k").agg(F.count(F.lit(1)).alias("customers"))
    # (segment, k) rows: a handful per segment, so the segment window is small.
    seg_total = F.sum("customers").over(Window.partitionBy("segment"))
    return per_k.select("segment", "k", "customers", (F.col("customers") / seg_total).alias("share"),
                        (F.col("k") * F.col("customers")).alias("orders"))


def cancellation_uplift(facts: DataFrame, retention: DataFrame) -> DataFrame:
    """u persons with a cancellation, v of them with another order too, r median period-1 retention."""
    per_person = (facts.where(F.col(PERSON).isNotNull()).groupBy(PERSON)
                  .agg(F.max((F.col("order_status") == "canceled").cast("int")).alias("c"),
                       F.max((F.col("order_status") != "canceled").cast("int")).alias("o")))
    uv = per_person.agg(F.count_if(F.col("c") == 1).alias("u"),
                        F.count_if((F.col("c") == 1) & (F.col("o") == 1)).alias("v"))
    r = median_retention(retention, 1).select(F.col("median_retention").alias("r"))
    return (uv.crossJoin(F.broadcast(r))
            .select("u", "v", "r", F.bround(F.col("u") + (F.col("u") - F.col("v")) * F.col("r"), 0)
                    .cast("long").alias("uplift")))


def _frequency_uplift(freq: DataFrame, share_segment: str, b: DataFrame) -> DataFrame:
    shares = freq.where(F.col("segment") == share_segment).agg(
        F.sum(F.col("share") * (F.col("k") - 1)).alias("_s"))
    return (b.crossJoin(F.broadcast(shares))
            .select("b", F.bround(F.col("b") * F.coalesce(F.col("_s"), F.lit(0.0)), 0).cast("long").alias("uplift")))


def delivery_uplift(durations: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Repeat orders gained if late-handover persons behaved like on-time ones: round(sum share_k * b * (k-1))."""
    freq = freq if freq is not None else order_frequency(durations)
    b = (delivery_membership(durations).where(F.col("segment") == "late_handover")
         .agg(F.count_distinct(PERSON).alias("b")))
    return _frequency_uplift(freq, "on_time", b)


def approval_uplift(durations: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Repeat orders gained if slow approvals behaved like fast ones: round(sum share_k * b * (k-1))."""
    freq = freq if freq is not None else order_frequency(durations)
    slow = freq.where(F.col("segment") == "slow_approval")
    b = slow.agg(F.min_by("customers", "k").alias("b"))
    return _frequency_uplift(freq, "fast_approval", b)


# Impact scale: inclusive upper bounds of the uplift for impact 1 to 10.
IMPACT_BOUNDS = [50, 150, 350, 750, 1550, 3150, 6350, 12750, 25550, 51150]
# (confidence, ease) of each hypothesis.
HYPOTHESES = {"cancellation": (8, 6), "delivery": (10, 4), "approval": (5, 9)}


def impact_score(uplift) -> F.Column:
    u = F.col(uplift) if isinstance(uplift, str) else uplift
    expr = F.when(u < 0, F.lit(None))
    for i, bound in enumerate(IMPACT_BOUNDS, start=1):
        expr = expr.when(u <= bound, F.lit(i))
    return expr.cast("int")


def hypothesis_ice_ranking(facts: DataFrame, retention: DataFrame) -> DataFrame:
    """Impact, confidence, ease and ICE of the three hypotheses, ranked by ICE (ties share a rank)."""
    durations = order_durations(facts)
    freq = order_frequency(durations)
    uplifts = {"cancellation": cancellation_uplift(facts, retention),
               "delivery": delivery_uplift(durations, freq),
               "approval": approval_uplift(durations, freq)}
    rows = None
    for name, df in uplifts.items():
        conf, ease = HYPOTHESES[name]
        part = df.select(F.lit(name).alias("hypothesis"), "uplift", F.lit(conf).alias("confidence"),
                         F.lit(ease).alias("ease"))
        rows = part if rows is None else rows.unionByName(part)
    scored = rows.withColumn("impact", impact_score("uplift")).withColumn(
        "ice", (F.col("impact") * F.col("confidence") * F.col("ease")).cast("int"))
    # Three rows: a single-partition window is bounded.
    w = Window.orderBy(F.col("ice").desc_nulls_last())
    return scored.select("hypothesis", "uplift", "impact", F.col("confidence").cast("int").alias("confidence"),
                         F.col("ease").cast("int").alias("ease"), "ice", F.rank().over(w).cast("int").alias("rank"))


# --------------------------------------------------------------------------- jobs

def _market(spark, tables_dir):
    return (read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "shop_customers"),
            read_table(spark, tables_dir, "order_lines"))


def _cohorts(spark, tables_dir):
    orders, customers, _ = _market(spark, tables_dir)
    return delivered_order_cohorts(orders, customers)


def marketplace_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return marketplace_ingest(spark, tables_dir, out_dir)


def delivered_order_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cohorts(spark, tables_dir)


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(_cohorts(spark, tables_dir))


def cohort_retention_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention_matrix(cohort_retention(_cohorts(spark, tables_dir)))


def median_retention_job(spark: SparkSession, tables_dir: str, period: int = 1) -> DataFrame:
    return median_retention(cohort_retention(_cohorts(spark, tables_dir)), period)


def best_cohort_job(spark: SparkSession, tables_dir: str, period: int = 3) -> DataFrame:
    return best_cohort(cohort_retention(_cohorts(spark, tables_dir)), period)


def new_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_customers(_cohorts(spark, tables_dir))


def monthly_marketplace_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, lines = _market(spark, tables_dir)
    return monthly_marketplace_metrics(delivered_order_cohorts(orders, customers), lines)


def repeat_purchase_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_purchase_split(_cohorts(spark, tables_dir))


def customer_lifetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_lifetime(_cohorts(spark, tables_dir))


def marketplace_unit_economics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers, lines = _market(spark, tables_dir)
    cohorts = delivered_order_cohorts(orders, customers)
    return marketplace_unit_economics(monthly_marketplace_metrics(cohorts, lines), customer_lifetime(cohorts))


def _facts(spark, tables_dir, since):
    orders, customers, lines = _market(spark, tables_dir)
    return order_facts(orders, customers, lines, since)


def order_facts_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return _facts(spark, tables_dir, since)


def order_status_counts_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return order_status_counts(read_table(spark, tables_dir, "shop_orders"), since)


def order_durations_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return order_durations(_facts(spark, tables_dir, since))


def delivery_segments_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return delivery_segments(order_durations(_facts(spark, tables_dir, since)))


def approval_segments_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return approval_segments(order_durations(_facts(spark, tables_dir, since)))


def order_frequency_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return order_frequency(order_durations(_facts(spark, tables_dir, since)))


def cancellation_uplift_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return cancellation_uplift(_facts(spark, tables_dir, since), cohort_retention(_cohorts(spark, tables_dir)))


def delivery_uplift_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return delivery_uplift(order_durations(_facts(spark, tables_dir, since)))


def approval_uplift_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    return approval_uplift(order_durations(_facts(spark, tables_dir, since)))


def hypothesis_ice_ranking_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """All three sizings from one written set of order facts, then ICE scores and ranks."""
    from pulsekit.session import materialize
    facts = materialize(_facts(spark, tables_dir, since))
    return hypothesis_ice_ranking(facts, cohort_retention(_cohorts(spark, tables_dir)))


# --------------------------------------------------------------------------- reference SQL
# Each constant states, for the default parameters of the matching job, what
# the job returns; the tests run it on DuckDB over the same tables.

DELIVERED_ORDER_COHORTS_SQL = """
WITH d AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
           FROM shop_orders o JOIN shop_customers c USING (customer_id) WHERE o.order_status = 'delivered'),
     f AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS fp FROM d GROUP BY 1)
SELECT d.order_id, d.customer_unique_id, d.order_purchase_timestamp,
       CAST(date_trunc('month', f.fp) AS DATE) AS cohort,
       CAST(floor(datediff('day', CAST(f.fp AS DATE), CAST(d.order_purchase_timestamp AS DATE)) / 30) AS INTEGER)
         AS period
FROM d JOIN f USING (customer_unique_id)
"""

COHORT_RETENTION_SQL = f"""
WITH c AS ({DELIVERED_ORDER_COHORTS_SQL}),
     n AS (SELECT cohort, period, count(DISTINCT customer_unique_id) AS customers FROM c GROUP BY 1, 2)
SELECT cohort, period, customers,
       customers / max(CASE WHEN period = 0 THEN customers END) OVER (PARTITION BY cohort) AS retention
FROM n
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}), p AS (SELECT max(period) AS mp FROM r),
     g AS (SELECT c.cohort, CAST(t.k AS INTEGER) AS k FROM (SELECT DISTINCT cohort FROM r) c,
           range(0, (SELECT mp FROM p) + 1) t(k))
SELECT g.cohort, max(CASE WHEN g.k = 0 THEN r.customers END) AS cohort_size,
       list(coalesce(r.retention, 0.0) ORDER BY g.k) AS retention
FROM g LEFT JOIN r ON r.cohort = g.cohort AND r.period = g.k GROUP BY g.cohort
"""

MEDIAN_RETENTION_SQL = f"""
SELECT 1 AS period, count(*) AS cohorts, median(retention) AS median_retention
FROM ({COHORT_RETENTION_SQL}) WHERE period = 1
"""

BEST_COHORT_SQL = f"""
WITH r AS (SELECT * FROM ({COHORT_RETENTION_SQL}) WHERE period = 3)
SELECT cohort, retention FROM r WHERE retention = (SELECT max(retention) FROM r)
"""

NEW_CUSTOMERS_SQL = f"""
SELECT cohort, count(DISTINCT customer_unique_id) AS new_customers FROM ({DELIVERED_ORDER_COHORTS_SQL}) GROUP BY 1
"""

MONTHLY_MARKETPLACE_METRICS_SQL = f"""
WITH j AS (SELECT c.*, l.price, l.order_id AS line_order FROM ({DELIVERED_ORDER_COHORTS_SQL}) c
           LEFT JOIN order_lines l USING (order_id))
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, coalesce(sum(price), 0.0) AS gmv,
       count(DISTINCT customer_unique_id) AS customers, count(DISTINCT order_id) AS orders,
       count(*) AS order_lines,
       coalesce(sum(price), 0.0) / count(DISTINCT customer_unique_id) AS arppu
FROM j GROUP BY 1
"""

REPEAT_PURCHASE_SPLIT_SQL = f"""
WITH p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM ({DELIVERED_ORDER_COHORTS_SQL}) GROUP BY 1)
SELECT 'one' AS buyers, count(*) FILTER (WHERE n = 1) AS customers,
       count(*) FILTER (WHERE n = 1) / count(*) AS share FROM p
UNION ALL
SELECT 'repeat', count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE n > 1) / count(*) FROM p
"""

CUSTOMER_LIFETIME_SQL = f"""
SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp)))
                  / 86400000000) AS BIGINT) AS lifetime_days
FROM ({DELIVERED_ORDER_COHORTS_SQL}) GROUP BY 1
"""

MARKETPLACE_UNIT_ECONOMICS_SQL = f"""
WITH m AS ({MONTHLY_MARKETPLACE_METRICS_SQL}),
     l AS (SELECT avg(lifetime_days) AS mean_lifetime_days FROM ({CUSTOMER_LIFETIME_SQL}))
SELECT month, gmv, customers, arppu, mean_lifetime_days, arppu * mean_lifetime_days AS ltv FROM m, l
"""

ORDER_FACTS_SQL = """
SELECT o.order_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       l.items_price
FROM shop_orders o LEFT JOIN shop_customers c USING (customer_id)
     LEFT JOIN (SELECT order_id, sum(price) AS items_price FROM order_lines GROUP BY 1) l USING (order_id)
WHERE o.order_purchase_timestamp >= TIMESTAMP '2025-09-01'
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2025-09-01' GROUP BY 1
"""

_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000) AS BIGINT)"

ORDER_DURATIONS_SQL = f"""
SELECT order_id, customer_unique_id, order_status,
       {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} AS delivery_time,
       {_DAYS.format(a='order_estimated_delivery_date', b='order_delivered_customer_date')} AS delay,
       {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_carrier_date')} AS transfer_time,
       {_DAYS.format(a='order_purchase_timestamp', b='order_approved_at')} AS time_for_approve,
       {_DAYS.format(a='order_estimated_delivery_date', b='order_delivered_customer_date')}
         - {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_carrier_date')} AS delivery_impact
FROM ({ORDER_FACTS_SQL})
"""

_DELIVERY_MEMBERS = f"""
SELECT *, CASE WHEN delay <= 0 THEN 'on_time' WHEN delivery_impact < 0 THEN 'late_handover' ELSE 'late_other' END
            AS segment
FROM ({ORDER_DURATIONS_SQL}) WHERE order_status = 'delivered' AND delay IS NOT NULL
"""

_APPROVAL_MEMBERS = f"""
SELECT *, CASE WHEN time_for_approve >= 1 THEN 'slow_approval' ELSE 'fast_approval' END AS segment
FROM ({ORDER_DURATIONS_SQL})
WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing') AND time_for_approve IS NOT NULL
"""

DELIVERY_SEGMENTS_SQL = f"""
WITH m AS ({_DELIVERY_MEMBERS}),
     s AS (SELECT segment, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
                  avg(delivery_time) AS mean, stddev_samp(delivery_time) AS std, min(delivery_time) AS min,
                  quantile_cont(delivery_time, 0.25) AS q25, quantile_cont(delivery_time, 0.5) AS median,
                  quantile_cont(delivery_time, 0.75) AS q75, max(delivery_time) AS max FROM m GROUP BY 1)
SELECT segment, orders, customers,
       CASE WHEN segment <> 'on_time'
            THEN orders / (SELECT sum(orders) FROM s WHERE segment <> 'on_time') END AS late_share,
       mean, std, min, q25, median, q75, max
FROM s
"""

APPROVAL_SEGMENTS_SQL = f"""
SELECT segment, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM ({_APPROVAL_MEMBERS}) GROUP BY 1
"""

ORDER_FREQUENCY_SQL = f"""
WITH m AS (SELECT segment, order_id, customer_unique_id FROM ({_DELIVERY_MEMBERS})
           UNION ALL SELECT segment, order_id, customer_unique_id FROM ({_APPROVAL_MEMBERS})),
     p AS (SELECT segment, customer_unique_id, count(*) AS k FROM m WHERE customer_unique_id IS NOT NULL
           GROUP BY 1, 2),
     kk AS (SELECT segment, k, count(*) AS customers FROM p GROUP BY 1, 2)
SELECT segment, k, customers, customers / sum(customers) OVER (PARTITION BY segment) AS share,
       k * customers AS orders
FROM kk
"""

CANCELLATION_UPLIFT_SQL = f"""
WITH p AS (SELECT customer_unique_id, bool_or(order_status = 'canceled') AS c,
                  bool_or(order_status <> 'canceled') AS o
           FROM ({ORDER_FACTS_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY 1),
     uv AS (SELECT count(*) FILTER (WHERE c) AS u, count(*) FILTER (WHERE c AND o) AS v FROM p),
     r AS (SELECT median_retention AS r FROM ({MEDIAN_RETENTION_SQL}))
SELECT u, v, r, CAST(round_even(u + (u - v) * r, 0) AS BIGINT) AS uplift FROM uv, r
"""

DELIVERY_UPLIFT_SQL = f"""
WITH f AS ({ORDER_FREQUENCY_SQL}),
     b AS (SELECT count(DISTINCT customer_unique_id) AS b FROM ({_DELIVERY_MEMBERS}) WHERE segment = 'late_handover'),
     s AS (SELECT sum(share * (k - 1)) AS s FROM f WHERE segment = 'on_time')
SELECT b, CAST(round_even(b * coalesce(s, 0.0), 0) AS BIGINT) AS uplift FROM b, s
"""

APPROVAL_UPLIFT_SQL = f"""
WITH f AS ({ORDER_FREQUENCY_SQL}),
     b AS (SELECT arg_min(customers, k) AS b FROM f WHERE segment = 'slow_approval'),
     s AS (SELECT sum(share * (k - 1)) AS s FROM f WHERE segment = 'fast_approval')
SELECT b, CAST(round_even(b * coalesce(s, 0.0), 0) AS BIGINT) AS uplift FROM b, s
"""

HYPOTHESIS_ICE_RANKING_SQL = f"""
WITH u AS (SELECT 'cancellation' AS hypothesis, uplift, 8 AS confidence, 6 AS ease FROM ({CANCELLATION_UPLIFT_SQL})
           UNION ALL SELECT 'delivery', uplift, 10, 4 FROM ({DELIVERY_UPLIFT_SQL})
           UNION ALL SELECT 'approval', uplift, 5, 9 FROM ({APPROVAL_UPLIFT_SQL})),
     i AS (SELECT *, CAST(CASE WHEN uplift < 0 THEN NULL WHEN uplift <= 50 THEN 1 WHEN uplift <= 150 THEN 2
                          WHEN uplift <= 350 THEN 3 WHEN uplift <= 750 THEN 4 WHEN uplift <= 1550 THEN 5
                          WHEN uplift <= 3150 THEN 6 WHEN uplift <= 6350 THEN 7 WHEN uplift <= 12750 THEN 8
                          WHEN uplift <= 25550 THEN 9 WHEN uplift <= 51150 THEN 10 END AS INTEGER) AS impact FROM u)
SELECT hypothesis, uplift, impact, confidence, ease, CAST(impact * confidence * ease AS INTEGER) AS ice,
       CAST(rank() OVER (ORDER BY impact * confidence * ease DESC NULLS LAST) AS INTEGER) AS rank
FROM i
"""

MARKETPLACE_INGEST_SQL = """
WITH cd AS (SELECT customer_id FROM shop_customers GROUP BY 1 HAVING count(*) > 1),
     od AS (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1),
     ld AS (SELECT order_id, order_item_id FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1)
SELECT 'shop_customers' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM cd)) AS rows_kept,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM cd)) AS rows_quarantined
FROM shop_customers
UNION ALL
SELECT 'shop_orders', count(*),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT order_id IN (SELECT order_id FROM od)
             OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
             OR customer_id IS NULL AS bad FROM shop_orders)
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT (order_id, order_item_id) IN (SELECT (order_id, order_item_id) FROM ld)
             OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
             OR order_id IS NULL AS bad FROM order_lines)
"""
