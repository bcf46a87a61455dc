"""Activity metrics of the social app: daily and weekly feed and message reports.

Every metric here is an aggregate keyed by date (or week), so a job over many
days is one plan: inputs are cut to the date range at the scan, reduced
map-side by the aggregation keys, and only then shuffled.  The automated
account that makes a tenth of all feed rows collapses to one row per day in
the partial aggregate before any exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.dates import event_date, week_start
from pulsekit.functions.formatting import fixed, signed_percent
from pulsekit.plans.common import (before, between_dates, date_lit, date_span, day_after_last, stack,
                                   last_date, to_date_value)
from pulsekit.sources.tables import read_table

APP_METRICS = ["messages", "senders", "receivers", "dau", "views", "likes", "ctr"]
ATTRS = ["age", "gender", "os"]


# --------------------------------------------------------------------------- daily feed

def feed_daily(feed: DataFrame) -> DataFrame:
    """DAU, views, likes and CTR per calendar date of ``time`` (repeats count)."""
    return (feed.select(event_date("time").alias("event_date"), "user_id", "action")
            .groupBy("event_date")
            .agg(F.count_distinct("user_id").alias("dau"),
                 F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes"))
            .withColumn("ctr", F.try_divide(F.col("likes"), F.col("views"))))


def daily_feed_metrics(feed: DataFrame, as_of=None) -> DataFrame:
    """Feed DAU, views, likes and likes per view per day, over rows before ``as_of``."""
    return feed_daily(before(feed, "time", to_date_value(as_of)))


def weekly_feed_report(feed: DataFrame, as_of) -> DataFrame:
    """The last seven whole days before ``as_of`` with a digest of the latest day.

    ``message`` carries the digest on the latest date's row and is NULL on the
    others.
    """
    as_of = to_date_value(as_of)
    daily = feed_daily(between_dates(feed, "time", as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=1)))
    latest = F.max("event_date").over(_whole())
    digest = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.date_format("event_date", "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), F.col("dau").cast("string")),
        F.concat(F.lit("Views: "), F.col("views").cast("string")),
        F.concat(F.lit("Likes: "), F.col("likes").cast("string")),
        F.concat(F.lit("CTR: "), F.coalesce(fixed("ctr", 3), F.lit("n/a"))))
    return daily.withColumn("message", F.when(F.col("event_date") == latest, digest))


def _whole():
    from pyspark.sql import Window
    # Seven rows at most: one per report day.
    return Window.partitionBy(F.lit(1))


# --------------------------------------------------------------------------- whole app

def messages_daily(messages: DataFrame) -> DataFrame:
    return (messages.select(event_date("time").alias("event_date"), "user_id", "receiver_id")
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("user_id").alias("senders"),
                 F.count_distinct("receiver_id").alias("receivers")))


def daily_app_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages, senders, receivers, feed DAU, views, likes and CTR per date of either table.

    Both sides are aggregated to one row per date before the full join, so the
    join moves a few hundred rows whatever the event volume.
    """
    joined = messages_daily(messages).join(feed_daily(feed), "event_date", "full")
    counters = ["messages", "senders", "receivers", "dau", "views", "likes"]
    return joined.select("event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters],
                         F.try_divide(F.coalesce(F.col("likes"), F.lit(0)), F.col("views")).alias("ctr"))


def app_daily_report(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Day-over-day change of the seven whole-app metrics for yesterday.

    ``current`` is yesterday's value (0 when yesterday has no rows),
    ``previous`` the day before's (NULL when that day has no rows), and
    ``change_pct`` = 100 * (current - previous) / previous.
    """
    as_of = to_date_value(as_of)
    y, p = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=2)
    daily = daily_app_metrics(between_dates(feed, "time", p, y), between_dates(messages, "time", p, y))
    is_y, is_p = F.col("event_date") == date_lit(y), F.col("event_date") == date_lit(p)
    # A global aggregate over at most two daily rows: always one row, even with no data.
    aggs = [F.max(is_y.cast("int")).alias("has_y")]
    for m in APP_METRICS:
        aggs += [F.max(F.when(is_y, F.col(m).cast("double"))).alias(f"c_{m}"),
                 F.max(F.when(is_p, F.col(m).cast("double"))).alias(f"p_{m}")]
    wide = daily.agg(*aggs)
    rows = []
    for m in APP_METRICS:
        current = F.when(F.col("has_y") == 1, F.col(f"c_{m}")).otherwise(F.lit(0.0))
        prev = F.col(f"p_{m}")
        rows.append(F.struct(F.lit(m).alias("metric"), date_lit(y).alias("report_date"),
                             current.alias("current"), prev.alias("previous"),
                             F.when(prev != 0, F.try_divide(F.lit(100.0) * (current - prev), prev))
                             .alias("change_pct")))
    return wide.select(F.inline(F.array(*rows)))


#: The morning report's lines: metric and its label.
REPORT_LABELS = {"dau": "DAU", "messages": "Отправлено сообщений", "senders": "Отправители", "receivers": "Получатели",
                 "views": "Просмотры", "likes": "Лайки", "ctr": "CTR"}


def app_report_digest(report: DataFrame) -> DataFrame:
    """The morning report as one text, from :func:`app_daily_report` rows: each value with its change on the day before."""
    line = lambda metric: F.max(F.when(F.col("metric") == metric, F.struct(
        F.coalesce("current", F.lit(0.0)).alias("value"), F.when(F.col("previous") != 0, 100 * (F.coalesce("current", F.lit(0.0)) - F.col("previous")) / F.col("previous")).alias("change"))))
    wide = report.groupBy("report_date").agg(*[line(m).alias(m) for m in REPORT_LABELS])
    lines = [F.concat(F.lit("*Ежедневный отчет* (за "), F.date_format("report_date", "yyyy-MM-dd"), F.lit("):"))]
    for metric, label in REPORT_LABELS.items():
        value, change = F.col(metric)["value"], F.col(metric)["change"]
        text = F.concat(fixed(100 * value, 2), F.lit("%")) if metric == "ctr" else value.cast("long").cast("string")
        signed = F.concat(F.when(change < 0, "-").otherwise("+"), fixed(F.abs(change), 1), F.lit("% д/д"))
        lines.append(F.concat(F.lit(f"{label}: "), text, F.lit(" ("), F.coalesce(signed, F.lit("нет данных")), F.lit(")")))
    return wide.select("report_date", F.concat_ws("\n", *lines).alias("message"))


def app_daily_digest(report: DataFrame) -> DataFrame:
    """One text message from :func:`app_daily_report` rows (metric order as in the report)."""
    order = F.array(*[F.lit(m) for m in APP_METRICS])
    line = F.concat(F.col("metric"), F.lit(": "), F.coalesce(fixed("current", 2), F.lit("n/a")),
                    F.lit(" ("), signed_percent("change_pct"), F.lit(")"))
    ranked = report.select(F.array_position(order, F.col("metric")).alias("pos"), line.alias("line"),
                           "report_date")
    return ranked.groupBy("report_date").agg(
        F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))),
                                      lambda s: s["line"])).alias("message"))


def app_week_over_week(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Each whole-app metric, Monday to Sunday of yesterday's week, beside last week's same weekday.

    The fourteen daily rows are stacked to (metric, weekday, week) and
    folded per (metric, weekday); a fixed metric-by-weekday grid keeps all
    49 cells, with NULL where a day has no rows or lies after yesterday.
    """
    as_of = to_date_value(as_of)
    y = as_of - dt.timedelta(days=1)
    monday = y - dt.timedelta(days=y.weekday())
    start = monday - dt.timedelta(days=7)
    daily = daily_app_metrics(between_dates(feed, "time", start, y), between_dates(messages, "time", start, y))
    offset = F.datediff(F.col("event_date"), date_lit(start))
    long = stack(daily, ["event_date"], APP_METRICS).select(
        "metric", (offset % 7).alias("weekday"), (offset >= 7).alias("this"), "value")
    folded = long.groupBy("metric", "weekday").agg(
        F.max(F.when(F.col("this"), F.col("value"))).alias("this_week"),
        F.max(F.when(~F.col("this"), F.col("value"))).alias("last_week"))
    spark = feed.sparkSession
    grid = spark.createDataFrame([(m, wd, monday + dt.timedelta(days=wd)) for m in APP_METRICS for wd in range(7)],
                                 "metric string, weekday int, day date")
    # Both sides hold at most 49 rows.
    return (grid.join(F.broadcast(folded), ["metric", "weekday"], "left")
            .select("metric", "weekday", "day", "this_week", "last_week"))


# --------------------------------------------------------------------------- audience

def weekly_audience_flow(feed: DataFrame, since=None, as_of=None) -> DataFrame:
    """Retained, new and gone (negative) feed users per Monday-based week.

    Users are first reduced to distinct (user, week) pairs, so the per-user
    window that finds the neighbouring active weeks sees at most one row per
    week, even for the busiest account.
    """
    as_of = to_date_value(as_of)
    since = to_date_value(since)
    cur_week = None if as_of is None else as_of - dt.timedelta(days=as_of.weekday())
    rows = feed
    if since is not None:
        since_week = since - dt.timedelta(days=since.weekday())
        rows = rows.where(F.col("time") >= F.lit(dt.datetime.combine(since_week - dt.timedelta(days=7),
                                                                   dt.time())).cast("timestamp_ntz"))
    if cur_week is not None:
        rows = rows.where(F.col("time") < F.lit(dt.datetime.combine(cur_week, dt.time())).cast("timestamp_ntz"))
    weeks = rows.select("user_id", week_start("time").alias("week")).distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("week")
    flagged = weeks.select(
        "week",
        (F.lag("week").over(w) == F.date_sub("week", 7)).alias("was_active"),
        F.coalesce(F.lead("week").over(w) == F.date_add("week", 7), F.lit(False)).alias("stays"))
    status = F.array(
        F.struct(F.col("week").alias("week"),
                 F.when(F.coalesce(F.col("was_active"), F.lit(False)), F.lit("retained"))
                 .otherwise(F.lit("new")).alias("status"), F.lit(1).alias("sign")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit("gone").alias("status"),
                 F.when(~F.col("stays"), F.lit(-1)).otherwise(F.lit(0)).alias("sign")))
    exploded = flagged.select(F.inline(status)).where(F.col("sign") != 0)
    if since is not None:
        exploded = exploded.where(F.col("week") >= date_lit(since))
    if cur_week is not None:
        exploded = exploded.where(F.col("week") < date_lit(cur_week))
    return (exploded.groupBy("week", "status").agg(F.sum("sign").cast("long").alias("users"))
            .where(F.col("users") != 0))


def weekly_audience_matrix(flow: DataFrame) -> DataFrame:
    """The audience flow pivoted for display: one row per week with new, retained and gone columns (0 if absent)."""
    wide = flow.groupBy("week").pivot("status", ["new", "retained", "gone"]).agg(F.sum("users"))
    return wide.select("week", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s)
                                 for s in ("new", "retained", "gone")])


def approx_weekly_audience(feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct feed users per (week, os) and per week.

    Each (week, os) group keeps a mergeable HLL sketch (exact while small,
    about 0.8% error at ``lg_k`` 14); the all-users row of a week is the union
    of its os sketches, so the events are scanned and shuffled once.
    """
    per_os = (feed.select(week_start("time").alias("week"), "os", "user_id")
              .groupBy("week", "os").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    by_os = per_os.where(F.col("os").isNotNull()).select(
        "week", "os", F.hll_sketch_estimate("sketch").cast("long").alias("users"))
    overall = per_os.groupBy("week").agg(F.hll_union_agg("sketch").alias("sketch")).select(
        "week", F.lit(None).cast("string").alias("os"), F.hll_sketch_estimate("sketch").cast("long").alias("users"))
    return by_os.unionByName(overall)


# --------------------------------------------------------------------------- per user, per day

def _feed_groups(feed: DataFrame) -> DataFrame:
    return (feed.select(event_date("time").alias("event_date"), "user_id", *ATTRS, "action")
            .groupBy("event_date", "user_id", *ATTRS)
            .agg(F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes")))


def _received(messages: DataFrame) -> DataFrame:
    return (messages.select(event_date("time").alias("event_date"), F.col("receiver_id").alias("user_id"),
                            F.col("user_id").alias("sender_id"))
            .groupBy("event_date", "user_id")
            .agg(F.count(F.lit(1)).alias("messages_received"),
                 F.count_distinct("sender_id").alias("users_received")))


def _sender_groups(messages: DataFrame) -> DataFrame:
    sent = (messages.select(event_date("time").alias("event_date"), "user_id", *ATTRS, "receiver_id")
            .groupBy("event_date", "user_id", *ATTRS)
            .agg(F.count(F.lit(1)).alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent")))
    return sent.join(_received(messages), ["event_date", "user_id"], "left")


COUNTERS = ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]


def user_daily_activity(feed: DataFrame, messages: DataFrame, start=None, end=None,
                        keep_receive_only: bool = False) -> DataFrame:
    """Per (date, user, age, gender, os): feed views and likes beside messages sent and received.

    Received counts attach to each of the user's sending groups of the day; a
    user who only received is dropped unless ``keep_receive_only``, which
    gives such a user one row with NULL attributes.  NULL attributes form
    their own group (the merge is null-safe).
    """
    feed = between_dates(feed, "time", start, end)
    messages = between_dates(messages, "time", start, end)
    keys = ["event_date", "user_id", *ATTRS]
    f = _feed_groups(feed).alias("f")
    s = _sender_groups(messages).alias("s")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    merged = f.join(s, cond, "full").select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS])
    if keep_receive_only:
        senders = messages.select(event_date("time").alias("event_date"), "user_id").distinct()
        only = _received(messages).join(senders, ["event_date", "user_id"], "left_anti")
        merged = merged.unionByName(only.select(
            "event_date", "user_id", F.lit(None).cast("int").alias("age"), F.lit(None).cast("int").alias("gender"),
            F.lit(None).cast("string").alias("os"),
            *[F.coalesce(F.col(c) if c in ("messages_received", "users_received") else F.lit(0), F.lit(0))
              .cast("long").alias(c) for c in COUNTERS]))
    return merged.select(*keys, "views", "likes", "messages_sent", "users_sent", "messages_received",
                         "users_received")


SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", "views", "likes", "messages_received",
                 "messages_sent", "users_received", "users_sent"]


def dimension_slices(activity: DataFrame) -> DataFrame:
    """Sum the six counters by date and each of os, gender and age in one grouping-sets pass.

    Groups whose value is NULL are left out of that dimension; values become
    text.  Per-user distinct counts are summed, not deduplicated.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in COUNTERS]
    grouped = activity.groupingSets(
        [["event_date", "os"], ["event_date", "gender"], ["event_date", "age"]],
        "event_date", "os", "gender", "age").agg(*sums, F.grouping_id().alias("gid"))
    dimension = (F.when(F.col("gid") == 3, F.lit("os")).when(F.col("gid") == 5, F.lit("gender"))
                 .when(F.col("gid") == 6, F.lit("age")))
    value = (F.when(F.col("gid") == 3, F.col("os")).when(F.col("gid") == 5, F.col("gender").cast("string"))
             .when(F.col("gid") == 6, F.col("age").cast("string")))
    return (grouped.select(dimension.alias("dimension"), value.alias("dimension_value"), "*")
            .where(F.col("dimension_value").isNotNull())
            .select(*SLICE_COLUMNS))


def daily_slices(feed: DataFrame, messages: DataFrame, start, end=None) -> DataFrame:
    """The published sliced table for the days ``start`` .. ``end`` (one plan for all days)."""
    return dimension_slices(user_daily_activity(feed, messages, start, end or start))


def publish_slices(slices: DataFrame, path: str, start=None, end=None) -> None:
    """Write the sliced table, replacing exactly the dates present in ``slices``.

    Dynamic partition overwrite creates the table on first use and swaps in
    whole ``event_date`` partitions, so a rerun or a restart after a failure
    leaves one copy of each day; other days are untouched.  A day from
    ``start`` to ``end`` without rows is replaced by an empty partition.
    """
    from pulsekit.session import materialize
    slices = materialize(slices)
    (slices.repartition("event_date").sortWithinPartitions("dimension", "dimension_value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))
    if start is not None:
        start, end = to_date_value(start), to_date_value(end or start)
        filled = {r[0] for r in slices.select("event_date").distinct().collect()}  # one value per calendar day
        nothing = slices.drop("event_date").limit(0)
        for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)):
            if day not in filled:
                nothing.write.mode("overwrite").parquet(f"{path}/event_date={day}")


def read_published(spark: SparkSession, path: str, start, end=None) -> DataFrame:
    df = spark.read.parquet(path)
    start, end = to_date_value(start), to_date_value(end or start)
    return (df.where((F.col("event_date") >= date_lit(start)) & (F.col("event_date") <= date_lit(end)))
            .select(*SLICE_COLUMNS))


# --------------------------------------------------------------------------- jobs over a data folder

def _tables(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_actions"), read_table(spark, tables_dir, "message_actions")


def daily_feed_metrics_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    feed, _ = _tables(spark, tables_dir)
    return daily_feed_metrics(feed, as_of)


def weekly_feed_report_job(spark: SparkSession, tables_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Report for ``as_of`` (default: the day after the last feed row); the digest is written as a text file."""
    from pulsekit.session import output_dir
    from pulsekit.sources.files import sink_text
    feed, _ = _tables(spark, tables_dir)
    as_of = to_date_value(as_of) or day_after_last((feed, "time"))
    report = weekly_feed_report(feed, as_of)
    sink_text(report.where(F.col("message").isNotNull()), "message",
              out_path or output_dir(spark, tables_dir, f"reports/weekly_feed/{as_of:%Y%m%d}"))
    return report


def daily_app_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_app_metrics(*_tables(spark, tables_dir))


def app_daily_report_job(spark: SparkSession, tables_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Yesterday's day-over-day changes; the digest text is written as a report file.

    The seven report rows are written once, so the events are scanned once
    for both the digest and the returned table.
    """
    from pulsekit.session import materialize, output_dir
    from pulsekit.sources.files import sink_text
    feed, messages = _tables(spark, tables_dir)
    as_of = to_date_value(as_of) or day_after_last((feed, "time"), (messages, "time"))
    report = materialize(app_daily_report(feed, messages, as_of))
    sink_text(app_daily_digest(report), "message", out_path or output_dir(spark, tables_dir, f"reports/app_daily/{as_of:%Y%m%d}"))
    return report


def app_daily_digest_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day-over-day report as one text message (report_date, message)."""
    feed, messages = _tables(spark, tables_dir)
    as_of = to_date_value(as_of) or day_after_last((feed, "time"), (messages, "time"))
    return app_daily_digest(app_daily_report(feed, messages, as_of))


def app_report_digest_job(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Deliver the morning report: ``out_dir/message`` holds its text, ``out_dir/history`` all daily metrics as CSV with a header."""
    from pulsekit.session import materialize, output_dir
    from pulsekit.sources.files import sink_csv, sink_text
    feed, messages = _tables(spark, tables_dir)
    as_of = to_date_value(as_of) or day_after_last((feed, "time"), (messages, "time"))
    out_dir = out_dir or output_dir(spark, tables_dir, f"reports/app_digest/{as_of:%Y%m%d}")
    digest = materialize(app_report_digest(app_daily_report(feed, messages, as_of)))
    sink_text(digest, "message", f"{out_dir}/message")
    sink_csv(daily_app_metrics(feed, messages).orderBy("event_date"), f"{out_dir}/history", header=True)
    return digest


def app_week_over_week_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    feed, messages = _tables(spark, tables_dir)
    as_of = as_of or day_after_last((feed, "time"), (messages, "time"))
    return app_week_over_week(feed, messages, as_of)


def weekly_audience_flow_job(spark: SparkSession, tables_dir: str, since=None, as_of=None) -> DataFrame:
    feed, _ = _tables(spark, tables_dir)
    as_of = as_of or day_after_last((feed, "time"))
    return weekly_audience_flow(feed, since, as_of)


def weekly_audience_matrix_job(spark: SparkSession, tables_dir: str, since=None, as_of=None) -> DataFrame:
    feed, _ = _tables(spark, tables_dir)
    as_of = as_of or day_after_last((feed, "time"))
    return weekly_audience_matrix(weekly_audience_flow(feed, since, as_of))


def approx_weekly_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed, _ = _tables(spark, tables_dir)
    return approx_weekly_audience(feed)


def user_daily_activity_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                            keep_receive_only: bool = False) -> DataFrame:
    feed, messages = _tables(spark, tables_dir)
    return user_daily_activity(feed, messages, start, end, keep_receive_only)


def daily_slice_etl_job(spark: SparkSession, tables_dir: str, day=None, out_path: str | None = None) -> DataFrame:
    """Nightly job: build day ``day`` (default: the last day with rows), publish it, read it back."""
    from pulsekit.session import output_dir
    feed, messages = _tables(spark, tables_dir)
    day = to_date_value(day) or last_date((feed, "time"), (messages, "time"))
    out_path = out_path or output_dir(spark, tables_dir, "published/daily_slices")
    publish_slices(daily_slices(feed, messages, day), out_path, day)
    return read_published(spark, out_path, day)


def daily_slice_backfill_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                             out_path: str | None = None) -> DataFrame:
    """Rebuild every day from ``start`` to ``end`` (default: all days with rows) in one job."""
    from pulsekit.session import output_dir
    feed, messages = _tables(spark, tables_dir)
    start, end = to_date_value(start), to_date_value(end)
    if start is None or end is None:
        first, last = date_span((feed, "time"), (messages, "time"))
        start, end = start or first, end or last
    out_path = out_path or output_dir(spark, tables_dir, "published/daily_slices_backfill")
    publish_slices(daily_slices(feed, messages, start, end), out_path, start, end)
    return read_published(spark, out_path, start, end)


# --------------------------------------------------------------------------- reference SQL
# Each constant states, for the default parameters of the matching job, what
# the job returns; the tests run it on DuckDB over the same tables.

_FEED_DAY = """
    SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions {where} GROUP BY 1"""

DAILY_FEED_METRICS_SQL = f"""
SELECT event_date, dau, views, likes, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM ({_FEED_DAY.format(where='')})
"""

WEEKLY_FEED_REPORT_METRICS_SQL = f"""
WITH p AS (SELECT CAST(max(time) AS DATE) + 1 AS as_of FROM feed_actions)
SELECT event_date, dau, views, likes, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM ({_FEED_DAY.format(where='WHERE CAST(time AS DATE) BETWEEN (SELECT as_of - 7 FROM p) AND (SELECT as_of - 1 FROM p)')})
"""

DAILY_APP_METRICS_SQL = f"""
WITH m AS (SELECT CAST(time AS DATE) AS event_date, count(*) AS messages, count(DISTINCT user_id) AS senders,
                  count(DISTINCT receiver_id) AS receivers FROM message_actions GROUP BY 1),
     f AS ({_FEED_DAY.format(where='')})
SELECT coalesce(m.event_date, f.event_date) AS event_date, coalesce(messages, 0) AS messages,
       coalesce(senders, 0) AS senders, coalesce(receivers, 0) AS receivers, coalesce(dau, 0) AS dau,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE likes / views END AS ctr
FROM m FULL JOIN f ON m.event_date = f.event_date
"""

APP_DAILY_REPORT_SQL = f"""
WITH p AS (SELECT greatest((SELECT CAST(max(time) AS DATE) FROM feed_actions),
                           (SELECT CAST(max(time) AS DATE) FROM message_actions)) + 1 AS as_of),
     d AS ({DAILY_APP_METRICS_SQL}),
     l AS (SELECT * FROM (SELECT event_date, CAST(messages AS DOUBLE) AS messages, CAST(senders AS DOUBLE) AS senders,
                           CAST(receivers AS DOUBLE) AS receivers, CAST(dau AS DOUBLE) AS dau,
                           CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, ctr FROM d)
           UNPIVOT INCLUDE NULLS (value FOR metric IN (messages, senders, receivers, dau, views, likes, ctr))),
     metrics AS (SELECT * FROM (VALUES ('messages'), ('senders'), ('receivers'), ('dau'), ('views'), ('likes'),
                                       ('ctr')) t(metric)),
     y AS (SELECT metric, value FROM l WHERE event_date = (SELECT as_of - 1 FROM p)),
     pr AS (SELECT metric, value FROM l WHERE event_date = (SELECT as_of - 2 FROM p)),
     hy AS (SELECT count(*) > 0 AS has_y FROM d WHERE event_date = (SELECT as_of - 1 FROM p))
SELECT metrics.metric, (SELECT as_of - 1 FROM p) AS report_date,
       CASE WHEN (SELECT has_y FROM hy) THEN y.value ELSE 0.0 END AS current,
       pr.value AS previous,
       CASE WHEN pr.value = 0 OR pr.value IS NULL THEN NULL
            ELSE 100.0 * ((CASE WHEN (SELECT has_y FROM hy) THEN y.value ELSE 0.0 END) - pr.value) / pr.value END
         AS change_pct
FROM metrics LEFT JOIN y USING (metric) LEFT JOIN pr USING (metric)
"""

APP_WEEK_OVER_WEEK_SQL = f"""
WITH p AS (SELECT greatest((SELECT CAST(max(time) AS DATE) FROM feed_actions),
                           (SELECT CAST(max(time) AS DATE) FROM message_actions)) AS y),
     wk AS (SELECT y, CAST(date_trunc('week', y) AS DATE) AS monday FROM p),
     d AS ({DAILY_APP_METRICS_SQL}),
     l AS (SELECT * FROM (SELECT event_date, CAST(messages AS DOUBLE) AS messages, CAST(senders AS DOUBLE) AS senders,
                           CAST(receivers AS DOUBLE) AS receivers, CAST(dau AS DOUBLE) AS dau,
                           CAST(views AS DOUBLE) AS views, CAST(likes AS DOUBLE) AS likes, ctr FROM d)
           UNPIVOT INCLUDE NULLS (value FOR metric IN (messages, senders, receivers, dau, views, likes, ctr))),
     grid AS (SELECT metric, wd AS weekday, CAST((SELECT monday FROM wk) + CAST(wd AS INTEGER) AS DATE) AS day
              FROM (VALUES ('messages'), ('senders'), ('receivers'), ('dau'), ('views'), ('likes'), ('ctr')) m(metric),
                   range(7) r(wd))
SELECT g.metric, CAST(g.weekday AS INTEGER) AS weekday, g.day,
       CASE WHEN g.day <= (SELECT y FROM wk) THEN t.value END AS this_week, lw.value AS last_week
FROM grid g LEFT JOIN l t ON t.metric = g.metric AND t.event_date = g.day
            LEFT JOIN l lw ON lw.metric = g.metric AND lw.event_date = g.day - 7
"""

WEEKLY_AUDIENCE_FLOW_SQL = """
WITH p AS (SELECT CAST(date_trunc('week', CAST(max(time) AS DATE) + 1) AS DATE) AS cur_week FROM feed_actions),
     uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM feed_actions
            WHERE CAST(time AS DATE) < (SELECT cur_week FROM p)),
     cur AS (SELECT a.week, a.user_id, b.user_id IS NOT NULL AS was FROM uw a
             LEFT JOIN uw b ON a.user_id = b.user_id AND b.week = a.week - 7),
     gone AS (SELECT CAST(a.week + 7 AS DATE) AS week, a.user_id FROM uw a
              LEFT JOIN uw b ON a.user_id = b.user_id AND b.week = a.week + 7 WHERE b.user_id IS NULL)
SELECT * FROM (
  SELECT week, CASE WHEN was THEN 'retained' ELSE 'new' END AS status, count(*) AS users FROM cur GROUP BY 1, 2
  UNION ALL
  SELECT week, 'gone' AS status, -count(*) AS users FROM gone WHERE week < (SELECT cur_week FROM p) GROUP BY 1
) WHERE users <> 0
"""

USER_DAILY_ACTIVITY_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS event_date, user_id, age, gender, os,
                  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions GROUP BY ALL),
     s AS (SELECT CAST(time AS DATE) AS event_date, user_id, age, gender, os, count(*) AS messages_sent,
                  count(DISTINCT receiver_id) AS users_sent FROM message_actions GROUP BY ALL),
     r AS (SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id, count(*) AS messages_received,
                  count(DISTINCT user_id) AS users_received FROM message_actions GROUP BY ALL),
     sr AS (SELECT s.*, coalesce(r.messages_received, 0) AS messages_received,
                   coalesce(r.users_received, 0) AS users_received
            FROM s LEFT JOIN r USING (event_date, user_id))
SELECT coalesce(f.event_date, sr.event_date) AS event_date, coalesce(f.user_id, sr.user_id) AS user_id,
       coalesce(f.age, sr.age) AS age, coalesce(f.gender, sr.gender) AS gender, coalesce(f.os, sr.os) AS os,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_sent, 0) AS users_sent, coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM f FULL JOIN sr ON f.event_date = sr.event_date AND f.user_id = sr.user_id AND f.age IS NOT DISTINCT FROM sr.age
     AND f.gender IS NOT DISTINCT FROM sr.gender AND f.os IS NOT DISTINCT FROM sr.os
"""

_SLICES_FROM_ACTIVITY = """
SELECT event_date, dimension, dimension_value, sum(views) AS views, sum(likes) AS likes,
       sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent,
       sum(users_received) AS users_received, sum(users_sent) AS users_sent
FROM (SELECT a.*, 'os' AS dimension, os AS dimension_value FROM a
      UNION ALL SELECT a.*, 'gender', CAST(gender AS VARCHAR) FROM a
      UNION ALL SELECT a.*, 'age', CAST(age AS VARCHAR) FROM a)
WHERE dimension_value IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_SLICE_BACKFILL_SQL = f"""
WITH a AS ({USER_DAILY_ACTIVITY_SQL})
{_SLICES_FROM_ACTIVITY}
"""

DAILY_SLICE_ETL_SQL = f"""
WITH a AS (SELECT * FROM ({USER_DAILY_ACTIVITY_SQL})
           WHERE event_date = greatest((SELECT CAST(max(time) AS DATE) FROM feed_actions),
                                       (SELECT CAST(max(time) AS DATE) FROM message_actions)))
{_SLICES_FROM_ACTIVITY}
"""

WEEKLY_AUDIENCE_MATRIX_SQL = f"""
SELECT week, coalesce(sum(users) FILTER (WHERE status = 'new'), 0) AS new,
       coalesce(sum(users) FILTER (WHERE status = 'retained'), 0) AS retained,
       coalesce(sum(users) FILTER (WHERE status = 'gone'), 0) AS gone
FROM ({WEEKLY_AUDIENCE_FLOW_SQL}) GROUP BY week
"""
