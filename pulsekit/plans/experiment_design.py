"""Planning, watching and sharpening the CTR experiment: detectable effects, a daily monitor, earlier behaviour as a covariate."""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.distributions import normal_two_sided_p
from pulsekit.operators import stats
from pulsekit.plans.common import between_dates, date_lit, day_after_last, last_date, to_date_value
from pulsekit.plans.experiments import ARM, DEFAULT_ARMS, UNIT, experiment_user_ctr
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

PERIOD = ("2026-10-01", "2026-11-30")
EARLIER = ("2026-09-01", "2026-09-30")


# --------------------------------------------------------------------------- earlier behaviour as a covariate

def adjusted_units(units: DataFrame, feed: DataFrame, earlier=EARLIER) -> DataFrame:
    """Units with their ``ctr``, and ``adjusted``: the part that the user's CTR of the ``earlier`` period doesn't explain.

    The slope ``theta`` is fitted over both arms together.  A user without an
    earlier CTR counts as average, so their value stays as it is.
    """
    past = between_dates(feed, "time", *earlier).groupBy(UNIT).agg(
        F.try_divide(F.count_if(F.col("action") == "like").cast("double"), F.count_if(F.col("action") == "view")).alias("x"))
    joined = materialize(units.where("ctr IS NOT NULL").select(ARM, UNIT, "ctr").join(past, UNIT, "left"))
    # Users without x sit at its mean and add nothing to either sum, so the slope is that of the others.
    both = F.col("x").isNotNull()
    known = lambda c: F.when(both, F.col(c))
    slope = F.when(F.min("x") < F.max("x"), F.covar_pop(known("x"), known("ctr")) / F.var_pop("x"))
    line = joined.agg(F.avg("x").alias("_mean"), F.coalesce(slope, F.lit(0.0)).alias("theta"))
    shift = F.coalesce(F.col("theta") * (F.col("x") - F.col("_mean")), F.lit(0.0))
    return joined.crossJoin(F.broadcast(line)).select(ARM, UNIT, "ctr", "theta", (F.col("ctr") - shift).alias("adjusted"))


def cuped_ctr_test(units: DataFrame, feed: DataFrame, earlier=EARLIER, a=1, b=2, alpha: float = 0.05) -> DataFrame:
    """Welch test of user CTR as measured ('raw') and after removing what the earlier period explains ('adjusted')."""
    adjusted = materialize(adjusted_units(units.where(F.col(ARM).isin(a, b)), feed, earlier))
    parts = []
    for variant, value in (("raw", "ctr"), ("adjusted", "adjusted")):
        moments = stats.arm_moments(adjusted, ARM, value, a, b)
        whole = adjusted.agg(F.coalesce(F.max("theta"), F.lit(0.0)).alias("theta"), F.var_samp(value).alias("variance"))
        parts.append(moments.crossJoin(F.broadcast(whole)).withColumn("variant", F.lit(variant))
                     .withColumn("mean_diff", F.col("m_a") - F.col("m_b")))
    return stats.welch_from_moments(parts[0].unionByName(parts[1]), ["variant", "theta", "variance", "mean_diff"], alpha).select(
        "variant", "n_a", "n_b", "theta", "variance", "mean_diff", "statistic", "df", "p_value", "significant")


# --------------------------------------------------------------------------- day-by-day monitor

def _day_changes(feed: DataFrame, start, end, arms) -> DataFrame:
    """Per day and arm: how users, rated users and the sums of their cumulative CTR and its square change."""
    daily = between_dates(feed, "time", start, end).where(F.col(ARM).isin(*arms)).groupBy(ARM, UNIT, F.to_date("time").alias("day")).agg(
        F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views"))
    so_far = Window.partitionBy(ARM, UNIT).orderBy("day")  # a user has at most one row per day
    ctr = F.try_divide(F.sum("likes").over(so_far).cast("double"), F.sum("views").over(so_far))
    rated = daily.select(ARM, UNIT, "day", ctr.alias("now"))
    moves = rated.select(ARM, "day", "now", F.lag("now").over(so_far).alias("was"), F.row_number().over(so_far).alias("_nth"))
    change = lambda now, was: F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(was, F.lit(0)))
    now, was = F.col("now"), F.col("was")
    return moves.groupBy("day", ARM).agg(F.count_if(F.col("_nth") == 1).alias("users"), change(now.isNotNull().cast("long"), was.isNotNull().cast("long")).alias("n"),
                                         change(now, was).alias("s"), change(now * now, was * was).alias("q"))


def experiment_monitor(feed: DataFrame, start, end, arms=DEFAULT_ARMS, alpha: float = 0.05) -> DataFrame:
    """The CTR test as it stood after each day from ``start`` to ``end``, and whether the arms are of equal size.

    Every day adds only the changes it made to its users' CTR; the history is
    read once.  ``balance_p`` is the chi-square test of equal arm sizes over all
    users seen so far.
    """
    a, b = arms
    changes = _day_changes(feed, start, end, arms)
    columns = [F.sum(F.when(F.col(ARM) == label, F.col(c))).alias(f"{c}_{tag}") for tag, label in (("a", a), ("b", b)) for c in ("users", "n", "s", "q")]
    days = feed.sparkSession.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"))
    per_day = days.join(changes.groupBy("day").agg(*columns), "day", "left")
    so_far = Window.orderBy("day")  # one row per calendar day
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    sums = per_day.select("day", *[total(f"{c}_{tag}").alias(f"{c}_{tag}") for tag in "ab" for c in ("users", "n", "s", "q")])
    moments = ["day", "users_a", "users_b"]
    for tag in "ab":
        n, s, q = (F.col(f"{c}_{tag}") for c in ("n", "s", "q"))
        spread = q - F.try_divide(s * s, n)
        # equal values leave only rounding errors in the difference
        spread = F.when(spread <= 1e-12 * q, 0.0).otherwise(spread)
        moments += [f"n_{tag}", F.try_divide(s, n).alias(f"m_{tag}"), F.when(n > 1, spread / (n - 1)).alias(f"v_{tag}")]
    tested = sums.select(*moments).withColumn("mean_diff", F.col("m_a") - F.col("m_b")).withColumn("balance_p", normal_two_sided_p(
        F.try_divide(F.col("users_a") - F.col("users_b"), F.sqrt(F.col("users_a") + F.col("users_b")))))
    return stats.welch_from_moments(tested, ["day", "mean_diff", "balance_p"], alpha).select(
        "day", "n_a", "n_b", "mean_diff", "statistic", "df", "p_value", "significant", "balance_p")


# --------------------------------------------------------------------------- planning

def experiment_plan(feed: DataFrame, as_of, n_groups: int = 4, alpha: float = 0.05, power: float = 0.8, lift: float = 0.05, weeks: int = 8) -> DataFrame:
    """The smallest CTR difference that 1 to ``weeks`` weeks of traffic before ``as_of`` would detect, and the users needed for a relative ``lift``.

    The periods lie within each other, so one scan sums each user's views and
    likes for all of them.
    """
    as_of = to_date_value(as_of)
    rows = between_dates(feed, "time", as_of - dt.timedelta(days=7 * weeks), as_of - dt.timedelta(days=1))
    week = F.floor((F.datediff(date_lit(as_of), F.to_date("time")) - 1) / 7) + 1
    counted = rows.select(UNIT, "action", week.alias("_week"))
    users = counted.groupBy(UNIT).agg(*[
        F.try_divide(F.count_if((F.col("action") == "like") & (F.col("_week") <= w)).cast("double"),
                     F.count_if((F.col("action") == "view") & (F.col("_week") <= w))).alias(f"ctr_{w}") for w in range(1, weeks + 1)])
    periods = users.agg(F.array(*[F.struct(F.lit(w).alias("weeks"), F.count(f"ctr_{w}").alias("users"), F.avg(f"ctr_{w}").alias("mean_ctr"),
                                           F.stddev_samp(f"ctr_{w}").alias("sd_ctr")) for w in range(1, weeks + 1)]).alias("_periods")).select(F.inline("_periods"))
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    sized = periods.withColumn("users_per_group", F.col("users") / F.lit(float(n_groups)))
    sized = sized.withColumn("detectable", z * F.col("sd_ctr") * F.sqrt(F.try_divide(F.lit(2.0), F.col("users_per_group"))))
    ratio = F.try_divide(z * F.col("sd_ctr"), lift * F.col("mean_ctr"))
    return sized.select("weeks", "users", "users_per_group", "mean_ctr", "sd_ctr", "detectable",
                        F.try_divide(100 * F.col("detectable"), F.col("mean_ctr")).alias("detectable_pct"), (2 * ratio * ratio).alias("users_needed"))


# --------------------------------------------------------------------------- jobs over a data folder

def cuped_ctr_test_job(spark: SparkSession, tables_dir: str, start=PERIOD[0], end=PERIOD[1], earlier=EARLIER, arms=DEFAULT_ARMS) -> DataFrame:
    feed = read_table(spark, tables_dir, "feed_actions")
    return cuped_ctr_test(experiment_user_ctr(feed, start, end, arms), feed, earlier, *arms)


def experiment_monitor_job(spark: SparkSession, tables_dir: str, start=PERIOD[0], end=None, arms=DEFAULT_ARMS) -> DataFrame:
    feed = read_table(spark, tables_dir, "feed_actions")
    return experiment_monitor(feed, start, end or last_date((feed, "time")), arms)


def experiment_plan_job(spark: SparkSession, tables_dir: str, as_of=None, n_groups: int = 4) -> DataFrame:
    feed = read_table(spark, tables_dir, "feed_actions")
    return experiment_plan(feed, as_of or day_after_last((feed, "time")), n_groups)


# --------------------------------------------------------------------------- reference SQL

EXPERIMENT_PLAN_SQL = """
WITH d AS (SELECT CAST(max(time) AS DATE) + 1 AS as_of FROM feed_actions),
     u AS (SELECT w.weeks, user_id, (count(*) FILTER (WHERE action = 'like')) / (count(*) FILTER (WHERE action = 'view')) AS ctr
           FROM range(1, 9) w(weeks), d, feed_actions WHERE CAST(time AS DATE) >= as_of - CAST(7 * w.weeks AS INTEGER) AND time < as_of
           GROUP BY 1, 2 HAVING count(*) FILTER (WHERE action = 'view') > 0),
     p AS (SELECT CAST(weeks AS INTEGER) AS weeks, count(*) AS users, avg(ctr) AS mean_ctr, stddev_samp(ctr) AS sd_ctr FROM u GROUP BY 1)
SELECT *, users / 4 AS users_per_group, 2.8015852181 * sd_ctr * sqrt(2 / (users / 4)) AS detectable,
       100 * 2.8015852181 * sd_ctr * sqrt(2 / (users / 4)) / mean_ctr AS detectable_pct, 2 * (2.8015852181 * sd_ctr / (0.05 * mean_ctr)) ** 2 AS users_needed FROM p
"""
