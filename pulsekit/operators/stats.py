"""Two-sample tests computed from grouped moments and distributed rank counts.

Every test takes a unit table (one row per experiment unit) with an arm
column and a value column, compares arm ``a`` with arm ``b`` and accepts
``by`` keys, so one job tests many segments, variants or replicates at once.
Units are reduced to per-(by, arm) moments with ordinary partial
aggregation; rank-based tests first count units per distinct value, then use
the range-partitioned prefix sums of :mod:`pulsekit.operators.ranks`.  No
test gathers the units of an arm in one task.

Results carry ``n_a, n_b, statistic, df, p_value, significant``; statistics
are arm ``a`` minus arm ``b``; p-values are two-sided; ``significant`` is
``p_value < alpha`` and false when the p-value is undefined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.distributions import f_upper_p, t_two_sided_p
from pulsekit.operators.ranks import prefix_sums, quantiles

TEST_COLUMNS = ["n_a", "n_b", "statistic", "df", "p_value", "significant"]
_ERF = "org.apache.commons.math3.special.Erf"


def _in(arm: str, label) -> Column:
    return F.col(arm) == F.lit(label)


def _two_arms(units: DataFrame, arm: str, a, b) -> DataFrame:
    return units.where(F.col(arm).isin(a, b))


def arm_moments(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: size, mean and sample variance of ``value`` in each arm (NULL values skipped)."""
    aggs = []
    for tag, label in (("a", a), ("b", b)):
        v = F.when(_in(arm, label), F.col(value))
        aggs += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"m_{tag}"), F.var_samp(v).alias(f"v_{tag}")]
    return _two_arms(units, arm, a, b).groupBy(*by).agg(*aggs)


def _result(df: DataFrame, by, statistic: Column, dof: Column, p: Column, alpha: float,
            extra: Sequence[Column] = ()) -> DataFrame:
    return df.select(*by, F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"),
                     statistic.cast("double").alias("statistic"), dof.cast("double").alias("df"), *extra,
                     p.cast("double").alias("p_value")).withColumn(
        "significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def welch_from_moments(moments: DataFrame, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Welch's t from per-arm moments, with the Welch-Satterthwaite degrees of freedom."""
    sa, sb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    se2 = sa + sb
    t = F.try_divide(F.col("m_a") - F.col("m_b"), F.sqrt(se2))
    dof = F.try_divide(se2 * se2, sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1))
    return _result(moments, list(by), t, F.when(t.isNotNull(), dof), t_two_sided_p(t, dof), alpha)


def welch_test(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = (),
               alpha: float = 0.05) -> DataFrame:
    """Welch two-sample t-test of ``value`` between arms ``a`` and ``b``."""
    return welch_from_moments(arm_moments(units, arm, value, a, b, by), by, alpha)


def student_test(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = (),
                 alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test with ``n_a + n_b - 2`` degrees of freedom."""
    m = arm_moments(units, arm, value, a, b, by)
    na, nb = F.col("n_a"), F.col("n_b")
    dof = na + nb - 2
    s2 = F.try_divide((na - 1) * F.col("v_a") + (nb - 1) * F.col("v_b"), dof)
    t = F.try_divide(F.col("m_a") - F.col("m_b"), F.sqrt(s2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    return _result(m, list(by), t, F.when(dof > 0, dof), t_two_sided_p(t, dof), alpha)


def levene_test(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = (),
                alpha: float = 0.05) -> DataFrame:
    """Levene's test centred on arm medians (Brown-Forsythe), k = 2 groups.

    ``df`` is k-1 and ``df2`` is N-k.  Medians are exact and distributed; the
    deviations are then reduced to per-arm moments.
    """
    by = list(by)
    two = _two_arms(units, arm, a, b).where(F.col(value).isNotNull())
    med = quantiles(two, [*by, arm], value, {"_median": 0.5}).drop("n")
    # One row per (by, arm): the adaptive join broadcasts it or splits a hot arm.
    z = two.join(med, [*by, arm], "inner").select(*by, arm, F.abs(F.col(value) - F.col("_median")).alias("_z"))
    m = arm_moments(z, arm, "_z", a, b, by)
    na, nb = F.col("n_a"), F.col("n_b")
    n = na + nb
    grand = (na * F.col("m_a") + nb * F.col("m_b")) / n
    between = na * F.pow(F.col("m_a") - grand, 2) + nb * F.pow(F.col("m_b") - grand, 2)
    within = (na - 1) * F.coalesce(F.col("v_a"), F.lit(0.0)) + (nb - 1) * F.coalesce(F.col("v_b"), F.lit(0.0))
    w = F.when((na > 0) & (nb > 0), F.try_divide((n - 2) * between, within))
    df1, df2 = F.lit(1.0), (n - 2).cast("double")
    return _result(m, by, w, F.when(w.isNotNull(), df1), f_upper_p(w, df1, df2), alpha,
                   extra=[F.when(w.isNotNull(), df2).alias("df2")]).select(
        *by, "n_a", "n_b", "statistic", "df", "df2", "p_value", "significant")


def _rank_counts(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str]) -> DataFrame:
    """Units per distinct (by, value) in each arm, with prefix sums over ascending values."""
    by = list(by)
    counts = (_two_arms(units, arm, a, b).where(F.col(value).isNotNull())
              .groupBy(*by, value)
              .agg(F.count_if(_in(arm, a)).cast("double").alias("c_a"),
                   F.count_if(_in(arm, b)).cast("double").alias("c_b"))
              .withColumn("c_t", F.col("c_a") + F.col("c_b")))
    return prefix_sums(counts, by, value, ["c_t", "c_b"])


def mann_whitney_test(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = (),
                      alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney U of arm ``a`` with mid-ranks, tie correction and continuity correction.

    z = (|U - n_a n_b / 2| - 0.5) / sd and p = 2 * (1 - Phi(z)), capped at 1.
    """
    by = list(by)
    ranked = _rank_counts(units, arm, value, a, b, by)
    midrank = F.col("c_t_before") + (F.col("c_t") + 1) / 2.0
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("c_a")).alias("n_a"), F.sum(F.col("c_b")).alias("n_b"),
        F.sum(F.col("c_a") * midrank).alias("r_a"),
        F.sum(F.pow(F.col("c_t"), 3) - F.col("c_t")).alias("ties"))
    na, nb = F.col("n_a"), F.col("n_b")
    n = na + nb
    u = F.col("r_a") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    z = F.try_divide(F.abs(u - na * nb / 2.0) - 0.5, F.sqrt(var))
    p = F.least(F.reflect(F.lit(_ERF), F.lit("erfc"), z / math.sqrt(2.0)).cast("double"), F.lit(1.0))
    p = F.when(z.isNotNull() & ~F.isnan(z), p)
    return _result(agg, by, F.when((na > 0) & (nb > 0), u), F.lit(None), p, alpha)


def superiority_probability(units: DataFrame, arm: str, value: str, a, b, by: Sequence[str] = (),
                            low: float = 45.0, high: float = 55.0) -> DataFrame:
    """Exact share of (x in a, y in b) pairs with x > y; ties are not wins.

    Counted as the sum over a's distinct values of (a units at the value) times
    (b units strictly below it), never by forming pairs.
    """
    by = list(by)
    ranked = _rank_counts(units, arm, value, a, b, by)
    agg = ranked.groupBy(*by).agg(F.sum("c_a").cast("long").alias("n_a"), F.sum("c_b").cast("long").alias("n_b"),
                                  F.sum(F.col("c_a") * F.col("c_b_before")).alias("_wins"))
    prob = F.try_divide(F.col("_wins"), F.col("n_a").cast("double") * F.col("n_b"))
    return agg.select(*by, "n_a", "n_b", prob.alias("probability")).withColumn(
        "percent", F.col("probability") * 100.0).withColumn(
        "different", (F.col("percent") < low) | (F.col("percent") > high))


def proportions_z_test(units: DataFrame, arm: str, success: str, a, b, by: Sequence[str] = (),
                       alpha: float = 0.05) -> DataFrame:
    """Two-proportion z-test with the pooled proportion."""
    by = list(by)
    aggs = []
    for tag, label in (("a", a), ("b", b)):
        aggs += [F.count_if(_in(arm, label)).alias(f"n_{tag}"),
                 F.count_if(_in(arm, label) & F.col(success)).alias(f"x_{tag}")]
    m = _two_arms(units, arm, a, b).groupBy(*by).agg(*aggs)
    na, nb, xa, xb = (F.col(c).cast("double") for c in ("n_a", "n_b", "x_a", "x_b"))
    pooled = F.try_divide(xa + xb, na + nb)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb)))
    z = F.try_divide(F.try_divide(xa, na) - F.try_divide(xb, nb), se)
    p = F.least(F.reflect(F.lit(_ERF), F.lit("erfc"), F.abs(z) / math.sqrt(2.0)).cast("double"), F.lit(1.0))
    return _result(m, by, z, F.lit(None), F.when(z.isNotNull(), p), alpha)
