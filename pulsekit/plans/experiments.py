"""The feed CTR experiment: user units, splits, tests, smoothing, buckets, bootstrap and A/A checks.

Events are reduced once to one unit per (arm, user) with likes and views;
every test then runs on units.  Tests take ``by`` keys, so the segment,
pairwise and variant reports are single jobs rather than loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.hashing import hex_mod, salted_digest, salted_group, xxhash_bucket
from pulsekit.operators import stats
from pulsekit.operators.ranks import quantiles
from pulsekit.operators.reshape import histogram
from pulsekit.operators.resampling import poisson_bootstrap as _bootstrap
from pulsekit.operators.resampling import repeated_draws
from pulsekit.plans.common import between_dates
from pulsekit.session import materialize
from pulsekit.sources.tables import read_table

ARM = "exp_group"
UNIT = "user_id"
DEFAULT_ARMS = (1, 2)
AA_ARMS = (2, 3)
AA_START, AA_END = "2026-09-01", "2026-09-30"
SPLIT_SALT, SPLIT_GROUPS = "exp_mess_1", 4


# --------------------------------------------------------------------------- units

def experiment_user_ctr(feed: DataFrame, start=None, end=None, arms: Sequence[int] | None = DEFAULT_ARMS) -> DataFrame:
    """Likes, views and CTR per (arm, user) over the dates ``start`` .. ``end`` inclusive."""
    rows = between_dates(feed, "time", start, end)
    if arms is not None:
        rows = rows.where(F.col(ARM).isin(*arms))
    return _ctr(rows, ARM, UNIT)


def _ctr(rows: DataFrame, *keys: str) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(F.col("action") == "view").alias("views"))
            .withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views"))))


def _rated(units: DataFrame) -> DataFrame:
    return units.where(F.col("ctr").isNotNull())


def hash_split_user_ctr(feed: DataFrame, start=AA_START, end=AA_END, salt: str = SPLIT_SALT, n_groups: int = SPLIT_GROUPS) -> DataFrame:
    """Likes, views and CTR per user over the dates ``start`` .. ``end`` inclusive, the arm being the user's group of :func:`hash_split_users`.

    The units are written before they are split, so only users are hashed, not events.
    """
    users = materialize(_ctr(between_dates(feed, "time", start, end), UNIT))
    return users.select(salted_group(UNIT, salt, n_groups).alias(ARM), "*")


def hash_split_users(feed: DataFrame, salt: str = SPLIT_SALT, n_groups: int = SPLIT_GROUPS) -> DataFrame:
    """Every distinct feed user with a salted-MD5 group and that group's size."""
    users = (feed.select(UNIT).distinct()
             .select(UNIT, salted_digest(UNIT, salt).alias("_digest"))
             .select(UNIT, hex_mod("_digest", n_groups).alias("grp")))
    # The size table has at most n_groups rows.  Its key is made non-nullable and
    # the join is a left join, so the optimizer infers no not-null test of the
    # hash that it could push below the distinct (which would hash every event).
    sizes = users.groupBy(F.coalesce("grp", F.lit(-1)).alias("_g")).agg(F.count(F.lit(1)).alias("group_size"))
    return (users.join(F.broadcast(sizes), F.col("grp") == F.col("_g"), "left")
            .select(UNIT, "grp", "group_size"))


def arm_summary(units: DataFrame) -> DataFrame:
    """Per arm: users, exact interpolated median user CTR and pooled CTR."""
    base = units.groupBy(ARM).agg(
        F.count(F.lit(1)).alias("users"),
        F.try_divide(F.sum("likes").cast("double"), F.sum("views")).alias("pooled_ctr"))
    med = quantiles(units, [ARM], "ctr", {"median_ctr": 0.5}).drop("n")
    return base.join(med, ARM, "left").select(ARM, "users", "median_ctr", "pooled_ctr")


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha * g) / (views + alpha) with g the pooled CTR of the user's own arm."""
    pooled = units.groupBy(ARM).agg(F.try_divide(F.sum("likes").cast("double"), F.sum("views")).alias("_g"))
    # One row per arm.
    return (units.join(F.broadcast(pooled), ARM, "inner")
            .select(ARM, UNIT, "likes", "views",
                    F.try_divide(F.col("likes") + F.lit(alpha) * F.col("_g"), F.col("views") + F.lit(alpha))
                    .alias("smoothed_ctr")))


def bucket_metrics(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Per (arm, hash bucket): users, pooled CTR and the exact 0.9 quantile (element floor(0.9 m))."""
    bucketed = units.withColumn("bucket", xxhash_bucket(UNIT, buckets))
    base = bucketed.groupBy(ARM, "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.try_divide(F.sum("likes").cast("double"), F.sum("views")).alias("bucket_ctr"))
    q = quantiles(bucketed, [ARM, "bucket"], "ctr", {"ctr9": 0.9}, method="lower_index").drop("n")
    return base.join(q, [ARM, "bucket"], "left").select(ARM, "bucket", "users", "bucket_ctr", "ctr9")


def ctr_histogram(units: DataFrame, bins: int = 30) -> DataFrame:
    """User CTR counts in ``bins`` equal-width bins spanning both arms, every bin listed."""
    h = histogram(_rated(units), "ctr", bins, by=[ARM])
    return h.select(ARM, "bin", "lower", "upper", F.col("count").alias("users"))


def approx_arm_quantiles(units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 0.9 quantile of user CTR per arm (rank error about 1/accuracy)."""
    q = F.percentile_approx("ctr", [0.5, 0.9], accuracy)
    return (_rated(units).groupBy(ARM).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
            .select(ARM, "users", F.col("_q")[0].alias("median_ctr"), F.col("_q")[1].alias("ctr90")))


# --------------------------------------------------------------------------- tests on units

def welch_t_test(units: DataFrame, a=1, b=2, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of user CTR between arms ``a`` and ``b`` (users with views only)."""
    return stats.welch_test(_rated(units), ARM, "ctr", a, b, alpha=alpha)


def levene_test(units: DataFrame, a=1, b=2, alpha: float = 0.05) -> DataFrame:
    """Median-centred Levene test of equal variance of user CTR between two arms."""
    return stats.levene_test(_rated(units), ARM, "ctr", a, b, alpha=alpha)


def mann_whitney_test(units: DataFrame, a=1, b=2, alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney U test of user CTR between two arms (normal form, tie and continuity corrected)."""
    return stats.mann_whitney_test(_rated(units), ARM, "ctr", a, b, alpha=alpha)


def superiority_probability(units: DataFrame, a=1, b=2) -> DataFrame:
    """Exact chance that a user CTR of arm ``a`` beats one of arm ``b``, flagged outside 45-55%."""
    return stats.superiority_probability(_rated(units), ARM, "ctr", a, b)


def segment_memberships(feed: DataFrame, start=None, end=None) -> DataFrame:
    """(arm, user, dimension, value) for gender and traffic source; a user may be in several values."""
    rows = between_dates(feed, "time", start, end)
    pairs = F.array(F.struct(F.lit("gender").alias("dimension"), F.col("gender").cast("string").alias("dimension_value")),
                    F.struct(F.lit("source").alias("dimension"), F.col("source").alias("dimension_value")))
    return (rows.select(ARM, UNIT, F.inline(pairs)).where(F.col("dimension_value").isNotNull()).distinct())


def segment_ctr_tests(feed: DataFrame, start=None, end=None, arms=DEFAULT_ARMS, alpha: float = 0.05) -> DataFrame:
    """Welch test of user CTR between two arms within every gender and source segment, in one job."""
    units = _rated(experiment_user_ctr(feed, start, end, arms))
    seg = segment_memberships(feed.where(F.col(ARM).isin(*arms)), start, end)
    joined = units.join(seg, [ARM, UNIT], "inner")
    return stats.welch_test(joined, ARM, "ctr", arms[0], arms[1], by=["dimension", "dimension_value"], alpha=alpha)


def pairwise_group_tests(units: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch tests for every pair of arms, from one pass of per-arm moments."""
    m = _rated(units).groupBy(ARM).agg(F.count("ctr").alias("n"), F.avg("ctr").alias("m"),
                                       F.var_samp("ctr").alias("v"))
    left = m.select(F.col(ARM).alias("group_a"), F.col("n").alias("n_a"), F.col("m").alias("m_a"),
                    F.col("v").alias("v_a"))
    right = m.select(F.col(ARM).alias("group_b"), F.col("n").alias("n_b"), F.col("m").alias("m_b"),
                     F.col("v").alias("v_b"))
    # One row per arm on each side: the pair table has k(k-1)/2 rows.
    pairs = left.join(F.broadcast(right), F.col("group_a") < F.col("group_b"), "inner")
    return stats.welch_from_moments(pairs, ["group_a", "group_b"], alpha)


def ctr_variants(units: DataFrame, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    """The raw, smoothed and bucketed CTR units stacked as (variant, exp_group, value)."""
    raw = _rated(units).select(F.lit("raw").alias("variant"), ARM, F.col("ctr").alias("value"))
    smooth = smoothed_ctr(units, alpha).select(F.lit("smoothed").alias("variant"), ARM,
                                               F.col("smoothed_ctr").alias("value"))
    bucketed = bucket_metrics(units, buckets).select(F.lit("bucketed").alias("variant"), ARM,
                                                     F.col("bucket_ctr").alias("value"))
    return raw.unionByName(smooth).unionByName(bucketed).where(F.col("value").isNotNull())


def ctr_experiment_report(units: DataFrame, a=1, b=2, alpha: float = 0.05, smoothing: float = 5.0,
                          buckets: int = 50) -> DataFrame:
    """Levene, Welch and Mann-Whitney on raw, smoothed and bucketed CTR, each test run once over all variants."""
    return ctr_variant_tests(ctr_variants(units, smoothing, buckets), a, b, alpha)


def ctr_variant_tests(variants: DataFrame, a=1, b=2, alpha: float = 0.05) -> DataFrame:
    """The three tests over a stacked (variant, exp_group, value) table, one row per (variant, test)."""
    cols = ["variant", "test", "n_a", "n_b", "statistic", "df", "p_value", "significant"]
    v = variants
    lev = stats.levene_test(v, ARM, "value", a, b, by=["variant"], alpha=alpha).withColumn("test", F.lit("levene"))
    wel = stats.welch_test(v, ARM, "value", a, b, by=["variant"], alpha=alpha).withColumn("test", F.lit("welch"))
    mw = stats.mann_whitney_test(v, ARM, "value", a, b, by=["variant"], alpha=alpha).withColumn(
        "test", F.lit("mann_whitney"))
    return lev.select(*cols).unionByName(wel.select(*cols)).unionByName(mw.select(*cols))


# --------------------------------------------------------------------------- resampling

def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Pooled CTR per arm for each of ``replicates`` Poisson(1)-weighted resamples of users."""
    return _bootstrap(units, ARM, "likes", "views", replicates, seed)


def bootstrap_difference(replicates: DataFrame, a=1, b=2) -> DataFrame:
    """Mean, 2.5% and 97.5% percentiles and share above 0 of ctr_b - ctr_a over replicates."""
    per = replicates.groupBy("replicate").agg(
        (F.max(F.when(F.col(ARM) == b, F.col("ctr"))) - F.max(F.when(F.col(ARM) == a, F.col("ctr")))).alias("d"))
    # One value per replicate: the percentile buffer is bounded by the replicate count.
    return per.agg(F.count(F.lit(1)).alias("replicates"), F.avg("d").alias("mean_diff"),
                   F.percentile("d", 0.025).alias("p2_5"), F.percentile("d", 0.975).alias("p97_5"),
                   F.avg((F.col("d") > 0).cast("double")).alias("share_positive"))


def aa_test(units: DataFrame, a=2, b=3, replicates: int = 10000, size: int = 500, seed: int = 0) -> DataFrame:
    """Welch p-value per replicate of two equal-size samples drawn without replacement from the arms."""
    rated = _rated(units).where(F.col(ARM).isin(a, b))
    drawn = repeated_draws(rated, ARM, UNIT, "ctr", size, replicates, seed)
    res = stats.welch_test(drawn, ARM, "ctr", a, b, by=["replicate"])
    return res.select(F.col("replicate").cast("int").alias("replicate"), "p_value")


def aa_calibration(p_values: DataFrame, alpha: float = 0.05, bins: int = 50) -> DataFrame:
    """False-positive rate and the p-value histogram (``bins`` bins, p = 1 in the last)."""
    b = F.least(F.floor(F.col("p_value") * bins) + 1, F.lit(bins)).cast("int")
    counts = p_values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("in_bin"))
    summary = p_values.agg(F.count(F.lit(1)).alias("replicates"),
                           F.avg((F.col("p_value") < alpha).cast("double")).alias("fpr"))
    grid = p_values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.crossJoin(F.broadcast(summary)).join(counts, "bin", "left")
            .select("bin", "replicates", "fpr", F.coalesce(F.col("in_bin"), F.lit(0)).cast("long").alias("in_bin")))


# --------------------------------------------------------------------------- jobs

def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_actions")


def _units(spark, tables_dir, start=None, end=None, arms=DEFAULT_ARMS):
    return experiment_user_ctr(_feed(spark, tables_dir), start, end, arms)


def experiment_user_ctr_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                            arms=DEFAULT_ARMS) -> DataFrame:
    return _units(spark, tables_dir, start, end, arms)


def hash_split_users_job(spark: SparkSession, tables_dir: str, salt: str = SPLIT_SALT,
                         n_groups: int = SPLIT_GROUPS) -> DataFrame:
    return hash_split_users(_feed(spark, tables_dir), salt, n_groups)


def arm_summary_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS) -> DataFrame:
    return arm_summary(_units(spark, tables_dir, start, end, arms))


def smoothed_ctr_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                     alpha: float = 5.0) -> DataFrame:
    return smoothed_ctr(_units(spark, tables_dir, start, end, arms), alpha)


def bucket_metrics_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                       buckets: int = 50) -> DataFrame:
    return bucket_metrics(_units(spark, tables_dir, start, end, arms), buckets)


def ctr_histogram_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                      bins: int = 30) -> DataFrame:
    return ctr_histogram(_units(spark, tables_dir, start, end, arms), bins)


def approx_arm_quantiles_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                             arms=DEFAULT_ARMS) -> DataFrame:
    return approx_arm_quantiles(_units(spark, tables_dir, start, end, arms))


def welch_t_test_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                     alpha: float = 0.05) -> DataFrame:
    return welch_t_test(_units(spark, tables_dir, start, end, arms), arms[0], arms[1], alpha)


def levene_test_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                    alpha: float = 0.05) -> DataFrame:
    return levene_test(_units(spark, tables_dir, start, end, arms), arms[0], arms[1], alpha)


def mann_whitney_test_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                          alpha: float = 0.05) -> DataFrame:
    return mann_whitney_test(_units(spark, tables_dir, start, end, arms), arms[0], arms[1], alpha)


def superiority_probability_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                                arms=DEFAULT_ARMS) -> DataFrame:
    return superiority_probability(_units(spark, tables_dir, start, end, arms), arms[0], arms[1])


def segment_ctr_tests_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                          arms=DEFAULT_ARMS) -> DataFrame:
    return segment_ctr_tests(_feed(spark, tables_dir), start, end, arms)


def pairwise_group_tests_job(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return pairwise_group_tests(_units(spark, tables_dir, start, end, None))


def ctr_experiment_report_job(spark: SparkSession, tables_dir: str, start=None, end=None,
                              arms=DEFAULT_ARMS, buckets: int = 50) -> DataFrame:
    """Reduce events to user units, then to the stacked variants, writing each once; then test every variant.

    The tests read the variant table several times (medians, deviations,
    ranks); writing it means the bucket hash and the smoothing join run once.
    """
    units = materialize(_units(spark, tables_dir, start, end, arms))
    variants = materialize(ctr_variants(units, buckets=buckets))
    return ctr_variant_tests(variants, arms[0], arms[1])


def poisson_bootstrap_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                          replicates: int = 2000, seed: int = 0) -> DataFrame:
    return poisson_bootstrap(_units(spark, tables_dir, start, end, arms), replicates, seed)


def bootstrap_difference_job(spark: SparkSession, tables_dir: str, start=None, end=None, arms=DEFAULT_ARMS,
                             replicates: int = 2000, seed: int = 0) -> DataFrame:
    reps = poisson_bootstrap(_units(spark, tables_dir, start, end, arms), replicates, seed)
    return bootstrap_difference(reps, arms[0], arms[1])


def aa_test_job(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END, arms=AA_ARMS,
                replicates: int = 10000, size: int = 500, seed: int = 0) -> DataFrame:
    return aa_test(hash_split_user_ctr(_feed(spark, tables_dir), start, end), arms[0], arms[1], replicates, size, seed)


def aa_calibration_job(spark: SparkSession, tables_dir: str, start=AA_START, end=AA_END, arms=AA_ARMS,
                       replicates: int = 10000, size: int = 500, seed: int = 0, alpha: float = 0.05) -> DataFrame:
    return aa_calibration(aa_test_job(spark, tables_dir, start, end, arms, replicates, size, seed), alpha)



# --------------------------------------------------------------------------- reference SQL
# Each constant states, for the default parameters of the matching job, what
# the job returns; the tests run it on DuckDB over the same tables.

EXPERIMENT_USER_CTR_SQL = """
SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'like')) / (count(*) FILTER (WHERE action = 'view')) END AS ctr
FROM feed_actions WHERE exp_group IN (1, 2) GROUP BY 1, 2
"""

_FOLD = "CAST('0x' || substr(h, {i}, 8) AS UBIGINT)"

HASH_SPLIT_USERS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, md5(CAST(user_id AS VARCHAR) || '-exp_mess_1') AS h FROM feed_actions),
     g AS (SELECT user_id, CAST(((((({_FOLD.format(i=1)} % 4) * 4294967296 + {_FOLD.format(i=9)}) % 4)
                                  * 4294967296 + {_FOLD.format(i=17)}) % 4 * 4294967296 + {_FOLD.format(i=25)}) % 4
                                AS INTEGER) AS grp FROM u)
SELECT user_id, grp, count(*) OVER (PARTITION BY grp) AS group_size FROM g
"""

ARM_SUMMARY_SQL = f"""
SELECT exp_group, count(*) AS users, median(ctr) AS median_ctr,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS pooled_ctr
FROM ({EXPERIMENT_USER_CTR_SQL}) GROUP BY 1
"""

SMOOTHED_CTR_SQL = f"""
WITH u AS ({EXPERIMENT_USER_CTR_SQL}),
     g AS (SELECT exp_group, sum(likes) / sum(views) AS g FROM u GROUP BY 1)
SELECT exp_group, user_id, likes, views, (likes + 5 * g) / (views + 5) AS smoothed_ctr FROM u JOIN g USING (exp_group)
"""

CTR_HISTOGRAM_SQL = f"""
WITH u AS (SELECT * FROM ({EXPERIMENT_USER_CTR_SQL}) WHERE ctr IS NOT NULL),
     r AS (SELECT min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / 30 AS width FROM u),
     b AS (SELECT exp_group, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((ctr - lo) / width) AS BIGINT) + 1, 30)
                             END AS bin FROM u, r),
     grid AS (SELECT DISTINCT exp_group, CAST(t.bin AS BIGINT) AS bin FROM u, range(1, 31) t(bin))
SELECT grid.exp_group, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * width AS lower,
       lo + grid.bin * width AS upper, count(b.bin) AS users
FROM grid CROSS JOIN r LEFT JOIN b ON b.exp_group = grid.exp_group AND b.bin = grid.bin
GROUP BY grid.exp_group, grid.bin, lo, width
"""

SUPERIORITY_PROBABILITY_SQL = f"""
WITH u AS (SELECT * FROM ({EXPERIMENT_USER_CTR_SQL}) WHERE ctr IS NOT NULL),
     a AS (SELECT ctr FROM u WHERE exp_group = 1), b AS (SELECT ctr FROM u WHERE exp_group = 2),
     n AS (SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b),
     w AS (SELECT count(*) AS wins FROM a JOIN b ON a.ctr > b.ctr)
SELECT n_a, n_b, wins / (n_a * n_b) AS probability, 100.0 * wins / (n_a * n_b) AS percent,
       100.0 * wins / (n_a * n_b) < 45 OR 100.0 * wins / (n_a * n_b) > 55 AS different
FROM n, w
"""
