"""The online school's experiments: payment-page test and course-trial funnel.

Each input is first reduced to one row per student (assignment, activity,
payments, answers, purchases), and only those rows are joined, so repeated
payments or answers never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import stats
from pulsekit.plans.common import date_lit, to_date_value
from pulsekit.sources.tables import read_table

PAY_EXPERIMENT = "pay_2609"
TRIAL_EXPERIMENT = "trial_2610"


def normalised_arm(c: str = "grp") -> F.Column:
    """Arm label compared after trimming white space and upper-casing ('b', ' B ' -> 'B')."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def assignments(groups: DataFrame, experiment: str, batches: list[str] | None = None) -> DataFrame:
    """Normalised (student_id, grp) rows of one experiment."""
    rows = groups.where(F.col("experiment") == experiment)
    if batches is not None:
        rows = rows.where(F.col("batch").isin(*batches))
    return rows.select("student_id", normalised_arm().alias("grp"))


def resolve_arms(rows: DataFrame) -> DataFrame:
    """One row per student with ``grp``, or NULL ``grp`` for a student whose rows name two arms."""
    return rows.groupBy("student_id").agg(
        F.when(F.count_distinct("grp") == 1, F.min("grp")).alias("grp"))


def population_from(rows: DataFrame, active: DataFrame, checks: DataFrame) -> DataFrame:
    """Unit table from normalised assignment rows: arm, active flag and summed revenue."""
    arms = resolve_arms(rows).where(F.col("grp").isNotNull())
    act = active.select("student_id").distinct().withColumn("active", F.lit(True))
    rev = checks.groupBy("student_id").agg(F.coalesce(F.sum("rev"), F.lit(0.0)).alias("rev"))
    return (arms.join(act, "student_id", "left").join(rev, "student_id", "left")
            .select("student_id", "grp", F.coalesce(F.col("active"), F.lit(False)).alias("active"),
                    F.coalesce(F.col("rev"), F.lit(0.0)).alias("rev")))


def experiment_population(groups: DataFrame, active: DataFrame, checks: DataFrame,
                          experiment: str = PAY_EXPERIMENT, batches: list[str] | None = None) -> DataFrame:
    """The payment experiment's units from both assignment batches, activity and payments."""
    return population_from(assignments(groups, experiment, batches), active, checks)


def inactive_payer_audit(groups: DataFrame, active: DataFrame, checks: DataFrame,
                         experiment: str = PAY_EXPERIMENT) -> DataFrame:
    """Payers never active, payers without a usable assignment, arm conflicts and repeated assignments."""
    rows = assignments(groups, experiment)
    pop = population_from(rows, active, checks)
    pay = pop.agg(F.count_if(F.col("rev") > 0).alias("payers"),
                  F.count_if((F.col("rev") > 0) & ~F.col("active")).alias("inactive_payers"))
    unassigned = (checks.select("student_id").distinct().join(pop.select("student_id"), "student_id", "left_anti")
                  .agg(F.count(F.lit(1)).alias("unassigned_payers")))
    per_student = groups.where(F.col("experiment") == experiment).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(normalised_arm()).alias("_arms"))
    conflicts = per_student.agg(F.count_if(F.col("_arms") > 1).alias("conflicting"),
                                F.count_if(F.col("_rows") > 1).alias("repeated"))
    # Three one-row aggregates side by side.
    return (pay.crossJoin(unassigned).crossJoin(conflicts)
            .select("payers", "inactive_payers",
                    F.bround(F.try_divide(F.col("inactive_payers").cast("double"), F.col("payers")), 2)
                    .alias("inactive_share"),
                    "unassigned_payers", "conflicting", "repeated"))


def revenue_metrics(population: DataFrame) -> DataFrame:
    """Per arm over active students: users, payers, ARPU, ARPPU and conversion."""
    units = population.where(F.col("active"))
    return units.groupBy("grp").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("rev") > 0).alias("payers"),
        F.avg("rev").alias("arpu"), F.avg(F.when(F.col("rev") > 0, F.col("rev"))).alias("arppu"),
    ).withColumn("cr", F.try_divide(F.col("payers").cast("double"), F.col("users")))


REPORT_COLUMNS = ["metric", "test", "n_a", "n_b", "statistic", "df", "p_value", "significant"]


def payment_experiment_report(population: DataFrame, a: str = "A", b: str = "B",
                              alpha: float = 0.05) -> DataFrame:
    """Levene and Student t for ARPU and ARPPU, and a two-proportion z-test for conversion."""
    units = population.where(F.col("active")).withColumn("paid", F.col("rev") > 0)
    stacked = (units.select(F.lit("arpu").alias("metric"), "grp", "rev")
               .unionByName(units.where(F.col("paid")).select(F.lit("arppu").alias("metric"), "grp", "rev")))
    lev = stats.levene_test(stacked, "grp", "rev", a, b, by=["metric"], alpha=alpha).withColumn("test", F.lit("levene"))
    st = stats.student_test(stacked, "grp", "rev", a, b, by=["metric"], alpha=alpha).withColumn(
        "test", F.lit("student_t"))
    z = stats.proportions_z_test(units, "grp", "paid", a, b, alpha=alpha).withColumn(
        "metric", F.lit("cr")).withColumn("test", F.lit("z_test"))
    return lev.select(*REPORT_COLUMNS).unionByName(st.select(*REPORT_COLUMNS)).unionByName(z.select(*REPORT_COLUMNS))


def student_t_test(population: DataFrame, a: str = "A", b: str = "B", alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test of revenue per active student between arms A and B."""
    return stats.student_test(population.where(F.col("active")), "grp", "rev", a, b, alpha=alpha)


def proportions_z_test(population: DataFrame, a: str = "A", b: str = "B", alpha: float = 0.05) -> DataFrame:
    """Two-proportion z-test of payment conversion among active students between arms A and B."""
    units = population.where(F.col("active")).withColumn("paid", F.col("rev") > 0)
    return stats.proportions_z_test(units, "grp", "paid", a, b, alpha=alpha)


def positional_assignments(late: DataFrame) -> DataFrame:
    """A late assignment file read by column position: first column the student, second the arm.

    Header names of late files differ, so names are ignored.
    """
    first, second = late.columns[0], late.columns[1]
    return late.select(F.col(first).cast("long").alias("student_id"), normalised_arm(second).alias("grp"))


def merge_assignments(unit_rows: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Upsert late assignment rows into the unit table's assignment rows.

    Rows are normalised and collapsed, so merging the same file twice changes nothing.
    """
    return unit_rows.unionByName(late_rows).distinct()


def store_assignments(rows: DataFrame, path: str) -> DataFrame:
    """Add the rows that the assignment table at ``path`` lacks, creating it at first, and return the whole table.

    Rows are only ever appended, so a stopped run loses none, and storing the same rows again adds nothing.
    """
    from pyspark.errors import AnalysisException
    from pulsekit.session import materialize
    spark = rows.sparkSession
    try:
        rows = rows.subtract(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = rows.distinct()
    materialize(rows).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def refresh_payment_metrics(initial: DataFrame, updated: DataFrame) -> DataFrame:
    """Arm size, conversion, ARPU and ARPPU of the unit table before ('initial') and after ('all') the late assignments."""
    scopes = [revenue_metrics(units).select(F.lit(scope).alias("scope"), "grp", "users", "cr", "arpu", "arppu")
              for scope, units in (("initial", initial), ("all", updated))]
    return scopes[0].unionByName(scopes[1])


def read_assignment_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read a two-column assignment file (id, arm) with a declared schema, by position."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("student_id", T.LongType()), T.StructField("grp", T.StringType())])
    return spark.read.csv(path, schema=schema, sep=sep, header=header)


def diligent_students(answers: DataFrame, min_correct: int = 20, month=None) -> DataFrame:
    """Students with at least ``min_correct`` correct answers (optionally within one calendar month)."""
    rows = answers.where(F.col("correct"))
    if month is not None:
        m = to_date_value(month)
        rows = rows.where(F.trunc(F.to_date("time"), "month") == date_lit(m.replace(day=1)))
    return (rows.groupBy("st_id").agg(F.count(F.lit(1)).alias("correct_answers"))
            .where(F.col("correct_answers") >= min_correct))


def trial_funnel(groups: DataFrame, answers: DataFrame, purchases: DataFrame,
                 experiment: str = TRIAL_EXPERIMENT, subject: str = "Math",
                 active_min: int = 10, subject_min: int = 2) -> DataFrame:
    """Per arm: ARPU, ARPAU, conversion, active conversion and subject conversion (percent, 2 places).

    Buyers count in the numerators whether active or not.  Revenue sums each
    student's purchase rows before joining, so repeated purchases add up
    instead of multiplying with answer rows.
    """
    studs = resolve_arms(assignments(groups, experiment)).where(F.col("grp").isNotNull()) \
        .withColumnRenamed("student_id", "st_id")
    acts = answers.where(F.col("correct")).groupBy("st_id").agg(
        F.count(F.lit(1)).alias("_correct"),
        F.count_if(F.col("subject") == subject).alias("_subject_correct"))
    buys = purchases.groupBy("st_id").agg(F.sum("money").alias("_revenue"),
                                          F.max((F.col("subject") == subject).cast("int")).alias("_bought_subject"))
    units = studs.join(acts, "st_id", "left").join(buys, "st_id", "left")
    agg = units.groupBy("grp").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce(F.col("_correct"), F.lit(0)) >= active_min).alias("active"),
        F.count_if(F.coalesce(F.col("_subject_correct"), F.lit(0)) >= subject_min).alias("subject_active"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("_revenue").isNotNull()).alias("_buyers"),
        F.count_if(F.col("_bought_subject") == 1).alias("_subject_buyers"))

    def rate(num, den, scale=1.0):
        return F.round(F.try_divide(F.col(num).cast("double") * scale, F.col(den)), 2)

    return agg.select("grp", "users", "active", "subject_active", "revenue",
                      rate("revenue", "users").alias("arpu"), rate("revenue", "active").alias("arpau"),
                      rate("_buyers", "users", 100.0).alias("cr"), rate("_buyers", "active", 100.0).alias("active_cr"),
                      rate("_subject_buyers", "subject_active", 100.0).alias("subject_cr"))


# --------------------------------------------------------------------------- jobs

def _pay(spark, tables_dir):
    return (read_table(spark, tables_dir, "student_groups"), read_table(spark, tables_dir, "active_students"),
            read_table(spark, tables_dir, "student_checks"))


def conflicting_assignments(groups: DataFrame, experiment: str = PAY_EXPERIMENT) -> DataFrame:
    """Students whose assignment rows name two different arms, with the arms they name."""
    per_student = assignments(groups, experiment).groupBy("student_id").agg(
        F.array_sort(F.collect_set("grp")).alias("arms"))
    return per_student.where(F.size("arms") > 1)


def experiment_population_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the unit table (and the quarantined arm conflicts), then read the unit table back."""
    import os
    from pulsekit.session import output_dir
    groups, active, checks = _pay(spark, tables_dir)
    out_dir = out_dir or output_dir(spark, tables_dir, "payments")
    conflicting_assignments(groups).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    experiment_population(groups, active, checks).write.mode("overwrite").parquet(os.path.join(out_dir, "units"))
    return spark.read.parquet(os.path.join(out_dir, "units"))


def inactive_payer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive_payer_audit(*_pay(spark, tables_dir))


def revenue_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_metrics(experiment_population(*_pay(spark, tables_dir)))


def payment_experiment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population join is written once; the report's nine test branches read it, not the source tables."""
    from pulsekit.session import materialize
    return payment_experiment_report(materialize(experiment_population(*_pay(spark, tables_dir))))


def student_t_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_t_test(experiment_population(*_pay(spark, tables_dir)))


def proportions_z_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proportions_z_test(experiment_population(*_pay(spark, tables_dir)))


def refresh_payment_metrics_job(spark: SparkSession, tables_dir: str, late_file: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Upsert late assignments into the unit table and compare the metrics before and after.

    Late are the 'added' batch and, if given, a CSV file of (student, arm), both
    read by column position.  ``out_dir`` is the folder that
    :func:`experiment_population_job` fills: its assignments gain the late ones,
    and its unit table is replaced by that of all assignments so far.  A student
    whom they put into two arms leaves it.  Without ``out_dir`` a new folder is filled.
    """
    import os
    import uuid
    from pulsekit.session import output_dir
    groups, active, checks = _pay(spark, tables_dir)
    out_dir = out_dir or output_dir(spark, tables_dir, f"payments/{uuid.uuid4().hex}")
    added = groups.where((F.col("experiment") == PAY_EXPERIMENT) & (F.col("batch") == "added")).select("student_id", "grp")
    rows = merge_assignments(assignments(groups, PAY_EXPERIMENT, ["initial"]), positional_assignments(added))
    if late_file:
        rows = merge_assignments(rows, positional_assignments(read_assignment_csv(spark, late_file)))
    stored = store_assignments(rows, os.path.join(out_dir, "assignments"))
    population_from(stored, active, checks).write.mode("overwrite").parquet(os.path.join(out_dir, "units"))
    return refresh_payment_metrics(experiment_population(groups, active, checks, batches=["initial"]), spark.read.parquet(os.path.join(out_dir, "units")))


def diligent_students_job(spark: SparkSession, tables_dir: str, min_correct: int = 20, month=None) -> DataFrame:
    return diligent_students(read_table(spark, tables_dir, "answers"), min_correct, month)


def trial_funnel_job(spark: SparkSession, tables_dir: str, subject: str = "Math") -> DataFrame:
    return trial_funnel(read_table(spark, tables_dir, "student_groups"), read_table(spark, tables_dir, "answers"),
                        read_table(spark, tables_dir, "course_purchases"), subject=subject)


# --------------------------------------------------------------------------- reference SQL

_ASSIGN = """
SELECT student_id, CASE WHEN count(DISTINCT upper(trim(grp))) = 1 THEN min(upper(trim(grp))) END AS grp
FROM student_groups WHERE experiment = 'pay_2609' {batch} GROUP BY 1
"""

_POP = """
SELECT a.student_id, a.grp, a.student_id IN (SELECT student_id FROM active_students) AS active,
       coalesce((SELECT sum(rev) FROM student_checks c WHERE c.student_id = a.student_id), 0.0) AS rev
FROM ({assign}) a WHERE a.grp IS NOT NULL
"""

EXPERIMENT_POPULATION_SQL = _POP.format(assign=_ASSIGN.format(batch=""))

INACTIVE_PAYER_AUDIT_SQL = f"""
WITH p AS ({EXPERIMENT_POPULATION_SQL}),
     s AS (SELECT student_id, count(*) AS n, count(DISTINCT upper(trim(grp))) AS arms FROM student_groups
           WHERE experiment = 'pay_2609' GROUP BY 1)
SELECT count(*) FILTER (WHERE rev > 0) AS payers, count(*) FILTER (WHERE rev > 0 AND NOT active) AS inactive_payers,
       round_even(CASE WHEN count(*) FILTER (WHERE rev > 0) = 0 THEN NULL
                  ELSE (count(*) FILTER (WHERE rev > 0 AND NOT active)) / (count(*) FILTER (WHERE rev > 0)) END, 2)
         AS inactive_share,
       (SELECT count(DISTINCT student_id) FROM student_checks
        WHERE student_id NOT IN (SELECT student_id FROM p)) AS unassigned_payers,
       (SELECT count(*) FROM s WHERE arms > 1) AS conflicting, (SELECT count(*) FROM s WHERE n > 1) AS repeated
FROM p
"""

_REVENUE = """
SELECT grp, count(*) AS users, count(*) FILTER (WHERE rev > 0) AS payers, avg(rev) AS arpu,
       avg(rev) FILTER (WHERE rev > 0) AS arppu, (count(*) FILTER (WHERE rev > 0)) / count(*) AS cr
FROM ({pop}) WHERE active GROUP BY grp
"""

REVENUE_METRICS_SQL = _REVENUE.format(pop=EXPERIMENT_POPULATION_SQL)

REFRESH_PAYMENT_METRICS_SQL = f"""
SELECT 'initial' AS scope, grp, users, cr, arpu, arppu
FROM ({_REVENUE.format(pop=_POP.format(assign=_ASSIGN.format(batch="AND batch = 'initial'")))})
UNION ALL
SELECT 'all', grp, users, cr, arpu, arppu FROM ({REVENUE_METRICS_SQL})
"""

DILIGENT_STUDENTS_SQL = """
SELECT st_id, count(*) AS correct_answers FROM answers WHERE correct GROUP BY 1 HAVING count(*) >= 20
"""

TRIAL_FUNNEL_SQL = """
WITH s AS (SELECT student_id AS st_id, min(upper(trim(grp))) AS grp FROM student_groups
           WHERE experiment = 'trial_2610' GROUP BY 1 HAVING count(DISTINCT upper(trim(grp))) = 1),
     a AS (SELECT st_id, count(*) AS c, count(*) FILTER (WHERE subject = 'Math') AS cm FROM answers WHERE correct
           GROUP BY 1),
     b AS (SELECT st_id, sum(money) AS revenue, bool_or(subject = 'Math') AS math FROM course_purchases GROUP BY 1),
     u AS (SELECT s.grp, coalesce(a.c, 0) AS c, coalesce(a.cm, 0) AS cm, b.revenue, coalesce(b.math, false) AS math
           FROM s LEFT JOIN a USING (st_id) LEFT JOIN b USING (st_id)),
     g AS (SELECT grp, count(*) AS users, count(*) FILTER (WHERE c >= 10) AS active,
                  count(*) FILTER (WHERE cm >= 2) AS subject_active, coalesce(sum(revenue), 0.0) AS revenue,
                  count(revenue) AS buyers, count(*) FILTER (WHERE math) AS subject_buyers
           FROM u GROUP BY grp)
SELECT grp, users, active, subject_active, revenue,
       round(CAST(revenue / nullif(users, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS arpu,
       round(CAST(revenue / nullif(active, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS arpau,
       round(CAST(100.0 * buyers / nullif(users, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS cr,
       round(CAST(100.0 * buyers / nullif(active, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS active_cr,
       round(CAST(100.0 * subject_buyers / nullif(subject_active, 0) AS DECIMAL(38, 10)), 2)::DOUBLE AS subject_cr
FROM g
"""
