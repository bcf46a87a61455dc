"""The payment experiment's late assignments, on rows worked out by hand."""

from __future__ import annotations

import os

from pulsekit.plans.payments import experiment_population_job, refresh_payment_metrics_job


def test_late_file_updates_units_and_metrics(spark, scratch):
    # made-up students: 1 and 2 come first, 3 is added later, 4 comes in a file that also moves 2 to another arm
    spark.createDataFrame(
        [(1, "pay_2609", "A", "initial"), (2, "pay_2609", " b ", "initial"), (3, "pay_2609", "B", "added"), (5, "other", "A", "initial")],
        "student_id long, experiment string, grp string, batch string").write.parquet(f"{scratch}/student_groups.parquet")
    spark.createDataFrame([(1,), (2,), (3,), (4,)], "student_id long").write.parquet(f"{scratch}/active_students.parquet")
    spark.createDataFrame([(1, 10.0), (3, 5.0), (3, 7.0)], "student_id long, rev double").write.parquet(f"{scratch}/student_checks.parquet")
    late = os.path.join(scratch, "late.csv")
    with open(late, "w") as f:
        f.write("id,arm\n4,a\n2,A\n4,A\n")

    initial = {("initial", "A", 1, 1.0, 10.0, 10.0), ("initial", "B", 1, 0.0, 0.0, None)}
    result = refresh_payment_metrics_job(spark, scratch)
    assert {tuple(r) for r in result.collect()} == initial | {("all", "A", 1, 1.0, 10.0, 10.0), ("all", "B", 2, 0.5, 6.0, 12.0)}

    tables = f"{scratch}/payments"
    units = lambda: {(r.student_id, r.grp, r.active, r.rev) for r in spark.read.parquet(f"{tables}/units").collect()}
    experiment_population_job(spark, scratch, tables)
    assert units() == {(1, "A", True, 10.0), (2, "B", True, 0.0), (3, "B", True, 12.0)}
    for _ in range(2):  # the same file again changes nothing
        result = refresh_payment_metrics_job(spark, scratch, late, tables)
        assert {tuple(r) for r in result.collect()} == initial | {("all", "A", 2, 0.5, 5.0, 10.0), ("all", "B", 1, 1.0, 12.0, 12.0)}
        assert units() == {(1, "A", True, 10.0), (3, "B", True, 12.0), (4, "A", True, 0.0)}
        assert spark.read.parquet(f"{tables}/assignments").count() == 5

    with open(late, "w") as f:  # a second file keeps what the first one brought
        f.write("id,arm\n6,B\n")
    refresh_payment_metrics_job(spark, scratch, late, tables)
    assert units() == {(1, "A", True, 10.0), (3, "B", True, 12.0), (4, "A", True, 0.0), (6, "B", False, 0.0)}
