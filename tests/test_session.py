"""Jobs write their own tables under one checkpoint folder per application."""

from __future__ import annotations

import os

from pulsekit.session import checkpoint_dir, materialize, work_dir


def test_checkpoint_folder_is_stable_and_holds_written_tables(spark):
    first = checkpoint_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert first == configured
    assert checkpoint_dir(spark) == first
    assert work_dir(spark, "reports/x") == os.path.join(first, "reports/x")
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k")
    written = materialize(df)
    assert sorted(written.collect()) == sorted(df.collect())
    files = written.inputFiles()
    assert files and all(os.path.join(first, "materialized") in f for f in files)


def test_local_run_without_the_setting_gets_one_folder(scratch):
    # A separate local application with no configuration folder, so the
    # setting is unset and the local fallback is taken.
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty = os.path.join(scratch, "conf")
    os.makedirs(empty)
    code = ("from pulsekit.session import build_session, checkpoint_dir, materialize\n"
            "spark = build_session('local[2]', shuffle_partitions=2)\n"
            "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
            "a = checkpoint_dir(spark)\n"
            "assert checkpoint_dir(spark) == a\n"
            "assert materialize(spark.range(10)).count() == 10\n"
            "print('folder', a)\n")
    env = dict(os.environ, SPARK_CONF_DIR=empty, PYTHONPATH=root)
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "folder" in out.stdout
