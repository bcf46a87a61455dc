"""Session helpers shared by jobs, the command line and the tests."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", app: str = "pulsekit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes.

    ``shuffle_partitions`` is left to Spark's own setting unless given.
    UTC wall time (all event times are zone-less), adaptive execution with
    skew-join splitting, Arrow for the few pandas steps, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_arrow_batches(spark: SparkSession, size: str = "4m") -> None:
    """End the Arrow batches that Python workers get at ``size`` of data, unless the session names a size itself.

    Spark fills a batch with up to 10,000 rows or 64 MB, and a task holds several
    copies of it outside the heap; with long texts these take hundreds of MB of an
    executor.  The limit stays for the session, since frames run after a job returns them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, size)


_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset on
    a local master (local runs and tests) is a fresh folder made, once per
    application, and registered; on a cluster an unset setting is an error,
    never a silent machine-local path.  The setting itself is a core
    configuration that cannot change at run time, so it is only read.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.applicationId in _LOCAL_DIRS:
        return _LOCAL_DIRS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster; "
                         "jobs write their reduced tables and stream state there")
    local = tempfile.mkdtemp(prefix="pulsekit-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(local)
    _LOCAL_DIRS[sc.applicationId] = local
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint location for a job's own tables."""
    return os.path.join(checkpoint_dir(spark), name)


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """``work_dir`` for what a job makes of one input folder, so that jobs over different inputs keep apart."""
    folder = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return work_dir(spark, f"{name}/{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:12]}")


def materialize(df):
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from it.

    Used where one reduced table (such as per-user experiment units) feeds
    several branches of a job: the events are scanned and reduced once, and
    lineage is cut so a lost executor does not replay the whole reduction.
    Reading the written files back also gives the planner their real size,
    so a small result can be broadcast by the size check and a large one is
    shuffled.
    """
    import uuid
    path = work_dir(df.sparkSession, f"materialized/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
