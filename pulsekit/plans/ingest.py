"""Loading what arrives: event logs with client retries and late rows, and landed text files with unusable lines.

Both jobs write curated tables that replace those of an earlier run, and set
the rest aside with what it takes to trace it: repeated events with the number
of extra arrivals, unusable lines with the reason.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import materialize, output_dir
from pulsekit.sources.tables import read_table

EVENT_LOGS = ("feed_actions", "message_actions")


# --------------------------------------------------------------------------- event logs

def collapse_retries(events: DataFrame, time: str = "time") -> DataFrame:
    """One row per distinct event with its ``event_date`` and how often it ``arrived``.

    Rows equal in every column, nulls included, are one event sent again.  The
    date is that of the event's own time, however late it was stored.  Rows are
    dealt out before they are grouped: few are copies, so grouping them where
    they are read would hold nearly every row of a file split in memory.
    """
    return events.repartition(*events.columns).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("arrived")).withColumn("event_date", F.to_date(time))


def write_events(collapsed: DataFrame, out_dir: str, name: str, time: str = "time") -> None:
    """Write ``out_dir/curated/name`` by event date, and the extra arrivals to ``out_dir/repeats/name``.

    Only the dates present are replaced.  Rows are dealt by time ranges, so a
    busy day is written by several tasks and a quiet one by a single task.
    """
    events = collapsed.drop("arrived").repartitionByRange("event_date", time).sortWithinPartitions("event_date", time)
    repeats = collapsed.where(F.col("arrived") > 1).withColumn("repeats", F.col("arrived") - 1).drop("arrived")
    for frame, kind in ((events, "curated"), (repeats, "repeats")):
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(os.path.join(out_dir, kind, name))


def event_log_ingest(logs: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Load each log and return its rows, repeats and kept rows per event date."""
    report = None
    for name, events in logs.items():
        collapsed = materialize(collapse_retries(events))
        write_events(collapsed, out_dir, name)
        counts = collapsed.groupBy(F.lit(name).alias("table_name"), "event_date").agg(
            F.sum("arrived").alias("rows_in"), F.sum(F.col("arrived") - 1).alias("repeats"), F.count(F.lit(1)).alias("rows_kept"))
        report = counts if report is None else report.unionByName(counts)
    return report


def event_log_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed and message logs into curated tables by event date."""
    return event_log_ingest({name: read_table(spark, tables_dir, name) for name in EVENT_LOGS},
                            out_dir or output_dir(spark, tables_dir, "event_logs"))


EVENT_LOG_INGEST_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, event_date, sum(n)::BIGINT AS rows_in, (sum(n) - count(*))::BIGINT AS repeats, count(*) AS rows_kept
FROM (SELECT CAST(time AS DATE) AS event_date, count(*) AS n FROM {name} GROUP BY CAST(time AS DATE), {columns}) GROUP BY event_date
""" for name, columns in (("feed_actions", "user_id, post_id, action, time, gender, age, country, city, os, source, exp_group"),
                          ("message_actions", "user_id, receiver_id, time, source, exp_group, gender, age, country, city, os")))


# --------------------------------------------------------------------------- landed files

def whole_number(text: Column) -> Column:
    trimmed = F.btrim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("long"))


def finite_number(text: Column) -> Column:
    trimmed = F.btrim(text)
    value = F.when(trimmed.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def arm_label(text: Column) -> Column:
    label = F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(label.isin("A", "B"), label)


def filled_text(text: Column) -> Column:
    return F.when(text != "", text)


#: What each kind of column accepts: a conversion that is null for unusable text, and the reason then given.
KINDS = {"whole": (whole_number, "no whole number"), "finite": (finite_number, "no finite number"),
         "arm": (arm_label, "neither arm A nor B"), "text": (filled_text, "missing or empty")}


@dataclass(frozen=True)
class FileLayout:
    """A delimited file: its columns by position with their kinds, separator and whether a header leads it."""

    columns: Mapping[str, str]
    sep: str = ","
    header: bool = True


LANDED_FILES = {
    "groups": FileLayout({"student_id": "whole", "grp": "arm"}, sep=";"),
    "groups_add": FileLayout({"student_id": "whole", "grp": "arm"}),
    "active_studs": FileLayout({"student_id": "whole"}),
    "checks": FileLayout({"student_id": "whole", "rev": "finite"}, sep=";"),
    "domains": FileLayout({"rank": "whole", "domain": "text"}, header=False),
}


def read_landed(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """A file's lines as typed columns, with the ``line`` as landed and the ``reason`` why it is unusable, if it is.

    Names in the file's header are ignored.  A line with missing or surplus
    fields is unusable too.
    """
    schema = ", ".join(f"_{i} string" for i in range(len(layout.columns))) + ", _broken string"
    raw = spark.read.csv(path, schema=schema, sep=layout.sep, header=layout.header, mode="PERMISSIVE", columnNameOfCorruptRecord="_broken")
    typed, reasons = [], [F.when(F.col("_broken").isNotNull(), F.lit("wrong number of fields"))]
    for i, (name, kind) in enumerate(layout.columns.items()):
        convert, reason = KINDS[kind]
        typed.append(convert(F.col(f"_{i}")).alias(name))
        reasons.append(F.when(convert(F.col(f"_{i}")).isNull(), F.lit(f"{name}: {reason}")))
    line = F.coalesce("_broken", F.concat_ws(layout.sep, *[F.coalesce(f"_{i}", F.lit("")) for i in range(len(layout.columns))]))
    return raw.select(*typed, line.alias("line"), F.coalesce(*reasons).alias("reason"))


def landed_files_ingest(spark: SparkSession, paths: Mapping[str, str], out_dir: str,
                        layouts: Mapping[str, FileLayout] = LANDED_FILES) -> DataFrame:
    """Load the files at ``paths`` (by layout name) and return each one's lines, kept and set aside.

    Usable lines become ``out_dir/curated/<name>``, the others one table
    ``out_dir/quarantine/<name>`` with their text and reason.  Loading the same files again changes nothing.
    """
    report = None
    for name, path in paths.items():
        rows = materialize(read_landed(spark, path, layouts[name]))
        rows.where("reason IS NULL").drop("line", "reason").write.mode("overwrite").parquet(os.path.join(out_dir, "curated", name))
        rows.where("reason IS NOT NULL").select("line", "reason").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", name))
        counts = rows.agg(F.lit(name).alias("file_name"), F.count(F.lit(1)).alias("rows_in"), F.count_if(F.isnull("reason")).alias("rows_kept"),
                          F.count("reason").alias("rows_quarantined"))
        report = counts if report is None else report.unionByName(counts)
    return report
