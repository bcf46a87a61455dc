"""Command line: run one job over a folder of tables and print or save its result.

    python -m pulsekit list
    python -m pulsekit daily_feed_metrics /data/tables
    python -m pulsekit daily_slice_etl /data/tables --param day=2026-10-01
    python -m pulsekit weekly_audience_flow /data/tables --out /data/reports/flow --format csv
"""

from __future__ import annotations

import argparse
import sys

from pulsekit.plans import activity, anomaly, experiments, forecast, marketplace, payments, profiling, rankings
from pulsekit.streaming import slots

_MODULES = [activity, anomaly, experiments, forecast, marketplace, payments, profiling, rankings]
_STREAMS = {"stream_slot_metrics": slots.stream_slot_metrics,
            "stream_slot_metrics_approx": slots.stream_slot_metrics_approx,
            "stream_anomaly_alerts": slots.stream_anomaly_alerts}


def jobs() -> dict:
    """Every job of the library by name: functions of (spark, tables_dir, **parameters)."""
    found = dict(_STREAMS)
    for mod in _MODULES:
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                found[attr[: -len("_job")]] = getattr(mod, attr)
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    """First docstring line of the job's operator (or of the job itself)."""
    fn = jobs()[name]
    mod = sys.modules[fn.__module__]
    for candidate in (getattr(mod, name, None), fn):
        doc = (getattr(candidate, "__doc__", None) or "").strip().splitlines()
        if doc:
            return doc[0]
    return ""


def parameter(text: str) -> tuple[str, object]:
    """(name, value) of a NAME=VALUE argument; the value is a number if it reads as one."""
    name, value = text.split("=", 1)
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulsekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; numbers are read as such")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in registry:
            print(f"{name:32s} {describe(name)}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from pulsekit.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir, **dict(map(parameter, args.param)))
    if args.out:
        writer = result.write.mode("overwrite")
        getattr(writer, args.format)(args.out) if args.format != "csv" else writer.csv(args.out, header=True)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
