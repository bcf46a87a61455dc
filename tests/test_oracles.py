"""Every job that has reference SQL returns exactly what the SQL returns, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_result
from pulsekit.plans import activity, anomaly, experiment_design, experiments, forecast, ingest, leaderboards, marketplace, payments, profiling, rankings
from pulsekit.streaming import slots

MODULES = [activity, anomaly, experiment_design, experiments, forecast, ingest, leaderboards, marketplace, payments, profiling, rankings]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[:-4].lower() + "_job", None)
                if job is not None:
                    out.append((name[:-4].lower(), job, getattr(mod, name)))
    out.append(("stream_slot_metrics", slots.stream_slot_metrics, slots.STREAM_SLOT_METRICS_SQL))
    out.append(("stream_anomaly_alerts", slots.stream_anomaly_alerts, slots.STREAM_ANOMALY_ALERTS_SQL))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    compare(job(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_on_dirty_rows(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    compare(job(spark, odd), duckdb_result(odd, sql))
