"""pulsekit: product analytics on Spark.

Event logs, experiment assignments and order tables go in; activity metrics,
experiment read-outs, cohort retention, unit economics, hypothesis sizing,
ranked reports, anomaly alerts and per-series forecasts come out.  Every job is
a lazy DataFrame plan: operators take DataFrames and column names, never read
the clock, never collect unbounded data and draw random numbers only from
seeded hashes.
"""

__version__ = "0.1.0"
