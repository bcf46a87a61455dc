"""Exact ranks, prefix sums and quantiles without a single-partition window.

A global ``rank()`` or an exact ``percentile`` aggregate holds a whole group in
one task.  Here values are first counted per distinct (group, value), so
repeats collapse map-side; the distinct rows are range-partitioned by
(group, value) and each partition runs a sorted prefix sum in Arrow batches;
the per-partition totals (one small row per partition and group) give each
partition its offset.  No task ever holds more than its range partition, and
a hot group is spread over as many partitions as its distinct values need.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.session import materialize

_PID = "_range_part"


def _same(a, b) -> bool:
    return all((x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b))


def _local_prefix(keys: list[str], weights: list[str]):
    """Running sums of ``weights`` within each group of a sorted range partition.

    Groups are contiguous in the sorted partition, so only the group that spans
    a batch boundary needs a carried total.
    """

    def run(batches):
        carry_key, carry = None, {w: 0.0 for w in weights}
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            if pdf.empty:
                yield pdf.assign(**{f"_local_{w}": pd.Series(dtype="float64") for w in weights})
                continue
            if keys:
                kf = pdf[keys]
                prev = kf.shift()
                differs = (kf != prev) & ~(kf.isna() & prev.isna())
                starts = differs.any(axis=1)
                starts.iloc[0] = True
                gid = starts.cumsum()
                first_key = tuple(kf.iloc[0])
                last_key = tuple(kf.iloc[-1])
            else:
                gid = pd.Series(1, index=pdf.index)
                first_key = last_key = ()
            continues = carry_key is not None and _same(first_key, carry_key)
            single = int(gid.iloc[-1]) == 1
            out = {}
            for w in weights:
                vals = pdf[w].astype("float64").fillna(0.0)
                local = vals.groupby(gid).cumsum() - vals
                if continues:
                    local = local + (gid == 1) * carry[w]
                out[f"_local_{w}"] = local
                last_total = float(vals[gid == gid.iloc[-1]].sum())
                carry[w] = last_total + (carry[w] if (continues and single) else 0.0)
            carry_key = last_key
            yield pdf.assign(**out)

    return run


def prefix_sums(df: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``<w>_before`` (sum of ``w`` over earlier rows of the same group) and ``<w>_total``.

    ``df`` must hold one row per (keys, order); rows are ordered by ``order``
    ascending within each group of ``keys``.
    """
    keys, weights = list(keys), list(weights)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *[F.col(k) for k in keys], F.col(order))
              .sortWithinPartitions(*keys, order)
              .withColumn(_PID, F.spark_partition_id()))
    out_schema = T.StructType(ranged.schema.fields + [
        T.StructField(f"_local_{w}", T.DoubleType(), True) for w in weights])
    # Range boundaries are sampled, so the partitions are written once and read by both branches.
    local = materialize(ranged.mapInPandas(_local_prefix(keys, weights), schema=out_schema))

    totals = local.groupBy(_PID, *keys).agg(*[F.sum(w).cast("double").alias(f"_part_{w}") for w in weights])
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = by_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *keys,
        *[F.coalesce(F.sum(f"_part_{w}").over(ordered), F.lit(0.0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_part_{w}").over(by_group).alias(f"{w}_total") for w in weights])
    offsets = offsets.withColumnsRenamed({c: f"_group_{c}" for c in [_PID, *keys]})
    same = [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in [_PID, *keys]]
    return local.join(offsets, same).select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{w}") + F.col(f"_off_{w}")).alias(f"{w}_before") for w in weights],
        *[F.col(f"{w}_total") for w in weights])


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per distinct (keys, value) among non-null values, as ``cnt``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).cast("double").alias("cnt")))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float],
              method: str = "linear") -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, skipping NULLs.

    ``method='linear'`` interpolates between order statistics at position
    (n-1)*q (the usual sample quantile); ``method='lower_index'`` takes the
    element at zero-based position floor(q*n), capped at n-1.  Returns one row
    per group with ``n`` and one column per entry of ``qs``.
    """
    keys = list(keys)
    ranked = prefix_sums(value_counts(df, keys, value), keys, value, ["cnt"])
    n = F.col("cnt_total")
    before = F.col("cnt_before")
    aggs = [F.max(n).cast("long").alias("n")]
    for name, q in qs.items():
        if method == "linear":
            h = (n - 1) * F.lit(q)
            lo, hi = F.floor(h), F.ceil(h)
            v_lo = F.max(F.when(before <= lo, F.col(value)))
            v_hi = F.max(F.when(before <= hi, F.col(value)))
            frac = F.max(h - lo)
            aggs += [v_lo.alias(f"_lo_{name}"), v_hi.alias(f"_hi_{name}"), frac.alias(f"_fr_{name}")]
        else:
            idx = F.least(F.floor(n * F.lit(q)), n - 1)
            aggs.append(F.max(F.when(before <= idx, F.col(value))).alias(name))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    if method == "linear":
        cols = [F.col(k) for k in keys] + [F.col("n")]
        for name in qs:
            lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
            cols.append((lo + fr * (hi - lo)).alias(name))
        grouped = grouped.select(*cols)
    return grouped


def number_rows(df: DataFrame, *order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in the sort order ``order``, which must decide every tie.

    Rows are range-partitioned by the order, numbered where they lie, and moved
    up by the sizes of the partitions before (one small row per partition), so
    no task sorts the whole table.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = materialize(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return placed.join(sizes, part == F.col("_part")).select(
        (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).alias(name), *df.columns)
