"""Seeded resampling: the Poisson bootstrap and repeated without-replacement draws.

Random numbers come from NumPy generators seeded by the seed and the rows' own
values or by (seed, replicate, arm), so the same seed gives the same
rows on any cluster layout and after any task retry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.operators.ranks import prefix_sums


def poisson_bootstrap(units: DataFrame, arm: str, num: str, den: str, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Per (arm, replicate): sum(w * num) / sum(w * den) with independent w ~ Poisson(1) per unit.

    The weights of k units with the same values add up to one Poisson(k) draw,
    so the work grows with the distinct values of an arm, not with its units.
    Draws are seeded by these values, and tasks add them up before the shuffle.
    """
    alike = units.groupBy(arm, num, den).agg(F.count(F.lit(1)).alias("_units"))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for f in frames:
            for label, x, y, k in zip(f[arm], f[num], f[den], f["_units"]):
                digest = hashlib.md5(repr((seed, str(label), int(x), int(y))).encode()).digest()
                weights = np.random.default_rng(int.from_bytes(digest, "little")).poisson(k, replicates)
                total = sums.setdefault(label, np.zeros((2, replicates), np.int64))
                total += weights * np.array([[int(x)], [int(y)]])
        for label, (n, d) in sums.items():
            yield pd.DataFrame({arm: label, "replicate": np.arange(1, replicates + 1, dtype=np.int32), "_n": n, "_d": d})

    schema = T.StructType([units.schema[arm], T.StructField("replicate", T.IntegerType()), T.StructField("_n", T.LongType()), T.StructField("_d", T.LongType())])
    return (alike.mapInPandas(draw, schema).groupBy(arm, "replicate")
            .agg(F.try_divide(F.sum("_n").cast("double"), F.sum("_d")).alias("ctr")))


def index_units(units: DataFrame, arm: str, unit: str, carry: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based index of each unit within its arm, in unit order, with the arm size.

    ``units`` holds one row per (arm, unit); ``carry`` columns ride along.
    Built from distributed prefix sums, not a single-partition row number.
    """
    distinct = units.select(arm, unit, *carry).distinct().withColumn("_one", F.lit(1.0))
    ranked = prefix_sums(distinct, [arm], unit, ["_one"])
    return ranked.select(arm, unit, *carry, F.col("_one_before").cast("long").alias("idx"),
                         F.col("_one_total").cast("long").alias("arm_size"))


def draw_indices(spark, arm_sizes: dict, size: int, replicates: int, seed: int,
                 arm_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Rows (replicate, arm, idx): ``size`` distinct indices per arm and replicate, drawn without replacement.

    Replicates are spread over tasks; each draw uses a NumPy generator seeded
    by (seed, replicate, arm position), so a retried task redraws the same
    sample.  The work is replicates times size, independent of the arm sizes.
    """
    arms = sorted(arm_sizes)
    for a in arms:
        if size > arm_sizes[a]:
            raise ValueError(f"sample size {size} exceeds the {arm_sizes[a]} units of arm {a!r}")
    schema = T.StructType([T.StructField("replicate", T.IntegerType()), T.StructField("arm", arm_type),
                           T.StructField("idx", T.LongType())])

    def draw(batches):
        for some in (part for pdf in batches for part in np.array_split(pdf["id"].to_numpy(), len(pdf) * size // 100_000 + 1)):
            reps, arm_pos, idx = [], [], []
            for r in some:
                for pos, a in enumerate(arms):
                    rng = np.random.default_rng([seed, int(r), pos])
                    idx.append(rng.choice(arm_sizes[a], size=size, replace=False))
                    reps.append(np.full(size, r, dtype=np.int32))
                    arm_pos.append(np.full(size, pos, dtype=np.int64))
            if idx:
                labels = np.array(arms, dtype=object)[np.concatenate(arm_pos)]
                yield pd.DataFrame({"replicate": np.concatenate(reps), "arm": labels,
                                    "idx": np.concatenate(idx).astype(np.int64)})

    n_parts = max(1, min(replicates, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.range(1, replicates + 1, numPartitions=n_parts).mapInPandas(draw, schema=schema)


def repeated_draws(units: DataFrame, arm: str, unit: str, value: str, size: int, replicates: int,
                   seed: int = 0) -> DataFrame:
    """Units drawn for each replicate: (replicate, arm, unit, value), ``size`` per arm.

    ``units`` holds one row per (arm, unit).  Units get a dense per-arm index
    carrying their value; drawn (arm, index) pairs are joined to it.  The
    index is unique per unit, so the join has no hot key.
    """
    from pulsekit.session import materialize
    # Written once: it serves both the arm-size check and the draws.
    indexed = materialize(index_units(units, arm, unit, carry=[value]))
    # One row per arm.
    sizes = {r[0]: r[1] for r in indexed.groupBy(arm).agg(F.max("arm_size")).collect()}
    arm_type = units.schema[arm].dataType
    drawn = draw_indices(units.sparkSession, sizes, size, replicates, seed, arm_type).withColumnRenamed("arm", arm)
    return drawn.join(indexed, [arm, "idx"], "inner").select("replicate", arm, unit, value)

