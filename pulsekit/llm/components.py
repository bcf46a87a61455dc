"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node that isn't a root itself.

    ``links`` has columns ``a`` and ``b``.  Each step hangs the larger and then
    the smaller neighbours of a node below its smallest one, until every
    component is a star.  A step's links are written out, so a lost executor
    repeats one step at most.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = materialize(hung.select("x.*").where("a <> b").distinct())
