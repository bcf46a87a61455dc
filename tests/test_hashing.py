"""Salted MD5 groups and unsigned xxHash64 buckets against reference implementations."""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pulsekit.functions.hashing import salted_group, xxh64_long, xxhash_bucket


def test_md5_split_example(spark):
    df = spark.range(1, 6).select(salted_group("id", "s", 7).alias("g"))
    assert [r.g for r in df.orderBy(F.monotonically_increasing_id()).collect()] == [2, 4, 0, 0, 1]


def test_md5_split_equals_hashlib(spark):
    ids = list(range(-5, 200)) + [2**40 + 3, 123456789012]
    got = {r.id: r.g for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select("id", salted_group("id", "exp_mess_1", 50).alias("g")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"{i}-exp_mess_1".encode()).hexdigest(), 16) % 50


def test_xxh64_matches_library():
    values = np.array([0, 1, -1, 42, 2**62, -(2**63), 123456789], dtype=np.int64)
    expected = [xxhash.xxh64_intdigest(struct.pack("<q", int(v)), seed=0) for v in values]
    assert [int(x) for x in xxh64_long(values)] == expected


def test_xxhash_bucket_column(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 100000, None]], "u long")
    got = [r.b for r in df.select(xxhash_bucket("u", 50).alias("b")).collect()]
    exp = [xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50 for i in [1, 2, 3, 100000]] + [None]
    assert got == exp
