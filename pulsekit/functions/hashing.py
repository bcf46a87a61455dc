"""Deterministic hashes used to split users into groups and buckets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.functions.dates import col_


def hex_mod(digest, n: int) -> Column:
    """A 32-digit hex digest read as an unsigned 128-bit big-endian integer, modulo ``n``.

    The digest does not fit a long, so its digits are folded in four 8-digit
    pieces: ``acc = (acc * 2^32 + piece) mod n``.  Exact for any ``n`` below
    2^31 and entirely JVM-side.
    """
    digest = col_(digest)
    acc = F.lit(0).cast("long")
    for i in range(4):
        piece = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + piece, F.lit(n))
    return acc.cast("int")


def salted_digest(id_col, salt: str) -> Column:
    """MD5 hex digest of the text ``'<id>-<salt>'`` (id in decimal)."""
    return F.md5(F.concat(col_(id_col).cast("string"), F.lit(f"-{salt}")))


def salted_group(id_col, salt: str, n_groups: int) -> Column:
    """Group of an id: :func:`salted_digest` folded modulo ``n_groups``.

    For large inputs compute the digest in its own projection first and fold
    that column with :func:`hex_mod`, so MD5 runs once per id.
    """
    return hex_mod(salted_digest(id_col, salt), n_groups)


# XXH64 prime constants (published with the xxHash algorithm).
_P1 = np.uint64(11400714785074694791)
_P2 = np.uint64(14029467366897019727)
_P3 = np.uint64(1609587929392839161)
_P4 = np.uint64(9650029242287828579)
_P5 = np.uint64(2870177450012600261)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def xxh64_long(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of each value's 8 little-endian bytes, as unsigned 64-bit integers.

    Vectorised over a NumPy array; uint64 arithmetic wraps exactly as the
    algorithm requires.
    """
    with np.errstate(over="ignore"):
        k1 = values.astype(np.int64).view(np.uint64)
        h = np.full(k1.shape, np.uint64(seed), dtype=np.uint64) + _P5 + np.uint64(8)
        k1 = k1 * _P2
        k1 = _rotl(k1, 31)
        k1 = k1 * _P1
        h = h ^ k1
        h = _rotl(h, 27) * _P1 + _P4
        h = h ^ (h >> np.uint64(33))
        h = h * _P2
        h = h ^ (h >> np.uint64(29))
        h = h * _P3
        h = h ^ (h >> np.uint64(32))
    return h


def xxhash_bucket(id_col, buckets: int, seed: int = 0) -> Column:
    """Bucket ``xxh64(id) mod buckets`` with the hash read as unsigned.

    An Arrow-batched pandas UDF: the hash runs vectorised in NumPy, once per
    unit (user), never per event.
    """

    @F.pandas_udf(T.IntegerType())
    def _bucket(ids: pd.Series) -> pd.Series:
        mask = ids.isna()
        arr = ids.fillna(0).to_numpy(dtype=np.int64)
        out = (xxh64_long(arr, seed) % np.uint64(buckets)).astype(np.int64)
        result = pd.Series(out, index=ids.index, dtype="Int64")
        result[mask] = pd.NA
        return result.astype("Int32")

    return _bucket(col_(id_col).cast("long"))
