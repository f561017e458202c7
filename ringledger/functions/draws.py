"""Reproducible pseudo-random draws as column expressions.

A draw is a hash of (seed, row key, stream name) mapped to [0, 1). It depends on nothing else, so
generated data is identical at any partition count and on any cluster, and every field of a row
has an independent stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform(seed: int, key: Column, stream: str) -> Column:
    """A draw in [0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(stream))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def randint(lo, hi, u: Column) -> Column:
    """An integer uniform on [lo, hi] (bounds may be columns)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + 1))).cast("bigint")


def choice(values: list, u: Column) -> Column:
    """One of ``values``, uniformly; NULL when the list is empty."""
    if not values:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))
