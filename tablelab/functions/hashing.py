"""Reproducible uniforms from a seed and a stable key, independent of partitioning.

u = (first 8 hex digits of md5("<seed>:<key>")) / 2^32 lies in [0, 1).  The same value can
be computed by any SQL engine with md5, so random splits and samples are checkable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int | str, *keys: Column) -> Column:
    """Uniform in [0, 1) from ``seed`` and the key columns (joined with ':')."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_index(seed: int | str, n: int, *keys: Column) -> Column:
    """Whole number from 0 to n - 1 from ``seed`` and the key columns, out of 2^60 hash values.

    Every index can come up, and nearly equally often, as long as n is far below 2^60.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint") % F.lit(n).cast("bigint")
