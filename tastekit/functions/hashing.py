"""Reproducible pseudo-random draws from MD5, identical in any engine.

A row's draw depends only on its key text, never on partitioning or arrival
order, so splits built from it are stable across runs and cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_u32(*parts: Column | str, seed: int = 42) -> Column:
    """The unsigned integer of the first 8 hex digits of MD5('seed:part1:part2...')."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def ten_way_bucket(ts: Column | str, *key: Column | str, seed: int = 42) -> Column:
    """Bucket 0-9: ``ts`` modulo 10 (non-negative) when present, else an MD5 draw of the key."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.pmod(ts_col, F.lit(10)), md5_u32(*key, seed=seed) % 10).cast("int")
