"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def sample_groups(rows: DataFrame, group: str, size: int, key: str) -> DataFrame:
    """About ``size`` rows of each group, picked by the hash of ``key``; all of smaller groups.

    The number of groups must be small: their sizes pass through Spark's driver.
    """
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    picked = F.pmod(F.xxhash64(F.lit(17), key), F.lit(HASH_RANGE))
    limit = F.lit(0)
    for value, count in sizes.items():
        limit = F.when(F.col(group).eqNullSafe(F.lit(value)), int(HASH_RANGE * min(1.0, size / count))).otherwise(limit)
    return rows.filter(picked < limit)
