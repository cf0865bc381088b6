"""Bounded-memory frequency summaries from Spark's mergeable top-k sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items of ``col`` with frequency at least ``support``; estimates within ``error``.

    Output ``(<col>, est_n)``. No item below ``support - 2*error`` of all rows is reported.
    One aggregate builds the sketch, partial before the shuffle.
    """
    if not 0 < 2 * error < support:
        raise ValueError("need 0 < 2 * error < support")
    most, tracked = math.ceil(1 / (support - 2 * error)), math.ceil(8 / error)
    found = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("t"), "total")
            .where(F.col("t.count") >= F.lit(support - error) * F.col("total"))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("est_n")))
