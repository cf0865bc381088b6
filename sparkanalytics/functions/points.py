"""Column expressions for ``x,y`` point lines and nearest-centroid search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. NaN, Infinity, hex and non-ASCII digits fail.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Spaces and tabs around the numbers are ignored; a line break is not.
POINT_PATTERN = rf"^[ \t]*{NUMBER_PATTERN}[ \t]*,[ \t]*{NUMBER_PATTERN}[ \t]*\z"

INF = float("inf")


def with_point(df: DataFrame, col: str = "line") -> DataFrame:
    """``df`` plus ``x`` and ``y``: both NULL unless ``col`` is exactly two finite numbers.

    One regular expression judges the whole line. Trimming and splitting need none, so that long
    tables are parsed quickly.
    """
    field = lambda i: F.btrim(F.split_part(F.col(col), F.lit(","), F.lit(i)), F.lit(" \t")).try_cast("double")
    staged = df.select("*", field(1).alias("_vx"), field(2).alias("_vy"))
    ok = (F.abs("_vx") < F.lit(INF)) & (F.abs("_vy") < F.lit(INF)) & F.regexp_like(F.col(col), F.lit(POINT_PATTERN))
    return staged.select(*df.columns, F.when(ok, F.col("_vx")).alias("x"), F.when(ok, F.col("_vy")).alias("y"))


def squared_distance(x: Column, y: Column, cx: float, cy: float) -> Column:
    """(x - cx)^2 + (y - cy)^2, with no square root."""
    dx = x - F.lit(float(cx))
    dy = y - F.lit(float(cy))
    return dx * dx + dy * dy


def nearest_centroids(x: np.ndarray, y: np.ndarray, centroids: Sequence[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """The id of every point's nearest centroid and the squared distance to it; a tie goes to the lowest id.

    Ids only rise during the search, so a closer centroid is noted by taking a maximum, which is
    several times as fast as writing to the places of a mask.
    """
    cluster, least = np.zeros(len(x), np.min_scalar_type(len(centroids))), np.full(len(x), INF)
    dx, dy = np.empty(len(x)), np.empty(len(x))
    for i, (cx, cy) in enumerate(centroids):
        np.subtract(x, cx, out=dx)
        np.subtract(y, cy, out=dy)
        np.multiply(dx, dx, out=dx)
        np.multiply(dy, dy, out=dy)
        d2 = np.add(dx, dy, out=dx)
        np.maximum(cluster, (d2 < least) * cluster.dtype.type(i), out=cluster)
        np.fmin(d2, least, out=least)
    return cluster.astype(np.int32), least


def nearest(x: Column, y: Column, centroids: Sequence[tuple[float, float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centroid; a tie goes to the lowest id.

    Whole batches of points are compared with one centroid after the other, so the search
    stays fast for many centroids, and new centroids need no new code to compile.
    """
    if not centroids:
        raise ValueError("at least one centroid is needed")

    @F.arrow_udf("d2 double, cluster int")
    def search(xs: pa.Array, ys: pa.Array) -> pa.Array:
        cluster, d2 = nearest_centroids(*(v.to_numpy(zero_copy_only=False) for v in (xs, ys)), centroids)
        return pa.StructArray.from_arrays([pa.array(d2), pa.array(cluster)], ["d2", "cluster"])

    return search(x, y)


def nearest_of_each(x: Column, y: Column, centroid_sets: Sequence[Sequence[tuple[float, float]]]) -> Column:
    """Array of the id of the nearest centroid in each of several sets of centroids."""
    @F.arrow_udf("array<int>")
    def search(xs: pa.Array, ys: pa.Array) -> pa.Array:
        points = [v.to_numpy(zero_copy_only=False) for v in (xs, ys)]
        ids = np.stack([nearest_centroids(*points, centroids)[0] for centroids in centroid_sets], axis=1)
        ends = np.arange(len(ids) + 1, dtype=np.int32) * len(centroid_sets)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.ravel()))

    return search(x, y)
