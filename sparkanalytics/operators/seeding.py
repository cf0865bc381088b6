"""Starting centroids for k-means, chosen from the data.

Candidates are gathered in a few scans: every point may join them with a chance in proportion to its
squared distance from those there already, so that all dense places are covered. Each candidate then
weighs as many points as are nearest to it, and the few weighted candidates are clustered in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.functions.points import nearest

SCANS = 5
TRIALS = 32
REFINEMENTS = 50

Centroids = list[tuple[float, float]]


def candidate_centroids(points: DataFrame, k: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for up to ``k`` clusters, and how many of the points (``x``, ``y``) are nearest to each.

    About 2k join in each scan, so the candidates stay few however many points there are.
    """
    first = points.select("x", "y").take(1)
    if not first:
        return np.zeros((0, 2)), np.zeros(0)
    found: Centroids = [tuple(first[0])]
    for scan in range(SCANS):
        far = points.select("x", "y", nearest(F.col("x"), F.col("y"), found)["d2"].alias("d2"))
        total = far.agg(F.sum("d2")).first()[0]
        if not total:
            break  # every point is a candidate
        joined = far.where(F.rand(seed + scan) * total < 2 * k * F.col("d2")).select("x", "y").distinct().collect()
        found += [tuple(r) for r in joined if tuple(r) not in found]
    weights = np.zeros(len(found))
    near = points.select(nearest(F.col("x"), F.col("y"), found)["cluster"].alias("c"))
    for r in near.groupBy("c").count().collect():
        weights[r["c"]] = r["count"]
    return np.array(found), weights


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_candidates(candidates: np.ndarray, weights: np.ndarray, k: int, starts: int, seed: int = 1) -> list[Centroids]:
    """The ``starts`` best of many weighted clusterings of the candidates, as k centroids each.

    With fewer than ``k`` candidates, some centroids repeat.
    """
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(TRIALS):
        chosen = [rng.choice(len(candidates), p=weights / weights.sum())]
        while len(chosen) < k:
            chance = weights * _distances(candidates, candidates[chosen]).min(axis=1)
            chosen.append(rng.choice(len(candidates), p=chance / chance.sum()) if chance.sum() > 0 else chosen[0])
        centroids = candidates[chosen].copy()
        for _ in range(REFINEMENTS):
            own = _distances(candidates, centroids).argmin(axis=1)
            sums = np.array([np.bincount(own, weights * candidates[:, d], k) for d in (0, 1)]).T
            sizes = np.bincount(own, weights, k)[:, None]
            moved = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
            if (moved == centroids).all():
                break
            centroids = moved
        cost = float((weights * _distances(candidates, centroids).min(axis=1)).sum())
        trials.append((cost, [tuple(map(float, c)) for c in centroids]))
    different = {tuple(sorted(c)): c for _, c in sorted(trials, key=lambda t: t[0], reverse=True)}
    return list(different.values())[::-1][:starts]


def starting_centroids(points: DataFrame, ks: Sequence[int], starts: int = 3) -> dict[int, list[Centroids]]:
    """For each number of clusters, up to ``starts`` sets of starting centroids, the most promising first."""
    candidates, weights = candidate_centroids(points, max(ks, default=1))
    return {k: cluster_candidates(candidates, weights, k, starts) if len(candidates) else [] for k in ks}
