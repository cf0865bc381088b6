"""K-means from given seeds (Lloyd's algorithm), with the centroids of every pass.

Pass 0 assigns every point to the nearest seed and moves each centroid to the mean
of its points; passes 1..iterations repeat from the previous centroids. A cluster
that receives no point keeps its previous centroid with n = 0, so ids never shift.

Each pass is one scan of the persisted points: every task compares its points with the
centroids in whole batches and adds them up itself, and only k rows per run reach the
driver. Several runs share the scan of each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkanalytics.functions.points import nearest, nearest_centroids, nearest_of_each, with_point

# The project's default run: three fixed seeds (cluster 0, 1, 2) and twenty update
# passes after pass 0.
DEFAULT_SEEDS: tuple[tuple[float, float], ...] = ((86.0, 43.0), (5.0, 36.0), (16.0, 58.0))
DEFAULT_ITERATIONS = 20

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("cx", T.DoubleType(), False),
    T.StructField("cy", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])

Centroids = list[tuple[float, float]]


def parse_points(lines: DataFrame, col: str = "line") -> DataFrame:
    """Valid points: the input columns plus ``x`` and ``y`` (doubles)."""
    return with_point(lines, col).where(F.col("x").isNotNull())


def malformed_points(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines that are not exactly two finite decimal numbers."""
    return with_point(lines, col).where(F.col("x").isNull()).drop("x", "y")


def assign(points: DataFrame, centroids: Sequence[tuple[float, float]]) -> DataFrame:
    """The points plus ``cluster`` (nearest centroid) and ``d2`` (its squared distance)."""
    best = nearest(F.col("x"), F.col("y"), centroids)
    return points.withColumn("_best", best).select(
        *[c for c in points.columns], F.col("_best.cluster").alias("cluster"), F.col("_best.d2").alias("d2"))


def label_runs(points: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """The points plus ``run_name`` and ``cluster`` (nearest final centroid): one row per run and point.

    Each point is compared with the centroids of all runs at once.
    """
    ids = nearest_of_each(F.col("x"), F.col("y"), [final_centroids(r) for r in runs])
    each = points.select("*", F.posexplode(ids).alias("_run", "cluster"))
    name = F.get(F.array(*[F.lit(r.name) for r in runs]), F.col("_run"))
    return each.select(*points.columns, name.alias("run_name"), "cluster")


def update_centroids(assigned: DataFrame) -> DataFrame:
    """``(cluster, cx, cy, n)``: the mean of each non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        (F.sum("x") / F.count(F.lit(1))).alias("cx"), (F.sum("y") / F.count(F.lit(1))).alias("cy"),
        F.count(F.lit(1)).alias("n"))


def step(assigned: DataFrame, centroids: Sequence[tuple[float, float]]) -> DataFrame:
    """One update with empty clusters kept: ``(cluster, cx, cy, n)`` for all k ids.

    The former centroids join the points as rows that do not count. A join on the computed cluster
    would make Spark search for the nearest centroid once more, inside every filter.
    """
    spark = assigned.sparkSession
    ids = spark.createDataFrame([(i, float(cx), float(cy)) for i, (cx, cy) in enumerate(centroids)],
                                "cluster int, px double, py double")
    rows = assigned.select("cluster", "x", "y").unionByName(ids, allowMissingColumns=True)
    n = F.count("x")
    return rows.groupBy("cluster").agg(
        F.coalesce(F.try_divide(F.sum("x"), n), F.max("px")).alias("cx"),
        F.coalesce(F.try_divide(F.sum("y"), n), F.max("py")).alias("cy"), n.alias("n"))


def cluster_members(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """The assigned points with their cluster's ``cx``, ``cy`` and ``n``: one row per member,
    and one without a member for an empty cluster. ``clusters`` has k rows."""
    stats = clusters.select("cluster", "cx", "cy", "n")
    members = assigned.join(F.broadcast(stats), "cluster")
    return members.unionByName(stats.where("n = 0"), allowMissingColumns=True)


def format_clusters(members: DataFrame, col: str = "line") -> DataFrame:
    """Report rows of one pass: key ``cx,cy``, value a member's line and '#' (empty: no member)."""
    key = F.concat_ws(",", F.col("cx").cast("string"), F.col("cy").cast("string"))
    return members.select(key.alias("key"), F.coalesce(F.concat(F.col(col), F.lit("#")), F.lit("")).alias("value"))


def format_labels(labelled: DataFrame, col: str = "line") -> DataFrame:
    """Report rows of the labels: key the cluster id, value the original line."""
    return labelled.select(F.col("cluster").cast("string").alias("key"), F.col(col).alias("value"))


@dataclass
class Run:
    """One k-means request: seeds (cluster id = position) and update passes after pass 0."""
    name: str
    seeds: Centroids
    iterations: int
    until_converged: bool = False
    max_passes: int = 100
    history: list[tuple[int, int, float, float, int]] = field(default_factory=list)
    cost: list[float] = field(default_factory=list)
    centroids: Centroids = field(default_factory=list)
    previous: Centroids | None = None
    passes: int = -1
    done: bool = False
    last_sizes: list[int] | None = None

    @property
    def k(self) -> int:
        return len(self.seeds)


def _packed(points: DataFrame) -> DataFrame:
    """The coordinates in blocks: one row holds thousands of points, as the bytes of two arrays.

    So a scan hands them to NumPy as they are, without converting every point again.
    """
    def pack(batches):
        for batch in batches:
            blocks = [pa.array([c.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in batch.columns]
            yield pa.RecordBatch.from_arrays(blocks, ["x", "y"])

    return points.select("x", "y").mapInArrow(pack, "x binary, y binary")


def _blocks(batches):
    """The arrays ``x`` and ``y`` of every block that ``_packed`` has made."""
    for batch in batches:
        for block in zip(*batch.columns):
            yield tuple(np.frombuffer(values.as_buffer()) for values in block)


def _cluster_sums(packed: DataFrame, centroid_sets: dict[int, Centroids]) -> DataFrame:
    """``(run, cluster, n, sx, sy, sse)``: for each set of centroids, what is nearest to each of them.

    Every task adds up its own points, so only k rows per task and set are shuffled.
    """
    def add_up(batches):
        totals = {run: np.zeros((4, len(centroids))) for run, centroids in centroid_sets.items()}
        for x, y in _blocks(batches):
            for run, centroids in centroid_sets.items():
                cluster, d2 = nearest_centroids(x, y, centroids)
                totals[run] += [np.bincount(cluster, weights, len(centroids)) for weights in (None, x, y, d2)]
        for run, (n, *sums) in totals.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), run, np.int32)), pa.array(found.astype(np.int32)),
                 pa.array(n[found].astype(np.int64)), *(pa.array(s[found]) for s in sums)],
                ["run", "cluster", "n", "sx", "sy", "sse"])

    parts = packed.mapInArrow(add_up, "run int, cluster int, n long, sx double, sy double, sse double")
    return parts.groupBy("run", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sse")])


def _one_pass(packed: DataFrame, active: list[tuple[int, Run]]) -> dict:
    """Scan the points once for every active run; returns per-run cluster stats."""
    stats: dict = {}
    for r in _cluster_sums(packed, {idx: run.centroids for idx, run in active}).collect():
        stats.setdefault(r["run"], {})[r["cluster"]] = r
    return stats


def _count_changes(packed: DataFrame, runs: list[tuple[int, Run]]) -> dict:
    """Per run, the points whose nearest centroid differs between ``previous`` and
    ``centroids`` (the centroids of the last two passes), in one scan."""
    compared = {idx: (run.previous, run.centroids) for idx, run in runs}

    def count(batches):
        changed = dict.fromkeys(compared, 0)
        for x, y in _blocks(batches):
            for idx, (before, now) in compared.items():
                changed[idx] += int((nearest_centroids(x, y, before)[0] != nearest_centroids(x, y, now)[0]).sum())
        yield pa.RecordBatch.from_pydict({"run": pa.array(changed, pa.int32()), "n": pa.array(changed.values(), pa.int64())})

    parts = packed.mapInArrow(count, "run int, n long")
    found = {r["run"]: int(r["n"]) for r in parts.groupBy("run").agg(F.sum("n").alias("n")).collect()}
    return {idx: found.get(idx, 0) for idx in compared}


def fit_runs(points: DataFrame, runs: Sequence[Run], on_pass=None) -> list[Run]:
    """Fit every run; fills ``history`` (iteration, cluster, cx, cy, n) and ``cost``.

    ``cost[i]`` is the sum of least squared distances against the centroids pass i
    assigned to. A run with ``until_converged`` stops after the first pass p >= 1 whose
    assignment equals that of pass p - 1, or after pass ``max_passes``.

    When a pass reproduces its input centroids exactly, every later pass would assign
    the same points again, so the remaining passes repeat it without another scan.

    The coordinates are spread over the session's shuffle partitions once, so that every
    pass uses all cores however few files they came from.

    ``on_pass(run, rows)`` is called as soon as passes are known, with their
    ``(iteration, cluster, cx, cy, n)`` rows (one pass, or all the passes repeated after
    a fixed point), e.g. to save them so that a stopped job can be finished.
    """
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    xy = _packed(points.select("x", "y").repartition(partitions)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for run in runs:
            run.centroids = [(float(x), float(y)) for x, y in run.seeds]
            run.previous, run.history, run.cost, run.passes, run.done = None, [], [], -1, run.k == 0
            run.last_sizes = None
        p = 0
        while True:
            active = [(i, r) for i, r in enumerate(runs) if not r.done]
            if not active:
                break
            stats = _one_pass(xy, active)
            # A run whose cluster sizes changed has moved points; only when every size
            # repeats does one more scan count the points that changed cluster.
            verify = [(i, r) for i, r in active if r.until_converged and p >= 1
                      and _sizes(r, stats.get(i, {})) == r.last_sizes]
            changes = _count_changes(xy, verify) if verify else {}
            for idx, run in active:
                known = len(run.history)
                _advance(run, p, stats.get(idx, {}), changes.get(idx, -1))
                if on_pass is not None:
                    on_pass(run, run.history[known:])
            p += 1
    finally:
        xy.unpersist()
    return list(runs)


def _sizes(run: Run, got: dict) -> list[int]:
    return [int(got[c]["n"]) if c in got else 0 for c in range(run.k)]


def _advance(run: Run, p: int, got: dict, changed: int) -> None:
    """Record pass p; ``changed`` is the count of moved points, or -1 when some moved."""
    new = []
    for c, (cx, cy) in enumerate(run.centroids):
        r = got.get(c)
        new.append((r["sx"] / r["n"], r["sy"] / r["n"]) if r is not None else (cx, cy))
    sizes = _sizes(run, got)
    run.last_sizes = sizes
    cost = float(sum(r["sse"] for r in got.values()))

    def record(i: int) -> None:
        for c, (cx, cy) in enumerate(new):
            run.history.append((i, c, float(cx), float(cy), sizes[c]))
        run.cost.append(cost)
        run.passes = i

    record(p)
    fixed = new == run.centroids
    run.previous, run.centroids = run.centroids, new
    if run.until_converged:
        run.done = (p >= 1 and changed == 0) or p >= run.max_passes
        if not run.done and fixed:
            record(p + 1)
            run.done = True
    else:
        run.done = p >= run.iterations
        if not run.done and fixed:
            for i in range(p + 1, run.iterations + 1):
                record(i)
            run.done = True


def cluster_costs(points: DataFrame, runs: Sequence[Run]) -> list[list[tuple[int, float]]]:
    """For every run and cluster, the points nearest to its last centroid and the sum of their
    squared distances to it, in one scan."""
    stats = _one_pass(_packed(points), list(enumerate(runs))) if runs else {}
    return [[(int(got[c]["n"]), float(got[c]["sse"])) if c in got else (0, 0.0) for c in range(run.k)]
            for run, got in ((run, stats.get(i, {})) for i, run in enumerate(runs))]


def total_cost(points: DataFrame, centroid_sets: Sequence[Centroids]) -> list[float]:
    """Sum of least squared distances of all points to each centroid set, one scan."""
    costs = [0.0] * len(centroid_sets)
    for r in _cluster_sums(_packed(points), dict(enumerate(centroid_sets))).collect():
        costs[r["run"]] += r["sse"]
    return costs


def history_frame(spark: SparkSession, runs: Sequence[Run], with_run: bool = False) -> DataFrame:
    """The fitted passes as a DataFrame (k rows per pass per run)."""
    if with_run:
        schema = T.StructType([T.StructField("run_name", T.StringType(), False)] + HISTORY_SCHEMA.fields)
        rows = [(r.name, *h) for r in runs for h in r.history]
    else:
        schema = HISTORY_SCHEMA
        rows = [h for r in runs for h in r.history]
    return spark.createDataFrame(rows, schema)


def final_centroids(run: Run) -> Centroids:
    last = max(h[0] for h in run.history)
    return [(h[2], h[3]) for h in sorted(run.history) if h[0] == last]


def summarize_clusters(labelled: DataFrame, centroids: Centroids) -> DataFrame:
    """Per cluster: size, centroid, bounding box, SSE and farthest squared distance.

    ``labelled`` has ``x, y, cluster`` and ``d2``. Empty clusters come from rows that do not count.
    """
    spark = labelled.sparkSession
    ids = spark.createDataFrame([(i, float(cx), float(cy)) for i, (cx, cy) in enumerate(centroids)],
                                "cluster int, cx double, cy double")
    rows = labelled.select("cluster", "x", "y", "d2").unionByName(ids, allowMissingColumns=True)
    return rows.groupBy("cluster").agg(
        F.count("x").alias("n"), F.max("cx").alias("cx"), F.max("cy").alias("cy"), F.min("x").alias("min_x"),
        F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"), F.sum("d2").alias("sse"),
        F.max("d2").alias("max_d2"))


def kmeans_fit(points: DataFrame, seeds: Sequence[tuple[float, float]] = DEFAULT_SEEDS,
               iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Lloyd's k-means from ``seeds`` (k = number of seeds) over ``points (x, y, …)``.

    Returns the history ``(iteration, cluster, cx, cy, n)``: k rows for each of the
    passes 0..iterations.
    """
    run = fit_runs(points, [Run("fit", list(seeds), iterations)])[0]
    return history_frame(points.sparkSession, [run])


def kmeans_label(points: DataFrame, history: DataFrame) -> DataFrame:
    """Label the points with the nearest centroid of the last pass of ``history``.

    The k centroid rows are read on the driver and applied as a projection.
    """
    last = history.agg(F.max("iteration")).collect()[0][0]
    rows = history.where(F.col("iteration") == last).orderBy("cluster").collect()
    return assign(points, [(r["cx"], r["cy"]) for r in rows]).drop("d2")
