"""K-means queries over ``point_lines (source_file, line_no, line)`` and
``kmeans_runs (run_name, k, iterations, seeds)``.

Rows with the same ``(source_file, line_no)`` are copies of one line; identical points
on different lines each count. Malformed lines are set aside, never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.functions.points import INF, NUMBER_PATTERN, with_point
from sparkanalytics.operators import clustering as K
from sparkanalytics.operators.quantiles import far_out
from sparkanalytics.operators.seeding import starting_centroids
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources import models
from sparkanalytics.sources.tables import read_table, unique_rows

KEY = ["source_file", "line_no"]


def point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_rows(read_table(spark, data_dir, "point_lines", KEY + ["line"]), KEY)


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.parse_points(point_rows(spark, data_dir))


# --- DuckDB statements ----------------------------------------------------------------

_NUM = NUMBER_PATTERN
_POINTS_CTE = rf"""
lines AS (SELECT DISTINCT source_file, line_no, line FROM point_lines),
fields AS (SELECT source_file, line_no, line, string_split(line, ',') AS parts FROM lines),
trimmed AS (SELECT source_file, line_no, line,
                   regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS fx,
                   regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS fy
            FROM fields WHERE len(parts) = 2),
points AS (SELECT source_file, line_no, line, TRY_CAST(fx AS DOUBLE) AS x, TRY_CAST(fy AS DOUBLE) AS y
           FROM trimmed
           WHERE regexp_full_match(fx, '{_NUM}') AND regexp_full_match(fy, '{_NUM}')
             AND coalesce(isfinite(TRY_CAST(fx AS DOUBLE)), false)
             AND coalesce(isfinite(TRY_CAST(fy AS DOUBLE)), false))
"""


def _assign_sql(name: str, src: str, with_line: bool = False) -> str:
    line = "p.line, " if with_line else ""
    return f"""{name} AS MATERIALIZED (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.source_file, p.line_no, {line}p.x, p.y, s.cluster,
           (p.x - s.cx) * (p.x - s.cx) + (p.y - s.cy) * (p.y - s.cy) AS d2,
           row_number() OVER (PARTITION BY p.source_file, p.line_no
                              ORDER BY (p.x - s.cx) * (p.x - s.cx) + (p.y - s.cy) * (p.y - s.cy), s.cluster) AS rn
    FROM points p CROSS JOIN {src} s) WHERE rn = 1)"""


def _update_sql(name: str, src: str, assigned: str) -> str:
    return f"""{name} AS MATERIALIZED (
  SELECT s.cluster,
         CASE WHEN count(a.x) > 0 THEN sum(a.x) / count(a.x) ELSE any_value(s.cx) END AS cx,
         CASE WHEN count(a.x) > 0 THEN sum(a.y) / count(a.x) ELSE any_value(s.cy) END AS cy,
         count(a.x)::BIGINT AS n
  FROM {src} s LEFT JOIN {assigned} a ON a.cluster = s.cluster GROUP BY s.cluster)"""


def kmeans_chain_sql(seeds, iterations: int, final_labels: bool = False) -> str:
    """CTE text: ``points``, ``c_seed``, then ``a<i>`` (assignment) and ``c<i>`` (centroids)
    for every pass i, plus ``a<iterations+1>`` (with lines) against the last centroids."""
    values = ", ".join(f"({i}, {float(cx)!r}::DOUBLE, {float(cy)!r}::DOUBLE)" for i, (cx, cy) in enumerate(seeds))
    ctes = [_POINTS_CTE, f"c_seed AS (SELECT * FROM (VALUES {values}) t(cluster, cx, cy))"]
    for i in range(iterations + 1):
        src = "c_seed" if i == 0 else f"c{i - 1}"
        ctes.append(_assign_sql(f"a{i}", src, with_line=(i == 0)))
        ctes.append(_update_sql(f"c{i}", src, f"a{i}"))
    if final_labels:
        ctes.append(_assign_sql(f"a{iterations + 1}", f"c{iterations}", with_line=True))
    return "WITH " + ",\n".join(ctes) + "\n"


def _history_select(iterations: int) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {i}::INTEGER AS iteration, cluster::INTEGER AS cluster, cx, cy, n FROM c{i}"
        for i in range(iterations + 1))


_DEFAULT = K.DEFAULT_SEEDS
_ITERS = K.DEFAULT_ITERATIONS

POINT_PARSE_SQL = "WITH " + _POINTS_CTE + "SELECT source_file, line_no, x, y, line FROM points"

POINT_QUARANTINE_SQL = "WITH " + _POINTS_CTE + r"""
SELECT l.source_file, l.line_no, l.line FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM points p WHERE p.source_file = l.source_file AND p.line_no = l.line_no)
"""

KMEANS_RUN_SEEDS_SQL = rf"""
WITH pieces AS (
  SELECT run_name, iterations, trim(unnest(string_split(seeds, ','))) AS v,
         unnest(generate_series(0, len(string_split(seeds, ',')) - 1)) AS pos
  FROM kmeans_runs),
ok AS (SELECT run_name FROM pieces GROUP BY run_name
       HAVING count(*) % 2 = 0
          AND bool_and(regexp_full_match(v, '{_NUM}') AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)))
SELECT p.run_name, (pos // 2)::INTEGER AS cluster,
       max(CASE WHEN pos % 2 = 0 THEN TRY_CAST(v AS DOUBLE) END) AS x,
       max(CASE WHEN pos % 2 = 1 THEN TRY_CAST(v AS DOUBLE) END) AS y,
       any_value(iterations)::INTEGER AS iterations
FROM pieces p JOIN ok USING (run_name)
GROUP BY p.run_name, pos // 2
"""

KMEANS_ASSIGN_SQL = kmeans_chain_sql(_DEFAULT, 0) + \
    "SELECT source_file, line_no, cluster::INTEGER AS cluster, d2 FROM a0"

KMEANS_STEP_SQL = kmeans_chain_sql(_DEFAULT, 0) + \
    "SELECT cluster::INTEGER AS cluster, cx, cy, n FROM c0"

KMEANS_MEMBER_LINES_SQL = kmeans_chain_sql(_DEFAULT, 0) + r"""
SELECT c.cluster::INTEGER AS cluster, c.cx, c.cy, c.n, a.source_file, a.line_no, a.line || '#' AS member
FROM c0 c LEFT JOIN a0 a ON a.cluster = c.cluster
"""

DEFAULT_KMEANS_HISTORY_SQL = kmeans_chain_sql(_DEFAULT, _ITERS) + _history_select(_ITERS)

KMEANS_LABELS_SQL = kmeans_chain_sql(_DEFAULT, _ITERS, final_labels=True) + \
    f"SELECT source_file, line_no, x, y, line, cluster::INTEGER AS cluster FROM a{_ITERS + 1}"

KMEANS_COST_PER_PASS_SQL = kmeans_chain_sql(_DEFAULT, _ITERS, final_labels=True) + "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS iteration, (SELECT sum(d2) FROM a{i}) AS cost, (SELECT sum(d2) FROM a{i + 1}) AS after_cost"
    for i in range(_ITERS + 1))

CLUSTER_SUMMARY_SQL = kmeans_chain_sql(_DEFAULT, _ITERS, final_labels=True) + f"""
SELECT c.cluster::INTEGER AS cluster, count(a.x)::BIGINT AS n, c.cx, c.cy,
       min(a.x) AS min_x, max(a.x) AS max_x, min(a.y) AS min_y, max(a.y) AS max_y,
       sum(a.d2) AS sse, max(a.d2) AS max_d2
FROM c{_ITERS} c LEFT JOIN a{_ITERS + 1} a ON a.cluster = c.cluster
GROUP BY c.cluster, c.cx, c.cy
"""

LABELLED_POINTS_SQL = kmeans_chain_sql(_DEFAULT, _ITERS, final_labels=True) + \
    f"SELECT cluster::INTEGER AS cluster, x, y FROM a{_ITERS + 1}"

STREAM_LABELS_SQL = kmeans_chain_sql(_DEFAULT, _ITERS, final_labels=True) + \
    f"SELECT source_file, line_no, x, y, cluster::INTEGER AS cluster FROM a{_ITERS + 1}"


# --- parsing ---------------------------------------------------------------------------

def point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid point lines with their coordinates and the verbatim line."""
    return valid_points(spark, data_dir).select(*KEY, "x", "y", "line")


def point_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lines that are not exactly two finite decimal numbers."""
    return K.malformed_points(point_rows(spark, data_dir)).select(*KEY, "line")


def parse_run_seeds(runs: DataFrame) -> DataFrame:
    """``(run_name, cluster, x, y, iterations)`` from ``x0,y0,x1,y1,…`` seed arguments.

    k is the number of pairs; a run with an odd number of values or an unparsable
    value gives no rows.
    """
    vals = F.transform(F.split(F.col("seeds"), ","), lambda s: F.trim(s))
    good = lambda v: F.regexp_like(v, F.lit("^" + NUMBER_PATTERN + r"\z")) & \
        (F.abs(v.try_cast("double")) < F.lit(INF))
    ok = (F.size(vals) % 2 == 0) & F.forall(vals, good)
    parsed = runs.select("run_name", "iterations", vals.alias("vals")).where(ok)
    pairs = parsed.select("run_name", "iterations", "vals",
                          F.explode(F.sequence(F.lit(0), (F.size("vals") / 2 - 1).cast("int"))).alias("cluster"))
    return pairs.select(
        "run_name", F.col("cluster").cast("int").alias("cluster"),
        F.try_element_at(F.col("vals"), (F.col("cluster") * 2 + 1).cast("int")).try_cast("double").alias("x"),
        F.try_element_at(F.col("vals"), (F.col("cluster") * 2 + 2).cast("int")).try_cast("double").alias("y"),
        F.col("iterations").cast("int").alias("iterations"))


def kmeans_run_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered initial centroids of every run request."""
    return parse_run_seeds(read_table(spark, data_dir, "kmeans_runs", ["run_name", "seeds", "iterations"]))


def requested_runs(spark: SparkSession, data_dir: str, until_converged: bool = False) -> list[K.Run]:
    """The run requests with seeds, gathered on the driver (k rows per run)."""
    rows = kmeans_run_seeds(spark, data_dir).collect()
    runs: dict[str, K.Run] = {}
    for r in sorted(rows, key=lambda r: (r["run_name"], r["cluster"])):
        run = runs.setdefault(r["run_name"], K.Run(r["run_name"], [], int(r["iterations"]), until_converged))
        run.seeds.append((float(r["x"]), float(r["y"])))
    return list(runs.values())


# --- one pass from the default seeds ---------------------------------------------------------

def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its nearest default seed and squared distance."""
    return K.assign(valid_points(spark, data_dir), K.DEFAULT_SEEDS).select(*KEY, "cluster", "d2")


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update from the default seeds: every cluster's mean and size."""
    return K.step(K.assign(valid_points(spark, data_dir), K.DEFAULT_SEEDS), K.DEFAULT_SEEDS)


def kmeans_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """After one pass from the default seeds: every member line, followed by '#', beside its
    cluster's centroid and size. A large cluster's members stay spread over many rows and tasks."""
    assigned = K.assign(valid_points(spark, data_dir), K.DEFAULT_SEEDS)
    members = K.cluster_members(assigned, K.step(assigned, K.DEFAULT_SEEDS))
    return members.select("cluster", "cx", "cy", "n", *KEY, F.concat("line", F.lit("#")).alias("member"))


# --- the default run ---------------------------------------------------------------------

def fit_default(points: DataFrame) -> K.Run:
    return K.fit_runs(points, [K.Run("default", list(K.DEFAULT_SEEDS), K.DEFAULT_ITERATIONS)])[0]


def kmeans_default_job(spark: SparkSession, data_dir: str, out: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """The default run: fixed seeds, 20 passes after pass 0, then labels for every point.

    Writes ``quarantine`` (malformed lines), ``history`` (one model folder per pass,
    saved as soon as the pass is known, so ``resume_fit`` can finish a stopped job) and
    ``labels`` (``cluster<TAB>line``) under ``out``; returns the saved history.
    """
    out = out or new_work_dir(spark, "kmeans_default")
    history = f"{out}/history"
    # an earlier run's passes must not be taken for this run's if it is stopped
    models.start_history(spark, history, mode)

    def save(run: K.Run, rows_of_passes: list) -> None:
        models.save_passes(spark.createDataFrame(rows_of_passes, K.HISTORY_SCHEMA), history)

    parsed = with_point(point_rows(spark, data_dir)).persist()
    try:
        parsed.where("x is null").select(*KEY, "line").write.mode(mode).parquet(f"{out}/quarantine")
        points = parsed.where("x is not null")
        run = K.fit_runs(points, [K.Run("default", list(K.DEFAULT_SEEDS), K.DEFAULT_ITERATIONS)], on_pass=save)[0]
        models.write_labels(K.assign(points, K.final_centroids(run)), f"{out}/labels", mode)
    finally:
        parsed.unpersist()
    return models.read_history(spark, history)


def kmeans_labels(spark: SparkSession, data_dir: str, out: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Every valid point labelled with its nearest final centroid of the default run.

    The labels are also written to ``out`` as ``cluster<TAB>line`` text lines.
    """
    stored = new_work_dir(spark, "labelled_points")
    points = valid_points(spark, data_dir).persist()
    try:
        final = K.final_centroids(fit_default(points))
        K.assign(points, final).select(*KEY, "x", "y", "line", "cluster").write.parquet(stored)
    finally:
        points.unpersist()
    labelled = spark.read.parquet(stored)
    models.write_labels(labelled, out or new_work_dir(spark, "kmeans_labels"), mode)
    return labelled


def kmeans_cost_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares before and after every pass of the default run."""
    points = valid_points(spark, data_dir)
    run = fit_default(points)
    last = K.total_cost(points, [K.final_centroids(run)])[0]
    after = run.cost[1:] + [last]
    rows = [(i, run.cost[i], after[i]) for i in range(len(run.cost))]
    return spark.createDataFrame(rows, "iteration int, cost double, after_cost double")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centroid, bounding box, SSE and farthest distance of each final cluster."""
    points = valid_points(spark, data_dir)
    final = K.final_centroids(fit_default(points))
    return K.summarize_clusters(K.assign(points, final), final)


def kmeans_history_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the default run's history split by pass and read it back."""
    path = path or new_work_dir(spark, "kmeans_history")
    run = fit_default(valid_points(spark, data_dir))
    models.save_history(K.history_frame(spark, [run]), path)
    return models.read_history(spark, path).select("iteration", "cluster", "cx", "cy", "n")


def resume_fit(points: DataFrame, history_path: str, seeds_k: int, iterations: int,
               labels_path: str | None = None) -> DataFrame:
    """Continue a stopped run from the last complete saved pass up to ``iterations``.

    Reads the saved passes, finds the last one with all ``seeds_k`` clusters, computes
    only the missing passes and saves each as soon as it is known, so it may be stopped again. Saved
    passes are left untouched. With ``labels_path`` the points (with their ``line``)
    are then labelled against the last pass and written as ``cluster<TAB>line``.
    Returns the whole saved history.
    """
    spark = points.sparkSession
    saved = models.read_history(spark, history_path)
    complete = saved.groupBy("iteration").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") == seeds_k)
    last_row = complete.agg(F.max("iteration").alias("p")).collect()[0]
    if last_row["p"] is None:
        raise ValueError(f"no complete pass saved in {history_path}")
    p = int(last_row["p"])
    if p < iterations:
        start = saved.where(F.col("iteration") == p).orderBy("cluster").collect()
        run = K.Run("resume", [(r["cx"], r["cy"]) for r in start], iterations - p - 1)

        def save(_: K.Run, rows: list) -> None:
            later = [(i + p + 1, *rest) for i, *rest in rows]
            models.save_passes(spark.createDataFrame(later, K.HISTORY_SCHEMA), history_path)

        K.fit_runs(points, [run], on_pass=save)
    history = models.read_history(spark, history_path).select("iteration", "cluster", "cx", "cy", "n")
    if labels_path is not None:
        final = history.where(F.col("iteration") == iterations).orderBy("cluster").collect()
        models.write_labels(K.assign(points, [(r["cx"], r["cy"]) for r in final]), labels_path, "overwrite")
    return history


# --- requested runs ------------------------------------------------------------------

def kmeans_fit_job(spark: SparkSession, data_dir: str, out: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Fit every requested run for its passes; write histories and final labels per run.

    All runs share one scan of the points per pass. Histories (every pass, with an
    integer cluster id) go to ``history/run_name=…`` and labels to ``labels/run_name=…``;
    with ``mode='overwrite'`` the whole output of each run written again is replaced.
    """
    out = out or new_work_dir(spark, "kmeans_fit")
    parsed = with_point(point_rows(spark, data_dir)).persist()
    try:
        parsed.where("x is null").select(*KEY, "line").write.mode(mode).parquet(f"{out}/quarantine")
        points = parsed.where("x is not null")
        runs = K.fit_runs(points, requested_runs(spark, data_dir))
        K.history_frame(spark, runs, with_run=True).write.mode(mode).option("partitionOverwriteMode", "dynamic") \
            .partitionBy("run_name").parquet(f"{out}/history")
        if runs:
            labels = K.label_runs(points.select("line", "x", "y"), runs)
            labels.select("run_name", F.concat_ws("\t", F.col("cluster").cast("string"), "line").alias("value")) \
                .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("run_name") \
                .text(f"{out}/labels")
    finally:
        parsed.unpersist()
    # run names are folder names: read as text, or "01" and "1" would become one number
    saved = spark.read.schema(
        "run_name string, iteration int, cluster int, cx double, cy double, n bigint").parquet(f"{out}/history")
    return saved.where(F.col("run_name").isin([r.name for r in runs])).select(
        "run_name", "iteration", "cluster", "cx", "cy", "n")


def kmeans_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested seed set until no point changes cluster (at most 100 passes)."""
    runs = K.fit_runs(valid_points(spark, data_dir), requested_runs(spark, data_dir, until_converged=True))
    rows = [(r.name, c, cx, cy, n, r.passes) for r in runs for (it, c, cx, cy, n) in r.history if it == r.passes]
    return spark.createDataFrame(rows, "run_name string, cluster int, cx double, cy double, n bigint, passes int")


def kmeans_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cost and empty clusters of every requested run, to compare k and seeds."""
    points = valid_points(spark, data_dir).select("x", "y").persist()
    try:
        runs = K.fit_runs(points, requested_runs(spark, data_dir))
        costs = K.total_cost(points, [K.final_centroids(r) for r in runs]) if runs else []
    finally:
        points.unpersist()
    rows = []
    for r, cost in zip(runs, costs):
        last = [h for h in r.history if h[0] == r.passes]
        rows.append((r.name, r.k, cost, sum(1 for h in last if h[4] == 0)))
    return spark.createDataFrame(rows, "run_name string, k int, final_cost double, n_empty int")


def kmeans_fit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point labelled by each requested run's final centroids.

    One scan labels the points for all runs at once: ``(run_name, source_file, line_no,
    cluster)``, one row per run and point. The parsed points are stored first, so that lines are
    compared for copies and parsed only once.
    """
    stored = new_work_dir(spark, "points")
    valid_points(spark, data_dir).select(*KEY, "x", "y").write.parquet(stored)
    points = spark.read.parquet(stored)
    runs = K.fit_runs(points, requested_runs(spark, data_dir))
    if not runs:
        return spark.createDataFrame([], "run_name string, source_file string, line_no bigint, cluster int")
    return K.label_runs(points, runs).select("run_name", *KEY, "cluster")


def continue_text_models(points: DataFrame, path: str, passes: int = 1) -> DataFrame:
    """Load the text models under ``path`` and let every run go on from its model.

    Returns ``run_name, cluster, model_x, model_y`` as read and ``cx, cy, n`` after the last pass.
    """
    spark = points.sparkSession
    runs: dict[str, K.Run] = {}
    for r in models.read_text_models(spark, path).orderBy("run_name", "cluster").collect():
        runs.setdefault(r["run_name"], K.Run(r["run_name"], [], passes - 1)).seeds.append((r["x"], r["y"]))
    rows = [(run.name, c, *run.seeds[c], cx, cy, n) for run in K.fit_runs(points, list(runs.values()))
            for i, c, cx, cy, n in run.history if i == passes - 1]
    return spark.createDataFrame(
        rows, "run_name string, cluster int, model_x double, model_y double, cx double, cy double, n bigint")


# --- without typed seeds --------------------------------------------------------------------

POINT_OUTLIERS_SQL = "WITH " + _POINTS_CTE + """,
q AS (SELECT quantile_cont(x, 0.25) AS x1, quantile_cont(x, 0.75) AS x3,
             quantile_cont(y, 0.25) AS y1, quantile_cont(y, 0.75) AS y3 FROM points)
SELECT source_file, line_no, x, y, line FROM points, q
WHERE x < x1 - 3 * (x3 - x1) OR x > x3 + 3 * (x3 - x1) OR y < y1 - 3 * (y3 - y1) OR y > y3 + 3 * (y3 - y1)
"""


def point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points more than three interquartile ranges outside the quartiles of x or y."""
    points = valid_points(spark, data_dir)
    return points.where(far_out(points, ["x", "y"])).select(*KEY, "x", "y", "line")


def kmeans_auto_job(spark: SparkSession, data_dir: str, out: str | None = None, mode: str = "errorifexists",
                    starts: int = 2, passes: int = 8) -> DataFrame:
    """Cluster the points without typed seeds, for every number of clusters that a run asks for.

    Far outliers are written to ``<out>/outliers`` and take no part. Starting centroids are chosen
    from the data; the fits of all starts share one scan per pass, and the cheapest fit of each k is
    saved under ``<out>/models/k=…``. Returns ``k, cluster, cx, cy, n, sse``.
    """
    out = out or new_work_dir(spark, "kmeans_auto")
    points = valid_points(spark, data_dir).persist()
    try:
        outlying = far_out(points, ["x", "y"])
        points.where(outlying).select(*KEY, "line").write.mode(mode).parquet(f"{out}/outliers")
        kept = points.where(~outlying).select("x", "y").repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions"))).persist()
        ks = sorted({r["k"] for r in kmeans_run_seeds(spark, data_dir).groupBy("run_name").agg(
            F.count(F.lit(1)).alias("k")).select("k").distinct().collect()})
        runs = [K.Run(str(k), start, passes) for k, sets in starting_centroids(kept, ks, starts).items() for start in sets]
        K.fit_runs(kept, runs)
        best: dict[int, tuple[float, list]] = {}
        for run, costs in zip(runs, K.cluster_costs(kept, runs)):
            rows = [(run.k, c, *centroid, *cost) for c, (centroid, cost) in enumerate(zip(run.centroids, costs))]
            best[run.k] = min(best.get(run.k, (INF, [])), (sum(sse for _, sse in costs), rows), key=lambda b: b[0])
        kept.unpersist()
    finally:
        points.unpersist()
    schema = "k int, cluster int, cx double, cy double, n bigint, sse double"
    models_path = f"{out}/models"
    spark.createDataFrame([r for _, rows in best.values() for r in rows], schema).write.mode(mode).partitionBy("k").parquet(models_path)
    return spark.read.schema(schema).parquet(models_path).select("k", "cluster", "cx", "cy", "n", "sse")
