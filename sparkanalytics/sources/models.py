"""Saved k-means models, pass histories and labelled point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.functions.points import with_point


def save_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a pass history, one folder (one model) per ``iteration``.

    Rows keep an explicit integer ``cluster`` id, so ids keep their meaning for any k.
    """
    cols = [c for c in ("run_name", "iteration", "cluster", "cx", "cy", "n") if c in history.columns]
    history.select(*cols).write.mode(mode).partitionBy("iteration").parquet(path)


def start_history(spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
    """Begin a pass history without passes; ``overwrite`` clears the passes saved before."""
    none = spark.createDataFrame([], "cluster int, cx double, cy double, n bigint, iteration int")
    none.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("iteration").parquet(path)


def save_pass(history: DataFrame, path: str, iteration: int) -> None:
    """Write (or rewrite) the model of one pass only, leaving the other passes alone."""
    rows = history.where(F.col("iteration") == iteration).drop("iteration")
    rows.write.mode("overwrite").parquet(f"{path}/iteration={iteration}")


def save_passes(passes: DataFrame, path: str) -> None:
    """Write (or rewrite) the passes present in ``passes``, leaving other passes alone."""
    passes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("iteration").parquet(path)


def read_history(spark: SparkSession, path: str, iteration: int | None = None) -> DataFrame:
    """Read all passes, or one pass, of a saved history."""
    hist = spark.read.parquet(path)
    hist = hist.select("iteration", *[c for c in hist.columns if c != "iteration"])
    return hist if iteration is None else hist.where(F.col("iteration") == iteration)


def write_labels(labelled: DataFrame, path: str, mode: str = "errorifexists", col: str = "line") -> None:
    """Write ``cluster<TAB>line`` text lines."""
    labelled.select(F.concat_ws("\t", F.col("cluster").cast("string"), F.col(col)).alias("value")) \
        .write.mode(mode).text(path)


def read_labelled_points(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cluster<TAB>x,y`` lines back as ``(cluster int, x double, y double)``."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    split = raw.select(F.try_element_at(parts, F.lit(1)).cast("int").alias("cluster"),
                       F.try_element_at(parts, F.lit(2)).alias("point"))
    return with_point(split, "point").select("cluster", "x", "y")


def save_text_models(centroids: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save models ``(run_name, cluster, cx, cy)`` as text: one folder per run, a line ``cx,cy`` per cluster.

    Lines are in the order of the clusters, and numbers read back as the same double.
    """
    line = F.concat_ws(",", F.col("cx").cast("string"), F.col("cy").cast("string"))
    models = centroids.groupBy("run_name").agg(F.sort_array(F.collect_list(F.struct("cluster", line.alias("line")))).alias("lines"))
    models.select("run_name", F.concat_ws("\n", "lines.line").alias("value")).write.mode(mode).partitionBy("run_name").text(path)


def read_text_models(spark: SparkSession, path: str) -> DataFrame:
    """Read text models as ``(run_name, cluster, x, y)``; a line's position, from 0, is its cluster.

    Each model is read as one whole file, so positions do not depend on how files are split. What
    follows a tab is ignored; a line that is not two numbers fails.
    """
    files = spark.read.schema("value string, run_name string").text(path, wholetext=True)
    text = F.regexp_replace("value", r"\r?\n\z", "")
    lines = files.select("run_name", F.posexplode(F.split(text, r"\r?\n")).alias("cluster", "line"))
    parsed = with_point(lines.withColumn("line", F.substring_index("line", "\t", 1)))
    bad = F.raise_error(F.concat(F.lit("not a centroid: "), F.col("line"))).cast("double")
    return parsed.select("run_name", "cluster", F.when(F.col("x").isNull(), bad).otherwise(F.col("x")).alias("x"),
                         F.when(F.col("x").isNull(), bad).otherwise(F.col("y")).alias("y"))
