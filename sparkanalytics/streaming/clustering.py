"""Streaming k-means: labels against a fixed model, and incremental centroids.

Point lines (``source_file, line_no, line``) are de-duplicated by streaming state on
the line key, parsed, and malformed lines set aside per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkanalytics.functions.points import nearest, with_point
from sparkanalytics.streaming.batch_table import BatchTable, once_per_batch, run_to_end, use_rocksdb_state

KEY = ["source_file", "line_no"]
LABEL_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                             T.StructField("cluster", T.IntegerType())])
BAD_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
MODEL_SCHEMA = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("cx", T.DoubleType()),
                             T.StructField("cy", T.DoubleType()), T.StructField("n", T.DoubleType())])


def _parsed(lines: DataFrame) -> DataFrame:
    return with_point(lines.dropDuplicates(KEY).select(*KEY, "line"))


def _start(df: DataFrame, checkpoint: str, process, available_now: bool):
    writer = df.writeStream.outputMode("append").foreachBatch(once_per_batch(process)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_labels(lines: DataFrame, centroids: Sequence[tuple[float, float]], checkpoint: str, out: str,
                 available_now: bool = True):
    """Label arriving points against fixed ``centroids``; returns the query."""
    use_rocksdb_state(lines.sparkSession)
    labels = BatchTable(f"{out}/labels", LABEL_SCHEMA)
    bad = BatchTable(f"{out}/quarantine", BAD_SCHEMA)
    model = [(float(a), float(b)) for a, b in centroids]

    def process(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("x").isNotNull())
        labels.write(good.withColumn("cluster", nearest(F.col("x"), F.col("y"), model)["cluster"]), batch_id)
        bad.write(batch.where(F.col("x").isNull()), batch_id)

    return _start(_parsed(lines), checkpoint, process, available_now)


def current_labels(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(f"{out}/labels", LABEL_SCHEMA).read(spark).drop("batch_id")


def run_labels(lines: DataFrame, centroids, checkpoint: str, out: str) -> DataFrame:
    run_to_end(start_labels(lines, centroids, checkpoint, out))
    return current_labels(lines.sparkSession, out)


def start_incremental(lines: DataFrame, seeds: Sequence[tuple[float, float]], checkpoint: str, out: str,
                      decay: float = 1.0, available_now: bool = True):
    """Update centroids with each micro-batch (sequential k-means with forgetting).

    Every batch assigns its points to the current centroids and merges its per-cluster
    sums into them: ``c' = (decay * n * c + sum) / (decay * n + m)``. With decay 1 a
    centroid is the running mean of all points ever assigned to it. The model's ``n`` is the
    decayed weight, so every batch fades all that came before it, empty clusters' too. The model after
    batch N is written to its own batch folder and read back by batch N+1, so a
    replayed batch starts from the same model and writes the same result.
    """
    use_rocksdb_state(lines.sparkSession)
    models = BatchTable(f"{out}/models", MODEL_SCHEMA)
    bad = BatchTable(f"{out}/quarantine", BAD_SCHEMA)
    start = [(i, float(a), float(b), 0.0) for i, (a, b) in enumerate(seeds)]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad.write(batch.where(F.col("x").isNull()), batch_id)
        prior = models.read(spark, before=batch_id)
        last = prior.agg(F.max("batch_id").alias("b")).collect()[0]["b"]
        current = start if last is None else sorted(
            (r["cluster"], r["cx"], r["cy"], r["n"]) for r in prior.where(F.col("batch_id") == last).collect())
        cents = [(c[1], c[2]) for c in current]
        good = batch.where(F.col("x").isNotNull())
        sums = {r["cluster"]: r for r in good.select("x", "y", nearest(F.col("x"), F.col("y"), cents)["cluster"]
                                                     .alias("cluster"))
                .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"),
                                        F.sum("y").alias("sy")).collect()}
        rows = []
        for cluster, cx, cy, n in current:
            s, w = sums.get(cluster), decay * n
            if s is None:
                rows.append((cluster, cx, cy, w))
                continue
            rows.append((cluster, (w * cx + s["sx"]) / (w + s["m"]), (w * cy + s["sy"]) / (w + s["m"]), w + s["m"]))
        models.write(spark.createDataFrame(rows, MODEL_SCHEMA), batch_id)

    return _start(_parsed(lines), checkpoint, process, available_now)


def model_history(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_id, cluster, cx, cy, n)``: the model after every micro-batch."""
    return BatchTable(f"{out}/models", MODEL_SCHEMA).read(spark).select("batch_id", "cluster", "cx", "cy", "n")


def run_incremental(lines: DataFrame, seeds, checkpoint: str, out: str) -> DataFrame:
    run_to_end(start_incremental(lines, seeds, checkpoint, out))
    return model_history(lines.sparkSession, out)
