"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.session import new_work_dir


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    With ``larger_only``, neighbours above the node move and smaller ones keep their edges;
    otherwise the smaller neighbours and the node itself move.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    if larger_only:
        moved = moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges ``a``-``b``, the least node it is connected to.

    Returns ``node, component`` without the least nodes themselves. Stars are moved towards
    their least node until nothing changes, which takes few passes even on long chains.
    Every pass is a table under the checkpoint folder, so a lost executor costs one pass.
    """
    spark = edges.sparkSession
    current = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = new_work_dir(spark, "components")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = _towards_least(_towards_least(current, True), False)
