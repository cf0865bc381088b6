"""Importance in a directed graph: being listed by important people counts more than being listed often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Observation

from sparkanalytics.session import new_work_dir


def rank_graph(edges: DataFrame, passes: int = 20, kept: float = 0.85) -> DataFrame:
    """Score every id of distinct edges ``(person, friend)``: ``id, score, in_degree``; scores sum to 1.

    In each pass a person's score is shared among those the person lists, and the scores of ids that
    list nobody among all. The edges are stored once, each with its share. Every pass writes its scores
    as a table, so a lost executor costs one pass at most, and measures on the way what ids without
    friends hold, for the next pass.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "graph-ranks")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    out_degrees = edges.groupBy("person").agg(F.count(F.lit(1)).alias("listed"))
    in_degrees = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = stored(out_degrees.join(in_degrees, F.col("person") == F.col("friend"), "full_outer").select(
        F.coalesce("person", "friend").alias("id"), F.coalesce("listed", F.lit(0)).alias("listed"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree")), "nodes")
    shares = stored(edges.join(out_degrees, "person").select("person", "friend", (1 / F.col("listed")).alias("share")), "shares")
    n, idle = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("listed") == 0, 1))).first()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("score"), "in_degree")
    scores = nodes.withColumn("score", F.lit(1 / n))
    unshared = idle / n
    for p in range(passes):
        passed = shares.join(scores.select(F.col("id").alias("person"), "score"), "person").groupBy("friend").agg(
            F.sum(F.col("score") * F.col("share")).alias("passed"))
        new = (1 - kept) / n + kept * (F.coalesce("passed", F.lit(0.0)) + unshared / n)
        measured = Observation()
        scores = stored(nodes.join(passed, F.col("id") == F.col("friend"), "left").select(*nodes.columns, new.alias("score")).observe(
            measured, F.coalesce(F.sum(F.when(F.col("listed") == 0, F.col("score"))), F.lit(0.0)).alias("unshared")), f"scores-{p}")
        unshared = measured.get["unshared"]
    return scores.select("id", "score", "in_degree")
