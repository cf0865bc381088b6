"""Readers for the plain text inputs: adjacency lists, point files, stop lists, models.

Each reader takes one path or many (read as one input, a UNION ALL) and keeps the
source file name, so malformed lines can be traced back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.functions.points import with_point
from sparkanalytics.operators.graph import malformed_lines, to_edges


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(source_file, line)``: one row per line of every file under ``paths``."""
    return spark.read.text(_paths(paths)).select(F.input_file_name().alias("source_file"),
                                                 F.col("value").alias("line"))


def read_adjacency(spark: SparkSession, paths: str | Sequence[str],
                   on_error: str = "raise") -> DataFrame:
    """Distinct edges ``(person, friend)`` from ``person, friend friend …`` files.

    ``on_error='raise'`` fails on a malformed line (no comma, no friend field);
    ``'drop'`` leaves such lines out (see ``graph.malformed_lines`` to list them).
    """
    lines = read_text_lines(spark, paths).withColumn("line_no", F.lit(None).cast("bigint"))
    if on_error == "raise":
        bad = malformed_lines(lines.withColumn("line_no", F.monotonically_increasing_id())).limit(1).collect()
        if bad:
            raise ValueError(f"malformed adjacency line in {bad[0]['source_file']}: {bad[0]['line']!r}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'raise' or 'drop'")
    return to_edges(lines)


def read_points(spark: SparkSession, paths: str | Sequence[str], on_error: str = "raise") -> DataFrame:
    """``(source_file, x, y, line)`` from ``x,y`` files; the line is kept verbatim.

    ``on_error='raise'`` fails on a line that is not two finite decimal numbers;
    ``'drop'`` leaves such lines out.
    """
    parsed = with_point(read_text_lines(spark, paths))
    if on_error == "raise":
        bad = parsed.where(F.col("x").isNull()).limit(1).collect()
        if bad:
            raise ValueError(f"malformed point line in {bad[0]['source_file']}: {bad[0]['line']!r}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'raise' or 'drop'")
    return parsed.where(F.col("x").isNotNull()).select("source_file", "x", "y", "line")


def read_stopwords(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The stop list, one literal entry per line: no trimming, folding or patterns.

    A missing or unreadable file fails here rather than silently ranking stop words.
    """
    return spark.read.text(_paths(path)).select(F.col("value").alias("word")).distinct()


def read_centroids(spark: SparkSession, path: str, iteration: int | None = None) -> DataFrame:
    """``(cluster, cx, cy)`` of a saved pass history: one pass, or the last one saved."""
    hist = spark.read.parquet(path)
    if iteration is None:
        iteration = hist.agg(F.max("iteration")).collect()[0][0]
    return hist.where(F.col("iteration") == iteration).select("cluster", "cx", "cy")
