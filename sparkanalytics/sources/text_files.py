"""Line-oriented text files: reading lines and writing ``key<TAB>value`` reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row ``(text)`` per line of the given files or folders (a UNION ALL of them)."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).withColumnRenamed("value", "text")


def write_kv_text(df: DataFrame, key: str | Column, value: str | Column, path: str,
                  mode: str = "errorifexists", single_file: bool = False,
                  order_by: Sequence[str | Column] | None = None) -> None:
    """Write ``key<TAB>value`` lines, unquoted, to the folder ``path``.

    ``mode`` is Spark's save mode: the default fails on an existing folder and
    ``overwrite`` replaces the whole folder, so a rerun never appends. ``single_file``
    writes one file in ``order_by`` order (one task: use it for bounded reports);
    otherwise the lines are written by many tasks, range-partitioned on ``order_by``
    when given.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    lines = df.select(F.concat_ws("\t", key_col.cast("string"), value_col.cast("string")).alias("value"),
                      *(list(order_by) if order_by else []))
    if single_file:
        lines = lines.repartition(1)  # keeps the work before it spread
        if order_by:
            lines = lines.sortWithinPartitions(*order_by)
    elif order_by:
        lines = lines.orderBy(*order_by)
    lines.select("value").write.mode(mode).text(path)


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back as ``(key, value)``; the value keeps later tabs."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(F.try_element_at(parts, F.lit(1)).alias("key"), F.try_element_at(parts, F.lit(2)).alias("value"))
