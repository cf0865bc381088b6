"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, pruned to ``columns`` at the scan.

    Timestamps stored without a time zone are in UTC and are read as such, so results
    do not depend on the session's time zone.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema):
        df = spark.read.schema(T.StructType([
            T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
            for f in df.schema])).parquet(path)
    return df.select(*columns) if columns else df


def unique_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``, for tables whose rows with equal keys are exact copies.

    Because copies agree in every column, a plain ``distinct`` gives one row per key.
    It is planned as a hash aggregate (no sort), partial before the shuffle, so copies
    inside a partition are folded before any data moves.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()
