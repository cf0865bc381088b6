"""Keyed tables in the Spark catalog: create, load, add a family, drop.

A keyed table is a Parquet table ``(row_key string, <family> map<string,string>, …)``.
``keyed_store`` keeps such a table current under its own name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkanalytics.operators.cells import check_family_names


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def create_table(spark: SparkSession, name: str, families: Sequence[str]) -> bool:
    """Create an empty keyed table; returns False (and changes nothing) if it exists."""
    check_family_names(list(families))
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(["`row_key` STRING"] + [f"`{f}` MAP<STRING, STRING>" for f in families])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({cols}) USING parquet")
    return True


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> bool:
    """Replace the table's rows with ``rows`` (matching columns by name)."""
    cols = spark.table(name).columns
    rows.select(*cols).write.insertInto(name, overwrite=True)
    return True


def add_family(spark: SparkSession, name: str, family: str) -> bool:
    """Add an empty family to a stored table; existing rows read it as NULL.

    Returns False when the family is already there (a harmless repeat).
    """
    cols = spark.table(name).columns
    if family in cols:
        return False
    check_family_names([c for c in cols if c != "row_key"] + [family])
    spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS (`{family}` MAP<STRING, STRING>)")
    return True


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table and its stored data; returns False when there is no such table."""
    if not spark.catalog.tableExists(name):
        return False
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    return True
