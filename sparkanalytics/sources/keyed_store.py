"""A keyed table that is kept current under its own name.

The table ``(row_key, deleted_seq, <family> map<string, struct<value, seq>>, …)`` remembers the
sequence number of the last put of every cell (NULL for cells older than all changes) and of the last
delete of every row. So deliveries may overlap, repeat or arrive late: a change takes effect only if
nothing later has touched its cell or row, and applying a delivery again changes nothing.

An update writes a whole new version into a folder of its own and then points the table to it, in one
change of the catalog. A job that fails before that leaves the table as it was, and readers never see
half a version. Versions are bucketed by ``row_key``: an update shuffles the changes, not the table.
One writer at a time is assumed. Folders of earlier versions are left for their readers; the owner of
the location may delete them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.operators.cells import check_family_names, family_columns
from sparkanalytics.sources.catalog import quote_name

CELLS_TYPE = "map<string, struct<value: string, seq: bigint>>"
LOCATION_PROPERTY = "sparkanalytics.versions"
BUCKETS_PROPERTY = "sparkanalytics.buckets"


def create_store(spark: SparkSession, name: str, families: Sequence[str], location: str, buckets: int | None = None) -> bool:
    """Create an empty table whose versions lie under ``location``; False (and no change) if it exists.

    Choose ``buckets`` so that one bucket of the table fits into a task; by default there are
    as many as shuffle partitions.
    """
    check_family_names(list(families))
    if spark.catalog.tableExists(name):
        return False
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(["row_key STRING", "deleted_seq BIGINT", *(f"`{f}` {CELLS_TYPE}" for f in families)])
    location = location.rstrip("/")
    spark.sql(f"CREATE TABLE {quote_name(name)} ({columns}) USING parquet "
              f"CLUSTERED BY (row_key) SORTED BY (row_key) INTO {buckets} BUCKETS LOCATION '{location}/empty' "
              f"TBLPROPERTIES ('{LOCATION_PROPERTY}' = '{location}', '{BUCKETS_PROPERTY}' = '{buckets}')")
    return True


def _property(spark: SparkSession, name: str, key: str) -> str:
    found = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == key).collect()
    if not found:
        raise ValueError(f"{name} was not created by create_store")
    return found[0]["value"]


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's latest version, also if another session has written it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def switch_version(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as the table's next version and point the table to it once it is complete."""
    version = uuid.uuid4().hex[:12]
    path = f"{_property(spark, name, LOCATION_PROPERTY)}/version-{version}"
    staged = f"{name}_{version}"
    rows.select(*spark.table(name).columns).write.format("parquet").option("path", path) \
        .bucketBy(int(_property(spark, name, BUCKETS_PROPERTY)), "row_key").sortBy("row_key").saveAsTable(staged)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{path}'")
    spark.sql(f"DROP TABLE {quote_name(staged)}")  # it has a path of its own, so the files stay
    spark.catalog.refreshTable(name)


def load_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the whole table by a snapshot ``(row_key, <family> map<string, string>, …)``.

    Its cells count as older than every change. Families that the snapshot lacks stay empty.
    """
    given = set(family_columns(rows))
    cells = [F.transform_values(f, lambda _, v: F.struct(v.alias("value"), F.lit(None).cast("bigint").alias("seq"))).alias(f)
             if f in given else F.lit(None).cast(CELLS_TYPE).alias(f) for f in family_columns(spark.table(name))]
    switch_version(spark, name, rows.select("row_key", F.lit(None).cast("bigint").alias("deleted_seq"), *cells))


def changes_by_row(valid: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per changed key: ``deleted_seq`` and, per family, the last put of each cell.

    Changes are first folded by cell, partly before the shuffle, so a row that takes a large
    share of them costs no more than its number of cells.
    """
    is_put = F.col("op") == "put"
    last = valid.groupBy("row_key", "op", F.when(is_put, F.col("family")).alias("family"),
                         F.when(is_put, F.col("qualifier")).alias("qualifier")).agg(
        F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
    puts = [F.map_from_entries(F.collect_list(F.when(is_put & (F.col("family") == f), F.struct(
        "qualifier", F.struct("value", "seq"))))).alias(f) for f in families]
    # brought together by row as plain rows, since half-built maps are costly to move
    return last.repartition("row_key").groupBy("row_key").agg(
        F.max(F.when(~is_put, F.col("seq"))).alias("deleted_seq"), *puts)


def apply_to_store(spark: SparkSession, name: str, valid: DataFrame) -> None:
    """Apply valid puts and row deletes (``seq, op, row_key, family, qualifier, value``) to the table.

    Cells are compared only in families that a change can touch; all others are copied as they are.
    """
    stored = stored_table(spark, name)
    families = family_columns(stored)
    old, new = stored.alias("old"), changes_by_row(valid, families).alias("new")
    deleted = F.greatest("old.deleted_seq", "new.deleted_seq")

    def merged(family: str):
        none = F.create_map().cast(CELLS_TYPE)
        both = F.map_zip_with(
            F.coalesce(f"old.{family}", none), F.coalesce(f"new.{family}", none),
            lambda _, was, put: F.when(was.isNull() | (put["seq"] > F.coalesce(was["seq"], put["seq"] - 1)), put).otherwise(was))
        left = F.map_filter(both, lambda _, cell: F.col("_deleted").isNull() | F.coalesce(cell["seq"] > F.col("_deleted"), F.lit(False)))
        untouched = F.col("new.deleted_seq").isNull() & (F.coalesce(F.size(f"new.{family}"), F.lit(0)) <= 0)
        return F.when(untouched, F.col(f"old.{family}")).otherwise(left).alias(family)

    joined = old.join(new, "row_key", "full_outer").withColumn("_deleted", deleted)
    rows = joined.select("row_key", F.col("_deleted").alias("deleted_seq"), *map(merged, families))
    switch_version(spark, name, rows.select("row_key", "deleted_seq", *(F.when(F.size(f) > 0, F.col(f)).alias(f) for f in families)))


def current_rows(spark: SparkSession, name: str) -> DataFrame:
    """The table now, without its bookkeeping: ``(row_key, <family> map<string, string>, …)``.

    Rows without a cell, which only remember a delete, are left out.
    """
    stored = stored_table(spark, name)
    families = family_columns(stored)
    return stored.where(F.greatest(*(F.size(f) for f in families), F.lit(0)) > 0).select(
        "row_key", *(F.transform_values(f, lambda _, cell: cell["value"]).alias(f) for f in families))


def add_store_family(spark: SparkSession, name: str, family: str) -> bool:
    """Add an empty family, keeping all cells; False (and no change) if it is there already."""
    families = family_columns(spark.table(name))
    if family in families:
        return False
    check_family_names([*families, family])
    spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS (`{family}` {CELLS_TYPE})")
    return True
