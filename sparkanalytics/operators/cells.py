"""Keyed wide-column tables: ``(row_key, <family> map<string,string>, …)``.

A family is a map column and a qualifier a map key; a cell is one map entry. Changes
are a log ``(seq, op, row_key, family, qualifier, value, …)`` in which a later seq
wins: ``put`` writes one cell, ``delete`` removes the whole row as it stood before that
seq. Parquet files are never rewritten in place, so every operator returns a new
snapshot that the caller stores under a new name.

All changes of a batch are resolved with two aggregations: the latest put per cell
(partial per task, so a row that takes a large share of the changes is folded before
the shuffle) and the latest delete per row; they meet the snapshot in one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["value"]
MAP_TYPE = T.MapType(T.StringType(), T.StringType())
OLDEST = -(2 ** 63)  # ordering value of snapshot cells: older than every change


def family_columns(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, T.MapType)]


def check_family_names(families: Sequence[str]) -> None:
    """Families are case-sensitive names, but Spark columns are not: reject clashes."""
    seen: dict[str, str] = {}
    for f in families:
        other = seen.setdefault(f.lower(), f)
        if other != f:
            raise ValueError(f"families {other!r} and {f!r} differ only by case")


def with_family(table: DataFrame, family: str) -> DataFrame:
    """The table with an empty family added (NULL maps); a no-op when it exists."""
    existing = family_columns(table)
    if family in existing:
        return table
    check_family_names(existing + [family])
    return table.withColumn(family, F.lit(None).cast(MAP_TYPE))


def scan_cells(table: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Every cell ``(row_key, family, qualifier, value)``; NULL or empty maps give none.

    One scan: each row emits an array of ``(family, map)`` pairs that is exploded twice.
    """
    families = list(families or family_columns(table))
    pairs = F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("cells")) for f in families])
    per_family = table.select("row_key", F.explode(pairs).alias("fc"))
    return per_family.select("row_key", F.col("fc.family").alias("family"),
                             F.explode(F.col("fc.cells")).alias("qualifier", "value"))


def get_family(table: DataFrame, keys: DataFrame, family: str) -> DataFrame:
    """``(row_key, qualifier, value)``: the cells of one family for the rows in ``keys``."""
    rows = table.select("row_key", family).join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return rows.select("row_key", F.explode(F.col(family)).alias("qualifier", "value"))


def family_sizes(table: DataFrame, families: Sequence[str]) -> DataFrame:
    """``(row_key, family, n_cells)`` for every row and family, 0 for NULL or empty."""
    sizes = F.array(*[F.struct(F.lit(f).alias("family"),
                               F.coalesce(F.size(F.col(f)), F.lit(0)).alias("n")) for f in families])
    exploded = table.select("row_key", F.explode(sizes).alias("s"))
    n = F.when(F.col("s.n") < 0, 0).otherwise(F.col("s.n")).cast("bigint")
    return exploded.select("row_key", F.col("s.family").alias("family"), n.alias("n_cells"))


# --- change validation -------------------------------------------------------------------

def rejection_reason(families: Sequence[str]) -> Column:
    """First failing rule of a change, or NULL when it is valid."""
    op, fam = F.col("op"), F.col("family")
    is_put = op == "put"
    return (F.when(~op.isin("put", "delete") | op.isNull(), F.lit("bad_op"))
            .when(is_put & (fam.isNull() | ~fam.isin(*families)), F.lit("unknown_family"))
            .when(is_put & F.col("qualifier").isNull(), F.lit("missing_qualifier"))
            .when(is_put & F.col("value").isNull(), F.lit("missing_value")))


CHANGE_COLUMNS = ["seq", "op", "row_key", "family", "qualifier", "value", "written_at"]


def classify_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Each change once, with ``reason`` (NULL when valid).

    Redelivered copies repeat the whole change, so a ``distinct`` over the change
    columns keeps one of each: a hash aggregate, and the same exchange for every
    branch that reads the changes, so Spark shuffles them once.
    """
    cols = [c for c in CHANGE_COLUMNS if c in changes.columns]
    return changes.select(*cols).distinct().withColumn("reason", rejection_reason(families))


def valid_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    return classify_changes(changes, families).where(F.col("reason").isNull()).drop("reason")


def invalid_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    return classify_changes(changes, families).where(F.col("reason").isNotNull()) \
        .select("seq", "op", "row_key", "family", "qualifier", "reason")


# --- applying changes ---------------------------------------------------------------

def latest_deletes(valid: DataFrame) -> DataFrame:
    """``(row_key, dseq)``: the greatest delete seq of every deleted row."""
    return valid.where(F.col("op") == "delete").groupBy("row_key").agg(F.max("seq").alias("dseq"))


def _latest_cells(cells: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Per cell, the value of its greatest-seq put, or the snapshot value (seq NULL)."""
    puts = valid.where(F.col("op") == "put").select(*CELL_COLUMNS, F.col("seq"))
    both = puts
    if cells is not None:
        both = cells.select(*CELL_COLUMNS, F.lit(None).cast("bigint").alias("seq")).unionByName(puts)
    order = F.coalesce(F.col("seq"), F.lit(OLDEST))
    latest = both.groupBy(*CELL).agg(F.max_by(F.struct("value", "seq"), order).alias("w"))
    return latest.select(*CELL, F.col("w.value").alias("value"), F.col("w.seq").alias("seq"))


def put_cells(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert the valid puts (deletes ignored): last write per cell wins."""
    return _latest_cells(cells, valid).select(*CELL_COLUMNS)


def delete_rows(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Remove every cell of the rows named by a valid delete."""
    return cells.join(latest_deletes(valid).select("row_key"), "row_key", "left_anti").select(*CELL_COLUMNS)


def apply_changes(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply puts and row deletes in seq order to cells older than every change.

    A cell keeps its latest put when that put is newer than the row's latest delete,
    else its snapshot value when the row was never deleted, else it is gone.
    """
    latest = _latest_cells(cells, valid)
    joined = latest.join(latest_deletes(valid), "row_key", "left")
    keep = F.col("dseq").isNull() | (F.col("seq").isNotNull() & (F.col("seq") > F.col("dseq")))
    return joined.where(keep).select(*CELL_COLUMNS)


def compact_changes(valid: DataFrame) -> DataFrame:
    """The fewest changes with the same effect: the last delete per row and the last
    put per cell when it is newer than that delete."""
    cols = ["seq", "op", "row_key", "family", "qualifier", "value"]
    rec = F.struct(*[F.col(c) for c in cols])
    dels = valid.where(F.col("op") == "delete").groupBy("row_key").agg(F.max_by(rec, F.col("seq")).alias("r"))
    dels = dels.select("r.*")
    puts = valid.where(F.col("op") == "put").groupBy(*CELL).agg(F.max_by(rec, F.col("seq")).alias("r")).select("r.*")
    dseq = dels.select("row_key", F.col("seq").alias("dseq"))
    kept_puts = puts.join(dseq, "row_key", "left") \
        .where(F.col("dseq").isNull() | (F.col("seq") > F.col("dseq"))).select(*cols)
    return dels.select(*cols).unionByName(kept_puts)


def cells_to_table(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Rebuild the wide table: one row per key, one map per family (NULL if no cell).

    A cell of a family that is not listed fails the job rather than being lost.
    """
    unknown = F.concat(F.lit("cell of an unlisted family: "), F.coalesce("family", F.lit("null")))
    cells = cells.withColumn("family", F.when(F.col("family").isin(*families), F.col("family"))
                             .otherwise(F.raise_error(unknown)))
    aggs = []
    for f in families:
        entries = F.collect_list(F.when(F.col("family") == f, F.struct("qualifier", "value")))
        m = F.map_from_entries(entries)
        aggs.append(F.when(F.size(m) > 0, m).alias(f))
    return cells.groupBy("row_key").agg(*aggs)


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells added, removed or changed between two snapshots, with both values."""
    o = old.select(*CELL, F.col("value").alias("old_value"), F.lit(True).alias("in_old"))
    n = new.select(*CELL, F.col("value").alias("new_value"), F.lit(True).alias("in_new"))
    j = o.join(n, CELL, "full_outer")
    change = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    differs = F.col("in_old").isNull() | F.col("in_new").isNull() | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return j.where(differs).select(*CELL, "old_value", "new_value", change.alias("change"))


def qualifier_stats(cells: DataFrame) -> DataFrame:
    """Per (family, qualifier): cells, empty values and the longest value in code points."""
    return cells.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_empty"),
        F.max(F.length("value")).cast("int").alias("max_len"))


def row_activity(valid: DataFrame) -> DataFrame:
    """Per row key: valid puts and deletes, first and last seq, last write time."""
    return valid.groupBy("row_key").agg(
        F.count(F.when(F.col("op") == "put", 1)).alias("n_puts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max("written_at").alias("last_written_at"))
