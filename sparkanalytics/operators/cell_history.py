"""Every version that the cells of a keyed table ever had, and what ended it.

A version ends at the next put to its cell or the next delete of its row. Both are found in time order.
One row or cell may take a large share of all changes, so its timeline is cut into periods of a bounded
number of changes. Each task orders one period, and what the later periods start with is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.operators.cells import CELL, OLDEST

PERIOD_CHANGES = 1_000_000


def with_period(changes: DataFrame, size: int) -> DataFrame:
    """Number the changes' periods from 1: equal ranges of seq with about ``size`` changes each."""
    first, last, n = changes.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    if not n:
        return changes.withColumn("period", F.lit(1))
    width = max(1, (last - first + 1) * size // n)
    return changes.withColumn("period", F.floor((F.col("seq") - first) / width).cast("int") + 1)


def _with_next_put(versions: DataFrame) -> DataFrame:
    """Add ``version`` (from 1) and ``next_put``, the seq of the cell's next version."""
    period = Window.partitionBy(*CELL, "period").orderBy("seq")
    inside = versions.withColumn("place", F.row_number().over(period)).withColumn("next_inside", F.lead("seq").over(period))
    later = Window.partitionBy(*CELL).orderBy("period")
    periods = versions.groupBy(*CELL, "period").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first")).select(
        *CELL, "period", (F.sum("n").over(later) - F.col("n")).alias("before"), F.lead("first").over(later).alias("next_first"))
    same = [inside[c].eqNullSafe(periods[c]) for c in CELL] + [inside["period"] == periods["period"]]
    return inside.join(periods, same).select(
        *(inside[c] for c in versions.columns), (F.col("before") + F.col("place")).cast("int").alias("version"),
        F.coalesce("next_inside", "next_first").alias("next_put"))


def _with_next_delete(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Add ``next_delete``, the least later seq among the deletes of the version's row."""
    marks = deletes.select("row_key", "period", "seq", F.col("seq").alias("deleted"))
    ahead = Window.partitionBy("row_key", "period").orderBy(F.desc("seq"))
    inside = versions.withColumn("kept", F.lit(True)).unionByName(marks, allowMissingColumns=True) \
        .withColumn("next_inside", F.min("deleted").over(ahead)).where("kept").drop("kept", "deleted")
    # per row, the first delete of each period: as many values as periods at most
    starts = deletes.groupBy("row_key", "period").agg(F.min("seq").alias("seq")).groupBy("row_key").agg(
        F.collect_list("seq").alias("starts"))
    return inside.join(starts, "row_key", "left").withColumn("next_delete", F.coalesce(
        "next_inside", F.array_min(F.filter("starts", lambda s: s > F.col("seq"))))).drop("starts", "next_inside")


def cell_versions(cells: DataFrame, valid: DataFrame, period_changes: int = PERIOD_CHANGES) -> DataFrame:
    """All versions of all cells: the snapshot's ``cells``, older than every change, and all valid puts.

    ``valid`` holds each change once. Returns ``row_key, family, qualifier, version, value, from_seq,
    to_seq, ended_by``; the last two are NULL for a version that still stands.
    """
    dated = with_period(valid, period_changes)
    puts = dated.where(F.col("op") == "put").select(*CELL, "value", "seq", "period")
    snapshot = cells.select(*CELL, "value", F.lit(OLDEST).alias("seq"), F.lit(0).alias("period"))
    deletes = dated.where(F.col("op") == "delete").select("row_key", "seq", "period")
    found = _with_next_delete(_with_next_put(snapshot.unionByName(puts)), deletes)
    ended = F.least("next_put", "next_delete")
    return found.select(
        *CELL, "version", "value", F.when(F.col("seq") > OLDEST, F.col("seq")).alias("from_seq"), ended.alias("to_seq"),
        F.when(ended == F.col("next_put"), F.lit("put")).when(ended.isNotNull(), F.lit("delete")).alias("ended_by"))
