"""Applying a change log to a keyed table while the changes stream in.

Every micro-batch is applied to the stored table itself (``sources.keyed_store``), which remembers the
last seq of every cell and the last delete of every row. So arrival order, redeliveries, replayed
batches and restarts do not change the result: a late change never overwrites a later one. No
streaming state is kept. Invalid changes go to a quarantine with their reason.

A batch rewrites the table, though only its changes are shuffled; on a large table choose a trigger
interval that gathers changes worth a rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkanalytics.operators import cells as C
from sparkanalytics.sources import keyed_store as store
from sparkanalytics.streaming.batch_table import BatchTable, once_per_batch, run_to_end

CHANGE_COLUMNS = ["seq", "op", "row_key", "family", "qualifier", "value"]
BAD_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + [
    T.StructField(name, T.StringType()) for name in ("op", "row_key", "family", "qualifier", "reason")])


def start_apply_changes(changes: DataFrame, table: str, checkpoint: str, out: str, available_now: bool = True,
                        interval: str = "10 minutes"):
    """Start the stream of change rows into the keyed table named ``table``; returns the StreamingQuery.

    The table must have been made by ``keyed_store.create_store``. Without ``available_now`` the
    stream keeps running and applies a batch every ``interval``.
    """
    families = C.family_columns(changes.sparkSession.table(table))
    quarantine = BatchTable(f"{out}/quarantine", BAD_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = batch.withColumn("reason", C.rejection_reason(families))
        quarantine.write(classified.where(F.col("reason").isNotNull()), batch_id)
        store.apply_to_store(batch.sparkSession, table, classified.where(F.col("reason").isNull()))

    writer = (changes.select(*CHANGE_COLUMNS).writeStream.outputMode("append").foreachBatch(once_per_batch(process))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every invalid change that has arrived, once."""
    return BatchTable(f"{out}/quarantine", BAD_SCHEMA).read(spark).drop("batch_id").distinct()


def run_apply_changes(changes: DataFrame, table: str, checkpoint: str, out: str) -> DataFrame:
    """Apply all changes that are there now; returns the table's cells."""
    run_to_end(start_apply_changes(changes, table, checkpoint, out))
    return C.scan_cells(store.current_rows(changes.sparkSession, table))
