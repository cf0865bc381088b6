"""Common friends kept current while friend-list lines stream in.

Each line becomes either edge records or a quarantine record; streaming
de-duplication (state keyed by the edge, or by the line for malformed ones) passes
every edge and every malformed line exactly once. A micro-batch then writes its new
edges, and the friend pairs they create with earlier edges and with each other, to
its own batch folders. Common friends are the pairs grouped by person pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkanalytics.functions.graph import friend_ids, malformed_reason, person_field
from sparkanalytics.operators import graph as G
from sparkanalytics.operators.pairs import pairs_between, pairs_sharing_group
from sparkanalytics.streaming.batch_table import BatchTable, once_per_batch, run_to_end, use_rocksdb_state

EDGE_SCHEMA = T.StructType([T.StructField("person", T.StringType()), T.StructField("friend", T.StringType())])
PAIR_SCHEMA = T.StructType([T.StructField("person_a", T.StringType()), T.StructField("person_b", T.StringType()),
                            T.StructField("friend", T.StringType())])
BAD_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


class FriendTables:
    def __init__(self, out: str):
        self.edges = BatchTable(f"{out}/edges", EDGE_SCHEMA)
        self.pairs = BatchTable(f"{out}/pairs", PAIR_SCHEMA)
        self.quarantine = BatchTable(f"{out}/quarantine", BAD_SCHEMA)


def _records(lines: DataFrame) -> DataFrame:
    """One record per edge ('edge', person, friend) or malformed line ('bad', …)."""
    reason = malformed_reason(F.col("line"))
    edges = F.transform(friend_ids(F.col("line")), lambda f: F.struct(
        F.lit("edge").alias("kind"), person_field(F.col("line")).alias("k1"), f.alias("k2")))
    bad = F.array(F.struct(F.lit("bad").alias("kind"), F.col("source_file").alias("k1"),
                           F.col("line_no").cast("string").alias("k2")))
    recs = lines.select("source_file", "line_no", "line", reason.alias("reason"),
                        F.explode(F.when(reason.isNull(), edges).otherwise(bad)).alias("r"))
    return recs.select("r.kind", "r.k1", "r.k2", "source_file", "line_no", "line", "reason")


def _process(tables: FriendTables, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    bad = batch.where(F.col("kind") == "bad").select("source_file", "line_no", "line", "reason")
    tables.quarantine.write(bad, batch_id)
    fresh = batch.where(F.col("kind") == "edge").select(F.col("k1").alias("person"), F.col("k2").alias("friend"))
    tables.edges.write(fresh, batch_id)
    new = tables.edges.read(spark).where(F.col("batch_id") == batch_id).drop("batch_id")
    old = tables.edges.read(spark, before=batch_id).drop("batch_id")
    among_new = pairs_sharing_group(new, "friend", "person", "person_a", "person_b")
    with_old = pairs_between(new, old, "friend", "person", "person", "other").select(
        F.least("person", "other").alias("person_a"), F.greatest("person", "other").alias("person_b"), "friend")
    tables.pairs.write(among_new.select("person_a", "person_b", "friend").unionByName(with_old), batch_id)


def start_common_friends(lines: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    """Start the stream over ``source_file, line_no, line`` rows; returns the query."""
    use_rocksdb_state(lines.sparkSession)
    tables = FriendTables(out)
    records = _records(lines).dropDuplicates(["kind", "k1", "k2"])
    writer = (records.writeStream.outputMode("append")
              .foreachBatch(once_per_batch(lambda df, batch_id: _process(tables, df, batch_id)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_common_friends(spark: SparkSession, out: str) -> DataFrame:
    return G.collect_common(FriendTables(out).pairs.read(spark).drop("batch_id"))


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return FriendTables(out).quarantine.read(spark).drop("batch_id")


def run_common_friends(lines: DataFrame, checkpoint: str, out: str) -> DataFrame:
    run_to_end(start_common_friends(lines, checkpoint, out))
    return current_common_friends(lines.sparkSession, out)
