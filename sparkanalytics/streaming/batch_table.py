"""A table written one micro-batch at a time, idempotently."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint),
    so state much larger than memory is fine. Must be set before a query first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class BatchTable:
    """Parquet folders ``<path>/batch_id=N``; batch N is replaced whole when rewritten."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows (with ``batch_id``), or those of batches numbered below ``before``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            df = spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], full)
        return df if before is None else df.where(F.col("batch_id") < F.lit(before))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def once_per_batch(process):
    """Wrap a foreachBatch function so the micro-batch is computed once, even when the
    function writes several outputs from it."""
    def run(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            process(df, batch_id)
        finally:
            df.unpersist()
    return run
