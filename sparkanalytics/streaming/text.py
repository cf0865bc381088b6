"""Streaming word counts and top words over a stream of corpus lines.

The stream must carry ``file_name, line_no, line``. Repeated ``(file_name, line_no)``
rows are dropped by streaming de-duplication (state keyed by the line), then counts
are kept by a streaming aggregation. Each micro-batch's changed counts are written to
their own batch folder, so the current counts are the latest value per word.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkanalytics.operators import text as TX
from sparkanalytics.streaming.batch_table import BatchTable, run_to_end, use_rocksdb_state

COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def _start_counts(words: DataFrame, checkpoint: str, out: str, available_now: bool):
    table = BatchTable(out, COUNT_SCHEMA)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: table.write(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_word_count(lines: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    """Start the raw-token count stream; returns the StreamingQuery."""
    use_rocksdb_state(lines.sparkSession)
    unique = lines.dropDuplicates(["file_name", "line_no"])
    return _start_counts(TX.tokenize(unique), checkpoint, out, available_now)


def start_top_words(lines: DataFrame, stop: DataFrame | None, checkpoint: str, out: str,
                    available_now: bool = True, lowercase: bool = True):
    """Start the clean-word count stream (full counts in state, not only the top 100)."""
    use_rocksdb_state(lines.sparkSession)
    unique = lines.dropDuplicates(["file_name", "line_no"])
    words = TX.clean_tokens(unique, lowercase=lowercase)
    if stop is not None:
        words = words.join(TX.distinct_stop_words(stop), "word", "left_anti")
    return _start_counts(words, checkpoint, out, available_now)


BASE_SCHEMA = T.StructType(COUNT_SCHEMA.fields + [T.StructField("through", T.LongType())])


def _latest_base(spark: SparkSession, out: str) -> tuple[int | None, DataFrame | None]:
    try:
        bases = spark.read.schema(BASE_SCHEMA).parquet(f"{out}_base")
    except AnalysisException:
        return None, None
    through = bases.agg(F.max("through")).collect()[0][0]
    if through is None:
        return None, None
    return int(through), bases.where(F.col("through") == through).drop("through")


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(word, n)``: the latest count written for every word.

    Reads the newest compacted base (if any) and only the batches after it.
    """
    through, base = _latest_base(spark, out)
    rows = BatchTable(out, COUNT_SCHEMA).read(spark)
    if base is not None:
        rows = rows.where(F.col("batch_id") > through).unionByName(base.withColumn("batch_id", F.lit(through)))
    return rows.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def compact_counts(spark: SparkSession, out: str) -> int | None:
    """Fold the count batches into a new base so readers skip the folded batches.

    Safe while the stream runs: batches run one after another, so when batch N has
    started writing, batches up to N - 1 are complete (a replay rewrites them with the
    same rows). Returns the last folded batch, or None when there is nothing to fold.
    """
    table = BatchTable(out, COUNT_SCHEMA)
    newest = table.read(spark).agg(F.max("batch_id")).collect()[0][0]
    if newest is None or newest < 1:
        return None
    through = int(newest) - 1
    done, base = _latest_base(spark, out)
    if done is not None and done >= through:
        return done
    rows = table.read(spark).where(F.col("batch_id") <= through)
    if base is not None:
        rows = rows.where(F.col("batch_id") > done).unionByName(base.withColumn("batch_id", F.lit(done)))
    folded = rows.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))
    folded.write.mode("overwrite").parquet(f"{out}_base/through={through}")
    return through


def current_top_words(spark: SparkSession, out: str, k: int = 100) -> DataFrame:
    return TX.top_k(current_counts(spark, out), k)


def run_word_count(lines: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Process everything available, then return the current counts."""
    run_to_end(start_word_count(lines, checkpoint, out))
    return current_counts(lines.sparkSession, out)


def run_top_words(lines: DataFrame, stop: DataFrame | None, checkpoint: str, out: str) -> DataFrame:
    run_to_end(start_top_words(lines, stop, checkpoint, out))
    return current_top_words(lines.sparkSession, out)

