"""Words that stand side by side more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.functions.text import MIN_WORD_LENGTH, clean_text, tokens
from sparkanalytics.operators.text import distinct_stop_words
from sparkanalytics.session import new_work_dir


def neighbour_counts(lines: DataFrame, stop: DataFrame, col: str = "line", min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """``(first_word, second_word, n)``: how often two kept words follow each other directly.

    A short word or a stop word parts its neighbours. Pairs are counted before the stop list is
    applied, so it meets different pairs and not every occurrence.
    """
    words = lines.select(tokens(clean_text(F.col(col))).alias("words")).where(F.size("words") > 1)
    pairs = F.transform(F.slice("words", 1, F.size("words") - 1), lambda word, i: F.struct(
        word.alias("first_word"), F.get("words", i + 1).alias("second_word")))
    long_enough = F.filter(pairs, lambda p: (F.length(p["first_word"]) >= min_len) & (F.length(p["second_word"]) >= min_len))
    counts = words.select(F.inline(long_enough)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    entries = distinct_stop_words(stop)
    for side in ("first_word", "second_word"):
        counts = counts.join(entries.withColumnRenamed("word", side), side, "left_anti")
    return counts.select("first_word", "second_word", "n")


def collocations(lines: DataFrame, stop: DataFrame, col: str = "line", min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Every pair of neighbouring words with ``n`` and its ``association``, ln(n * T / (l * r)).

    T counts all pairs, l those with the same first and r those with the same second word. Both
    sums are aggregated from the pair counts and joined back, so a very common word is never
    gathered in one task.
    """
    spark = lines.sparkSession
    path = new_work_dir(spark, "neighbours")
    neighbour_counts(lines, stop, col, min_len).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    left = counts.groupBy("first_word").agg(F.sum("n").alias("l"))
    right = counts.groupBy("second_word").agg(F.sum("n").alias("r"))
    association = F.log(F.col("n") * F.lit(float(total)) / (F.col("l").cast("double") * F.col("r")))
    return counts.join(left, "first_word").join(right, "second_word").select(
        "first_word", "second_word", "n", association.alias("association"))
