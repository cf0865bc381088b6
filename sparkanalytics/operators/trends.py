"""Words on the rise: whose share of a month's words grew most since the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rising_words(words: DataFrame, k: int = 100) -> DataFrame:
    """Rank the ``k`` words of each month that gained most, from ``(month, word)`` rows.

    A month is compared with the latest earlier month that has words. Gains within a month share a
    denominator, so their exact numerators decide the order; ties go to the word that sorts first.
    """
    counts = words.groupBy("month", "word").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("month").agg(F.sum("n").alias("total"))
    in_time = Window.orderBy("month")  # a row for each month
    months = months.select("month", "total", F.lag("month").over(in_time).alias("month_before"),
                           F.lag("total").over(in_time).alias("total_before")).where("month_before IS NOT NULL")
    last = F.lag(F.struct("month", "n")).over(Window.partitionBy("word").orderBy("month"))
    known = counts.withColumn("last", last).join(months, "month").withColumn(
        "n_before", F.when(F.col("last.month") == F.col("month_before"), F.col("last.n")).otherwise(F.lit(0)).cast("bigint"))
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    gained = known.withColumn("gain", whole("n") * whole("total_before") - whole("n_before") * whole("total")).where("gain > 0")
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("gain"), "word"))
    rise = F.col("gain").cast("double") / (F.col("total").cast("double") * F.col("total_before").cast("double"))
    return gained.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "month", "rank", "word", "n", "n_before", rise.alias("rise"))
