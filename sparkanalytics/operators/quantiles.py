"""Exact quantiles of columns of any size, and the rows far outside them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.session import new_work_dir


def exact_quantiles(rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float]]:
    """Quantiles of double columns, interpolated linearly between neighbouring values; NULLs do not count.

    Equal values are counted before anything is sorted. The different values are dealt into sorted
    ranges, one per task, whose totals tell which ranges hold the wanted positions; only those are
    numbered. So no task ever holds a whole column. A column without values gives an empty list.
    """
    spark = rows.sparkSession
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    values = rows.select(F.inline(named)).where(F.col("value").isNotNull())
    path = new_work_dir(spark, "value-ranges")
    values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("name", "value") \
        .withColumn("range", F.spark_partition_id()).write.parquet(path)
    counted = spark.read.parquet(path)
    ranges = counted.groupBy("name", "range").agg(F.sum("n").alias("n")).orderBy("name", "range").collect()
    sizes = {c: sum(r["n"] for r in ranges if r["name"] == c) for c in columns}
    places = {(c, f(p * (sizes[c] - 1))) for c in columns if sizes[c] for p in probabilities for f in (math.floor, math.ceil)}
    wanted, before = [], dict.fromkeys(columns, 0)
    for r in ranges:
        start = before[r["name"]]
        wanted += [(name, r["range"], place, place - start) for name, place in places
                   if name == r["name"] and start <= place < start + r["n"]]
        before[r["name"]] += r["n"]
    targets = F.broadcast(spark.createDataFrame(wanted, "name string, range int, place long, offset long"))
    running = counted.join(targets, ["name", "range"]).withColumn(
        "end", F.sum("n").over(Window.partitionBy("name", "place").orderBy("value")))
    at = {(r["name"], r["place"]): r["value"] for r in running.where("end - n <= offset and offset < end").collect()}

    def quantile(name: str, p: float) -> float:
        position = p * (sizes[name] - 1)
        low, high = at[name, math.floor(position)], at[name, math.ceil(position)]
        return low + (high - low) * (position - math.floor(position))

    return {c: [quantile(c, p) for p in probabilities] if sizes[c] else [] for c in columns}


def far_out(rows: DataFrame, columns: Sequence[str], spread: float = 3.0) -> Column:
    """True where any column lies more than ``spread`` interquartile ranges outside its quartiles."""
    test = F.lit(False)
    for name, quartiles in exact_quantiles(rows, columns, (0.25, 0.75)).items():
        if quartiles:
            low, high = quartiles
            reach = spread * (high - low)
            test = test | (F.col(name) < F.lit(low - reach)) | (F.col(name) > F.lit(high + reach))
    return test
