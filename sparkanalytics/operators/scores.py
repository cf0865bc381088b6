"""Course scores kept as text cells: reports per course and rankings per province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def readable_score(value: Column) -> Column:
    """The score that a text states, or null: one to nine ASCII digits, with spaces around them at most."""
    text = F.trim(value)
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))


def summarize_courses(cells: DataFrame) -> DataFrame:
    """Per course: readable and unreadable scores, and mean, median and range of the readable ones.

    Tasks pass on one count for each different score of a course, so a popular course stays small.
    """
    scores = cells.where(F.col("family") == "courses").select(
        F.col("qualifier").alias("course"), readable_score(F.col("value")).alias("score"))
    return scores.groupBy("course").agg(
        F.count("score").alias("n_scores"), F.count_if(F.col("score").isNull()).alias("n_unreadable"),
        F.avg("score").alias("mean_score"), F.median("score").alias("median_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def rank_students(cells: DataFrame) -> DataFrame:
    """Students ranked by mean score within their province; those without a province form a group.

    Only the different means of a province are put in order, each with the number of students
    that have it, so a province with most of the students does not end in one task.
    """
    def cell(family: str, qualifier: str) -> Column:
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))

    score = F.when(F.col("family") == "courses", readable_score(F.col("value")))
    students = cells.groupBy("row_key").agg(
        cell("description", "Name").alias("name"), cell("home", "Province").alias("province"),
        F.count(score).alias("n_scores"), F.avg(score).alias("mean_score")).where("n_scores > 0")
    means = students.groupBy("province", "mean_score").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("province")
    places = means.select(
        F.col("province").alias("of_province"), F.col("mean_score").alias("of_mean"),
        (F.sum("n").over(within.orderBy(F.desc("mean_score"))) - F.col("n") + 1).alias("rank"),
        F.sum("n").over(within).alias("n_ranked"))
    same = F.col("province").eqNullSafe(F.col("of_province")) & (F.col("mean_score") == F.col("of_mean"))
    return students.join(places, same).select("row_key", "name", "province", "n_scores", "mean_score", "rank", "n_ranked")
