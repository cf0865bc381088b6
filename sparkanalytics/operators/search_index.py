"""An inverted index: for every word the files that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.functions.text import MIN_WORD_LENGTH
from sparkanalytics.operators.text import clean_tokens, remove_stopwords


def build_index(lines: DataFrame, stop: DataFrame | None, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Index ``(file_name, line_no, line)``: ``word, file_name, n, n_lines, first_line, weight``.

    The weight is ``n * ln(files / files with the word)``. Occurrences are folded by line, then by
    file, so common words and large files cost no more than their different lines.
    """
    files = lines.select("file_name").distinct().count()
    words = clean_tokens(lines, "line", min_len=min_len, keep=("file_name", "line_no"))
    by_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    postings = remove_stopwords(by_line, stop).groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("f"))
    return postings.join(holding, "word").select(
        "word", "file_name", "n", "n_lines", "first_line", (F.col("n") * F.log(F.lit(float(files)) / F.col("f"))).alias("weight"))


def save_index(index: DataFrame, name: str, buckets: int, mode: str = "errorifexists") -> None:
    """Store an index as the catalog table ``name``, bucketed by word: looking one up reads one bucket."""
    index.write.mode(mode).format("parquet").bucketBy(buckets, "word").sortBy("word").saveAsTable(name)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The files that hold ``word`` (cleaned as in the index), the most characteristic first."""
    return index.where(F.col("word") == word).orderBy(F.desc("weight"), "file_name")
