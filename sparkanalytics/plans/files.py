"""The jobs over plain text files: input paths in, a text report out.

Each job returns nothing and writes the folder ``out``; ``mode`` is Spark's save mode, so an
existing folder is an error unless it is to be overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from sparkanalytics.functions.text import MIN_WORD_LENGTH
from sparkanalytics.operators import clustering as K
from sparkanalytics.operators import graph as G
from sparkanalytics.operators import text as T
from sparkanalytics.plans.text import write_top_words
from sparkanalytics.sources import files, models
from sparkanalytics.sources.text_files import write_kv_text

Paths = str | Sequence[str]


def count_words(spark: SparkSession, inputs: Paths, out: str, mode: str = "errorifexists") -> None:
    """``word<TAB>n`` for every raw token of the files."""
    write_kv_text(T.word_count(files.read_text_lines(spark, inputs)), "word", "n", out, mode=mode)


def top_words(spark: SparkSession, inputs: Paths, out: str, stop_list: Paths | None = None, k: int = 100,
              lowercase: bool = True, min_length: int = MIN_WORD_LENGTH, mode: str = "errorifexists") -> None:
    """``rank<TAB>word times: n`` for the ``k`` most frequent cleaned words not in the stop list."""
    stop = files.read_stopwords(spark, stop_list) if stop_list is not None else None
    ranked = T.top_words(files.read_text_lines(spark, inputs), stop, k=k, lowercase=lowercase, min_len=min_length)
    write_top_words(ranked, out, mode)


def common_friends(spark: SparkSession, inputs: Paths, out: str, on_error: str = "raise",
                   mode: str = "errorifexists") -> None:
    """``[a,b]<TAB>[f1,f2,…]`` for every pair of people with common friends."""
    common = G.common_friends(files.read_adjacency(spark, inputs, on_error))
    write_kv_text(G.format_common_friends(common), "key", "value", out, mode=mode)


def label_points(spark: SparkSession, inputs: Paths, out: str,
                 seeds: Sequence[tuple[float, float]] = K.DEFAULT_SEEDS, iterations: int = K.DEFAULT_ITERATIONS,
                 on_error: str = "raise", mode: str = "errorifexists") -> None:
    """Fit k-means from ``seeds`` and write ``cluster<TAB>line`` for every point."""
    points = files.read_points(spark, inputs, on_error)
    models.write_labels(K.kmeans_label(points, K.kmeans_fit(points, seeds, iterations)), out, mode)
