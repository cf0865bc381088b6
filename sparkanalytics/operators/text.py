"""Word-frequency operators: tokenize, clean, drop stop words, count, rank.

Every operator is a lazy DataFrame transformation made of built-in expressions, so
Catalyst keeps filters before the shuffle and counts are aggregated partially
(map-side) before being exchanged on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.functions.text import MIN_WORD_LENGTH, clean_text, tokens


def tokenize(df: DataFrame, col: str = "line", out: str = "word",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw token of ``col``, with the ``keep`` columns carried along."""
    return df.select(*keep, F.explode(tokens(F.col(col))).alias(out))


def clean_tokens(df: DataFrame, col: str = "line", lowercase: bool = True,
                 min_len: int = MIN_WORD_LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned token of at least ``min_len`` code points, column ``word``."""
    words = df.select(*keep, F.explode(tokens(clean_text(F.col(col), lowercase))).alias("word"))
    return words.where(F.length("word") >= min_len) if min_len > 0 else words


def drop_short(words: DataFrame, min_len: int = MIN_WORD_LENGTH, col: str = "word") -> DataFrame:
    """Keep tokens of at least ``min_len`` code points."""
    return words.where(F.length(col) >= min_len)


def distinct_stop_words(stop: DataFrame, col: str = "word") -> DataFrame:
    """The stop list as a set of literal entries (no trimming, folding or escaping)."""
    return stop.select(F.col(col).alias("word")).where(F.col("word").isNotNull()).distinct()


def remove_stopwords(words: DataFrame, stop: DataFrame | None) -> DataFrame:
    """Anti-join: drop every token equal, whole and case-sensitively, to a stop entry."""
    if stop is None:
        return words
    entries = distinct_stop_words(stop)
    return words.join(entries, "word", "left_anti")


def keep_stopwords(words: DataFrame, stop: DataFrame) -> DataFrame:
    """Semi-join: only the tokens equal to a stop entry."""
    entries = distinct_stop_words(stop)
    return words.join(entries, "word", "left_semi")


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(…by, word, n)``: occurrences of each word (per ``by`` group), n as bigint."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Total order by count, descending, then by word in code-point order (a range
    shuffle and sort over many tasks; use ``top_k`` when only the head is wanted)."""
    return counts.orderBy(F.desc("n"), F.asc("word"))


def rank_words(top: DataFrame) -> DataFrame:
    """Number rows from 1 by count, descending (ties by word); equal counts get
    different ranks. Meant for a bounded input such as the output of a limit."""
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "word", "n")


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` rows with the highest ``n``, ties by ``word`` ascending, ranked 1..k.

    The limit is planned as a per-partition top-k merged on one task
    (``TakeOrderedAndProject``), so the row_number window only sees k rows.
    """
    return rank_words(by_frequency(counts).limit(k))


def top_k_per_group(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per ``group``, the ``k`` words with the highest ``n`` (ties by word), ranked.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so even a group holding a large share of all rows ships only k rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "n")


def format_top_words(ranked: DataFrame) -> DataFrame:
    """Report rows: key = rank in decimal, value = ``<word> times: <n>``."""
    return ranked.select(
        F.col("rank").cast("string").alias("key"),
        F.concat(F.col("word"), F.lit(" times: "), F.col("n").cast("string")).alias("value"),
    )


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Raw token counts ``(word, n)``; case, digits and punctuation are kept."""
    return count_words(tokenize(lines, col))


def clean_word_count(lines: DataFrame, stop: DataFrame | None, col: str = "line",
                     lowercase: bool = True, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Counts ``(word, n)`` of cleaned, non-stop words of at least ``min_len`` code points."""
    words = remove_stopwords(clean_tokens(lines, col, lowercase, min_len), stop)
    return count_words(words)


def top_words(lines: DataFrame, stop: DataFrame | None, col: str = "line", k: int = 100,
              lowercase: bool = True, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Ranked ``(rank, word, n)`` of the ``k`` most frequent cleaned words."""
    return top_k(clean_word_count(lines, stop, col, lowercase, min_len), k)
