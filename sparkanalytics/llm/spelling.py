"""Grouping of spelling variants: frequent words that differ by one letter, and their main form.

A word is taken as the set of its letters, each numbered by its occurrence in the word, and a set as
a binary vector. One inserted, deleted or replaced letter changes at most two components. So the
components are dealt into PARTS parts, and two near words agree on all parts but two, or but one if
their lengths differ. Each word has signatures for every choice of parts to leave out, together with
its length and its first or its last letters, one of which an edit leaves alone. So near words share a
signature for certain; words that share one are then compared letter by letter. A signature that very
many words share is split into blocks over several tasks.

A word's form is its most frequent near word (ties: the least in code-point order), if that one is
much more frequent. Forms are followed to the last one, the root.

Null and empty words never take part. Words are compared by code point; case is the caller's choice.
An empty table gives no rows. Repeated rows add up.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkanalytics.operators.pairs import pairs_sharing_group
from sparkanalytics.session import new_work_dir

#: Runs of the letters A-Z, a-z and of U+00C0 to U+00FF.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = 4


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters of the documents (``doc_id``, ``text``) as ``doc_id, word``; A-Z are lower-cased."""
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def with_signatures(words: DataFrame, ends: int) -> DataFrame:
    """The words, each with every number in ``signature``; near words have at least one in common.

    ``ends`` letters at either end are part of a signature; no word is shorter than twice as many.
    Each step is a projection of its own, so that no step is computed twice.
    """
    letters = words.withColumn("_letters", F.array_sort(F.array_remove(F.split("word", ""), "")))
    # equal letters lie side by side, so the place of the first one gives the occurrence
    numbered = letters.select(*words.columns, F.length("word").alias("_length"), F.transform(
        "_letters", lambda c, i: F.xxhash64(c, i - F.array_position("_letters", c))).alias("_letters"))
    parts = numbered.select("*", *(F.xxhash64(F.filter("_letters", lambda x: F.pmod(x, F.lit(PARTS)) == p)).alias(f"_part{p}")
                                   for p in range(PARTS)))

    first, last = F.left("word", F.lit(ends)), F.right("word", F.lit(ends))

    def leaving_out(count: int, tag: Column) -> list[Column]:
        return [F.xxhash64(F.lit(k), tag, *(F.col(f"_part{p}") for p in range(PARTS) if p not in gone), F.lit(end), letters)
                for k, gone in enumerate(combinations(range(PARTS), count)) for end, letters in enumerate((first, last))]

    # of two words of different lengths, the longer one meets the shorter one's length
    length = F.col("_length")
    every = F.array(*leaving_out(2, length), *leaving_out(1, -length), *leaving_out(1, 1 - length))
    return parts.select(*words.columns, F.explode(every).alias("signature"))


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """All pairs of different words (``word``, ``n``) that are one edit apart: ``a`` and ``b``, each with both."""
    marked = with_signatures(words, least_length // 2).select("signature", F.struct("word", "n").alias("entry"))
    pairs = pairs_sharing_group(marked, "signature", "entry", "a", "b")
    return pairs.filter(F.levenshtein("a.word", "b.word", 1) == 1).select("a", "b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word (``word``, ``form``) leads to: ``word, root``.

    Forms must not lead back. Every pass doubles the steps taken and is stored, so few are needed.
    """
    spark = forms.sparkSession
    current = forms.select("word", F.col("form").alias("root"))
    while True:
        path = new_work_dir(spark, "roots")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not current.join(further, "root", "left_semi").take(1):
            return current
        current = current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings among all occurrences of words (``word``, one row each).

    Words of ``least_length`` letters that occur ``least_count`` times take part. A form must occur
    ``ratio`` times as often as the word. Returns ``word, form, root, n, n_near, form_n``.
    """
    spark = words.sparkSession
    path = new_work_dir(spark, "words")
    words.groupBy("word").agg(F.count("*").alias("n")).filter(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)).write.parquet(path)
    counted = spark.read.parquet(path)
    pairs = near_words(counted, least_length)
    sides = pairs.withColumn("sides", F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("own"), F.col("a").alias("other"))))
    path = new_work_dir(spark, "near-words")
    sides.select(F.inline("sides")).groupBy("own.word", "own.n").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other.n"), F.col("other.word"))).alias("best")).select(
        "word", "n", "n_near", (-F.col("best.col1")).alias("form_n"), F.col("best.word").alias("form")).write.parquet(path)
    near = spark.read.parquet(path)
    formed = near.filter(F.col("form_n") >= ratio * F.col("n"))
    roots = follow_forms(formed)
    return counted.join(near.select("word", "n_near"), "word", "left").join(
        formed.select("word", "form", "form_n"), "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
