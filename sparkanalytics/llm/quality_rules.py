"""Quality rules whose thresholds adapt to each language and source.

Word statistics of every document go into mergeable quantile sketches, one per language and
source. Their upper and lower quantiles give fences for each statistic; sources with few documents use the
merged sketches of their language, and small languages those of all documents. A join brings
the fences back to the documents.

A null text has no words and fails the base rules. Null languages or sources form groups of
their own. Repeated rows are judged alike; an empty table stays empty.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkanalytics.llm.batches import text_slices
from sparkanalytics.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Statistics under a fence, each with the least distance from the median to the outer quantile
#: that counts. It keeps a source in which nearly all documents score the same from rejecting
#: the others.
FENCED = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "repeat_share": ("n_repeat_words / n_words", 0.07),
    "word_length": ("word_chars / n_words", 0.25),
}
#: Fences start at this quantile and its mirror image. Up to 15 % of bad documents in a source
#: do not widen its fences.
OUTER_QUANTILE = 0.85


def word_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated triples."""
    words = WORD.findall(text)
    lines = text.split("\n")
    repeated_lines = 0
    if len(set(lines)) < len(lines):
        seen = set()
        for line in lines:
            repeated_lines += line in seen and WORD.search(line) is not None
            seen.add(line)
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        often, last = Counter(triples), -1
        for i, triple in enumerate(triples):
            if often[triple] > 1:
                repeated += i + 2 - max(last, i - 1)
                last = i + 2
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines, repeated


def count_words(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the five counts of every whole text."""
    def count(batches):
        for rows, texts in text_slices(batches):
            counts = [word_counts(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], *(pa.array(c, pa.int64()) for c in zip(*counts))],
                names=["doc_id", "lang", "source", *COUNTS])

    kinds = dict(documents.dtypes)
    schema = ", ".join([f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")] + [f"{c} long" for c in COUNTS])
    return documents.select("doc_id", "lang", "source", "text").mapInArrow(count, schema)


def _fences(sketch: str, spread: float, least: float) -> tuple[Column, Column]:
    low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (1 - OUTER_QUANTILE, 0.5, OUTER_QUANTILE))
    return low - spread * F.greatest(middle - low, F.lit(least)), high + spread * F.greatest(high - middle, F.lit(least))


def source_fences(counts: DataFrame, spread: float, least_documents: int) -> DataFrame:
    """Lower and upper fences of each statistic for every language and source."""
    by_source = counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(x)).alias(f"source_{k}") for k, (x, _) in FENCED.items()))
    by_lang = by_source.groupBy("lang").agg(
        F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(f"source_{k}").alias(f"lang_{k}") for k in FENCED))
    overall = by_lang.agg(*(F.kll_merge_agg_double(f"lang_{k}").alias(f"all_{k}") for k in FENCED))
    by_lang = by_lang.withColumnRenamed("lang", "of_lang")
    found = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(overall))
    fences = []
    for k, (_, least) in FENCED.items():
        chosen = (F.when(F.col("n") >= least_documents, F.col(f"source_{k}"))
                  .when(F.col("lang_n") >= least_documents, F.col(f"lang_{k}")).otherwise(F.col(f"all_{k}")))
        found = found.withColumn(f"use_{k}", chosen)
        low, high = _fences(f"use_{k}", spread, least)
        fences += [low.alias(f"{k}_low"), high.alias(f"{k}_high")]
    return found.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *fences)


def judge_documents(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    spread: float = 4.0, least_documents: int = 200) -> DataFrame:
    """Judge documents (``doc_id, text, lang, source``) by base rules and adaptive fences.

    Returns ``doc_id``, the five counts, ``base_failed`` and ``kept``. Sketches cover the
    documents that pass the base rules. A document is kept if it passes them and each of its
    statistics lies beyond its group's outer quantiles by at most ``spread`` times their distance
    from the median.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "word-counts")
    count_words(documents).write.parquet(path)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    counts = spark.read.parquet(path).withColumn("base_failed", failed)
    fences = source_fences(counts.filter(~F.col("base_failed")), spread, least_documents)
    inside = F.lit(True)
    for k, (x, _) in FENCED.items():
        inside &= F.expr(x).between(F.col(f"{k}_low"), F.col(f"{k}_high"))
    judged = counts.join(
        fences, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select("doc_id", *COUNTS, "base_failed",
                         F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False))).alias("kept"))
