"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents its predecessor kept
and the folder of the input tables; all but the last return documents with the same columns.
``run`` applies them to the ``documents`` table and writes each result under the session's
checkpoint folder before the next step reads it.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.llm import language_id, near_duplicates, packing, quality_classifier, repeated_text
from sparkanalytics.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, quality_examples
from sparkanalytics.session import new_work_dir

#: Below this certainty of its spans a text is in no languages that the corpus is labelled with.
LEAST_LANGUAGE_CERTAINTY = 0.5
#: Passages of some 50 words are longer than this; shorter repetitions stay.
PASSAGE_BYTES = 250


def set_aside(docs: DataFrame) -> DataFrame:
    """Ids and texts as columns and all columns within one more, so that results can't replace any of them."""
    others = [F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns) if name != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def own_columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of rows that were ``set_aside``, some of them changed."""
    kept = [F.col("text") if name == "text" else F.col(f"document.c{i}") for i, name in enumerate(docs.columns)]
    return [changed.get(name, column).alias(name) for name, column in zip(docs.columns, kept)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose languages stay unclear; texts may mix known ones."""
    found = language_id.identify_languages(set_aside(docs), language_id.learn_languages(docs))
    kept = found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("certainty") >= LEAST_LANGUAGE_CERTAINTY))
    return kept.select(*own_columns(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, scores below 0.5."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = quality_classifier.learn_quality(quality_examples(docs, labels))
    return quality_classifier.score_quality(set_aside(docs), machine).filter("score >= 0.5").select(*own_columns(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_class(set_aside(docs)).select(*own_columns(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of PASSAGE_BYTES bytes that occur twice; documents of nothing else go."""
    left = repeated_text.remove_repeats(set_aside(docs), PASSAGE_BYTES)
    kept = left.filter((F.col("n_removed") == 0) | (F.octet_length("kept") > 0))
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    n_chars = F.when(cut, F.length(text)).otherwise(F.col(f"document.c{docs.columns.index('n_chars')}"))
    return kept.select(*own_columns(docs, text=text, n_chars=n_chars.cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, one row per piece."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
