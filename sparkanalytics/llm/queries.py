"""The operators applied to the tables of a data folder.

Each function takes the session and the folder that holds the Parquet tables. Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.llm import bpe, language_id, near_duplicates, packing, quality_classifier, quality_rules
from sparkanalytics.llm import chat, hash_forest, ranked_search, repeated_text, token_counts, url_filter
from sparkanalytics.llm.sampling import sample_groups

#: Longest fitting rule wins; a rule is a host and the start of a path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Documents with more tokens do not fit into one context.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 4096 tokens: one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                  END_OF_DOCUMENT, SEQUENCE_TOKENS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's URL: the longest rule's, else the learned one."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def documents_by_adaptive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether its language and source keep it."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def _remainder(divisor: int):
    """The CRC-32 of the document id's text, by which rows are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_examples(documents: DataFrame, labels: DataFrame, per_label: int = 6000) -> DataFrame:
    """About ``per_label`` documents of each quality label, with ``label`` and ``text``.

    Ids with contradictory labels count as low quality.
    """
    labels = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(sample_groups(labels, "label", per_label, "doc_id")), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(_remainder(3) != 1)
    machine = quality_classifier.learn_quality(quality_examples(documents, labels))
    return quality_classifier.score_quality(documents.select("doc_id", "text"), machine).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.learn_languages(documents.filter(_remainder(5) != 0))
    return language_id.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least id among its near-duplicates (itself if it has none)."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return repeated_text.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no other one continues, rendered for training."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return hash_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, neighbours=20)


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for leaked test passages."""
    return ranked_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds one context."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, _tokenizer("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
