"""Numbers of tokens per document, without moving or encoding most of the text.

Byte-level BPE merges within pre-tokens only, so a text's tokens are the sum over its pre-tokens.
Their lengths come from two tiers. The first is one compact table of the most frequent pre-tokens and
their numbers of tokens, which every task receives. The others are encoded with the tokenizers library
where they occur, and their lengths kept in a cache of the worker process. Pre-tokens are never
shuffled: a document's row goes in and comes out of the same task.

The first tier is drawn from a bounded sample of documents. It only saves work; the numbers are exact
whatever it holds. Null and empty texts have 0 tokens. A special token's string inside a text counts as
that one token. Repeated rows and other columns pass through; an empty table stays empty.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkanalytics.llm.batches import other_columns, text_slices
from sparkanalytics.llm.bpe import WordSplitter, byte_characters

#: Bounds of the first tier: documents sampled for it, and pre-tokens it holds.
SAMPLED_DOCUMENTS = 4_096
FREQUENT = 32_768
TRACKED = 262_144
#: Bounds of a worker's cache.
MAX_CACHED = 500_000
MAX_CACHED_CHARS = 64
#: The built-in pattern finds nearly the same pre-tokens as the library; a difference costs a cache entry.
SAMPLE_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Numbers of tokens of single pre-tokens, with the vocabulary of a tokenizer file's JSON."""

    def __init__(self, tokenizer_json: str):
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.names = byte_characters()
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]

    def length(self, pre_token: str) -> int:
        return len(self.model.tokenize("".join(map(self.names.__getitem__, pre_token.encode()))))


class TokenLengths(dict):
    """The first tier, which asks the second one for what it lacks."""

    def __init__(self, frequent: dict[str, int], encoder: Encoder):
        super().__init__(frequent)
        self.encoder = encoder
        self.cache: dict[str, int] = {}
        self.splitter = WordSplitter()
        self.special = re.compile("|".join(map(re.escape, encoder.special))) if encoder.special else None

    def __missing__(self, pre_token: str) -> int:
        found = self.cache.get(pre_token)
        if found is None:
            found = self.encoder.length(pre_token)
            if len(pre_token) <= MAX_CACHED_CHARS:
                if len(self.cache) >= MAX_CACHED:
                    self.cache.clear()
                self.cache[pre_token] = found
        return found

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, self.splitter.split(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.__getitem__, chain.from_iterable(map(self.splitter.split, parts))))


_lengths: dict[int, TokenLengths] = {}


def token_lengths(tokenizer_json: str, frequent: dict[str, int]) -> TokenLengths:
    """This process's tiers for a tokenizer; they serve all later tasks."""
    key = hash((tokenizer_json, len(frequent), *frequent.items()))
    if key not in _lengths:
        _lengths.clear()
        _lengths[key] = TokenLengths(frequent, Encoder(tokenizer_json))
    return _lengths[key]


def frequent_lengths(documents: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """The most frequent pre-tokens of about SAMPLED_DOCUMENTS documents, with their numbers of tokens.

    They are counted by a mergeable sketch of bounded size, so only sketches leave a task.
    """
    share = SAMPLED_DOCUMENTS / max(documents.count(), 1)
    texts = documents.filter(F.rand(7) < share).select(
        F.explode(F.regexp_extract_all("text", F.lit(SAMPLE_PATTERN), F.lit(0))).alias("pre_token"))
    top = texts.agg(F.expr(f"approx_top_k(pre_token, {FREQUENT}, {TRACKED})").alias("top")).first()["top"]
    encoder = Encoder(tokenizer_json)
    return {row["item"]: encoder.length(row["item"]) for row in top or []}


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """The documents (``text`` and any other columns) with their number of tokens, ``n_tokens``.

    The tokenizer must be a byte-level BPE that splits texts like the common English pattern.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_lengths(documents, tokenizer_json)))
    names, schema = other_columns(documents, "n_tokens")

    def count(batches):
        lengths = token_lengths(*shared.value)
        for rows, texts in text_slices(batches):
            found = np.fromiter(map(lengths.count, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(found)], names=[*names, "n_tokens"])

    return documents.select(*names).mapInArrow(count, schema + "n_tokens long")
