"""Quality classifier: a factorisation machine over hashed words and structure statistics.

Each document is a sparse vector: hashed distinct words, and its structure statistics (length,
shares of kinds of characters, repetition), each spread over a few bins. The machine adds a
weight for every feature and an inner product of low-rank vectors for every pair; the
sum-of-squares identity gives all pairs in time linear in the features.

A null text counts as empty and gets the score of an empty text. Rows keep their id, null or
repeated; an empty table stays empty.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkanalytics.llm.batches import other_columns, text_slices

WORD_SLOTS = 1 << 15
BINS = 16
#: Upper ends of the statistics; each is spread over BINS bins from 0 on (by square root).
STATISTICS = {"log_chars": 14.0, "word_length": 20.0, "capitals": 1.0, "digits": 0.5, "symbols": 0.5,
              "closing": 0.5, "pipes": 0.5, "other": 0.5, "lines": 0.2, "repeated_neighbours": 1.0,
              "distinct_words": 1.0, "repeated_lines": 1.0}
SLOTS = WORD_SLOTS + len(STATISTICS) * BINS
KINDS = np.zeros((256, 7))
for _k, _members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>@~^_=+\\", "!?.,;:", "|", "(){}[]\"'/-", "\n")):
    KINDS[[ord(c) for c in _members], _k] = 1


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of one text's features."""
    words = text.split()
    distinct = set(words)
    data = text.encode("utf-8", "replace")
    visible = max(1, len(data) - data.count(b" "))
    shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ KINDS / visible
    lines = [x for x in text.split("\n") if x]
    n = max(1, len(words))
    statistics = np.array([
        np.log1p(len(text)), len(text) / n, *shares, sum(map(eq, words, words[1:])) / n,
        len(distinct) / n, 1 - len(set(lines)) / max(1, len(lines))])
    place = np.sqrt(np.clip(statistics / TOPS, 0, 1)) * (BINS - 1)
    low = np.minimum(place.astype(np.int64), BINS - 2)
    first = WORD_SLOTS + np.arange(len(TOPS)) * BINS + low
    slots = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) % WORD_SLOTS for w in distinct), np.int64, len(distinct))
    values = np.full(len(distinct), 1 / np.sqrt(max(1, len(distinct))))
    return np.concatenate([slots, first, first + 1]), np.concatenate([values, 1 - (place - low), place - low])


TOPS = np.array(list(STATISTICS.values()))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray   # one row per slot: its own weight, then its low-rank vector

    def raw(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed vectors, of several documents."""
        weighted = self.weights[slots] * values[:, None]
        sums = np.add.reduceat(weighted, starts, axis=0)
        squares = np.add.reduceat(weighted[:, 1:] ** 2, starts, axis=0)
        pairs = 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return self.bias + sums[:, 0] + pairs, sums[:, 1:]

    def score(self, texts: list[str]) -> np.ndarray:
        found = [features(t) for t in texts]
        sizes = np.array([len(s) for s, _ in found])
        raw, _ = self.raw(np.concatenate([s for s, _ in found]), np.concatenate([v for _, v in found]), np.cumsum(sizes) - sizes)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_machine(slots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, rank: int = 6,
                passes: int = 12, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by mini-batches with AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    weights = np.hstack([np.zeros((SLOTS, 1)), rng.normal(0, 0.05, (SLOTS, rank))])
    machine, seen = FactorisationMachine(float(np.log(share / (1 - share))), weights), np.full(weights.shape, 1e-4)
    if len(set(labels.tolist())) < 2:
        machine.weights[:] = 0
        return machine
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), 128):
            batch = order[k:k + 128]
            s, v = np.concatenate([slots[i] for i in batch]), np.concatenate([values[i] for i in batch])
            sizes = np.array([len(slots[i]) for i in batch])
            raw, sums = machine.raw(s, v, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            each = np.repeat(error, sizes)[:, None] * v[:, None]
            own = np.hstack([each, each * (np.repeat(sums, sizes, axis=0) - weights[s, 1:] * v[:, None])])
            touched, where = np.unique(s, return_inverse=True)
            slope = np.stack([np.bincount(where, weights=own[:, c]) for c in range(own.shape[1])], axis=1)
            slope += decay * weights[touched]
            seen[touched] += slope ** 2
            weights[touched] -= rate * slope / np.sqrt(seen[touched])
            machine.bias -= rate * float(error.sum())
    return machine


def learn_quality(labelled: DataFrame) -> FactorisationMachine:
    """Learn from documents with ``text`` and ``label`` (1: good).

    The features of all given rows reach Spark's driver, so pass a bounded sample.
    """
    def extract(batches):
        for rows, texts in text_slices(batches):
            found = [features(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array([s.astype(np.int32) for s, _ in found], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))], names=["label", "slots", "values"])

    found = labelled.selectExpr("cast(label as double) label", "text").mapInArrow(
        extract, "label double, slots array<int>, values array<float>").toArrow()
    return fit_machine([x.values.to_numpy() for x in found["slots"]], [x.values.to_numpy() for x in found["values"]],
                       found["label"].to_numpy())


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Add ``score`` (0 to 1; higher: better) of every whole ``text``, replacing such a column."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)
    kept, schema = other_columns(documents, "score")

    def score(batches):
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(shared.value.score(texts), pa.float64())], names=[*kept, "score"])

    return documents.mapInArrow(score, schema + "score double")
