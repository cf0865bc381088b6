"""Language identification of whole texts that may mix languages.

The script of a word narrows the languages it can be in. Character triples score the word in
each of them, and a Viterbi search over the words, with a penalty for every switch, labels
spans of one language. The model is learned from labelled documents.

A text that is null or has no letter is ``und``, with score 0 and no spans. Rows keep their id,
null or repeated; an empty table stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.llm.batches import other_columns, text_slices
from sparkanalytics.llm.sampling import sample_groups

UNKNOWN = "und"
TRIPLE_BITS = 16
#: First code points of blocks and the script their letters belong to.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS], dtype=np.uint32)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


@dataclass
class Words:
    """Runs of letters of several texts: where they start, their triples and scripts."""
    text: np.ndarray      # index of the text of each word
    start: np.ndarray     # first character in that text
    length: np.ndarray
    first_triple: np.ndarray
    triples: np.ndarray   # one hashed triple for each letter
    script: np.ndarray


def find_words(texts: list[str]) -> Words:
    """All words of the texts, lower-cased for their triples."""
    # lower() may lengthen a text; such rare characters stay as they are
    lowered = [low if len(low := t.lower()) == len(t) else t for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters()[codes]
    kept = np.where(is_letter, codes, np.uint32(0))
    at = np.flatnonzero(is_letter)
    mixed = (kept[at - 1] * np.uint32(0x9E3779B1)) ^ (kept[at] * np.uint32(0x85EBCA77)) ^ (kept[at + 1] * np.uint32(0xC2B2AE3D))
    triples = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIPLE_BITS)
    first = np.flatnonzero(~is_letter[at - 1])
    begins = at[first]
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    text_starts = np.cumsum(sizes) - sizes + 1
    text = np.searchsorted(text_starts, begins, side="right") - 1
    script = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, codes[begins], side="right") - 1]
    return Words(text, begins - text_starts[text], np.diff(first, append=len(at)), first, triples, script)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray     # log probability of each triple in each language
    allowed: np.ndarray    # scripts x languages
    switch_penalty: float

    def score_words(self, words: Words) -> np.ndarray:
        """Log probability of each word in each language; unfit scripts cost a lot."""
        if not len(words.text):
            return np.zeros((0, len(self.languages)))
        totals = np.add.reduceat(self.scores[words.triples], words.first_triple, axis=0).astype(np.float64)
        return np.where(self.allowed[words.script], totals, totals - 50.0)

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word of one text, given the penalty for switches."""
        best = int(np.argmax(scores.sum(axis=0)))
        # No run of words may gain by leaving the best language: then it labels them all.
        gain = np.zeros((len(scores) + 1, scores.shape[1]))
        np.cumsum(scores - scores[:, best:best + 1], axis=0, out=gain[1:])
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= self.switch_penalty / 2:
            return np.full(len(scores), best)
        return self._viterbi(scores)

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        total, stayed, entered = scores[0].copy(), np.empty(scores.shape, dtype=bool), np.empty(len(scores), dtype=np.int64)
        for i in range(1, len(scores)):
            entered[i] = total.argmax()
            switched = total[entered[i]] - self.switch_penalty
            stayed[i] = total >= switched
            total = np.maximum(total, switched) + scores[i]
        path = np.empty(len(scores), dtype=np.int64)
        path[-1] = total.argmax()
        for i in range(len(scores) - 1, 0, -1):
            path[i - 1] = path[i] if stayed[i, path[i]] else entered[i]
        return path

    def identify(self, texts: list[str]) -> list[tuple[str, float, list[tuple[int, int, str]], float]]:
        """For each text, its main language, a score, the spans ``(start, end, language)`` and their certainty."""
        words = find_words(texts)
        scores = self.score_words(words)
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
        found = []
        for first, last in zip(bounds[:-1], bounds[1:]):
            if first == last:
                found.append((UNKNOWN, 0.0, [], 0.0))
                continue
            path = self.label(scores[first:last])
            letters_in = np.bincount(path, weights=words.length[first:last], minlength=len(self.languages))
            main = int(letters_in.argmax())
            total = scores[first:last][path == main].sum(axis=0)
            sure = 1.0 / np.exp(np.minimum(total - total[main], 700.0)).sum()
            cuts = np.flatnonzero(np.diff(path)) + 1
            starts, ends = words.start[first:last], words.start[first:last] + words.length[first:last]
            spans = [(int(starts[a]), int(ends[b - 1]), self.languages[path[a]])
                     for a, b in zip([0, *cuts], [*cuts, len(path)])]
            firsts = np.array([0, *cuts])
            of_span = np.add.reduceat(scores[first:last], firsts, axis=0)
            of_span -= of_span[np.arange(len(firsts)), path[firsts]][:, None]
            certain = 1.0 / np.exp(np.minimum(of_span, 700.0)).sum(axis=1)
            certainty = np.average(certain, weights=np.add.reduceat(words.length[first:last], firsts))
            found.append((self.languages[main], float(sure * letters_in[main] / letters_in.sum()), spans, float(certainty)))
        return found


def learn_languages(labelled: DataFrame, documents_per_language: int = 4000,
                    switch_penalty: float = 12.0, least_script_share: float = 0.01) -> LanguageModel:
    """Learn a model from documents with ``doc_id``, ``text`` and ``lang``.

    Rows without a language teach nothing. Triples are counted in tasks, over a sample of
    about ``documents_per_language`` documents; only the summed counts reach Spark's driver.
    """
    sample = sample_groups(labelled.filter("lang is not null and text is not null"), "lang",
                           documents_per_language, "doc_id")

    def count(batches):
        for rows, texts in text_slices(batches):
            langs = np.array(rows.column("lang").to_pylist(), dtype=object)
            words = find_words(texts)
            for lang in set(langs):
                of_word = langs[words.text] == lang
                of_letter = np.repeat(of_word, words.length)
                counts = np.bincount(words.triples[of_letter], minlength=1 << TRIPLE_BITS)
                scripts = np.bincount(words.script[of_word], minlength=len(SCRIPT_NAMES))
                counts = np.concatenate([counts, scripts])
                held = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(held), pa.string()), pa.array(held, pa.int64()), pa.array(counts[held], pa.int64())],
                    names=["lang", "feature", "n"])

    totals = (sample.select("lang", "text").mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((len(languages), (1 << TRIPLE_BITS) + len(SCRIPT_NAMES)))
    counts[[languages.index(x) for x in totals["lang"]], totals["feature"].to_numpy(dtype=np.int64)] = totals["n"]
    triples, scripts = counts[:, :1 << TRIPLE_BITS] + 0.1, counts[:, 1 << TRIPLE_BITS:]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32)
    allowed = (scripts >= least_script_share * scripts.sum(axis=1, keepdims=True)).T
    allowed[~allowed.any(axis=1)] = True  # a script nobody wrote: leave it to the triples
    return LanguageModel(languages, np.ascontiguousarray(scores), allowed, switch_penalty)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document by its ``text``.

    Adds ``lang_pred``, ``score`` (0 to 1, less for texts that mix languages), ``spans`` of one
    language each, with character positions, and ``certainty``, how sure the languages of the
    spans are, whatever their number; columns of these names are replaced. Without learned
    languages every text is ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
    kept, schema = other_columns(documents, "lang_pred", "score", "spans", "certainty")

    def identify(batches):
        learned = shared.value
        for rows, texts in text_slices(batches):
            found = learned.identify(texts) if learned.languages else [(UNKNOWN, 0.0, [], 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([[dict(zip(("start", "end", "lang"), s)) for s in f[2]] for f in found], span),
                 pa.array([f[3] for f in found], pa.float64())],
                names=[*kept, "lang_pred", "score", "spans", "certainty"])

    return documents.mapInArrow(
        identify, schema + "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>, certainty double")
