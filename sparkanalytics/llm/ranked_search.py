"""Ranked lexical search: the best documents of a whole collection for each query text.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
lower-cased. A document's score sums, over the query's different terms, the term's weight times a
saturating function of its occurrences, damped in long documents. Apart from the logarithm in the
weight all of it is integer arithmetic, so scores do not depend on where they are computed.

Documents are counted once into a stored table that keeps the queries' terms alone. Every task then
indexes segments of it. Each posting list of a segment has a sparse table of range maxima, which names
the greatest impact between any two documents. The sum of these maxima over a query's terms bounds the
score of every document in an interval. The search always splits the intervals of the greatest bounds,
at the document of the greatest impact, which it scores exactly; it ends when no interval can hold a
better document. The results of the segments meet in one partial top-k by query.

Null texts have no terms. Query rows of one id are one query with all their terms. Equal scores are
ranked by document id, null ids first; repeated documents are ranked one after the other. A query
without a match, and an empty table, give no rows.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.llm.batches import text_slices
from sparkanalytics.session import new_work_dir

#: Terms in UTF-8, after lower-casing the ASCII letters.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Query texts that are broadcast together; more of them are searched in several blocks.
QUERY_BYTES = 1 << 24
#: A segment's postings take about a hundred bytes each.
SEGMENT_POSTINGS = 1 << 20
SPLIT_AT_ONCE = 64


def terms_of(text: str) -> list[bytes]:
    return TERM.findall(text.encode().lower())


class Vocabulary(dict):
    """Numbers of the queries' terms; -1 for any other term."""

    def __missing__(self, term: bytes) -> int:
        return -1


def _count_terms(documents: DataFrame, vocabulary) -> DataFrame:
    """Per document: ``doc_id``, all its terms ``n``, and the queries' ``terms`` with ``counts``."""
    def count(batches):
        known = Vocabulary(vocabulary.value)
        for rows, texts in text_slices(batches):
            words = [terms_of(t) for t in texts]
            sizes = np.array([len(w) for w in words])
            ids = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
            keys = np.repeat(np.arange(len(texts)) * len(known), sizes) + ids
            keys, counts = np.unique(keys[ids >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(keys % max(len(known), 1), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


class Segment:
    """Posting lists of some documents, each with a sparse table of its greatest impacts.

    Documents are numbered by place. All lists lie in one array, ordered by term and document.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_documents: int):
        order = np.lexsort((documents, terms))
        self.n_documents = n_documents
        self.documents = documents[order]
        self.keys = terms[order] * n_documents + self.documents
        self.impacts = np.append(impacts[order], 0)  # the last one stands for an empty range
        longest = int(np.bincount(terms).max())
        # best[j][i]: where the greatest impact of the 2^j postings from i on is
        self.best = np.empty((longest.bit_length(), len(order)), dtype=np.int32)
        self.best[0] = np.arange(len(order))
        for level in range(1, len(self.best)):
            half = 1 << (level - 1)
            left, right = self.best[level - 1], self.best[level - 1].copy()
            right[:-half] = left[half:]
            self.best[level] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the greatest impact of each range of one list is; the last place if it is empty."""
        level = np.maximum(np.frexp(high - low)[1] - 1, 0)
        full = high > low
        left = self.best[level, np.where(full, low, 0)]
        right = self.best[level, np.where(full, high - (1 << level), 0)]
        return np.where(full, np.where(self.impacts[left] >= self.impacts[right], left, right), len(self.documents))

    def search(self, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for a query's terms and their scores, best first.

        Documents below the score ``least`` may be left out.
        """
        base = terms * self.n_documents
        low = np.searchsorted(self.keys, base)[None, :]
        high = np.searchsorted(self.keys, base + self.n_documents)[None, :]
        top = self.greatest(low, high)
        bound, first = self.impacts[top].sum(axis=1), np.zeros(1, dtype=np.int64)
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while len(bound) and bound.max() >= least:
            order = np.lexsort((first, -bound))
            now, later = order[:SPLIT_AT_ONCE], order[SPLIT_AT_ONCE:]
            row = np.arange(len(now))
            at = top[now]
            middle = self.documents[at[row, self.impacts[at].argmax(axis=1)]].astype(np.int64)
            place = np.searchsorted(self.keys, base + middle[:, None])
            present = (place < high[now]) & (self.keys[np.minimum(place, len(self.keys) - 1)] == base + middle[:, None])
            documents = np.append(documents, middle)
            scores = np.append(scores, np.where(present, self.impacts[place], 0).sum(axis=1))
            best = np.lexsort((documents, -scores))[:k]
            documents, scores = documents[best], scores[best]
            new_low = np.concatenate([low[now], place + present])
            new_high = np.concatenate([place, high[now]])
            new_top = self.greatest(new_low, new_high)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            top = np.concatenate([top[later], new_top])
            bound = np.concatenate([bound[later], self.impacts[new_top].sum(axis=1)])
            first = np.concatenate([first[later], first[now], middle + 1])
            # an interval stays while it may hold a better document, or an equal one of lower place
            alive = bound >= least
            if len(scores) == k:
                alive &= (bound > scores[-1]) | ((bound == scores[-1]) & (first < documents[-1]))
            low, high, top, bound, first = low[alive], high[alive], top[alive], bound[alive], first[alive]
        good = scores >= least
        return documents[good], scores[good]


def _segments(batches):
    """Join record batches until they hold about SEGMENT_POSTINGS postings."""
    parts, held = [], 0
    for batch in batches:
        parts.append(batch)
        held += len(batch.column("terms").flatten())
        if held >= SEGMENT_POSTINGS:
            yield pa.Table.from_batches(parts).combine_chunks()
            parts, held = [], 0
    if held:
        yield pa.Table.from_batches(parts).combine_chunks()


def _search_segments(counted: DataFrame, queries, weights, texts: int, total_terms: int, k: int) -> DataFrame:
    """Each segment's best documents for each query (``query, doc_id, score``).

    What a task has found in its earlier segments is the least that later ones must reach.
    """
    def search(batches):
        leading = [np.ones(k, dtype=np.int64) for _ in queries.value]
        for table in _segments(batches):
            table = table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending")], null_placement="at_start"))
            lists = table["terms"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            terms = lists.flatten().to_numpy().astype(np.int64)
            counts = table["counts"].combine_chunks().flatten().to_numpy()
            damping = 100 - 50 + (50 * table["n"].to_numpy() * texts) // total_terms
            impacts = weights.value[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * np.repeat(damping, sizes)))
            segment = Segment(terms, np.repeat(np.arange(len(table)), sizes), impacts, len(table))
            for query, wanted in enumerate(queries.value):
                found, scores = segment.search(wanted, k, int(leading[query][0]))
                leading[query] = np.sort(np.append(leading[query], scores))[-k:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query), pa.int32()), table["doc_id"].take(pa.array(found)).combine_chunks(),
                     pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])

    kind = dict(counted.dtypes)["doc_id"]
    return counted.filter(F.size("terms") > 0).mapInArrow(search, f"query int, doc_id {kind}, score long")


def _search_block(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search for queries that fit into a broadcast together."""
    spark = documents.sparkSession
    wanted: dict[object, set[bytes]] = {}
    for row in queries.toLocalIterator():
        wanted.setdefault(row["item_id"], set()).update(terms_of(row["text"] or ""))
    names = sorted(set().union(*wanted.values()))
    vocabulary = {term: i for i, term in enumerate(names)}
    path = new_work_dir(spark, "counted-terms")
    _count_terms(documents, spark.sparkContext.broadcast(vocabulary)).write.parquet(path)
    counted = spark.read.parquet(path)
    texts, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(names))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * holding + 1))).astype(np.int64)
    terms = [np.array(sorted(vocabulary[t] for t in found), dtype=np.int64) for found in wanted.values()]
    share = spark.sparkContext.broadcast
    found = _search_segments(counted, share(terms), share(weights), texts, max(total, 1), k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item) for i, item in enumerate(wanted)],
                                f"query int, item_id {dict(queries.dtypes)['item_id']}")
    return found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Returns ``item_id, rank`` (from 1), ``doc_id`` and ``score``, which is above 0.
    """
    queries = queries.select("item_id", "text")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (
        _search_block(documents, queries if blocks == 1 else queries.filter(block == i), k) for i in range(blocks)))
