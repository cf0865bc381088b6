"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives each vector a long string of hash bits (sides of random planes) and keeps the
vectors sorted by it. A query descends to the vectors with its longest prefixes and then rises
in all trees at once to shorter prefixes, until it has enough candidates. How many are enough
is learned: a bounded sample is searched exactly, and the share of candidates is chosen that
finds the wanted part of true neighbours there. Candidates are compared by exact inner product.

The sorted arrays are cut into blocks; a query goes to the blocks that its prefixes cover.
Equal vectors are indexed once, so many copies of a vector cost one. Inner products become
angles by one more component, which gives all indexed vectors the same length. Vectors that are
null, zero or hold null or non-finite components take no part; shorter ones are padded with
zeros. An empty table gives no neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
TIE_BITS = 31
SAMPLED_VECTORS = 8_192
SAMPLED_QUERIES = 256
BLOCK_ROWS = 8_192
SCORED_PAIRS = 65_536


def usable(vector: str = "embedding") -> Column:
    """Vectors that have a direction."""
    return F.expr(f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                  f" and exists({vector}, x -> x <> 0)")


@dataclass
class Forest:
    planes: np.ndarray        # components x (trees * BITS)
    longest: float            # greatest length of an indexed vector
    sorted_codes: np.ndarray  # trees x sample, the sample's codes in order
    splits: np.ndarray        # trees x (blocks - 1), first codes of all blocks but the first
    wanted: float = 1.0       # candidates of all trees together, as a share of all vectors

    @property
    def trees(self) -> int:
        return self.planes.shape[1] // BITS

    def codes(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """One row of bit strings per tree; the component added to queries is 0."""
        sides = vectors @ self.planes[:-1]
        if indexed:
            missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
            sides += missing[:, None] * self.planes[-1]
        bits = (sides > 0).reshape(len(vectors), self.trees, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def prefix_ranges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last full code under the prefixes that each query rises to in every tree."""
        target = self.wanted * self.sorted_codes.shape[1]
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        waiting = np.arange(codes.shape[1])
        for length in range(BITS, -1, -1):
            free = np.int64(BITS - length + TIE_BITS)
            first = codes[:, waiting] >> (BITS - length) << free
            last = first + (np.int64(1) << free) - 1 if free < 63 else np.full_like(first, np.iinfo(np.int64).max)
            held = sum(np.searchsorted(s, b, side="right") - np.searchsorted(s, a) for s, a, b in zip(self.sorted_codes, first, last))
            low[:, waiting], high[:, waiting] = first, last
            waiting = waiting[held < target]
            if not len(waiting):
                break
        return low, high


def _ties(ids: np.ndarray) -> np.ndarray:
    """Hashed low bits that spread vectors with equal bit strings over blocks."""
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TIE_BITS)).astype(np.int64)


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    """Lists of numbers as rows, padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), components))
    rows[np.arange(components) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def plant_forest(sample: np.ndarray, ids: np.ndarray, longest: float, blocks: int, trees: int,
                 neighbours: int, recall: float) -> Forest:
    """Choose planes, block borders and the share of candidates from a sample of vectors."""
    rng = np.random.default_rng(11)
    forest = Forest(rng.standard_normal((sample.shape[1] + 1, trees * BITS)), longest, np.zeros((trees, 0)), np.zeros((trees, 0)))
    codes = (forest.codes(sample, True) << TIE_BITS) | _ties(ids)
    forest.sorted_codes = np.sort(codes, axis=1)
    borders = (np.arange(1, blocks) * len(sample)) // blocks
    forest.splits = forest.sorted_codes[:, borders]
    queries = np.arange(min(len(sample), SAMPLED_QUERIES))
    products = sample[queries] @ sample.T
    products[queries, queries] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :neighbours]
    own = forest.codes(sample[queries], False)
    # trees overlap, so candidates of all trees together may outnumber the vectors
    for share in (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0, 5.6, 8.0):
        forest.wanted = max(share, min(1.0, 4 * neighbours / len(sample)))
        low, high = forest.prefix_ranges(own)
        seen = np.zeros(nearest.shape, dtype=bool)
        for tree in range(trees):
            there = codes[tree][nearest]
            seen |= (there >= low[tree][:, None]) & (there <= high[tree][:, None])
        if seen.mean() >= recall:
            return forest
    forest.wanted = float(trees)  # every vector
    return forest


def _place(vectors: DataFrame, forest, components: int) -> DataFrame:
    """Rows of each tree's blocks: all vectors, and the queries that cover the block."""
    def place(batches):
        trees = forest.value.trees
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                ids, asked = part.column("id").to_numpy(), part.column("asked").to_numpy(zero_copy_only=False)
                matrix = _matrix(part.column("embedding"), components)
                codes = (forest.value.codes(matrix, True) << TIE_BITS) | _ties(ids)
                low, high = forest.value.prefix_ranges(forest.value.codes(matrix[asked], False))
                asking = np.flatnonzero(asked)
                for tree in range(trees):
                    splits = forest.value.splits[tree]
                    block = np.searchsorted(splits, codes[tree], side="right")
                    first = np.searchsorted(splits, low[tree], side="right")
                    covered = np.searchsorted(splits, high[tree], side="right") - first + 1
                    query = np.repeat(np.arange(len(asking)), covered)
                    there = np.repeat(first - np.cumsum(covered) + covered, covered) + np.arange(covered.sum())
                    row = np.concatenate([np.arange(len(ids)), asking[query]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), tree), pa.int32()), pa.array(np.concatenate([block, there]), pa.int32()),
                         pa.array(np.arange(len(row)) >= len(ids)), pa.array(np.concatenate([codes[tree], low[tree][query]])),
                         pa.array(np.concatenate([codes[tree], high[tree][query]])), pa.array(ids[row]),
                         part.column("embedding").take(pa.array(row))],
                        names=["tree", "block", "asking", "low", "high", "id", "embedding"])

    kind = dict(vectors.dtypes)["embedding"]
    return vectors.select("id", "asked", "embedding").mapInArrow(
        place, f"tree int, block int, asking boolean, low long, high long, id long, embedding {kind}")


def _search(placed: DataFrame, components: int, neighbours: int) -> DataFrame:
    """Each query's best candidates in every block. A block's vectors come before its queries."""
    def answer(codes, ids, matrix, low, high, query_ids, queries):
        first, last = np.searchsorted(codes, low), np.searchsorted(codes, high, side="right")
        for a, b in sorted(set(zip(first.tolist(), last.tolist()))):
            if a == b:
                continue
            asking = np.flatnonzero((first == a) & (last == b))
            products = queries[asking] @ matrix[a:b].T
            keep = min(b - a, neighbours + 1)  # a query may find itself
            least = np.partition(products, b - a - keep, axis=1)[:, b - a - keep]
            # products that rounding may have put below equal ones stay in the race
            lengths = np.linalg.norm(queries[asking], axis=1) * np.linalg.norm(matrix[a:b], axis=1).max()
            margin = 4 * components * np.finfo(np.float64).eps * lengths
            row, place = np.nonzero(products >= (least - margin)[:, None])
            place += a
            # summed alike for every pair, wherever it is found
            scores = np.concatenate([
                (matrix[place[c:c + SCORED_PAIRS]] * queries[asking[row[c:c + SCORED_PAIRS]]]).sum(axis=1)
                for c in range(0, len(row), SCORED_PAIRS)])
            order = np.lexsort((ids[place], -scores, row))
            counts = np.bincount(row, minlength=len(asking))
            best = order[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) < keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[asking[row[best]]]), pa.array(ids[place[best]]), pa.array(scores[best])],
                names=["query", "id", "score"])

    def search(batches):
        current, parts, block = None, [], None
        for batch in batches:
            where = batch.column("tree").to_numpy().astype(np.int64) << 32 | batch.column("block").to_numpy()
            role = batch.column("asking").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(where) != 0) | (role[1:] != role[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                if where[a] != current:
                    current, parts, block = where[a], [], None
                for c in range(a, b, 512 if role[a] else b - a):
                    part = batch.slice(c, min(b, c + 512) - c if role[a] else b - a)
                    rows = (part.column("low").to_numpy(), part.column("high").to_numpy(), part.column("id").to_numpy(),
                            _matrix(part.column("embedding"), components))
                    if not role[a]:
                        parts.append((rows[0], rows[2], rows[3]))
                    elif parts:
                        if block is None:
                            block = [np.concatenate(x) for x in zip(*parts)]
                            order = np.argsort(block[0], kind="stable")
                            block = [x[order] for x in block]
                        yield from answer(*block, *rows)

    dealt = placed.repartition("tree", "block").sortWithinPartitions("tree", "block", "asking")
    return dealt.mapInArrow(search, "query long, id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, trees: int = 16,
                    recall: float = 0.97) -> DataFrame:
    """The ``neighbours`` nearest other vectors of each query, by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``; equal scores are ranked by
    id. ``recall`` is what the forest must reach on its sample.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable()).withColumn("asked", F.coalesce(is_query, F.lit(False)))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    # of equal vectors, only the first few can be among anyone's nearest
    first = rows.withColumn("place", F.row_number().over(copies)).filter(F.col("place") <= neighbours + 1)
    members = first.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("members"))
    asked = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.max("asked").alias("asked"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, components, longest = asked.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLED_VECTORS / count)
    picked = asked.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("id", "embedding").toArrow().combine_chunks()
    if not picked.num_rows:
        picked = asked.limit(1).select("id", "embedding").toArrow().combine_chunks()
    blocks = int(min(-(-count // BLOCK_ROWS), max(1, picked.num_rows // 8)))
    forest = spark.sparkContext.broadcast(plant_forest(
        _matrix(picked["embedding"].chunk(0), components), picked["id"].to_numpy(), longest, blocks, trees, neighbours, recall))
    found = _search(_place(asked, forest, components), components, neighbours)
    found = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= neighbours + 1)
    queries = rows.filter("asked").select("vec_id", "embedding").join(asked.select("embedding", "id"), "embedding")
    pairs = queries.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(found, "query").join(
        members.select("id", "members"), "id").select("query_id", F.explode("members").alias("vec_id"), "score")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.filter("query_id <> vec_id").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
