"""Near-duplicate documents by weighted minimum hashing of word shingles.

Each distinct text becomes a set of five-word shingles. Hashed darts are thrown at every
shingle's region, as wide as its weight, and each coordinate of the signature keeps its
earliest dart; two signatures agree in a coordinate with the probability of their (weighted)
Jaccard similarity. Texts that agree in a band of coordinates are candidates, and those that
are similar enough by exact comparison are linked. Linked texts form a class. In each band's
bucket the most widely shared text is compared with the others first; then all pairs whose
texts are not yet in one class are compared, in blocks, so that no link between classes is lost.

Copies are collapsed before signatures are compared, so a text repeated in a third of all rows
costs one text. A text of one to four words is one shingle. Null and empty texts are copies of
each other. Rows may repeat ids or lack them; an empty table stays empty.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.llm.batches import text_slices
from sparkanalytics.operators.components import connected_components
from sparkanalytics.session import new_work_dir

BANDS, ROWS = 26, 5
WORDS = 5
#: Texts of a bucket on each side of a block of comparisons, and those compared with one at once.
BLOCK_TEXTS, COMPARED_TEXTS = 512, 128

_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP, _GOLDEN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, _STEP)), np.cumprod(np.full(size, _BACK))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, from tables that double in size."""
    up, down = _power_table(max(1 << 21, 1 << (n - 1).bit_length()))
    return up[:n], down[:n]


def byte_sums(codes: np.ndarray):
    """A function that hashes the bytes between given starts and ends, whatever their place."""
    up, down = _powers(len(codes))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[codes] * up)])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words (ASCII white space)."""
    data = [t.encode("utf-8", "replace") for t in texts]
    codes = np.frombuffer(b" " + b" ".join(data) + b" ", dtype=np.uint8)
    space = _SPACE[codes]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    hashes = byte_sums(codes)(starts, ends)
    lengths = np.array([len(d) + 1 for d in data])
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]) + 1)
    runs = hashes[:max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        runs = mix(runs * _GOLDEN + hashes[k:k + len(runs)])
    found = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            found.append(np.unique(runs[first:last - words + 1]))
        elif last > first:
            whole = np.array([last - first], dtype=np.uint64)
            for k in range(first, last):
                whole = mix(whole * _GOLDEN + hashes[k:k + 1])
            found.append(whole)
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def _strips(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray):
    """Cut each element's weight axis at powers of two: hash, owner, start and width of strips."""
    parts, edge = [(elements, owner, weights, np.zeros(len(elements)), np.ones(len(elements)))], 1.0
    while (over := weights > edge).any():
        named = mix(elements[over] + np.array([int(edge)], dtype=np.uint64) * _GOLDEN)
        held = np.full(len(named), edge)
        parts.append((named, owner[over], weights[over], held, held))
        edge *= 2
    return map(np.concatenate, zip(*parts))


def dart_signatures(sets: list[np.ndarray], coordinates: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Weighted minimum hashes of non-empty sets, one row each, by throwing darts.

    An element's weight axis is cut at powers of two into strips. Each strip gets darts at
    hashed, ever later times, more of them the wider it is; one beyond the element's weight
    misses. The darts of an element do not depend on the set it is in, so equal parts of two
    sets hit the same coordinates at the same times. A set's deadline fits its total weight;
    sets with a coordinate that was not hit are thrown at again with a later one.
    """
    signatures = np.zeros((len(sets), coordinates), dtype=np.uint64)
    if weights is None:
        weights = [np.ones(len(s)) for s in sets]
    deadlines = (np.log(coordinates) + 2) * coordinates / np.array([w.sum() for w in weights])
    open_sets = np.arange(len(sets))
    while len(open_sets):
        owner = np.repeat(np.arange(len(open_sets)), [len(sets[i]) for i in open_sets])
        strip, owner, limit, low, width = _strips(
            np.concatenate([sets[i] for i in open_sets]), np.concatenate([weights[i] for i in open_sets]), owner)
        until, times = deadlines[open_sets][owner], np.zeros(len(strip))
        slots, darts, when = [], [], []
        while len(strip):
            strip = strip + _STEP
            dart = mix(strip)
            times = times - np.log(_unit(dart)) / width
            flying = np.flatnonzero(times <= until)
            strip, owner, limit, low, width, until, times, dart = (
                x[flying] for x in (strip, owner, limit, low, width, until, times, dart))
            place = mix(dart ^ _GOLDEN)
            hits = low + _unit(place) * width <= limit
            slots.append((owner * coordinates + (place % np.uint64(coordinates)).astype(np.int64))[hits])
            darts.append(dart[hits])
            when.append(times[hits])
        slots, darts, when = map(np.concatenate, (slots, darts, when))
        earliest = np.full(len(open_sets) * coordinates, np.inf)
        np.minimum.at(earliest, slots, when)
        first = when == earliest[slots]
        found = np.zeros(len(earliest), dtype=np.uint64)
        found[slots[first]] = darts[first]
        signatures[open_sets] = found.reshape(-1, coordinates)
        open_sets = open_sets[np.isinf(earliest).reshape(-1, coordinates).any(axis=1)]
        deadlines[open_sets] *= 1.5
    return signatures


def band_hashes(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> list[np.ndarray]:
    """One hash for each band of every set's signature; none for an empty set."""
    filled = [i for i, s in enumerate(sets) if len(s)]
    result = [np.zeros(0, dtype=np.int64)] * len(sets)
    parts = dart_signatures([sets[i] for i in filled], bands * rows).reshape(len(filled), bands, rows)
    hashed = np.arange(1, bands + 1, dtype=np.uint64) * np.ones((len(filled), 1), dtype=np.uint64)
    for k in range(rows):
        hashed = mix(hashed * _GOLDEN + parts[:, :, k])
    for i, row in zip(filled, hashed.view(np.int64)):
        result[i] = row
    return result


def text_key():
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit(""))))


def _signatures(documents: DataFrame) -> DataFrame:
    def sign(batches):
        for rows, texts in text_slices(batches):
            bands = band_hashes(shingle_sets(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("key"), pa.array(bands, pa.list_(pa.int64()))],
                                             names=["doc_id", "key", "bands"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", text_key().alias("key"), "text").mapInArrow(
        sign, f"doc_id {kind}, key binary, bands array<long>")


def _shingles(texts: DataFrame) -> DataFrame:
    """``key`` and its shingle hashes, cut to 32 bits, as bytes."""
    def cut(batches):
        for rows, found in text_slices(batches):
            sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in shingle_sets(found)]
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(sets, pa.binary())], names=["key", "shingles"])

    return texts.select("key", "text").mapInArrow(cut, "key binary, shingles binary")


def _similar(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``-``b`` of text keys whose exact Jaccard similarity suffices."""
    def compare(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (x, y))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                kept.append(shared >= similarity * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of = lambda side: shingles.select(F.col("key").alias(side), F.col("shingles").alias(f"of_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a binary, b binary")


def merging_links(classes: np.ndarray, outside: np.ndarray, spots: np.ndarray, sets: list[np.ndarray],
                  similarity: float) -> list[tuple[int, int]]:
    """Similar pairs that merge the classes of a block's texts, until no pair is left to compare.

    Each text ``outside`` is compared with the others that are in another class by then and do
    not come before its own spot.
    """
    classes, sizes = classes.copy(), np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked, links = np.zeros(len(elements), dtype=np.int64), []
    for x in np.flatnonzero(outside):
        own = codes[starts[x]:starts[x] + sizes[x]]
        marked[own] = 1
        # sets of too different sizes cannot be similar
        waiting = np.flatnonzero(~outside & (spots >= spots[x]) & (np.minimum(sizes, sizes[x]) >= similarity * np.maximum(sizes, sizes[x])))
        while len(waiting := waiting[classes[waiting] != classes[x]]):
            tested, waiting = waiting[:COMPARED_TEXTS], waiting[COMPARED_TEXTS:]
            n = sizes[tested]
            first = np.cumsum(n) - n
            shared = np.add.reduceat(marked[codes[np.repeat(starts[tested] - first, n) + np.arange(n.sum())]], first)
            for y in tested[shared >= similarity * (n + sizes[x] - shared)]:
                if classes[y] != classes[x]:
                    links.append((int(x), int(y)))
                    classes[classes == classes[y]] = classes[x]
        marked[own] = 0
    return links


def _links_between_classes(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``-``b`` that merge classes of texts in one bucket (``band, key, class``).

    Texts outside a bucket's largest class are compared with all its texts of other classes.
    Both sides are cut into blocks, and a task gets one block of each.
    """
    sizes = members.groupBy("band", "class").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("texts"))
    mixed = sizes.groupBy("band").agg(
        F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"), F.bit_xor("texts").alias("texts"),
        F.count("*").alias("classes")).filter("classes > 1")
    # buckets of the same texts are compared once
    mixed = mixed.groupBy("n", "texts", "largest").agg(F.min("band").alias("band")).select(
        "band", F.col("largest.class").alias("main"),
        F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_TEXTS).alias("outer_blocks"))
    placed = members.join(mixed, "band").withColumn("spot", F.xxhash64("key"))
    other = F.col("class") != F.col("main")
    block, outer = F.pmod("spot", "blocks"), F.pmod("spot", "outer_blocks")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    inner = placed.withColumn("outer", every("outer_blocks")).select(
        F.xxhash64("band", block, "outer").alias("cell"), "key", "class", F.lit(False).alias("outside"),
        F.when(other, F.col("spot")).otherwise((1 << 63) - 1).alias("spot"))
    outside = placed.filter(other).withColumn("block", every("blocks")).select(
        F.xxhash64("band", "block", outer).alias("cell"), "key", "class", F.lit(True).alias("outside"), "spot")

    def compare(batches):
        def resolve(parts):
            cell = pa.Table.from_batches(parts).combine_chunks()
            classes = cell["class"].combine_chunks().dictionary_encode().indices.to_numpy()
            sets = [np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in cell["shingles"].combine_chunks()]
            links = merging_links(classes, cell["outside"].to_numpy(), cell["spot"].to_numpy(), sets, similarity)
            a, b = (pa.array([link[side] for link in links], pa.int64()) for side in (0, 1))
            keys = cell["key"].combine_chunks()
            return pa.RecordBatch.from_arrays([keys.take(a), keys.take(b)], names=["a", "b"])

        parts, current = [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = np.flatnonzero(np.diff(cells)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                if start == end:
                    continue
                if parts and cells[start] != current:
                    yield resolve(parts)
                    parts = []
                current = cells[start]
                parts.append(batch.slice(start, end - start))
        if parts:
            yield resolve(parts)

    cells = inner.unionByName(outside).join(shingles, "key").repartition("cell").sortWithinPartitions("cell")
    return cells.select("cell", "key", "class", "outside", "spot", "shingles").mapInArrow(compare, "a binary, b binary")


def similar_texts(signatures: DataFrame, documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links ``a``-``b`` between the keys of different texts, whose components are the classes.

    Two texts end in one component just if a chain of candidates that are similar enough
    connects them.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    distinct = signatures.groupBy("key").agg(F.first("bands").alias("bands"))
    buckets = distinct.select("key", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    waiting = stored(buckets.join(shared, "band"), "buckets")
    spread = waiting.groupBy("key").agg(F.sum("n").alias("spread"))
    texts = documents.select(text_key().alias("key"), "text").join(spread.select("key"), "key", "left_semi")
    shingles = stored(_shingles(texts).groupBy("key").agg(F.first("shingles").alias("shingles")), "shingles")
    leaders = waiting.join(spread, "key").groupBy("band").agg(F.max(F.struct("spread", "key")).alias("most")).select(
        "band", F.col("most.key").alias("leader"))
    waiting = stored(waiting.join(leaders, "band").filter("key <> leader").select("band", "key", "leader"), "buckets")
    # a pair may share many bands, in either order among leaders
    tested = waiting.select(F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b")).distinct()
    classes = stored(connected_components(stored(_similar(tested, shingles, similarity), "links")), "classes")
    members = waiting.join(classes, F.col("key") == F.col("node"), "left").select(
        "band", "key", F.coalesce("component", "key").alias("class"))
    merged = stored(_links_between_classes(stored(members, "buckets"), shingles, similarity), "links")
    return classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(merged)


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of near-duplicates of each document (``doc_id``, ``text``).

    Returns ``doc_id``, ``class_id`` (the least id in the class), the text's ``text_key`` and
    ``class_key``, the key of one text of the class.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "signatures")
    _signatures(documents).write.parquet(path)
    signatures = spark.read.parquet(path)
    groups = connected_components(similar_texts(signatures, documents, similarity))
    known = signatures.select("doc_id", F.col("key").alias("text_key")).join(
        groups.withColumnRenamed("node", "text_key"), "text_key", "left")
    known = known.select("doc_id", "text_key", F.coalesce("component", "text_key").alias("class_key"))
    least = known.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return known.join(least, "class_key").select("doc_id", "class_id", "text_key", "class_key")


def one_of_each_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one document of each class of near-duplicates, with all its columns.

    The class's representative text stays, in the row with the least id.
    """
    classes = near_duplicate_classes(documents, similarity)
    texts = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("least")).select(
        F.col("least.text_key").alias("_kept_text"))
    place = F.row_number().over(Window.partitionBy("_text_key").orderBy("doc_id"))
    rows = documents.withColumn("_text_key", text_key()).join(texts, F.col("_text_key") == F.col("_kept_text"), "left_semi")
    return rows.withColumn("_place", place).filter("_place = 1").select(*documents.columns)
