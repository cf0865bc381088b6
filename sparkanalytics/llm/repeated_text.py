"""Removal of long exact repetitions, within and across documents.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere. Every such
string (a window) has an anchor: the place in it where a rolling hash is least. Equal windows
have equal anchors, so only windows whose anchor occurs twice can repeat. Neighbouring windows
with one anchor form a stretch. Stretches that occur as a whole several times repeat for sure.
The other stretches of a repeated anchor are dealt into shards of bounded size; each shard's suffix
array and common prefixes tell which windows repeat. An anchor with more text than a shard takes is
dealt over several. Each of them sorts the digests of its different windows and cuts them into slices,
and the same slice of all shards is merged by binary search.

Texts are compared as UTF-8 bytes; null counts as empty. Repeated rows repeat each other, so
long texts among them are removed whole. Ids may be null or repeated; an empty table stays empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkanalytics.llm.batches import other_columns, text_slices
from sparkanalytics.llm.near_duplicates import byte_sums, mix, text_key
from sparkanalytics.llm.suffixes import common_prefixes, suffix_array
from sparkanalytics.session import new_work_dir

#: An anchor is this part of a window: long ones seldom recur by chance, short ones are fewer.
ANCHOR_PART = 3
SHARD_BYTES = 1 << 19
SHARDS_A_SLICE = 4
PLACE_BITS = np.uint64(28)
STRETCHES = "array<struct<anchor: long, digest: long, start: int, windows: int>>"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def stretches(data: list[bytes], length: int) -> list[list[tuple[int, int, int, int]]]:
    """For each text, its stretches: anchor, digest, first window and number of windows."""
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in data]
    joined = b"".join(data)
    if len(joined) < length:
        return found
    digest = byte_sums(np.frombuffer(joined, dtype=np.uint8))
    anchor_bytes = -(-length // ANCHOR_PART)
    places = np.arange(len(joined) - anchor_bytes + 1)
    anchors = digest(places, places + anchor_bytes)
    ranked = (anchors >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)
    least = _least_in_windows(ranked, length - anchor_bytes + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)
    sizes = np.array([len(d) for d in data])
    text_starts = np.cumsum(sizes) - sizes
    room = np.maximum(sizes - length + 1, 0)
    windows = np.repeat(text_starts - np.cumsum(room) + room, room) + np.arange(room.sum())
    owner = np.repeat(np.arange(len(data)), room)
    if not len(windows):
        return found
    at = least[windows].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
    counts = np.diff(first, append=len(windows))
    begin = windows[first]
    whole = mix(digest(begin, begin + counts + length - 1) + (at[first] - begin).astype(np.uint64))
    rows = zip(anchors[at[first]].view(np.int64).tolist(), whole.view(np.int64).tolist(),
               (begin - text_starts[owner[first]]).tolist(), counts.tolist())
    for text, row in zip(owner[first].tolist(), rows):
        found[text].append(row)
    return found


def _find_stretches(documents: DataFrame, length: int) -> DataFrame:
    def find(batches):
        kind = pa.list_(pa.struct([("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]))
        names = ("anchor", "digest", "start", "windows")
        for rows, texts in text_slices(batches):
            found = stretches([t.encode() for t in texts], length)
            flat = list(zip(*(s for f in found for s in f))) or [[]] * 4
            parts = pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(flat, kind.value_type)], names=names)
            ends = pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]), pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.ListArray.from_arrays(ends, parts).cast(kind)],
                                             names=["key", "stretches"])

    return documents.select(text_key().alias("key"), "text").mapInArrow(find, f"key binary, stretches {STRETCHES}")


def repeated_windows(spans: list[bytes], windows: list[int], length: int) -> list[np.ndarray]:
    """For each span, which of its first ``windows`` strings of ``length`` bytes repeat in any."""
    sizes = np.array([len(s) + 1 for s in spans])
    symbols = np.zeros(int(sizes.sum()), dtype=np.int64)  # 0 parts the spans
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(symbols), dtype=bool)
    inside[starts + sizes - 1] = False
    symbols[inside] = np.frombuffer(b"".join(spans), dtype=np.uint8).astype(np.int64) + 1
    order = suffix_array(symbols, length)
    alike = common_prefixes(symbols, order, length) >= length
    repeats = np.zeros(len(symbols), dtype=bool)
    repeats[order[1:][alike]] = True
    repeats[order[:-1][alike]] = True
    return [repeats[s:s + w] for s, w in zip(starts, windows)]


def _ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


RANGES = "array<struct<first: int, last: int>>"
RANGE_LIST = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _place_in_shards(spans: DataFrame) -> DataFrame:
    """Number the shards that each anchor's spans are dealt to; most anchors need one ``block``."""
    large = spans.groupBy("anchor").agg(F.sum(F.octet_length("span")).alias("size")).filter(F.col("size") > SHARD_BYTES)
    large = large.select("anchor", F.ceil(2 * F.col("size") / SHARD_BYTES).cast("int").alias("blocks"))
    placed = spans.join(large, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return placed.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))


def _compare_in_shards(spans: DataFrame, length: int) -> DataFrame:
    """Repeated windows of stretches that share an anchor (``anchor, digest, windows, span``).

    Returns ``anchor, digest`` and ``ranges`` of repeated windows. For anchors dealt over several
    shards there are also rows with a ``slice``: the sorted digests of different ``windows``, with
    the stretch (``owners``) and the place (``firsts``) of each; repetitions inside the shard are
    known to repeat already.
    """
    def slices(anchor, blocks, spans_of):
        at = [np.arange(windows) for _, windows, _ in spans_of]
        digests = np.concatenate([byte_sums(np.frombuffer(span, dtype=np.uint8))(a, a + length)
                                  for a, (_, _, span) in zip(at, spans_of)])
        owners = np.repeat(np.array([digest for digest, _, _ in spans_of]), [len(a) for a in at])
        windows, different = np.unique(digests, return_index=True)
        owners, firsts = owners[different], np.concatenate(at)[different]
        # equal parts of the range of digests, each with about as much of all shards as SHARDS_A_SLICE hold
        parts = -(-blocks // SHARDS_A_SLICE)
        cuts = np.searchsorted(windows, np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64))
        for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(windows)])):
            yield anchor, k, windows[a:b].view(np.int64), owners[a:b], firsts[a:b]

    def compare(batches):
        def resolve(shard):
            found = repeated_windows([s[3] for s in shard], [s[2] for s in shard], length)
            parted: dict[tuple[int, int], list] = {}
            for anchor, digest, windows, span, _, blocks in shard:
                if blocks > 1:
                    parted.setdefault((anchor, blocks), []).append((digest, windows, span))
            cut = [part for (anchor, blocks), spans_of in parted.items() for part in slices(anchor, blocks, spans_of)]
            none, more = [None] * len(shard), [None] * len(cut)
            return pa.RecordBatch.from_arrays(
                [pa.array([s[0] for s in shard] + [c[0] for c in cut], pa.int64()),
                 pa.array([s[1] for s in shard] + more, pa.int64()), pa.array([_ranges(f) for f in found] + more, RANGE_LIST),
                 pa.array(none + [c[1] for c in cut], pa.int32()), pa.array(none + [c[2] for c in cut], pa.list_(pa.int64())),
                 pa.array(none + [c[3] for c in cut], pa.list_(pa.int64())), pa.array(none + [c[4] for c in cut], pa.list_(pa.int32()))],
                names=["anchor", "digest", "ranges", "slice", "windows", "owners", "firsts"])

        shard, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "windows", "span", "block", "blocks"))):
                if held >= SHARD_BYTES // 2 and (row[0], row[4]) != (shard[-1][0], shard[-1][4]):
                    yield resolve(shard)
                    shard, held = [], 0
                shard.append(row)
                held += len(row[3])
        if shard:
            yield resolve(shard)

    placed = _place_in_shards(spans).repartition("anchor", "block").sortWithinPartitions("anchor", "block")
    return placed.select("anchor", "digest", "windows", "span", "block", "blocks").mapInArrow(
        compare, f"anchor long, digest long, ranges {RANGES}, slice int, windows array<long>, owners array<long>, firsts array<int>")


def _merge_sorted(one: tuple, other: tuple) -> tuple:
    """Merge sorted arrays (digests, owners, firsts, repeated); digests that both hold repeat on both sides."""
    at = np.searchsorted(one[0], other[0])

    def known(digests, among, places):
        return among[np.minimum(places, len(among) - 1)] == digests if len(among) else np.zeros(len(digests), dtype=bool)

    flags = one[3] | known(one[0], other[0], np.searchsorted(other[0], one[0]))
    more = other[3] | known(other[0], one[0], at)
    return tuple(np.insert(a, at, b) for a, b in zip((*one[:3], flags), (*other[:3], more)))


def shared_by_slices(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[int, list[dict]]:
    """Windows that occur in several sorted arrays (digests, owners, firsts), as ranges for each owner."""
    merged = [(*part, np.zeros(len(part[0]), dtype=bool)) for part in parts]
    while len(merged) > 1:
        merged = [_merge_sorted(*merged[i:i + 2]) if i + 1 < len(merged) else merged[i] for i in range(0, len(merged), 2)]
    _, owners, firsts, repeated = merged[0]
    found: dict[int, list[int]] = {}
    for owner, first in zip(owners[repeated].tolist(), firsts[repeated].tolist()):
        found.setdefault(owner, []).append(first)
    out = {}
    for owner, places in found.items():
        flags = np.zeros(max(places) + 1, dtype=bool)
        flags[places] = True
        out[owner] = _ranges(flags)
    return out


def _merge_slices(compared: DataFrame) -> DataFrame:
    """Windows that several shards of an anchor have: ``anchor, digest`` and ``ranges``.

    Each slice reaches its task on its own, so memory is bounded by one slice of all shards.
    """
    def merge(slices: pa.Table) -> pa.Table:
        slices = slices.combine_chunks()
        lists = [slices.column(c).combine_chunks() for c in ("windows", "owners", "firsts")]
        parts = []
        for row in range(slices.num_rows):
            windows, owners, firsts = (c[row].values.to_numpy() for c in lists)
            parts.append((windows.view(np.uint64), owners, firsts))
        found = shared_by_slices(parts)
        return pa.table({"anchor": pa.array([slices.column("anchor")[0].as_py()] * len(found), pa.int64()),
                         "digest": pa.array(list(found), pa.int64()), "ranges": pa.array(list(found.values()), RANGE_LIST)})

    slices = compared.filter("slice is not null").select("anchor", "slice", "windows", "owners", "firsts")
    return slices.groupBy("anchor", "slice").applyInArrow(merge, f"anchor long, digest long, ranges {RANGES}")


def find_repeats(documents: DataFrame, length: int) -> DataFrame:
    """For each text that has repeated windows, ``key`` and ``ranges`` of their starts."""
    spark = documents.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    found = stored(_find_stretches(documents, length), "stretches")
    parts = found.select("key", F.explode("stretches").alias("s")).select("key", "s.*")
    counted = parts.groupBy("anchor", "digest").agg(F.count("*").alias("n"))
    variants = counted.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("n").alias("total")).filter("total > 1")
    shared = stored(counted.join(variants.select("anchor", "variants"), "anchor"), "anchors")
    texts = found.groupBy("key").agg(F.first("stretches").alias("stretches"))
    placed = stored(texts.select("key", F.explode("stretches").alias("s")).select("key", "s.*")
                    .join(shared, ["anchor", "digest"]), "placed")

    # one text for each stretch that must be compared with others of its anchor
    chosen = placed.filter("variants > 1").groupBy("anchor", "digest").agg(
        F.min(F.struct("key", "start", "windows")).alias("at")).select("anchor", "digest", "at.*")
    wanted = chosen.groupBy("key").agg(F.collect_list(F.struct("anchor", "digest", "start", "windows")).alias("stretches"))

    def cut(batches):
        for rows, texts in text_slices(batches):
            out = []
            for text, parts_of in zip(texts, rows.column("stretches").to_pylist()):
                data = text.encode()
                out += [(p["anchor"], p["digest"], p["windows"], data[p["start"]:p["start"] + p["windows"] + length - 1])
                        for p in parts_of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["anchor", "digest", "windows", "span"])

    spans = documents.select(text_key().alias("key"), "text").join(wanted, "key").select("text", "stretches").mapInArrow(
        cut, "anchor long, digest long, windows int, span binary")
    spans = stored(spans.groupBy("anchor", "digest").agg(F.first("windows").alias("windows"), F.first("span").alias("span")), "spans")
    compared = stored(_compare_in_shards(spans, length), "compared")
    partly = compared.filter("slice is null").select("anchor", "digest", "ranges").unionByName(_merge_slices(compared))

    # a stretch found several times repeats whole; only the single ones need what was compared
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))).cast(RANGES)
    ranges = placed.filter("n > 1").select("key", "start", whole.alias("ranges")).unionByName(
        placed.filter("n = 1").join(partly, ["anchor", "digest"]).select("key", "start", "ranges"))
    moved = F.transform("ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("first"),
                                                     (F.col("start") + r["last"]).alias("last")))
    return ranges.filter(F.size("ranges") > 0).groupBy("key").agg(F.flatten(F.collect_list(moved)).alias("ranges"))


def removed_runs(ranges: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merge the bytes that repeated windows cover into runs ``(start, end)``."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"] + length) for r in ranges or []):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        else:
            runs.append((first, last))
    return runs


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove repeated strings from documents (``doc_id``, ``text`` and any other columns).

    Returns all columns, with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept_sha256`` added.
    """
    repeats = find_repeats(documents, length).withColumnRenamed("key", "_key").withColumnRenamed("ranges", "_ranges")
    joined = documents.withColumn("_text_key", text_key()).join(repeats, F.col("_text_key") == F.col("_key"), "left")
    names, schema = other_columns(documents, "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    joined = joined.select(*names, "_ranges")

    def remove(batches):
        for rows, texts in text_slices(batches):
            out = []
            for text, ranges in zip(texts, rows.column("_ranges").to_pylist()):
                data = text.encode()
                runs = removed_runs(ranges, length)
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in names), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=[*names, "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(remove, schema + "kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
