"""Packing token sequences: documents into fixed-length training sequences.

Every document is cut into full pieces of the sequence length and one shorter rest. A
linear program over the histogram of piece lengths, solved by column generation, decides
which lengths share a sequence and how often; ranked pieces then fill these patterns. Only
the histogram (one row per length) reaches Spark's driver; pieces stay distributed.

Null texts count as empty and become a single end token. Repeated rows are packed as often
as they occur; rows with a null id are packed too. An empty table gives no pieces.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.llm.cutting_stock import cut_patterns
from sparkanalytics.llm.tokens import word_encoder
from sparkanalytics.session import new_work_dir

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# Pieces of one length are ranked in groups of about this size, so no task ranks them all.
ROWS_PER_RANKING_GROUP = 20_000


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids (with ``end_id`` after them) at multiples of ``capacity``.

    Takes columns ``doc_id`` and ``text``; returns one row per piece with its place in the
    document and the CRC-32 of its ids as little-endian 32-bit integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        encoder = word_encoder(shared.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start: 4 * (start + capacity)]
                    out.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5,
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def length_classes(lengths: np.ndarray) -> np.ndarray:
    """Round lengths up to at most 64 steps per power of two (exact up to 128)."""
    lengths = np.asarray(lengths, dtype=np.int64)
    bits = np.frexp(lengths)[1].astype(np.int64)
    step = 1 << np.maximum(bits - 7, 0)
    return -(-lengths // step) * step


def sequence_slots(histogram: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length class go, as runs of ranks in a class.

    Run ``i`` holds the pieces of class ``class[i]`` from rank ``first_rank[i]`` on; each
    sequence from ``first_sequence[i]`` on takes ``per_sequence[i]`` of them.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[int(x)] for x in lengths], dtype=np.int64)
    classes, member = np.unique(length_classes(lengths), return_inverse=True)
    widest = np.zeros(len(classes), dtype=np.int64)
    np.maximum.at(widest, member, lengths)
    demand = np.zeros(len(classes), dtype=np.int64)
    np.add.at(demand, member, counts)
    whole = widest == capacity
    patterns = [(whole.astype(np.int64), int(demand[whole].sum()))] if whole.any() else []
    for pattern, times in cut_patterns(widest[~whole], demand[~whole], capacity):
        full = np.zeros(len(classes), dtype=np.int64)
        full[~whole] = pattern
        patterns.append((full, times))
    runs, next_rank, next_sequence = [], np.zeros(len(classes), dtype=np.int64), 0
    for pattern, times in patterns:
        for c in np.flatnonzero(pattern):
            runs.append((classes[c], next_rank[c], pattern[c], next_sequence))
            next_rank[c] += pattern[c] * times
        next_sequence += times
    runs.sort()
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return dict(zip(("class", "first_rank", "per_sequence", "first_sequence"), table.T))


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``class`` and a gapless ``rank`` within it, ranking groups of pieces apart."""
    step = F.expr("shiftleft(1L, greatest(length(bin(length)) - 7, 0))")  # as in length_classes
    pieces = pieces.select(
        "*", (F.ceil(F.col("length") / step) * step).cast("long").alias("class"),
        F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"),
               F.lit(math.ceil(total / ROWS_PER_RANKING_GROUP))).alias("group"))
    sizes = pieces.groupBy("class", "group").count()
    before = F.sum("count").over(Window.partitionBy("class").orderBy("group")) - F.col("count")
    starts = sizes.select("class", "group", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("class", "group").orderBy("doc_id", "start", "ids_crc32"))
    return pieces.join(starts, ["class", "group"]).withColumn("rank", F.col("before") + place - 1)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give pieces of at most ``capacity`` tokens a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` is read several times, so pass a written table. It needs the columns of
    ``token_pieces``.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(sequence_slots(histogram, capacity)) if histogram else None

    def place(batches):
        runs = slots.value
        wide = 1 << 42
        keys = runs["class"] * wide + runs["first_rank"]
        for batch in batches:
            cls, rank = (batch.column(c).to_numpy() for c in ("class", "rank"))
            run = np.searchsorted(keys, cls * wide + rank, side="right") - 1
            sequence = runs["first_sequence"][run] + (rank - runs["first_rank"][run]) // runs["per_sequence"][run]
            columns = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence, pa.int64())],
                                             names=["doc_id", "start", "length",
                                                    "ids_crc32", "doc_tokens", "sequence_id"])

    schema = PIECE_SCHEMA + ", sequence_id long"
    if not histogram:
        return spark.createDataFrame([], schema + ", offset long")
    placed = _ranked(pieces, sum(histogram.values())).mapInArrow(place, schema)
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    end = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("offset", end - F.col("length"))


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Texts are encoded once; the pieces are kept under the session's checkpoint folder.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "pieces")
    token_pieces(documents, tokenizer_json, end_id, capacity).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
