"""Chat formatting: conversations that were logged again and again as they grew.

A log often holds snapshots of one conversation after every turn. A rolling hash over the
turns gives each conversation the hashes of all its beginnings; one whose hash is a beginning
of a longer conversation is dropped, as are copies. The others are rendered as training texts.

Turns are ordered by number (null last), then role and text; rows that repeat as a whole count
once. A null role or text is rendered empty. Rows without a conversation id form one
conversation. An empty table gives no texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.session import new_work_dir


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The hash of each conversation's beginning up to every turn, and whether it is the whole.

    Only digests of the turns are moved, never their texts.
    """
    digest = F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256)
    hashed = turns.select("conv_id", "turn", digest.alias("digest")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumns({"n_turns": F.row_number().over(order), "whole": F.lead("digest").over(order).isNull()})
    rolled = [F.bit_xor(F.xxhash64(F.lit(k), "n_turns", "digest")).over(so_far).alias(f"hash{k}") for k in (1, 2)]
    return placed.select("conv_id", "n_turns", "whole", *rolled)


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no beginning of another: ``conv_id, n_turns, n_copies``.

    Of equal conversations the one with the least id stays.
    """
    path = new_work_dir(turns.sparkSession, "turn-prefixes")
    turn_prefixes(turns).write.parquet(path)
    prefixes, key = turns.sparkSession.read.parquet(path), ["hash1", "hash2", "n_turns"]
    whole = prefixes.filter("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.filter("not whole").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("n_turns").cast("long"), "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render the longest conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id, n_turns, n_copies`` and ``text``, in which each turn is its role between
    ``<|`` and ``|>``, a line break, its text and ``<|end|>`` with a line break.
    """
    kept = longest_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    digest = F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256)
    part = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    parts = turns.select("conv_id", F.struct(F.col("turn").isNull(), "turn", digest, part.alias("part")).alias("entry"))
    texts = parts.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id"))).groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_sort(F.collect_set("entry")).alias("entries"))
    return texts.select("conv_id", "n_turns", "n_copies", F.array_join("entries.part", "").alias("text"))
