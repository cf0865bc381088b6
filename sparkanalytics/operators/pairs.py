"""All unordered pairs of members that share a group, safe against very large groups.

A group of d members yields d(d-1)/2 pairs, and one group may hold a large share of
all rows. A plain self-join on the group key would send that whole group, and all its
pairs, to one task. Here a group larger than a threshold is split into s blocks by a
hash of the member; its pairs are produced in the s(s+1)/2 cells (i, j), i <= j, of
the block grid. A member of block b is copied to the s cells (min(b, j), max(b, j)),
and a cell (i, j) joins only members of different blocks (i < j) or of its one block
(i = j), so each pair appears in exactly one cell. The join key is (group, i, j), so
the cells of one hot group spread over many tasks, each with about 2 * block_size
members. Small groups keep a single cell and cost one ordinary join.

The split threshold is the block size itself, so no task ever receives more than a
bounded number of pairs, however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 2048


def _large_groups(rows: DataFrame, block_size: int) -> DataFrame:
    """``(g, s)``: the groups of more than ``block_size`` members and the number of blocks each is split into."""
    return (rows.groupBy("g").agg(F.count(F.lit(1)).alias("d"))
            .where(F.col("d") > block_size)
            .select("g", F.ceil(F.col("d") / F.lit(block_size)).cast("int").alias("s")))


def pairs_sharing_group(df: DataFrame, group: str, member: str, out_a: str = "member_a",
                        out_b: str = "member_b", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(group, out_a, out_b)`` for every group and pair of its members, out_a < out_b.

    ``df`` must hold distinct ``(group, member)`` rows. Members are compared with the
    column type's order (code-point order for strings). Every join task handles at most
    about (2 * block_size)^2 / 2 pairs, whatever the size of the largest group.
    """
    rows = df.select(F.col(group).alias("g"), F.col(member).alias("m"))
    split = _large_groups(rows, block_size)
    tagged = rows.join(split, "g", "left").withColumn("s", F.coalesce(F.col("s"), F.lit(1)))
    tagged = tagged.withColumn("blk", F.pmod(F.xxhash64(F.col("m")), F.col("s")).cast("int"))
    cells = (tagged.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("s") - 1)))
             .select("g", "m", "blk", F.least("blk", "j").alias("ci"), F.greatest("blk", "j").alias("cj")))
    # Few rows make many pairs, so tasks must not be merged by the size of what they read.
    cells = cells.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "g", "ci", "cj")
    a, b = cells.alias("a"), cells.alias("b")
    cond = ((F.col("a.g") == F.col("b.g")) & (F.col("a.ci") == F.col("b.ci"))
            & (F.col("a.cj") == F.col("b.cj")) & (F.col("a.m") < F.col("b.m"))
            & ((F.col("a.ci") == F.col("a.cj")) | (F.col("a.blk") != F.col("b.blk"))))
    return a.join(b, cond, "inner").select(F.col("a.g").alias(group), F.col("a.m").alias(out_a),
                                           F.col("b.m").alias(out_b))


def pairs_between(left: DataFrame, right: DataFrame, group: str, member: str, out_left: str = "member_left",
                  out_right: str = "member_right", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(group, out_left, out_right)``: every member of ``left`` with every member of ``right`` in its group.

    A large group is split on both sides, and each block of one side meets each block of the other
    in a cell of its own, so a join task handles at most about block_size^2 pairs per cell.
    """
    sides = [df.select(F.col(group).alias("g"), F.col(member).alias("m")) for df in (left, right)]
    split = [_large_groups(rows, block_size) for rows in sides]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cells(side: int, own: str, other: str) -> DataFrame:
        tagged = sides[side].join(split[side].withColumnRenamed("s", "own"), "g", "left") \
            .join(split[1 - side].withColumnRenamed("s", "other"), "g", "left")
        block = F.pmod(F.xxhash64("m"), F.coalesce("own", F.lit(1))).cast("int")
        dealt = tagged.select("g", "m", block.alias(own),
                              F.explode(F.sequence(F.lit(0), F.coalesce("other", F.lit(1)) - 1)).alias(other))
        return dealt.repartition(partitions, "g", "i", "j")

    a, b = cells(0, "i", "j").withColumnRenamed("m", "a"), cells(1, "j", "i").withColumnRenamed("m", "b")
    # A broadcast would leave all pairs to the few tasks that read the other side.
    return a.hint("merge").join(b, ["g", "i", "j"]).select(F.col("g").alias(group), F.col("a").alias(out_left), F.col("b").alias(out_right))
