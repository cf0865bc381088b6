"""Directed friend-graph operators over distinct edges ``(person, friend)``.

Ids are strings compared exactly (code-point order); the graph is not mirrored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkanalytics.functions.graph import friend_ids, malformed_reason, person_field
from sparkanalytics.operators.pairs import pairs_sharing_group


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """Edges ``(person, friend)`` of the valid lines, one per listed friend (not distinct)."""
    valid = lines.where(malformed_reason(F.col(col)).isNull())
    return valid.select(person_field(F.col(col)).alias("person"),
                        F.explode(friend_ids(F.col(col))).alias("friend"))


def to_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct directed edges. Repeated lines and friends fold in the partial aggregate."""
    return parse_adjacency(lines, col).distinct()


def malformed_lines(lines: DataFrame, key: tuple[str, ...] = ("source_file", "line_no"),
                    col: str = "line") -> DataFrame:
    """``(…key, line, reason)`` for lines without a comma or without a friend field."""
    bad = lines.select(*key, col, malformed_reason(F.col(col)).alias("reason"))
    return bad.where(F.col("reason").isNotNull()).dropDuplicates(list(key))


def invert_graph(edges: DataFrame) -> DataFrame:
    """``(friend, persons, n)``: everyone who lists each friend, sorted."""
    return edges.groupBy("friend").agg(F.array_sort(F.collect_list("person")).alias("persons")) \
        .select("friend", "persons", F.size("persons").cast("bigint").alias("n"))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """``(person_a, person_b, friend)``: each friend with every pair of its listers."""
    return pairs_sharing_group(edges, "friend", "person", "person_a", "person_b") \
        .select("person_a", "person_b", "friend")


def _by_pair(pairs: DataFrame) -> DataFrame:
    """The rows dealt by pair. The task that finds a pair seldom finds it twice, so grouping there
    would sort and spill nearly all rows for nothing."""
    return pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "person_a", "person_b")


def collect_common(pairs: DataFrame) -> DataFrame:
    """``(person_a, person_b, friends)``: the sorted common friends of each pair."""
    return _by_pair(pairs).groupBy("person_a", "person_b").agg(F.array_sort(F.collect_list("friend")).alias("friends"))


def common_friends(edges: DataFrame) -> DataFrame:
    return collect_common(friend_pairs(edges))


def common_friend_counts(edges: DataFrame) -> DataFrame:
    """``(person_a, person_b, n)``; no lists built."""
    return _by_pair(friend_pairs(edges).select("person_a", "person_b")).groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n"))


def format_common_friends(common: DataFrame) -> DataFrame:
    """Report rows ``[a,b]`` and ``[f1,f2,…]`` without added spaces."""
    return common.select(
        F.concat(F.lit("["), F.col("person_a"), F.lit(","), F.col("person_b"), F.lit("]")).alias("key"),
        F.concat(F.lit("["), F.array_join(F.col("friends"), ","), F.lit("]")).alias("value"),
    )


def recommend(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(person, rank, candidate, n_common)``: top-k people sharing friends, not yet listed."""
    # who lists whom joins the pairs as rows that do not count, so that one shuffle serves both
    listed = edges.select(F.least("person", "friend").alias("person_a"), F.greatest("person", "friend").alias("person_b"),
                          F.when(F.col("person") <= F.col("friend"), 1).otherwise(2).cast("tinyint").alias("lists"))
    found = friend_pairs(edges).select("person_a", "person_b", F.lit(0).cast("tinyint").alias("lists"))
    counts = _by_pair(found.unionByName(listed)).groupBy("person_a", "person_b").agg(
        F.count_if(F.col("lists") == 0).alias("n"), F.bit_or("lists").alias("lists")).where("n > 0")
    direction = lambda bit, person, candidate: F.when(F.col("lists").bitwiseAND(bit) == 0, F.struct(
        F.col(person).alias("person"), F.col(candidate).alias("candidate")))
    both = F.array(direction(1, "person_a", "person_b"), direction(2, "person_b", "person_a"))
    fresh = counts.select(F.explode(both).alias("d"), "n").where("d is not null").select("d.*", "n")
    w = Window.partitionBy("person").orderBy(F.desc("n"), F.asc("candidate"))
    ranked = fresh.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("person", "rank", "candidate", F.col("n").alias("n_common"))


def mutual_edges(edges: DataFrame) -> DataFrame:
    """Pairs who list each other, found with one aggregate on the unordered pair."""
    non_self = edges.where(F.col("person") != F.col("friend"))
    keyed = non_self.select(F.least("person", "friend").alias("person_a"),
                            F.greatest("person", "friend").alias("person_b"))
    return keyed.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("c")) \
        .where(F.col("c") == 2).select("person_a", "person_b")


def triangles(edges: DataFrame) -> DataFrame:
    """``(id, n_contacts, n_triangles, density)``: how many of everyone's contacts are contacts themselves.

    Contacts are two ids of which one lists the other. Every link points from the end with fewer
    contacts to the other, so even the most popular id starts few pairs, and each triangle is
    found once: from its end with the fewest contacts.
    """
    ends = edges.select(F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b"))
    links = ends.where("a <> b").distinct()
    either = F.explode(F.array("a", "b")).alias("id")
    contacts = links.select(either).groupBy("id").agg(F.count(F.lit(1)).alias("n_contacts"))
    of = lambda end: contacts.select(F.col("id").alias(end), F.struct("n_contacts", "id").alias(f"size_{end}"))
    sized = links.join(of("a"), "a").join(of("b"), "b")
    pointed = sized.select(F.least("size_a", "size_b")["id"].alias("start"), F.greatest("size_a", "size_b")["id"].alias("end"))
    found = pairs_sharing_group(pointed, "start", "end", "a", "b").join(links, ["a", "b"])
    counts = found.select(F.explode(F.array("start", "a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    ids = edges.select(F.explode(F.array("person", "friend")).alias("id")).distinct()
    n, none = F.coalesce("n_contacts", F.lit(0)), F.lit(0)
    rows = ids.join(contacts, "id", "left").join(counts, "id", "left").select(
        "id", n.cast("bigint").alias("n_contacts"), F.coalesce("n_triangles", none).cast("bigint").alias("n_triangles"))
    density = F.when(F.col("n_contacts") > 1, 2 * F.col("n_triangles") / (F.col("n_contacts") * (F.col("n_contacts") - 1)))
    return rows.withColumn("density", density)


def degree_stats(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` in one aggregate over both edge ends."""
    ends = edges.select(F.col("person").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")) \
        .unionByName(edges.select(F.col("friend").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                  F.sum("i").cast("bigint").alias("in_degree"))


def friend_fanout(edges: DataFrame) -> DataFrame:
    """``(friend, listers, pairs)``: the share of the pair expansion each friend causes."""
    listers = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("listers"))
    return listers.select("friend", "listers",
                          F.expr("listers * (listers - 1) div 2").alias("pairs"))


def jaccard(edges: DataFrame) -> DataFrame:
    """``(person_a, person_b, n_common, n_union, jaccard)`` for pairs with a common friend."""
    out = edges.groupBy("person").agg(F.count(F.lit(1)).alias("deg"))
    # each person carries their degree through the pair expansion; ids still decide the order
    sized = edges.join(out, "person").select("friend", F.struct("person", "deg").alias("member"))
    counts = pairs_sharing_group(sized, "friend", "member", "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    n_union = F.col("a.deg") + F.col("b.deg") - F.col("n")
    return counts.select(F.col("a.person").alias("person_a"), F.col("b.person").alias("person_b"),
                         F.col("n").alias("n_common"), n_union.cast("bigint").alias("n_union"),
                         (F.col("n") / n_union).cast("double").alias("jaccard"))


def minhash_signatures(edges: DataFrame, num_hashes: int) -> DataFrame:
    """``(person, sig)``: per hash function, the least hash of the person's friends."""
    hashed = edges.select("person", *[F.xxhash64(F.lit(i), F.col("friend")).alias(f"h{i}")
                                      for i in range(num_hashes)])
    mins = hashed.groupBy("person").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(num_hashes)])
    return mins.select("person", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def similar_pairs(edges: DataFrame, bands: int = 16, rows_per_band: int = 2,
                  min_similarity: float = 0.5) -> DataFrame:
    """Pairs with similar friend sets, from MinHash signatures and LSH banding.

    People whose signatures agree on a whole band share a bucket; bucket pairs are
    candidates, whose friend sets are then compared exactly. Output ``(person_a, person_b,
    jaccard)`` for similarities of at least ``min_similarity``; a pair at 0.5 is a candidate
    with a probability of 0.99. Work is proportional to bucket pairs, not to the common-friend
    expansion of popular friends.
    """
    sigs = minhash_signatures(edges, bands * rows_per_band)
    buckets = sigs.select("person", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)
    ])).alias("bucket")).distinct()
    candidates = pairs_sharing_group(buckets, "bucket", "person", "person_a", "person_b") \
        .select("person_a", "person_b").distinct()
    friends = edges.groupBy("person").agg(F.collect_list("friend").alias("friends"))
    of = lambda side: friends.select(F.col("person").alias(f"person_{side}"), F.col("friends").alias(side))
    common = F.size(F.array_intersect("a", "b"))
    scored = candidates.join(of("a"), "person_a").join(of("b"), "person_b").select(
        "person_a", "person_b", (common / (F.size("a") + F.size("b") - common)).alias("jaccard"))
    return scored.where(F.col("jaccard") >= min_similarity)
