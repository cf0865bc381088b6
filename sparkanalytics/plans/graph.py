"""Friend-graph queries over ``friend_lists (source_file, line_no, line)``.

A line is ``person, friend friend …``. Lists of one person may be split over lines and
files, and rows with the same ``(source_file, line_no)`` are copies. Edges are always
taken distinct, so repeated lines and friends count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkanalytics.operators import graph as G
from sparkanalytics.operators.components import connected_components
from sparkanalytics.operators.ranking import rank_graph
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources.tables import read_table
from sparkanalytics.sources.text_files import write_kv_text


def friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_lists", ["source_file", "line_no", "line"])


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.to_edges(friend_lines(spark, data_dir))


_EDGES_CTE = r"""
lines AS (SELECT DISTINCT source_file, line_no, line FROM friend_lists),
valid AS (SELECT line FROM lines
          WHERE strpos(line, ',') > 0
            AND regexp_matches(split_part(line, ',', 2), '[^ \t\n\r\x0B\f]')),
exploded AS (SELECT split_part(line, ',', 1) AS person,
                    unnest(regexp_split_to_array(split_part(line, ',', 2), '[ \t\n\r\x0B\f]+')) AS friend
             FROM valid),
edges AS (SELECT DISTINCT person, friend FROM exploded WHERE friend <> '')
"""

_PAIRS_CTE = _EDGES_CTE + r""",
pairs AS (SELECT a.person AS person_a, b.person AS person_b, a.friend
          FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person)
"""

FRIEND_EDGES_SQL = "WITH " + _EDGES_CTE + "SELECT person, friend FROM edges"


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges ``(person, friend)`` of all valid lines of all files."""
    return edges_of(spark, data_dir)


FRIEND_LINE_QUARANTINE_SQL = r"""
WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM friend_lists)
SELECT source_file, line_no, line,
       CASE WHEN strpos(line, ',') = 0 THEN 'no_comma' ELSE 'no_friends' END AS reason
FROM lines
WHERE strpos(line, ',') = 0 OR NOT regexp_matches(split_part(line, ',', 2), '[^ \t\n\r\x0B\f]')
"""


def friend_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with the reason: 'no_comma' or 'no_friends'."""
    return G.malformed_lines(friend_lines(spark, data_dir))


INVERTED_GRAPH_SQL = "WITH " + _EDGES_CTE + r"""
SELECT friend, list_sort(list(person)) AS persons, count(*)::BIGINT AS n FROM edges GROUP BY friend
"""


def inverted_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed friend, the sorted persons who list it."""
    return G.invert_graph(edges_of(spark, data_dir))


FRIEND_PAIRS_SQL = "WITH " + _PAIRS_CTE + "SELECT person_a, person_b, friend FROM pairs"


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each friend with every unordered pair of people who both list it."""
    return G.friend_pairs(edges_of(spark, data_dir))


COMMON_FRIENDS_SQL = "WITH " + _PAIRS_CTE + r"""
SELECT person_a, person_b, list_sort(list(friend)) AS friends FROM pairs GROUP BY person_a, person_b
"""


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair with a common friend, the sorted set of those friends."""
    return G.common_friends(edges_of(spark, data_dir))


COMMON_FRIENDS_REPORT_SQL = "WITH " + _PAIRS_CTE + r"""
SELECT '[' || person_a || ',' || person_b || ']' AS key,
       '[' || array_to_string(list_sort(list(friend)), ',') || ']' AS value
FROM pairs GROUP BY person_a, person_b
"""


def common_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common friends as report rows ``[a,b]`` / ``[f1,f2,…]``."""
    return G.format_common_friends(G.common_friends(edges_of(spark, data_dir)))


def common_friends_job(spark: SparkSession, data_dir: str, out: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Read every list file, set malformed lines aside, and write the common friends.

    Writes under ``out``: ``quarantine`` (malformed lines with reasons, Parquet),
    ``common_friends`` (the pair table, Parquet) and ``report`` (``[a,b]<TAB>[f1,…]``
    text). The pair expansion runs once; report and result read the stored table.
    """
    out = out or new_work_dir(spark, "common_friends")
    lines = friend_lines(spark, data_dir)
    G.malformed_lines(lines).write.mode(mode).parquet(f"{out}/quarantine")
    G.common_friends(G.to_edges(lines)).write.mode(mode).parquet(f"{out}/common_friends")
    stored = spark.read.parquet(f"{out}/common_friends")
    write_kv_text(G.format_common_friends(stored), "key", "value", f"{out}/report", mode=mode)
    return stored


COMMON_FRIEND_COUNTS_SQL = "WITH " + _PAIRS_CTE + r"""
SELECT person_a, person_b, count(*)::BIGINT AS n FROM pairs GROUP BY person_a, person_b
"""


def common_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of common friends of every pair that has one."""
    return G.common_friend_counts(edges_of(spark, data_dir))


FRIEND_RECOMMENDATIONS_SQL = "WITH " + _PAIRS_CTE + r""",
counts AS (SELECT person_a, person_b, count(*)::BIGINT AS n FROM pairs GROUP BY person_a, person_b),
both_dirs AS (SELECT person_a AS person, person_b AS candidate, n FROM counts
              UNION ALL SELECT person_b AS person, person_a AS candidate, n FROM counts),
fresh AS (SELECT * FROM both_dirs d
          WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.person = d.person AND e.friend = d.candidate)),
ranked AS (SELECT person, (row_number() OVER (PARTITION BY person ORDER BY n DESC, candidate))::INTEGER AS rank,
                  candidate, n AS n_common FROM fresh)
SELECT person, rank, candidate, n_common FROM ranked WHERE rank <= 10
"""


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people to suggest to each person, by number of shared friends."""
    return G.recommend(edges_of(spark, data_dir), 10)


MUTUAL_EDGES_SQL = "WITH " + _EDGES_CTE + r"""
SELECT a.person AS person_a, a.friend AS person_b
FROM edges a JOIN edges b ON a.person = b.friend AND a.friend = b.person
WHERE a.person < a.friend
"""


def mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who list each other."""
    return G.mutual_edges(edges_of(spark, data_dir))


DEGREE_STATS_SQL = "WITH " + _EDGES_CTE + r""",
ids AS (SELECT person AS id FROM edges UNION SELECT friend FROM edges)
SELECT i.id,
       (SELECT count(*) FROM edges e WHERE e.person = i.id)::BIGINT AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.friend = i.id)::BIGINT AS in_degree
FROM ids i
"""


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree and in-degree of every id in the graph."""
    return G.degree_stats(edges_of(spark, data_dir))


FRIEND_FANOUT_SQL = "WITH " + _EDGES_CTE + r"""
SELECT friend, count(*)::BIGINT AS listers, (count(*) * (count(*) - 1) // 2)::BIGINT AS pairs
FROM edges GROUP BY friend
"""


def friend_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listers of every friend and the pairs it adds to the common-friends expansion."""
    return G.friend_fanout(edges_of(spark, data_dir))


FRIEND_JACCARD_SQL = "WITH " + _PAIRS_CTE + r""",
counts AS (SELECT person_a, person_b, count(*)::BIGINT AS n FROM pairs GROUP BY person_a, person_b),
deg AS (SELECT person, count(*) AS d FROM edges GROUP BY person)
SELECT c.person_a, c.person_b, c.n AS n_common, (da.d + db.d - c.n)::BIGINT AS n_union,
       (c.n::DOUBLE / (da.d + db.d - c.n)::DOUBLE) AS jaccard
FROM counts c JOIN deg da ON da.person = c.person_a JOIN deg db ON db.person = c.person_b
"""


def friend_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the friend sets of every pair with a common friend."""
    return G.jaccard(edges_of(spark, data_dir))


def approx_friend_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with similar friend sets (estimated Jaccard >= 0.5) from MinHash signatures."""
    return G.similar_pairs(edges_of(spark, data_dir))


TOP_COMMON_FRIEND_PAIRS_SQL = "WITH " + _PAIRS_CTE + r""",
counts AS (SELECT person_a, person_b, count(*)::BIGINT AS n FROM pairs GROUP BY person_a, person_b),
ranked AS (SELECT (row_number() OVER (ORDER BY n DESC, person_a, person_b))::INTEGER AS rank,
                  person_a, person_b, n FROM counts)
SELECT rank, person_a, person_b, n FROM ranked WHERE rank <= 100
"""


def common_friends_top_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k pairs of people with the most common friends (ties by the pair), ranked.

    The cut is a per-partition top-k merged on one task, so the full pair table is
    never sorted.
    """
    counts = G.common_friend_counts(edges_of(spark, data_dir))
    order = [F.desc("n"), F.asc("person_a"), F.asc("person_b")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "person_a", "person_b", "n")


def friend_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's importance after 20 passes over the friend graph, with the number of listers."""
    return rank_graph(edges_of(spark, data_dir))


FRIEND_GROUPS_SQL = "WITH RECURSIVE " + _EDGES_CTE + r""",
ids AS (SELECT person AS id FROM edges UNION SELECT friend FROM edges),
mutual AS (SELECT a.person AS a, a.friend AS b FROM edges a JOIN edges b ON a.person = b.friend AND a.friend = b.person),
reach AS (SELECT id, id AS other FROM ids UNION SELECT r.id, m.b FROM reach r JOIN mutual m ON m.a = r.other)
SELECT id, min(other) AS group_id, count(*)::BIGINT AS n_members FROM reach GROUP BY id
"""


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circle of every id: people joined by chains of mutual friendship, named after its first id."""
    edges = edges_of(spark, data_dir)
    mutual = G.mutual_edges(edges).select(F.col("person_a").alias("a"), F.col("person_b").alias("b"))
    ids = edges.select(F.explode(F.array("person", "friend")).alias("id")).distinct()
    groups = ids.join(connected_components(mutual), F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return groups.join(sizes, "group_id").select("id", "group_id", "n_members")


FRIEND_TRIANGLES_SQL = "WITH " + _EDGES_CTE + r""",
ids AS (SELECT person AS id FROM edges UNION SELECT friend FROM edges),
links AS (SELECT person AS a, friend AS b FROM edges WHERE person <> friend
          UNION SELECT friend, person FROM edges WHERE person <> friend),
sizes AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a),
known AS (SELECT x.a AS id, count(*) AS n FROM links x JOIN links y ON x.a = y.a AND x.b < y.b
          JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(s.n, 0)::BIGINT AS n_contacts, coalesce(k.n, 0)::BIGINT AS n_triangles,
       CASE WHEN s.n > 1 THEN coalesce(k.n, 0) / (s.n * (s.n - 1) / 2) END AS density
FROM ids LEFT JOIN sizes s USING (id) LEFT JOIN known k USING (id)
"""


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly knit everyone's circle is: contacts, and pairs of them that know each other."""
    return G.triangles(edges_of(spark, data_dir))
