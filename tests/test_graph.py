"""Friend-graph operators on small adjacency lines built by the tests."""

import itertools

from sparkanalytics.operators import graph as G
from sparkanalytics.operators.pairs import pairs_between, pairs_sharing_group


def lines_df(spark, lines, file="f1"):
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)],
                                 "source_file string, line_no long, line string")


# The six-person graph in two files: 17 directed edges.
FILE1 = ["100, 200 300 400 500", "200, 100 300 400", "300, 100 200 400 500", "400, 100 200 300"]
FILE2 = ["500, 100 300", "600, 100"]

EXPECTED = {
    ("100", "200"): ["300", "400"], ("100", "300"): ["200", "400", "500"], ("100", "400"): ["200", "300"],
    ("100", "500"): ["300"], ("200", "300"): ["100", "400"], ("200", "400"): ["100", "300"],
    ("200", "500"): ["100", "300"], ("200", "600"): ["100"], ("300", "400"): ["100", "200"],
    ("300", "500"): ["100"], ("300", "600"): ["100"], ("400", "500"): ["100", "300"],
    ("400", "600"): ["100"], ("500", "600"): ["100"],
}


def both_files(spark):
    return lines_df(spark, FILE1, "list1").unionByName(lines_df(spark, FILE2, "list2"))


def test_common_friends_golden(spark):
    edges = G.to_edges(both_files(spark))
    assert edges.count() == 17
    got = {(r["person_a"], r["person_b"]): list(r["friends"]) for r in G.common_friends(edges).collect()}
    assert got == EXPECTED
    assert sum(len(v) for v in got.values()) == 23


def test_report_format(spark):
    edges = G.to_edges(lines_df(spark, ["12, 40 7", "35, 7 40"]))
    row = G.format_common_friends(G.common_friends(edges)).first()
    assert (row["key"], row["value"]) == ("[12,35]", "[40,7]")


def test_repeats_ids_and_malformed_lines(spark):
    lines = lines_df(spark, ["9, 1 1 2", "10, 1\t2 ", "9, 2", "700", "700,", "700, \t ", " 9,1,junk 3", "8,1"])
    edges = {tuple(r) for r in G.to_edges(lines).collect()}
    assert edges == {("9", "1"), ("9", "2"), ("10", "1"), ("10", "2"), (" 9", "1"), ("8", "1")}
    bad = {(r["line"], r["reason"]) for r in G.malformed_lines(lines).collect()}
    assert bad == {("700", "no_comma"), ("700,", "no_friends"), ("700, \t ", "no_friends")}
    common = {(r["person_a"], r["person_b"]): list(r["friends"]) for r in G.common_friends(G.to_edges(lines)).collect()}
    assert common[("10", "9")] == ["1", "2"]


def test_self_edge_kept_and_mutual(spark):
    edges = G.to_edges(lines_df(spark, ["a, a b", "b, a", "c, a"]))
    assert ("a", "a") in {tuple(r) for r in edges.collect()}
    assert [tuple(r) for r in G.mutual_edges(edges).collect()] == [("a", "b")]
    deg = {r["id"]: (r["out_degree"], r["in_degree"]) for r in G.degree_stats(edges).collect()}
    assert deg == {"a": (2, 3), "b": (1, 1), "c": (1, 0)}


def brute_pairs(rows):
    by_group = {}
    for g, m in rows:
        by_group.setdefault(g, set()).add(m)
    return {(g, a, b) for g, ms in by_group.items() for a, b in itertools.combinations(sorted(ms), 2)}


def test_split_groups_give_every_pair_once(spark):
    # one group holds most rows, so it is split into blocks
    rows = [("hot", f"p{i:03d}") for i in range(300)] + [("g", f"p{i:03d}") for i in range(5)] + [("solo", "x")]
    df = spark.createDataFrame(rows, "g string, m string")
    got = [tuple(r) for r in pairs_sharing_group(df, "g", "m", block_size=16).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_pairs(rows)


def test_recommendations_and_jaccard(spark):
    edges = G.to_edges(both_files(spark))
    recs = {(r["person"], r["rank"]): (r["candidate"], r["n_common"]) for r in G.recommend(edges, 10).collect()}
    assert recs[("600", 1)] == ("200", 1)
    assert all(c != "100" for (p, _), (c, _) in recs.items() if p == "600")
    jac = {(r["person_a"], r["person_b"]): r["jaccard"] for r in G.jaccard(edges).collect()}
    assert abs(jac[("100", "300")] - 3 / 5) < 1e-12


def test_similar_pairs_find_identical_sets(spark):
    edges = G.to_edges(lines_df(spark, ["a, 1 2 3 4", "b, 1 2 3 4", "c, 7 8 9", "d, 1 9"]))
    got = {(r["person_a"], r["person_b"]) for r in G.similar_pairs(edges).collect()}
    assert ("a", "b") in got and ("a", "c") not in got


def test_split_groups_give_the_same_pairs(spark):
    from sparkanalytics.operators import pairs
    rows = [("hot", f"p{i:03d}") for i in range(120)] + [("warm", f"q{i:02d}") for i in range(40)] + [("g", "a"), ("g", "b")]
    df = spark.createDataFrame(rows, "g string, m string")
    result = pairs.pairs_sharing_group(df, "g", "m", block_size=8)
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_pairs(rows)


def test_pairs_are_dealt_before_they_are_grouped(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y"), ("b", "y")], "person string, friend string")
    for result in (G.common_friends(edges), G.common_friend_counts(edges), G.recommend(edges)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        dealt = [line for line in plan.splitlines() if "hashpartitioning(person_a" in line]
        assert dealt and all("REPARTITION_BY_NUM" in line for line in dealt)


def test_only_the_side_that_lists_the_other_gets_no_suggestion(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "b"), ("a", "a"), ("c", "x"), ("c", "a"), ("a", "c")],
                                  "person string, friend string")
    got = {tuple(r) for r in G.recommend(edges).collect()}
    assert got == {("b", 1, "a", 1), ("b", 2, "c", 1), ("c", 1, "b", 1)}


def test_pairs_between_two_tables_split_large_groups(spark):
    left = [(g, m) for g, n in (("hot", 20), ("small", 2), ("left only", 9)) for m in range(n)]
    right = [(g, m) for g, n in (("hot", 17), ("small", 9), ("right only", 3)) for m in range(100, 100 + n)]
    frames = [spark.createDataFrame(rows, "g string, m int") for rows in (left, right)]
    pairs = pairs_between(*frames, "g", "m", "a", "b", block_size=4)
    assert sorted(map(tuple, pairs.collect())) == sorted((g, a, b) for g, a in left for h, b in right if g == h)
    # few rows make many pairs, so tasks are not merged
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
