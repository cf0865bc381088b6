"""Ranking, groups, collocations, the search index, outliers and k-means from the data or from text models.

All small inputs are made up.
"""

import math
import random

import numpy as np
import pytest

from sparkanalytics.operators import clustering as K
from sparkanalytics.operators.collocations import collocations
from sparkanalytics.operators.quantiles import exact_quantiles, far_out
from sparkanalytics.operators.ranking import rank_graph
from sparkanalytics.operators.search_index import look_up
from sparkanalytics.plans import clustering, graph, text
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources import models
from tests.compare import assert_same_rows


def test_quantiles_equal_numpy(spark):
    chance = random.Random(4)
    rows = [(chance.choice([1.5, -2.0, chance.gauss(0, 9)]), None if i % 7 else chance.random()) for i in range(1003)]
    frame = spark.createDataFrame(rows, "x double, y double").repartition(5)
    wanted = [0.0, 0.25, 0.333, 0.75, 1.0]
    found = exact_quantiles(frame, ["x", "y"], wanted)
    assert found["x"] == pytest.approx(np.quantile([x for x, _ in rows], wanted).tolist())
    assert found["y"] == pytest.approx(np.quantile([y for _, y in rows if y is not None], wanted).tolist())
    assert exact_quantiles(frame.limit(0), ["x"], wanted) == {"x": []}
    assert frame.limit(0).where(far_out(frame.limit(0), ["x", "y"])).count() == 0


def test_outliers_lie_beyond_three_ranges(spark, sf0001, odd):
    frame = spark.createDataFrame([(float(x), 0.0) for x in (0, 1, 2, 3, 4, 10, 11)], "x double, y double")
    # quartiles 1.5 and 7: the limits are -15 and 23.5
    assert frame.where(far_out(frame, ["x", "y"])).count() == 0
    assert [r.x for r in frame.where(far_out(frame, ["x"], spread=0.6)).collect()] == [11.0]
    for data_dir in (sf0001, odd):
        assert_same_rows(clustering.point_outliers(spark, data_dir), clustering.POINT_OUTLIERS_SQL, data_dir)


def test_clusters_without_seeds_cost_no_more_than_requested_ones(spark, sf0001):
    points = clustering.valid_points(spark, sf0001)
    kept = points.where(~far_out(points, ["x", "y"])).select("x", "y").persist()
    runs = K.fit_runs(kept, clustering.requested_runs(spark, sf0001))
    best = {}
    for run, costs in zip(runs, K.cluster_costs(kept, runs)):
        best[run.k] = min(best.get(run.k, math.inf), sum(sse for _, sse in costs))
    found = clustering.kmeans_auto_job(spark, sf0001).collect()
    assert {r.k for r in found} == set(best)
    for k, cost in best.items():
        rows = [r for r in found if r.k == k]
        assert sorted(r.cluster for r in rows) == list(range(k)) and sum(r.n for r in rows) == kept.count()
        assert sum(r.sse for r in rows) <= 1.05 * cost
    kept.unpersist()


def test_one_update_parses_every_line_once(spark, sf0001):
    plan = clustering.kmeans_step(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    parsed = clustering.kmeans_assign(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= parsed.count("regexp_replace")


def ranks(edges, passes):
    """The definition with plain dictionaries."""
    ids = sorted({i for e in edges for i in e})
    out = {i: [f for p, f in edges if p == i] for i in ids}
    score = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(passes):
        idle = sum(score[i] for i in ids if not out[i])
        new = {i: 0.15 / len(ids) + 0.85 * idle / len(ids) for i in ids}
        for i in ids:
            for friend in out[i]:
                new[friend] += 0.85 * score[i] / len(out[i])
        score = new
    return score


def test_ranks_follow_the_definition(spark):
    chance = random.Random(8)
    edges = sorted({(str(chance.randrange(12)), str(int(chance.paretovariate(0.6)) % 30)) for _ in range(90)} | {("5", "5")})
    found = {r.id: r for r in rank_graph(spark.createDataFrame(edges, "person string, friend string"), passes=6).collect()}
    wanted = ranks(edges, 6)
    assert {i: r.score for i, r in found.items()} == pytest.approx(wanted)
    assert sum(r.score for r in found.values()) == pytest.approx(1)
    assert all(r.in_degree == sum(f == i for _, f in edges) for i, r in found.items())
    assert rank_graph(spark.createDataFrame([], "person string, friend string")).count() == 0


def test_groups_join_mutual_friends_only(spark, sf0001, odd):
    for data_dir in (sf0001, odd):
        assert_same_rows(graph.friend_groups(spark, data_dir), graph.FRIEND_GROUPS_SQL, data_dir)


def test_collocations_by_hand(spark, sf0001, odd):
    lines = spark.createDataFrame([("Red, fish red fish!",), ("red the fish ox red fish",), ("red red red",), ("",), (None,)], "line string")
    stop = spark.createDataFrame([("the",)], "word string")
    found = {(r.first_word, r.second_word): (r.n, r.association) for r in collocations(lines, stop).collect()}
    # six occurrences: red fish 3 times, fish red once, red red twice
    wanted = {("red", "fish"): (3, math.log(3 * 6 / (5 * 3))), ("fish", "red"): (1, math.log(1 * 6 / (1 * 3))),
              ("red", "red"): (2, math.log(2 * 6 / (5 * 3)))}
    assert found.keys() == wanted.keys()
    assert all(found[p] == pytest.approx(wanted[p]) for p in wanted)
    for data_dir in (sf0001, odd):
        assert_same_rows(text.word_collocations(spark, data_dir), text.WORD_COLLOCATIONS_SQL, data_dir)


def test_index_is_right_and_a_look_up_reads_one_bucket(spark, sf0001, odd):
    assert_same_rows(text.search_index_job(spark, odd), text.SEARCH_INDEX_SQL, odd)
    index = text.search_index_job(spark, sf0001)
    assert_same_rows(index, text.SEARCH_INDEX_SQL, sf0001)
    word = index.first().word
    found = look_up(index, word)
    assert {r.word for r in found.collect()} == {word}
    # plans name the buckets only if bucketed scans are not turned off for want of a join
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 8" in look_up(index, word)._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_text_models_read_back_and_go_on(spark):
    seeds = [(float(c), c / 3) for c in range(12)]
    chance = random.Random(1)
    points = spark.createDataFrame([(chance.uniform(0, 9), chance.uniform(0, 4)) for _ in range(200)], "x double, y double")
    one, two = K.fit_runs(points, [K.Run("01", seeds, 2), K.Run("longer", seeds, 3)])
    path = new_work_dir(spark, "text-models")
    saved = [("01", c, *xy) for c, xy in enumerate(K.final_centroids(one))] + [("1", 0, 0.1, -1e-300)]
    models.save_text_models(spark.createDataFrame(saved[::-1], "run_name string, cluster int, cx double, cy double"), path)
    assert sorted(map(tuple, models.read_text_models(spark, path).collect())) == saved
    found = sorted(tuple(r) for r in clustering.continue_text_models(points, path).collect() if r.run_name == "01")
    last = sorted(h[1:] for h in two.history if h[0] == 3)
    assert [f[:4] for f in found] == saved[:12]
    assert [(f[1], *f[4:]) for f in found] == [pytest.approx(h) for h in last]


def test_text_models_ignore_what_follows_a_tab(spark, tmp_path):
    folder = tmp_path / "run_name=own"
    folder.mkdir()
    (folder / "part-0.txt").write_text("1,2\t7,7#8,8#\n3.5,-4\n")
    assert sorted(map(tuple, models.read_text_models(spark, str(tmp_path)).collect())) == [("own", 0, 1.0, 2.0), ("own", 1, 3.5, -4.0)]
    (folder / "part-0.txt").write_text("1,2\nno,centroid\n")
    with pytest.raises(Exception, match="not a centroid"):
        models.read_text_models(spark, str(tmp_path)).collect()
