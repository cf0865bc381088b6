"""K-means on small point sets built by the tests, checked against a NumPy loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkanalytics.functions.points import nearest, nearest_centroids, with_point
from sparkanalytics.operators import clustering as K


def points_df(spark, pts):
    return spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "id string, x double, y double")


def numpy_kmeans(pts, seeds, iterations):
    pts, cents, out = np.asarray(pts, float), [tuple(s) for s in seeds], []
    for it in range(iterations + 1):
        c = np.asarray(cents)
        d2 = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d2.argmin(axis=1)
        new = []
        for j in range(len(cents)):
            m = pts[lab == j]
            new.append((m[:, 0].mean(), m[:, 1].mean()) if len(m) else cents[j])
            out.append((it, j, new[-1][0], new[-1][1], int((lab == j).sum())))
        cents = new
    return out


def test_tie_and_empty_cluster(spark):
    pts = [(0, 0), (2, 0), (5, 0), (8, 0), (10, 0)]
    run = K.fit_runs(points_df(spark, pts), [K.Run("t", [(0, 0), (10, 0), (99, 99)], 3)])[0]
    first = [h for h in run.history if h[0] == 0]
    assert first == [(0, 0, 7 / 3, 0.0, 3), (0, 1, 9.0, 0.0, 2), (0, 2, 99.0, 99.0, 0)]
    assert all(h[2:] == first[h[1]][2:] for h in run.history)
    assert len(run.history) == 12


def test_matches_numpy_with_far_points_and_many_clusters(spark):
    rng = np.random.default_rng(7)
    pts = [tuple(p) for p in rng.integers(0, 100, size=(2500, 2))] + [(1e6, -3e6), (5.5, 7.25)]
    seeds = [tuple(map(float, s)) for s in rng.integers(0, 100, size=(12, 2))]
    run = K.fit_runs(points_df(spark, pts), [K.Run("r", seeds, 6)])[0]
    expected = numpy_kmeans(pts, seeds, 6)
    assert len(run.history) == len(expected)
    for got, want in zip(sorted(run.history), sorted(expected)):
        assert got[:2] == want[:2] and got[4] == want[4]
        assert abs(got[2] - want[2]) <= 1e-9 * max(1, abs(want[2])) and abs(got[3] - want[3]) <= 1e-9 * max(1, abs(want[3]))


def test_ties_go_to_the_lowest_cluster(spark):
    pts = points_df(spark, [(1, 1), (5, 5), (3, 3), (9, 0)])
    cents = [(0.0, 0.0), (6.0, 6.0), (3.0, 3.0), (3.0, 3.0)]
    got = pts.select("id", nearest(F.col("x"), F.col("y"), cents).alias("n")).orderBy("id").collect()
    assert [(r["n"]["d2"], r["n"]["cluster"]) for r in got] == [(2.0, 0), (2.0, 1), (0.0, 2), (45.0, 1)]


def test_points_are_compared_in_whole_batches(spark):
    assigned = K.assign(points_df(spark, [(1, 1), (5, 5)]), [(0.0, 0.0), (6.0, 6.0)])
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "lambda" not in plan


def test_costs_of_many_centroids(spark):
    rng = np.random.default_rng(5)
    pts, cents = rng.normal(size=(500, 2)), rng.normal(size=(130, 2))
    sets = [[tuple(c) for c in cents], [(0.0, 0.0)]]
    got = K.total_cost(points_df(spark, pts), sets)
    want = [((pts[:, None, :] - np.array(c)[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum() for c in sets]
    assert got == pytest.approx(want)
    assert K.total_cost(points_df(spark, pts).limit(0), sets) == [0.0, 0.0]


def test_until_converged_stops_when_assignment_repeats(spark):
    rng = np.random.default_rng(3)
    pts = [tuple(p) for p in rng.integers(0, 100, size=(400, 2))]
    run = K.fit_runs(points_df(spark, pts), [K.Run("c", [(10.0, 10.0), (90.0, 90.0), (50.0, 10.0)], 0,
                                                   until_converged=True)])[0]
    expected = numpy_kmeans(pts, run.seeds, run.passes)
    last = [e for e in expected if e[0] == run.passes]
    prev = [e for e in expected if e[0] == run.passes - 1]
    assert [e[4] for e in last] == [e[4] for e in prev]
    assert run.passes >= 1


def test_cost_never_rises(spark):
    rng = np.random.default_rng(5)
    pts = [tuple(p) for p in rng.integers(0, 100, size=(300, 2))]
    run = K.fit_runs(points_df(spark, pts), [K.Run("c", [(1.0, 1.0), (2.0, 2.0), (3.0, 90.0)], 8)])[0]
    assert all(b <= a + 1e-9 for a, b in zip(run.cost, run.cost[1:]))


def test_point_parsing_rules(spark):
    # each line below is made up to exercise one parsing rule
    lines = ["1,2", " 3 , -4.5 ", "+1e2,\t7", "1,2,3", "12;40", "", ",9", "3,", "NaN,1", "4,Infinity",
             "1e400,2", "0x10,4", "١٢,7", "abc,5", ".5,5."]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r["line"]: (r["x"], r["y"]) for r in with_point(df).collect()}
    assert got["1,2"] == (1.0, 2.0) and got[" 3 , -4.5 "] == (3.0, -4.5) and got["+1e2,\t7"] == (100.0, 7.0)
    assert got[".5,5."] == (0.5, 5.0)
    bad = [s for s in lines if got[s] == (None, None)]
    assert bad == ["1,2,3", "12;40", "", ",9", "3,", "NaN,1", "4,Infinity", "1e400,2", "0x10,4", "١٢,7", "abc,5"]


def test_fit_labels_match_final_centroids(spark, sf0001):
    from sparkanalytics.plans import clustering as P
    labels = P.kmeans_fit_labels(spark, sf0001)
    runs = K.fit_runs(P.valid_points(spark, sf0001), P.requested_runs(spark, sf0001))
    points = P.valid_points(spark, sf0001).collect()
    for run in runs:
        cents = np.asarray(K.final_centroids(run))
        got = {(r["source_file"], r["line_no"]): r["cluster"] for r in labels.where(F.col("run_name") == run.name).collect()}
        assert len(got) == len(points)
        for p in points:
            d2 = ((cents - np.array([p["x"], p["y"]])) ** 2).sum(axis=1)
            assert got[(p["source_file"], p["line_no"])] == int(np.flatnonzero(d2 == d2.min())[0])


def test_fit_and_label_entry_points(spark):
    pts = points_df(spark, [(0, 0), (2, 0), (5, 0), (8, 0), (10, 0)])
    hist = K.kmeans_fit(pts, [(0.0, 0.0), (10.0, 0.0), (99.0, 99.0)], 2)
    assert hist.count() == 9
    labels = {r["id"]: r["cluster"] for r in K.kmeans_label(pts, hist).collect()}
    assert labels == {"p0": 0, "p1": 0, "p2": 0, "p3": 1, "p4": 1}


def test_fit_job_rerun_replaces_a_run(spark, sf0001, tmp_path):
    from sparkanalytics.plans import clustering as P
    out = str(tmp_path / "fit")
    first = sorted(map(tuple, P.kmeans_fit_job(spark, sf0001, out=out).collect()))
    again = P.kmeans_fit_job(spark, sf0001, out=out, mode="overwrite")
    assert first == sorted(map(tuple, again.collect()))
    import pytest
    with pytest.raises(Exception):
        P.kmeans_fit_job(spark, sf0001, out=out)


def test_resume_writes_missing_passes_and_labels(spark, sf0001, tmp_path):
    from sparkanalytics.plans import clustering as P
    from sparkanalytics.sources import models
    points = P.valid_points(spark, sf0001)
    stopped = K.fit_runs(points, [K.Run("d", list(K.DEFAULT_SEEDS), 5)])
    path = str(tmp_path / "hist")
    models.save_history(K.history_frame(spark, stopped), path)
    hist = P.resume_fit(points, path, 3, 20, labels_path=str(tmp_path / "labels"))
    full = K.fit_runs(points, [K.Run("d", list(K.DEFAULT_SEEDS), 20)])[0]
    assert sorted(map(tuple, hist.collect())) == sorted(full.history)
    assert spark.read.text(str(tmp_path / "labels")).count() == points.count()


def test_stopped_job_resumes_from_passes_saved_on_the_way(spark, sf0001, tmp_path):
    from sparkanalytics.plans import clustering as P
    from sparkanalytics.sources import models
    points = P.valid_points(spark, sf0001)
    path = str(tmp_path / "hist")

    class Stop(Exception):
        pass

    def save_then_stop(run, rows):
        models.save_passes(spark.createDataFrame(rows, K.HISTORY_SCHEMA), path)
        if rows[-1][0] >= 1:
            raise Stop()

    try:
        K.fit_runs(points, [K.Run("d", list(K.DEFAULT_SEEDS), 20)], on_pass=save_then_stop)
    except Stop:
        pass
    assert {r["iteration"] for r in models.read_history(spark, path).collect()} == {0, 1}
    hist = P.resume_fit(points, path, 3, 20)
    full = K.fit_runs(points, [K.Run("d", list(K.DEFAULT_SEEDS), 20)])[0]
    assert sorted(map(tuple, hist.collect())) == sorted(full.history)


def test_overwriting_a_run_clears_its_old_passes(spark, sf0001, tmp_path, monkeypatch):
    from sparkanalytics.plans import clustering as P
    from sparkanalytics.sources import models
    out = str(tmp_path / "run")
    full = sorted(map(tuple, P.kmeans_default_job(spark, sf0001, out=out).collect()))
    save = models.save_passes

    def save_once(passes, path):
        save(passes, path)
        raise InterruptedError

    monkeypatch.setattr(models, "save_passes", save_once)
    with pytest.raises(InterruptedError):
        P.kmeans_default_job(spark, sf0001, out=out, mode="overwrite")
    assert {r["iteration"] for r in models.read_history(spark, f"{out}/history").collect()} == {0}
    with pytest.raises(InterruptedError):
        P.resume_fit(P.valid_points(spark, sf0001), f"{out}/history", 3, 20)
    assert {r["iteration"] for r in models.read_history(spark, f"{out}/history").collect()} == {0, 1}
    monkeypatch.setattr(models, "save_passes", save)
    again = P.resume_fit(P.valid_points(spark, sf0001), f"{out}/history", 3, 20)
    for got, want in zip(sorted(map(tuple, again.collect())), full, strict=True):
        assert (got[:2], got[4]) == (want[:2], want[4]) and np.allclose(got[2:4], want[2:4], rtol=1e-12)


def test_run_names_of_digits_stay_apart(spark, tmp_path):
    from sparkanalytics.plans import clustering as P
    folder = tmp_path / "tables"
    spark.createDataFrame([("p", 1, "0,0"), ("p", 2, "4,4")], "source_file string, line_no bigint, line string") \
        .write.parquet(str(folder / "point_lines.parquet"))
    spark.createDataFrame([("01", 1, 0, "1,1"), ("1", 1, 0, "0,0")], "run_name string, k int, iterations int, seeds string") \
        .write.parquet(str(folder / "kmeans_runs.parquet"))
    rows = P.kmeans_fit_job(spark, str(folder), out=str(tmp_path / "out")).collect()
    assert sorted(r["run_name"] for r in rows) == ["01", "1"]


def test_a_line_is_judged_by_one_regular_expression(spark):
    parsed = with_point(spark.createDataFrame([("1,2",)], "line string"))
    plan = parsed.select("x")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_replace" not in plan


def test_nearest_of_more_centroids_than_a_byte_counts():
    centroids = [(float(i), 0.0) for i in range(300)] + [(299.0, 0.0)]
    cluster, d2 = nearest_centroids(np.array([0.0, 255.0, 256.0, 299.0]), np.zeros(4), centroids)
    assert cluster.tolist() == [0, 255, 256, 299] and not d2.any()


def test_passes_read_points_in_blocks(spark):
    packed = K._packed(points_df(spark, [(i, -i) for i in range(500)]).coalesce(1))
    x, y = (np.frombuffer(v) for v in packed.collect()[0])
    assert x.tolist() == list(range(500)) and (y == -x).all()


def test_points_are_labelled_for_all_runs_at_once(spark):
    runs = [K.Run("near", [(0.0, 0.0), (9.0, 9.0)], 0), K.Run("far", [(5.0, 5.0)], 0)]
    points = points_df(spark, [(0, 0), (9, 8)])
    K.fit_runs(points, runs)
    labelled = K.label_runs(points, runs)
    assert sorted((r["id"], r["run_name"], r["cluster"]) for r in labelled.collect()) == [
        ("p0", "far", 0), ("p0", "near", 0), ("p1", "far", 0), ("p1", "near", 1)]
    assert labelled._jdf.queryExecution().optimizedPlan().toString().count("search(") == 1


def small_tables(spark, folder):
    lines = ["0,0", "1,0", " 8 ,8", "9,8", "9,9", "no point"]
    spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string") \
        .write.parquet(f"{folder}/point_lines.parquet")
    spark.createDataFrame([("two", 2, 1, "0,0,9,9"), ("one", 1, 1, "5,5")], "run_name string, k int, iterations int, seeds string") \
        .write.parquet(f"{folder}/kmeans_runs.parquet")
    return str(folder)


def test_labels_of_requested_runs_come_from_stored_points(spark, tmp_path):
    from sparkanalytics.plans import clustering as P
    labels = P.kmeans_fit_labels(spark, small_tables(spark, tmp_path))
    assert "RLIKE" not in labels._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["run_name"], r["line_no"], r["cluster"]) for r in labels.collect()) == [
        *(("one", i, 0) for i in range(5)), *(("two", i, int(i > 1)) for i in range(5))]


def test_compared_runs_share_parsed_points(spark, tmp_path, monkeypatch):
    from sparkanalytics.plans import clustering as P
    kept, cost = [], K.total_cost
    monkeypatch.setattr(K, "total_cost", lambda points, sets: kept.append(points.storageLevel.useMemory) or cost(points, sets))
    rows = P.kmeans_run_comparison(spark, small_tables(spark, tmp_path)).collect()
    assert kept == [True] and {r["run_name"]: r["n_empty"] for r in rows} == {"one": 0, "two": 0}
