"""Queries whose result has no exact SQL form, checked against brute-force versions."""

import os

import numpy as np
import pytest

from sparkanalytics.plans import clustering as K
from sparkanalytics.plans import graph as G
from sparkanalytics.plans import tables as TB
from sparkanalytics.plans import text as TX


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_five_percent(spark, sf01):
    est = TX.approx_distinct_words(spark, sf01).first()
    raw = TX.word_count_job(spark, sf01).count()
    clean = TX.clean_word_counts(spark, sf01).count()
    assert abs(est["raw_words"] - raw) <= 0.05 * raw
    assert abs(est["clean_words"] - clean) <= 0.05 * clean


def test_approx_top_words_bounds(spark, sf01):
    exact = {r["word"]: r["n"] for r in TX.clean_word_counts(spark, sf01).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_n"] for r in TX.approx_top_words(spark, sf01).collect()}
    assert all(w in got for w, n in exact.items() if n >= 0.002 * total)
    assert all(exact[w] >= 0.001 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * total for w in got)


def test_similar_pairs_against_exact_jaccard(spark, sf01):
    exact = {(r["person_a"], r["person_b"]): r["jaccard"] for r in G.friend_jaccard(spark, sf01).collect()}
    got = {(r["person_a"], r["person_b"]): r["jaccard"] for r in G.approx_friend_similarity(spark, sf01).collect()}
    assert sum(j >= 0.5 for j in exact.values()) * 0.8 <= len(got)
    assert all(exact[p] >= 0.5 and abs(got[p] - exact[p]) < 1e-12 for p in got)


def numpy_fit(pts, seeds, passes, until_converged=False, max_passes=100):
    cents, prev_lab, hist = np.asarray(seeds, float), None, []
    p = 0
    while True:
        d2 = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        lab = d2.argmin(axis=1)
        new = cents.copy()
        for j in range(len(cents)):
            m = lab == j
            if m.any():
                new[j] = pts[m].mean(axis=0)
        hist.append((p, new.copy(), np.bincount(lab, minlength=len(cents))))
        if until_converged:
            if (p >= 1 and prev_lab is not None and (lab == prev_lab).all()) or p >= max_passes:
                return hist
        elif p >= passes:
            return hist
        prev_lab, cents, p = lab, new, p + 1


def run_inputs(spark, data_dir):
    pts = np.array([(r["x"], r["y"]) for r in K.valid_points(spark, data_dir).collect()])
    seeds = {}
    for r in K.kmeans_run_seeds(spark, data_dir).orderBy("run_name", "cluster").collect():
        seeds.setdefault(r["run_name"], ([], r["iterations"]))[0].append((r["x"], r["y"]))
    return pts, seeds


def test_fit_job_and_comparison_match_numpy(spark, sf0001):
    pts, seeds = run_inputs(spark, sf0001)
    hist = K.kmeans_fit_job(spark, sf0001).collect()
    comparison = {r["run_name"]: r for r in K.kmeans_run_comparison(spark, sf0001).collect()}
    for name, (s, iters) in seeds.items():
        expected = numpy_fit(pts, s, iters)
        got = sorted((r["iteration"], r["cluster"], r["cx"], r["cy"], r["n"]) for r in hist if r["run_name"] == name)
        assert len(got) == len(expected) * len(s)
        for it, cents, sizes in expected:
            for c in range(len(s)):
                row = got[it * len(s) + c]
                assert row[:2] == (it, c) and row[4] == sizes[c]
                assert np.allclose(row[2:4], cents[c], rtol=1e-9, atol=1e-9)
        final = expected[-1][1]
        cost = ((pts[:, None, :] - final[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert comparison[name]["final_cost"] == pytest.approx(cost, rel=1e-9)
        assert comparison[name]["n_empty"] == int((expected[-1][2] == 0).sum())


def test_until_converged_matches_numpy(spark, sf0001):
    pts, seeds = run_inputs(spark, sf0001)
    got = K.kmeans_until_converged(spark, sf0001).collect()
    for name, (s, _) in seeds.items():
        expected = numpy_fit(pts, s, 0, until_converged=True)
        rows = sorted((r["cluster"], r["cx"], r["cy"], r["n"], r["passes"]) for r in got if r["run_name"] == name)
        p, cents, sizes = expected[-1]
        assert {r[4] for r in rows} == {p}
        for c, row in enumerate(rows):
            assert row[3] == sizes[c] and np.allclose(row[1:3], cents[c], rtol=1e-9, atol=1e-9)


def test_table_lifecycle_script(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "student_rows.parquet")).count()
    rows = [tuple(r) for r in TB.table_lifecycle(spark, sf0001).orderBy("step").collect()]
    assert rows == [(1, "create", True, 0), (2, "create", False, 0), (3, "load", True, n),
                    (4, "drop", True, None), (5, "drop", False, None)]
