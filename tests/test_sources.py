"""Readers and writers round-trip their data exactly."""

import pytest
from pyspark.sql import functions as F

from sparkanalytics.functions.text import clean_text, normalize
from sparkanalytics.operators import clustering as K
from sparkanalytics.plans.text import load_counts, save_counts
from sparkanalytics.sources import files, models
from sparkanalytics.sources.text_files import read_kv_text, write_kv_text


def test_adjacency_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("100, 200 300\n200, 100\n")
    (tmp_path / "b.txt").write_text("300,100  200\t")
    edges = {tuple(r) for r in files.read_adjacency(spark, [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")]).collect()}
    assert edges == {("100", "200"), ("100", "300"), ("200", "100"), ("300", "100"), ("300", "200")}
    (tmp_path / "bad.txt").write_text("700,\n")
    with pytest.raises(ValueError):
        files.read_adjacency(spark, str(tmp_path / "bad.txt"))
    assert files.read_adjacency(spark, str(tmp_path / "bad.txt"), on_error="drop").count() == 0


def test_points_and_stop_files(spark, tmp_path):
    (tmp_path / "p.txt").write_text("1,2\n 3 , 4.5\n")
    pts = sorted((r["x"], r["y"]) for r in files.read_points(spark, str(tmp_path / "p.txt")).collect())
    assert pts == [(1.0, 2.0), (3.0, 4.5)]
    (tmp_path / "q.txt").write_text("1,2\nNaN,3\n")
    with pytest.raises(ValueError):
        files.read_points(spark, str(tmp_path / "q.txt"))
    (tmp_path / "stop.txt").write_text("the\nand \nThe\nthe\n\\.")
    assert {r["word"] for r in files.read_stopwords(spark, str(tmp_path / "stop.txt")).collect()} == \
        {"the", "and ", "The", "\\."}
    with pytest.raises(Exception):
        files.read_stopwords(spark, str(tmp_path / "missing.txt")).collect()


def test_kv_text_and_counts_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a\u000bb", 3), ("c", 10)], "word string, n long")
    write_kv_text(df, "word", "n", str(tmp_path / "kv"))
    back = {r["key"]: r["value"] for r in read_kv_text(spark, str(tmp_path / "kv")).collect()}
    assert back == {"a\u000bb": "3", "c": "10"}
    with pytest.raises(Exception):
        write_kv_text(df, "word", "n", str(tmp_path / "kv"))
    write_kv_text(df, "word", "n", str(tmp_path / "kv"), mode="overwrite", single_file=True, order_by=["word"])
    assert len(list((tmp_path / "kv").glob("part-*"))) == 1
    save_counts(df, str(tmp_path / "counts"))
    assert sorted(map(tuple, load_counts(spark, str(tmp_path / "counts")).collect())) == [("a\u000bb", 3), ("c", 10)]


def test_history_and_labels_round_trip(spark, tmp_path):
    pts = spark.createDataFrame([(0.0, 0.0, "0,0"), (10.0, 0.0, "10,0"), (11.0, 0.0, "11,0")],
                                "x double, y double, line string")
    run = K.fit_runs(pts, [K.Run("r", [(float(i), 0.0) for i in range(12)], 2)])[0]
    models.save_history(K.history_frame(spark, [run]), str(tmp_path / "h"))
    back = sorted(tuple(r) for r in models.read_history(spark, str(tmp_path / "h")).collect())
    assert back == sorted(run.history)
    last = files.read_centroids(spark, str(tmp_path / "h")).orderBy("cluster").collect()
    assert [r["cluster"] for r in last] == list(range(12))
    labelled = K.assign(pts, K.final_centroids(run))
    models.write_labels(labelled, str(tmp_path / "labels"))
    got = sorted(tuple(r) for r in models.read_labelled_points(spark, str(tmp_path / "labels")).collect())
    assert got == sorted((r["cluster"], r["x"], r["y"]) for r in labelled.collect())
    rows = K.format_labels(labelled).collect()
    assert {r["value"] for r in rows} == {"0,0", "10,0", "11,0"}


def test_normalize_steps_compose_to_clean_text(spark):
    df = spark.createDataFrame([("B2B, I'll — Ünïcode 42!",)], "s string")
    row = df.select(normalize(F.col("s")).alias("a"), clean_text(F.col("s")).alias("b"),
                    normalize(F.col("s"), strip_digits=False).alias("c")).first()
    assert row["a"] == row["b"] == "bb ill  ünïcode "
    assert row["c"] == "b2b ill  ünïcode 42"
