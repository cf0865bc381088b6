"""Streams over files that arrive in two steps, with a restart in between."""

from sparkanalytics.operators import graph as G
from sparkanalytics.operators import text as T
from sparkanalytics.operators import cells as C
from sparkanalytics.sources import catalog, keyed_store
from sparkanalytics.streaming import graph as SG
from sparkanalytics.streaming import tables as STB
from sparkanalytics.streaming import text as ST

LINE_SCHEMA = "file_name string, line_no long, line string"


def stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(path))


def arrive(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def test_word_count_survives_restart_and_late_copies(spark, tmp_path):
    first = [("a", 1, "x y x"), ("a", 2, "y z")]
    second = [("a", 1, "x y x"), ("b", 1, "z z Z")]  # the first row is a late copy
    src, ck, out = tmp_path / "src", str(tmp_path / "ck"), str(tmp_path / "out")
    arrive(spark, first, LINE_SCHEMA, src)
    ST.run_word_count(stream(spark, src, LINE_SCHEMA), ck, out)
    arrive(spark, second, LINE_SCHEMA, src)
    got = {r["word"]: r["n"] for r in ST.run_word_count(stream(spark, src, LINE_SCHEMA), ck, out).collect()}
    batch = spark.createDataFrame(first + second, LINE_SCHEMA).distinct()
    assert got == {r["word"]: r["n"] for r in T.word_count(batch).collect()}
    assert got == {"x": 2, "y": 2, "z": 3, "Z": 1}


def test_common_friends_stream_equals_batch(spark, tmp_path):
    schema = "source_file string, line_no long, line string"
    first = [("l1", 1, "1, 5 6"), ("l1", 2, "2, 5"), ("l1", 3, "700")]
    second = [("l2", 1, "2, 6 5"), ("l2", 2, "3, 5 6"), ("l1", 1, "1, 5 6")]
    src, ck, out = tmp_path / "src", str(tmp_path / "ck"), str(tmp_path / "out")
    arrive(spark, first, schema, src)
    SG.run_common_friends(stream(spark, src, schema), ck, out)
    arrive(spark, second, schema, src)
    got = {(r["person_a"], r["person_b"]): list(r["friends"])
           for r in SG.run_common_friends(stream(spark, src, schema), ck, out).collect()}
    batch = G.common_friends(G.to_edges(spark.createDataFrame(first + second, schema)))
    assert got == {(r["person_a"], r["person_b"]): list(r["friends"]) for r in batch.collect()}
    assert [r["line"] for r in SG.current_quarantine(spark, out).collect()] == ["700"]


def test_changes_out_of_order_and_redelivered(spark, tmp_path):
    schema = "seq long, op string, row_key string, family string, qualifier string, value string"
    snap = spark.createDataFrame([("1", "a", "k", "old")], "row_key string, family string, qualifier string, value string")
    first = [(5, "put", "1", "a", "k", "v5"), (3, "delete", "2", None, None, None)]
    second = [(4, "put", "1", "a", "k", "v4"), (5, "put", "1", "a", "k", "v5"), (6, "PUT", "1", "a", "k", "bad")]
    src, ck, out = tmp_path / "src", str(tmp_path / "ck"), str(tmp_path / "out")
    catalog.create_database(spark, "streamed_changes", str(tmp_path / "database"))
    keyed_store.create_store(spark, "streamed_changes.rows", ["a"], str(tmp_path / "rows"))
    keyed_store.load_rows(spark, "streamed_changes.rows", C.cells_to_table(snap, ["a"]))
    arrive(spark, first, schema, src)
    STB.run_apply_changes(stream(spark, src, schema), "streamed_changes.rows", ck, out)
    arrive(spark, second, schema, src)
    got = [tuple(r) for r in STB.run_apply_changes(stream(spark, src, schema), "streamed_changes.rows", ck, out).collect()]
    expected = C.apply_changes(snap, C.valid_changes(spark.createDataFrame(first + second, schema), ["a"]))
    assert got == [tuple(r) for r in expected.collect()] == [("1", "a", "k", "v5")]
    assert [r["reason"] for r in STB.current_quarantine(spark, out).collect()] == ["bad_op"]


def test_compacted_counts_equal_uncompacted(spark, tmp_path):
    src, ck, out = tmp_path / "src", str(tmp_path / "ck"), str(tmp_path / "out")
    for i in range(4):
        arrive(spark, [("f", i, f"w{i} common common")], LINE_SCHEMA, src)
    before = {r["word"]: r["n"] for r in ST.run_word_count(stream(spark, src, LINE_SCHEMA), ck, out).collect()}
    through = ST.compact_counts(spark, out)
    assert through is not None and through >= 1
    assert ST.compact_counts(spark, out) == through
    assert {r["word"]: r["n"] for r in ST.current_counts(spark, out).collect()} == before
    arrive(spark, [("g", 1, "common w9")], LINE_SCHEMA, src)
    after = {r["word"]: r["n"] for r in ST.run_word_count(stream(spark, src, LINE_SCHEMA), ck, out).collect()}
    assert after == {**before, "common": before["common"] + 1, "w9": 1}
    ST.compact_counts(spark, out)
    assert {r["word"]: r["n"] for r in ST.current_counts(spark, out).collect()} == after
