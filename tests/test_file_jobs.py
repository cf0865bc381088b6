"""Jobs from text files to written reports, and reports of the table jobs on disk."""

import datetime

import pytest

from sparkanalytics.operators import cells as C
from sparkanalytics.plans import clustering as K
from sparkanalytics.plans import files as J
from sparkanalytics.plans import tables as TB
from sparkanalytics.plans import text as TX


def lines_of(path):
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text(encoding="utf-8").splitlines()]


def test_word_jobs(spark, tmp_path):
    (tmp_path / "a.txt").write_text("The cat, the dog\n\nox 7 cat", encoding="utf-8")
    (tmp_path / "stop").write_text("dog\n", encoding="utf-8")
    text = str(tmp_path / "a.txt")
    J.count_words(spark, text, str(tmp_path / "counts"))
    assert sorted(lines_of(tmp_path / "counts")) == ["7\t1", "The\t1", "cat\t1", "cat,\t1", "dog\t1", "ox\t1", "the\t1"]
    J.top_words(spark, [text], str(tmp_path / "top"), stop_list=str(tmp_path / "stop"), min_length=2)
    assert lines_of(tmp_path / "top") == ["1\tcat times: 2", "2\tthe times: 2", "3\tox times: 1"]
    J.top_words(spark, text, str(tmp_path / "top"), k=2, lowercase=False, mode="overwrite")
    assert lines_of(tmp_path / "top") == ["1\tcat times: 2", "2\tThe times: 1"]


def test_friend_and_point_jobs(spark, tmp_path):
    (tmp_path / "friends").write_text("1, 7 8 9\n2, 8 9\n", encoding="utf-8")
    J.common_friends(spark, str(tmp_path / "friends"), str(tmp_path / "common"))
    assert lines_of(tmp_path / "common") == ["[1,2]\t[8,9]"]
    (tmp_path / "points").write_text("0,0\n1,1\n9,9\n", encoding="utf-8")
    J.label_points(spark, str(tmp_path / "points"), str(tmp_path / "labels"), seeds=[(0, 0), (8, 8)], iterations=1)
    assert sorted(lines_of(tmp_path / "labels")) == ["0\t0,0", "0\t1,1", "1\t9,9"]


def test_table_jobs_write_their_reports(spark, sf0001, tmp_path):
    rows = TX.top_words_report(spark, sf0001, out=str(tmp_path / "top")).collect()
    written = lines_of(tmp_path / "top")
    assert written == [f"{r['key']}\t{r['value']}" for r in sorted(rows, key=lambda r: int(r["key"]))]
    assert len(list((tmp_path / "top").glob("part-*"))) == 1
    labels = K.kmeans_labels(spark, sf0001, out=str(tmp_path / "labels")).collect()
    assert sorted(lines_of(tmp_path / "labels")) == sorted(f"{r['cluster']}\t{r['line']}" for r in labels)


def test_results_do_not_depend_on_the_time_zone(spark, sf0001):
    def results():
        last = TB.row_change_activity(spark, sf0001).selectExpr("row_key", "unix_micros(last_written_at)")
        return [sorted(map(tuple, df.collect())) for df in (
            last, TB.change_log_daily(spark, sf0001), TB.table_snapshot_as_of(spark, sf0001))]

    expected = results()
    assert isinstance(expected[1][0][0], datetime.date)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cells_of_unlisted_families_are_not_lost_silently(spark):
    cells = spark.createDataFrame([("1", "home", "City", "x")], "row_key string, family string, qualifier string, value string")
    assert C.cells_to_table(cells, ["home"]).first()["home"] == {"City": "x"}
    with pytest.raises(Exception, match="unlisted family: home"):
        C.cells_to_table(cells, ["courses"]).collect()
