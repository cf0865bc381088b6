"""Word counts, cleaning and ranking on small lines built by the tests."""

from pyspark.sql import functions as F

from sparkanalytics.functions.text import clean_text
from sparkanalytics.operators import sketches
from sparkanalytics.operators import text as T


def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{i % 2}", i, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no long, line string")


SAMPLE = ["The cat, the CAT; I'll go.", "well-known b2b 2024 $100 x+y cat"]


def test_plain_count_keeps_case_and_punctuation(spark):
    counts = {r["word"]: r["n"] for r in T.word_count(lines_df(spark, SAMPLE)).collect()}
    assert len(counts) == 12 and set(counts.values()) == {1}
    assert {"The", "the", "cat,", "CAT;", "cat"} <= set(counts)


def test_top_words_clean_and_rank(spark):
    stop = spark.createDataFrame([("the",)], "word string")
    top = [tuple(r) for r in T.top_words(lines_df(spark, SAMPLE), stop).collect()]
    assert top == [(1, "cat", 3), (2, "ill", 1), (3, "wellknown", 1), (4, "x+y", 1)]


def test_token_delimiters_are_exactly_five(spark):
    # vertical tab, no-break space and zero-width space stay inside tokens
    line = "a\u000bb c d e​f\tg\nh\ri\fj  "
    words = sorted(r["word"] for r in T.tokenize(lines_df(spark, [line])).collect())
    assert words == ["a\u000bb", "c d", "e​f", "g", "h", "i", "j"]


def test_blank_lines_give_no_tokens(spark):
    assert T.tokenize(lines_df(spark, ["", "   ", "\t\f"])).count() == 0


def test_cleaning_deletes_digits_and_unicode_punctuation(spark):
    df = spark.createDataFrame([("Ça va? «Oui»—2024: l'été ½ $5+3=8 ©",)], "s string")
    out = df.select(clean_text(F.col("s")).alias("t")).first()["t"]
    assert out == "ça va oui lété ½ $+= ©"
    again = spark.createDataFrame([(out,)], "s string").select(clean_text(F.col("s"))).first()[0]
    assert again == out


def test_stop_entries_are_literal(spark):
    words = lines_df(spark, ["and the then and"])
    # entries with spaces, capitals and pattern syntax never match cleaned tokens
    stop = spark.createDataFrame([("and ",), ("The",), ("th.n",), ("",), ("and",), ("and",)], "word string")
    counts = {r["word"]: r["n"] for r in T.clean_word_count(words, stop).collect()}
    assert counts == {"the": 1, "then": 1}


def test_ties_ranked_by_word_and_cut(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 5)], "word string, n long")
    assert [tuple(r) for r in T.top_k(counts, 3).collect()] == [(1, "d", 5), (2, "a", 2), (3, "b", 2)]


def test_top_per_group(spark):
    counts = spark.createDataFrame([("f", "a", 1), ("f", "b", 3), ("f", "c", 3), ("g", "a", 1)],
                                   "file_name string, word string, n long")
    got = [tuple(r) for r in T.top_k_per_group(counts, "file_name", 2).orderBy("file_name", "rank").collect()]
    assert got == [("f", 1, "b", 3), ("f", 2, "c", 3), ("g", 1, "a", 1)]


def test_heavy_hitters_bounds(spark):
    words = [f"w{i}" for i in range(3000)] + ["hot"] * 400 + ["warm"] * 60
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r["word"]: r["est_n"] for r in sketches.heavy_hitters(df, "word", 0.05, 0.01).collect()}
    total = len(words)
    assert "hot" in got and abs(got["hot"] - 400) <= 0.01 * total
    assert all(w in ("hot", "warm") for w in got)


def test_drop_short_and_frequency_order(spark):
    words = spark.createDataFrame([("ab",), ("abc",), ("日本語",), ("😀😀",)], "word string")
    assert sorted(r["word"] for r in T.drop_short(words).collect()) == ["abc", "日本語"]
    counts = spark.createDataFrame([("b", 1), ("a", 1), ("c", 3)], "word string, n long")
    assert [r["word"] for r in T.by_frequency(counts).collect()] == ["c", "a", "b"]
    assert [tuple(r) for r in T.rank_words(counts).collect()] == [(1, "c", 3), (2, "a", 1), (3, "b", 1)]
