"""Text queries over ``corpus_lines (file_name, line_no, line, loaded_at)`` and
``stop_words (word)``.

Rows of ``corpus_lines`` with the same ``(file_name, line_no)`` are copies of one line
(a file ingested twice), so every count is taken over unique lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.functions.text import MIN_WORD_LENGTH, clean_text, token_count, tokens
from sparkanalytics.operators import sketches
from sparkanalytics.operators import text as T
from sparkanalytics.operators.collocations import collocations
from sparkanalytics.operators.search_index import build_index, save_index
from sparkanalytics.operators.trends import rising_words
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources.catalog import create_database
from sparkanalytics.sources.tables import read_table, unique_rows
from sparkanalytics.sources.text_files import read_kv_text, write_kv_text

TOP_K = 100
TOP_K_PER_FILE = 10


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_rows(read_table(spark, data_dir, "corpus_lines", ["file_name", "line_no", "line"]),
                       ["file_name", "line_no"])


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words", ["word"])


# --- raw tokens -------------------------------------------------------------------

RAW_WORD_COUNTS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
toks AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM lines)
SELECT word, count(*)::BIGINT AS n FROM toks WHERE word <> '' GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str, out: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Count every raw token of the corpus and write ``word<TAB>n`` text files.

    Returns the counts read back from the written folder. ``mode='overwrite'`` replaces
    a previous output, so a rerun after a failure never appends.
    """
    out = out or new_work_dir(spark, "word_count")
    counts = T.word_count(unique_lines(spark, data_dir))
    write_kv_text(counts, "word", "n", out, mode=mode)
    back = read_kv_text(spark, out)
    return back.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("n"))


LINE_TOKEN_COUNTS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines)
SELECT l.file_name, l.line_no, count(t.word)::BIGINT AS n_tokens
FROM lines l
LEFT JOIN (SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
           FROM lines) t
  ON t.file_name = l.file_name AND t.line_no = l.line_no AND t.word <> ''
GROUP BY l.file_name, l.line_no
"""


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token count of every unique corpus line (0 for empty or blank lines)."""
    lines = read_table(spark, data_dir, "corpus_lines", ["file_name", "line_no", "line"])
    # copies of a line have equal counts, so only numbers need to be shuffled
    counts = lines.select("file_name", "line_no", token_count(F.col("line")).alias("n_tokens"))
    return unique_rows(counts, ["file_name", "line_no"])


FILE_LINE_STATS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line, loaded_at FROM corpus_lines),
per_line AS (
  SELECT l.file_name, l.line_no, l.line, l.loaded_at,
         (SELECT count(*) FROM unnest(regexp_split_to_array(l.line, '[ \t\n\r\f]+')) AS u(w)
          WHERE w <> '') AS n_tokens
  FROM lines l)
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE n_tokens = 0)::BIGINT AS n_blank,
       sum(n_tokens)::BIGINT AS n_tokens, sum(length(line))::BIGINT AS n_chars,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM per_line GROUP BY file_name
"""


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: unique lines, blank lines, raw tokens, characters, load-time range.

    A partial aggregate per task folds the rows of a large file before the shuffle,
    so one file holding a big share of the lines does not load one task.
    """
    lines = read_table(spark, data_dir, "corpus_lines", ["file_name", "line_no", "line", "loaded_at"])
    per_line = lines.select("file_name", "line_no", "loaded_at", token_count(F.col("line")).alias("tokens"),
                            F.length("line").alias("chars"))
    return unique_rows(per_line, ["file_name", "line_no"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("tokens") == 0, 1)).alias("n_blank"),
        F.sum("tokens").cast("bigint").alias("n_tokens"),
        F.sum("chars").cast("bigint").alias("n_chars"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


# --- cleaned words ------------------------------------------------------------------

NORMALIZED_LINES_SQL = r"""
SELECT DISTINCT file_name, line_no, regexp_replace(lower(line), '[0-9\p{P}]+', '', 'g') AS text
FROM corpus_lines
"""


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned form of every unique line: lower-cased, digits and punctuation deleted."""
    lines = unique_lines(spark, data_dir)
    return lines.select("file_name", "line_no", clean_text(F.col("line")).alias("text"))


_CLEAN_TOKENS_CTE = r"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
toks AS (
  SELECT file_name, unnest(regexp_split_to_array(
           regexp_replace({case}(line), '[0-9\p{{P}}]+', '', 'g'), '[ \t\n\r\f]+')) AS word
  FROM lines),
kept AS (SELECT file_name, word FROM toks WHERE length(word) >= 3)
"""

CLEAN_WORD_COUNTS_SQL = "WITH " + _CLEAN_TOKENS_CTE.format(case="lower") + r"""
SELECT word, count(*)::BIGINT AS n FROM kept
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""


def clean_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned, non-stop word of at least three code points with its count."""
    return T.clean_word_count(unique_lines(spark, data_dir), stop_words(spark, data_dir))


def _top_sql(case: str, stop: bool) -> str:
    where = "WHERE word NOT IN (SELECT word FROM stop_words)" if stop else ""
    return "WITH " + _CLEAN_TOKENS_CTE.format(case=case) + f""",
counts AS (SELECT word, count(*)::BIGINT AS n FROM kept {where} GROUP BY word),
ranked AS (SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM counts)
SELECT rank, word, n FROM ranked WHERE rank <= 100
"""


TOP_WORDS_SQL = _top_sql("lower", True)
TOP_WORDS_CASE_KEPT_SQL = _top_sql("", True)
TOP_WORDS_NO_STOP_LIST_SQL = _top_sql("lower", False)

TOP_WORDS_REPORT_SQL = "WITH top AS (" + TOP_WORDS_SQL + r""")
SELECT rank::VARCHAR AS key, word || ' times: ' || n::VARCHAR AS value FROM top
"""


def _top_words(spark: SparkSession, data_dir: str, lowercase: bool = True,
               with_stop: bool = True) -> DataFrame:
    stop = stop_words(spark, data_dir) if with_stop else None
    return T.top_words(unique_lines(spark, data_dir), stop, k=TOP_K, lowercase=lowercase)


def top_words_job(spark: SparkSession, data_dir: str, out: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Rank the 100 most frequent cleaned words and write the ranked report.

    The report is one text file of ``rank<TAB>word times: n`` lines in rank order.
    A missing or unreadable stop list fails the job. Returns ``(rank, word, n)`` parsed
    back from the written report.
    """
    return parse_top_words(top_words_report(spark, data_dir, out, mode))


def parse_top_words(report: DataFrame) -> DataFrame:
    """``(rank, word, n)`` of the report rows ``(rank, 'word times: n')``."""
    word, n = (F.regexp_extract("value", r"(?s)^(.*) times: ([0-9]+)\z", i) for i in (1, 2))
    return report.select(F.col("key").cast("int").alias("rank"), word.alias("word"), n.cast("bigint").alias("n"))


def write_top_words(ranked: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """One text file of ``rank<TAB>word times: n`` lines in rank order."""
    report = T.format_top_words(ranked).withColumn("rank", F.col("key").cast("int"))
    write_kv_text(report, "key", "value", out, mode=mode, single_file=True, order_by=["rank"])


def top_words_report(spark: SparkSession, data_dir: str, out: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Write the ranked top words as one text file and return its rows ``(key, value)``,
    ``(rank, 'word times: n')``."""
    out = out or new_work_dir(spark, "top_words")
    write_top_words(_top_words(spark, data_dir), out, mode)
    return read_kv_text(spark, out)


def top_words_case_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words with lower-casing switched off: 'The' and 'the' are different words."""
    return _top_words(spark, data_dir, lowercase=False)


def top_words_no_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words when no skip list is given."""
    return _top_words(spark, data_dir, with_stop=False)


STOP_LIST_SQL = "SELECT DISTINCT word FROM stop_words"


def stop_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skip list as a set of literal entries, compared exactly."""
    return T.distinct_stop_words(stop_words(spark, data_dir))


def save_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store typed ``(word string, n bigint)`` counts as Parquet."""
    counts.select(F.col("word").cast("string"), F.col("n").cast("bigint")).write.mode(mode).parquet(path)


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def rank_saved_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the full clean word counts, then rank the top 100 from the stored table only."""
    store = store or new_work_dir(spark, "clean_counts")
    save_counts(clean_word_counts(spark, data_dir), store)
    return T.top_k(load_counts(spark, store), TOP_K)


TOP_WORDS_PER_FILE_SQL = "WITH " + _CLEAN_TOKENS_CTE.format(case="lower") + r""",
counts AS (SELECT file_name, word, count(*)::BIGINT AS n FROM kept
           WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY file_name, word),
ranked AS (SELECT file_name,
                  (row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word))::INTEGER AS rank,
                  word, n FROM counts)
SELECT file_name, rank, word, n FROM ranked WHERE rank <= 10
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, its 10 most frequent cleaned, non-stop words, ranked 1..10."""
    words = T.remove_stopwords(T.clean_tokens(unique_lines(spark, data_dir), keep=("file_name",)),
                               stop_words(spark, data_dir))
    return T.top_k_per_group(T.count_words(words, by=("file_name",)), "file_name", TOP_K_PER_FILE)


DOCUMENT_FREQUENCY_SQL = "WITH " + _CLEAN_TOKENS_CTE.format(case="lower") + r"""
SELECT word, count(DISTINCT file_name)::BIGINT AS n_files, count(*)::BIGINT AS n FROM kept
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned word: the number of files it occurs in and its total count."""
    words = T.remove_stopwords(T.clean_tokens(unique_lines(spark, data_dir), keep=("file_name",)),
                               stop_words(spark, data_dir))
    per_file = T.count_words(words, by=("file_name",))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("n").cast("bigint").alias("n"))


STOP_WORD_HITS_SQL = "WITH " + _CLEAN_TOKENS_CTE.format(case="lower") + r""",
entries AS (SELECT DISTINCT word FROM stop_words)
SELECT e.word, count(k.word)::BIGINT AS hits
FROM entries e LEFT JOIN kept k ON k.word = e.word
GROUP BY e.word
"""


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cleaned tokens (of at least 3 code points) each stop entry removes."""
    stop = stop_words(spark, data_dir)
    hits = T.count_words(T.keep_stopwords(T.clean_tokens(unique_lines(spark, data_dir)), stop))
    entries = T.distinct_stop_words(stop)
    return (entries.join(hits, "word", "left")
            .select("word", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("hits")))


# --- approximate -----------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the distinct raw tokens and distinct clean words.

    Repeated lines cannot change a distinct count, so the corpus is scanned without
    de-duplication; both sketches are built in one aggregation with partial merging.
    """
    lines = read_table(spark, data_dir, "corpus_lines", ["line"])
    forms = F.array(*[F.struct(F.lit(clean).alias("clean"), text.alias("text"))
                      for clean, text in ((False, F.col("line")), (True, clean_text(F.col("line"))))])
    words = lines.select(F.explode(forms).alias("f")).select("f.clean", F.explode(tokens(F.col("f.text"))).alias("word"))
    stop = T.distinct_stop_words(stop_words(spark, data_dir)).select("word", F.lit(True).alias("stop"))
    kept = F.col("clean") & F.col("stop").isNull() & (F.length("word") >= MIN_WORD_LENGTH)
    return words.join(stop, "word", "left").agg(
        F.approx_count_distinct(F.when(~F.col("clean"), F.col("word")), rsd).cast("double").alias("raw_words"),
        F.approx_count_distinct(F.when(kept, F.col("word")), rsd).cast("double").alias("clean_words"))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.002,
                     error: float = 0.0005) -> DataFrame:
    """Heavy-hitter clean words with approximate counts from a mergeable sketch.

    Every word with at least ``support`` of all clean words is reported with a count
    within ``error`` of all clean words.
    """
    words = T.remove_stopwords(T.clean_tokens(unique_lines(spark, data_dir)),
                               stop_words(spark, data_dir))
    return sketches.heavy_hitters(words, "word", support=support, error=error)


# --- beyond counts ---------------------------------------------------------------

WORD_COLLOCATIONS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
words AS (SELECT list_filter(regexp_split_to_array(regexp_replace(lower(line), '[0-9\p{P}]+', '', 'g'), '[ \t\n\r\f]+'),
                             lambda w: w <> '') AS ws FROM lines),
pairs AS (SELECT unnest(list_zip(ws[:-2], ws[2:])) AS p FROM words WHERE len(ws) > 1),
counts AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM pairs
           WHERE length(p[1]) >= 3 AND length(p[2]) >= 3
             AND p[1] NOT IN (SELECT word FROM stop_words) AND p[2] NOT IN (SELECT word FROM stop_words)
           GROUP BY ALL)
SELECT first_word, second_word, n::BIGINT AS n,
       ln(n * (sum(n) OVER ())::DOUBLE / ((sum(n) OVER (PARTITION BY first_word))::DOUBLE
                                          * (sum(n) OVER (PARTITION BY second_word))::DOUBLE)) AS association
FROM counts
"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words with its count and association."""
    return collocations(unique_lines(spark, data_dir), stop_words(spark, data_dir))


SEARCH_INDEX_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
toks AS (SELECT file_name, line_no, unnest(regexp_split_to_array(
           regexp_replace(lower(line), '[0-9\p{P}]+', '', 'g'), '[ \t\n\r\f]+')) AS word FROM lines),
postings AS (SELECT word, file_name, count(*) AS n, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line
             FROM toks WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words) GROUP BY word, file_name)
SELECT word, file_name, n::BIGINT AS n, n_lines::BIGINT AS n_lines, first_line,
       n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight
FROM postings
"""


def search_index_job(spark: SparkSession, data_dir: str, table: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Index the corpus by word and store the index as the catalog table ``table`` (by default a new one).

    Returns the stored table; ``operators.search_index.look_up`` finds a word in it.
    """
    if table is None:
        database = f"search_{uuid.uuid4().hex[:10]}"
        create_database(spark, database, new_work_dir(spark, database))
        table = f"{database}.words"
    index = build_index(unique_lines(spark, data_dir), stop_words(spark, data_dir))
    save_index(index, table, int(spark.conf.get("spark.sql.shuffle.partitions")), mode)
    return spark.table(table)


WORD_TRENDS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line, loaded_at FROM corpus_lines WHERE loaded_at IS NOT NULL),
toks AS (SELECT date_trunc('month', loaded_at)::DATE AS month, unnest(regexp_split_to_array(
           regexp_replace(lower(line), '[0-9\p{P}]+', '', 'g'), '[ \t\n\r\f]+')) AS word FROM lines),
counts AS (SELECT month, word, count(*) AS n FROM toks
           WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
totals AS (SELECT month, sum(n) AS t FROM counts GROUP BY month),
months AS (SELECT month, t, lag(month) OVER (ORDER BY month) AS before, lag(t) OVER (ORDER BY month) AS t_before FROM totals),
gains AS (SELECT c.month, c.word, c.n, coalesce(b.n, 0) AS n_before, t, t_before,
                 c.n::HUGEINT * t_before - coalesce(b.n, 0)::HUGEINT * t AS gain
          FROM counts c JOIN months m ON m.month = c.month AND m.before IS NOT NULL
          LEFT JOIN counts b ON b.month = m.before AND b.word = c.word),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY month ORDER BY gain DESC, word))::INTEGER AS rank
           FROM gains WHERE gain > 0)
SELECT month, rank, word, n::BIGINT AS n, n_before::BIGINT AS n_before,
       gain::DOUBLE / (t::DOUBLE * t_before::DOUBLE) AS rise
FROM ranked WHERE rank <= 100
"""


def word_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 words whose share of each UTC month's newly loaded text grew most."""
    lines = unique_rows(read_table(spark, data_dir, "corpus_lines", ["file_name", "line_no", "line", "loaded_at"]).where(
        "loaded_at IS NOT NULL"), ["file_name", "line_no"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    dated = lines.select("line", F.trunc(day, "month").alias("month"))
    return rising_words(T.remove_stopwords(T.clean_tokens(dated, keep=("month",)), stop_words(spark, data_dir)).select(
        "month", "word"), TOP_K)
