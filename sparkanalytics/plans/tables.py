"""Keyed-table queries over ``student_rows (row_key, description, courses, home)`` and the
change log ``cell_changes (seq, op, row_key, family, qualifier, value, written_at)``.

The family ``contact`` is not in the snapshot; it is added (empty) before changes
apply, so puts to it are valid. Rows with the same seq are redelivered copies.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkanalytics.operators import cells as C
from sparkanalytics.operators.cell_history import cell_versions
from sparkanalytics.operators.scores import rank_students, summarize_courses
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources import catalog
from sparkanalytics.sources import keyed_store as store
from sparkanalytics.sources.tables import read_table

SNAPSHOT_FAMILIES = ("description", "courses", "home")
ADDED_FAMILY = "contact"
FAMILIES = SNAPSHOT_FAMILIES + (ADDED_FAMILY,)
# The moment at which table_snapshot_as_of reconstructs the table.
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_rows", ["row_key", *SNAPSHOT_FAMILIES])


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_changes")


def snapshot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.scan_cells(snapshot(spark, data_dir), SNAPSHOT_FAMILIES)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_changes(changes(spark, data_dir), FAMILIES)


def new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.apply_changes(snapshot_cells(spark, data_dir), valid(spark, data_dir))


# --- DuckDB statements -----------------------------------------------------------------

_CELLS_CTE = """
cells AS (
  SELECT row_key, 'description' AS family, unnest(map_keys(description)) AS qualifier,
         unnest(map_values(description)) AS value FROM student_rows
  UNION ALL
  SELECT row_key, 'courses', unnest(map_keys(courses)), unnest(map_values(courses)) FROM student_rows
  UNION ALL
  SELECT row_key, 'home', unnest(map_keys(home)), unnest(map_values(home)) FROM student_rows)
"""

_VALID_CTE = """
ch AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value, written_at FROM cell_changes),
valid AS (SELECT * FROM ch
          WHERE (op = 'put' AND family IN ('description', 'courses', 'home', 'contact')
                 AND qualifier IS NOT NULL AND value IS NOT NULL)
             OR op = 'delete')
"""


def _apply_sql(source: str = "valid") -> str:
    return f"""
puts AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
         FROM {source} WHERE op = 'put' GROUP BY row_key, family, qualifier),
dels AS (SELECT row_key, max(seq) AS dseq FROM {source} WHERE op = 'delete' GROUP BY row_key),
merged AS (
  SELECT coalesce(p.row_key, c.row_key) AS row_key, coalesce(p.family, c.family) AS family,
         coalesce(p.qualifier, c.qualifier) AS qualifier, c.value AS old_value,
         c.row_key IS NOT NULL AS in_old, p.value AS put_value, p.seq AS put_seq
  FROM cells c FULL OUTER JOIN puts p
    ON c.row_key = p.row_key AND c.family = p.family AND c.qualifier = p.qualifier),
applied AS (
  SELECT m.row_key, m.family, m.qualifier,
         CASE WHEN m.put_seq IS NOT NULL AND (d.dseq IS NULL OR m.put_seq > d.dseq) THEN m.put_value
              ELSE m.old_value END AS value,
         (m.put_seq IS NOT NULL AND (d.dseq IS NULL OR m.put_seq > d.dseq)) OR (d.dseq IS NULL AND m.in_old) AS kept
  FROM merged m LEFT JOIN dels d ON d.row_key = m.row_key)
"""


_APPLIED = "WITH " + _CELLS_CTE + "," + _VALID_CTE + "," + _apply_sql()

TABLE_SCAN_SQL = "WITH " + _CELLS_CTE + "SELECT row_key, family, qualifier, value FROM cells"

TABLE_APPLY_CHANGES_SQL = _APPLIED + "SELECT row_key, family, qualifier, value FROM applied WHERE kept"

CHANGE_QUARANTINE_SQL = """
WITH ch AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value FROM cell_changes),
r AS (SELECT *, CASE
        WHEN op IS NULL OR op NOT IN ('put', 'delete') THEN 'bad_op'
        WHEN op = 'put' AND (family IS NULL OR family NOT IN ('description', 'courses', 'home', 'contact'))
          THEN 'unknown_family'
        WHEN op = 'put' AND qualifier IS NULL THEN 'missing_qualifier'
        WHEN op = 'put' AND value IS NULL THEN 'missing_value' END AS reason FROM ch)
SELECT seq, op, row_key, family, qualifier, reason FROM r WHERE reason IS NOT NULL
"""

TABLE_PUT_SQL = "WITH " + _CELLS_CTE + "," + _VALID_CTE + """,
puts AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value
         FROM valid WHERE op = 'put' GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, value FROM puts
UNION ALL
SELECT c.row_key, c.family, c.qualifier, c.value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = c.row_key AND p.family = c.family
                  AND p.qualifier = c.qualifier)
"""

TABLE_DELETE_SQL = "WITH " + _CELLS_CTE + "," + _VALID_CTE + """
SELECT row_key, family, qualifier, value FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.op = 'delete' AND v.row_key = c.row_key)
"""

TABLE_GET_FAMILY_SQL = """
WITH keys AS (SELECT DISTINCT row_key FROM cell_changes)
SELECT s.row_key, unnest(map_keys(s.home)) AS qualifier, unnest(map_values(s.home)) AS value
FROM student_rows s WHERE s.row_key IN (SELECT row_key FROM keys)
"""

TABLE_ADD_FAMILY_SQL = """
SELECT row_key, 'description' AS family, coalesce(cardinality(description), 0)::BIGINT AS n_cells FROM student_rows
UNION ALL SELECT row_key, 'courses', coalesce(cardinality(courses), 0)::BIGINT FROM student_rows
UNION ALL SELECT row_key, 'home', coalesce(cardinality(home), 0)::BIGINT FROM student_rows
UNION ALL SELECT row_key, 'contact', 0::BIGINT FROM student_rows
"""

CHANGE_COMPACTION_SQL = "WITH " + _VALID_CTE + """,
dels AS (SELECT row_key, max(seq) AS dseq FROM valid WHERE op = 'delete' GROUP BY row_key),
last_puts AS (SELECT row_key, family, qualifier, max(seq) AS seq FROM valid WHERE op = 'put'
              GROUP BY row_key, family, qualifier)
SELECT v.seq, v.op, v.row_key, v.family, v.qualifier, v.value FROM valid v
JOIN dels d ON v.op = 'delete' AND v.row_key = d.row_key AND v.seq = d.dseq
UNION ALL
SELECT v.seq, v.op, v.row_key, v.family, v.qualifier, v.value FROM valid v
JOIN last_puts p ON v.op = 'put' AND v.seq = p.seq
LEFT JOIN dels d ON d.row_key = v.row_key
WHERE d.dseq IS NULL OR v.seq > d.dseq
"""

TABLE_SNAPSHOT_AS_OF_SQL = "WITH " + _CELLS_CTE + "," + _VALID_CTE + """,
before AS (SELECT * FROM valid WHERE written_at < TIMESTAMP '2026-04-01 00:00:00'),""" + \
    _apply_sql("before") + "SELECT row_key, family, qualifier, value FROM applied WHERE kept"

TABLE_DIFF_SQL = _APPLIED + """,
new AS (SELECT row_key, family, qualifier, value FROM applied WHERE kept)
SELECT coalesce(o.row_key, n.row_key) AS row_key, coalesce(o.family, n.family) AS family,
       coalesce(o.qualifier, n.qualifier) AS qualifier, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.row_key IS NULL THEN 'added' WHEN n.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cells o FULL OUTER JOIN new n
  ON o.row_key = n.row_key AND o.family = n.family AND o.qualifier = n.qualifier
WHERE o.row_key IS NULL OR n.row_key IS NULL OR o.value IS DISTINCT FROM n.value
"""

FAMILY_QUALIFIER_STATS_SQL = _APPLIED + """
SELECT family, qualifier, count(*)::BIGINT AS n_cells,
       count(*) FILTER (WHERE value = '')::BIGINT AS n_empty, max(length(value))::INTEGER AS max_len
FROM applied WHERE kept GROUP BY family, qualifier
"""

TABLE_FROM_CELLS_SQL = _APPLIED + """,
new AS (SELECT * FROM applied WHERE kept)
SELECT row_key,
       map_from_entries(list({'k': qualifier, 'v': value}) FILTER (WHERE family = 'description')) AS description,
       map_from_entries(list({'k': qualifier, 'v': value}) FILTER (WHERE family = 'courses')) AS courses,
       map_from_entries(list({'k': qualifier, 'v': value}) FILTER (WHERE family = 'home')) AS home,
       map_from_entries(list({'k': qualifier, 'v': value}) FILTER (WHERE family = 'contact')) AS contact
FROM new GROUP BY row_key
"""

ROW_CHANGE_ACTIVITY_SQL = "WITH " + _VALID_CTE + """
SELECT row_key, count(*) FILTER (WHERE op = 'put')::BIGINT AS n_puts,
       count(*) FILTER (WHERE op = 'delete')::BIGINT AS n_deletes,
       min(seq) AS first_seq, max(seq) AS last_seq, max(written_at) AS last_written_at
FROM valid GROUP BY row_key
"""


# --- queries -----------------------------------------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the snapshot, ordered by row key, family and qualifier (byte order)."""
    return snapshot_cells(spark, data_dir).orderBy("row_key", "family", "qualifier")


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid changes with the first rule each breaks."""
    return C.invalid_changes(changes(spark, data_dir), FAMILIES)


def table_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with every valid put applied, last write per cell winning."""
    return C.put_cells(snapshot_cells(spark, data_dir), valid(spark, data_dir))


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot without the rows named by a valid delete."""
    return C.delete_rows(snapshot_cells(spark, data_dir), valid(spark, data_dir))


def table_get_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-family cells of every snapshot row that the change log names."""
    keys = changes(spark, data_dir).select("row_key")
    return C.get_family(snapshot(spark, data_dir), keys, "home")


def table_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells after applying all valid puts and row deletes in seq order."""
    return new_cells(spark, data_dir)


def change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest change set with the same effect on any older snapshot."""
    return C.compact_changes(valid(spark, data_dir))


def table_snapshot_as_of(spark: SparkSession, data_dir: str, moment: datetime = AS_OF) -> DataFrame:
    """The table as it stood at ``moment``: only changes written strictly before it count."""
    before = valid(spark, data_dir).where(F.col("written_at") < F.lit(moment))
    return C.apply_changes(snapshot_cells(spark, data_dir), before)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells the change batch added, removed or changed, with old and new values."""
    return C.diff_cells(snapshot_cells(spark, data_dir), new_cells(spark, data_dir))


def family_qualifier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the new snapshot per family and qualifier."""
    return C.qualifier_stats(new_cells(spark, data_dir))


def table_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new snapshot as a wide table, one map column per family."""
    return C.cells_to_table(new_cells(spark, data_dir), FAMILIES)


def row_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key: valid puts and deletes, seq range and last write time."""
    return C.row_activity(valid(spark, data_dir))


def _fresh_database(spark: SparkSession, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    catalog.create_database(spark, name, new_work_dir(spark, name))
    return name


def table_add_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot, add the empty family ``contact`` (twice, harmlessly) and count
    every row's cells per family from the altered stored table."""
    db = _fresh_database(spark, "students")
    name = f"{db}.students"
    catalog.create_table(spark, name, SNAPSHOT_FAMILIES)
    catalog.load_table(spark, name, snapshot(spark, data_dir))
    catalog.add_family(spark, name, ADDED_FAMILY)
    catalog.add_family(spark, name, ADDED_FAMILY)
    return C.family_sizes(spark.table(name), FAMILIES)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, create again, load, drop and drop again a copy of the student table."""
    db = _fresh_database(spark, "lifecycle")
    name = f"{db}.students_copy"
    steps = []
    r = catalog.create_table(spark, name, SNAPSHOT_FAMILIES)
    steps.append((1, "create", r, spark.table(name).count()))
    r = catalog.create_table(spark, name, SNAPSHOT_FAMILIES)
    steps.append((2, "create", r, spark.table(name).count()))
    r = catalog.load_table(spark, name, snapshot(spark, data_dir))
    steps.append((3, "load", r, spark.table(name).count()))
    r = catalog.drop_table(spark, name)
    steps.append((4, "drop", r, None))
    r = catalog.drop_table(spark, name)
    steps.append((5, "drop", r, None))
    spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
    return spark.createDataFrame(steps, "step int, action string, result boolean, n_rows bigint")


def _student_table(spark: SparkSession, label: str, table: str | None, out: str | None) -> tuple[str, str]:
    """The name of the table to work on and a folder for its output; both new if not given."""
    out = out or new_work_dir(spark, label)
    return table or f"{_fresh_database(spark, label)}.students", out


def open_student_table(spark: SparkSession, data_dir: str, table: str, location: str) -> bool:
    """Create the student table and fill it from ``student_rows``, unless it exists; then keep it.

    The family ``contact`` is added either way. Returns whether the table is new.
    """
    created = store.create_store(spark, table, SNAPSHOT_FAMILIES, location)
    store.add_store_family(spark, table, ADDED_FAMILY)
    if created:
        store.load_rows(spark, table, snapshot(spark, data_dir))
    return created


def student_table_job(spark: SparkSession, data_dir: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Open the student table, apply the change batch to it and return its cells.

    ``table`` names the catalog table to keep current; it is created and loaded only if it does
    not exist (by default a new one is made). Invalid changes go to ``<out>/quarantine``. Running
    the job again on its own table changes no cell. The input snapshot is never modified.
    """
    table, out = _student_table(spark, "student_table", table, out)
    open_student_table(spark, data_dir, table, f"{out}/students")
    batch = changes(spark, data_dir)
    C.invalid_changes(batch, FAMILIES).write.mode("overwrite").parquet(f"{out}/quarantine")
    store.apply_to_store(spark, table, batch.where(C.rejection_reason(FAMILIES).isNull()))
    return C.scan_cells(store.current_rows(spark, table), FAMILIES)


def student_table_update_job(spark: SparkSession, data_dir: str, table: str | None = None,
                             out: str | None = None) -> DataFrame:
    """Keep one student table current with a delivery of changes per month of ``written_at`` (UTC).

    The table is created only if absent, and every delivery is applied to it under its own name.
    A late change keeps its place in seq order, and a repeated delivery changes no cell. Returns a
    row per month: valid and invalid changes, and the row keys with a cell and cells afterwards.
    Invalid changes go to ``<out>/quarantine/month=…``.
    """
    table, out = _student_table(spark, "student_updates", table, out)
    open_student_table(spark, data_dir, table, f"{out}/students")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int")), "month")
    deliveries = new_work_dir(spark, "deliveries")
    C.classify_changes(changes(spark, data_dir), FAMILIES).withColumn("month", month) \
        .write.partitionBy("month").parquet(deliveries)
    delivered = spark.read.parquet(deliveries).withColumn("month", F.col("month").cast("date"))
    delivered.where(F.col("reason").isNotNull()).select("seq", "op", "row_key", "family", "qualifier", "reason", "month") \
        .write.mode("overwrite").partitionBy("month").parquet(f"{out}/quarantine")
    counts = delivered.groupBy("month").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
                                            F.count("reason").alias("n_invalid")).orderBy("month").collect()
    rows = []
    for r in counts:  # one update per month
        store.apply_to_store(spark, table, delivered.where(F.col("month").eqNullSafe(F.lit(r["month"])) & F.col("reason").isNull()))
        cells = sum(F.coalesce(F.size(f), F.lit(0)) for f in FAMILIES)
        n = store.current_rows(spark, table).agg(F.count(F.lit(1)), F.coalesce(F.sum(cells), F.lit(0))).first()
        rows.append((r["month"], r["n_valid"], r["n_invalid"], n[0], n[1]))
    return spark.createDataFrame(rows, "month date, n_valid bigint, n_invalid bigint, n_rows bigint, n_cells bigint")


STUDENT_TABLE_UPDATES_SQL = "WITH " + _CELLS_CTE + "," + _VALID_CTE + """,
months AS (SELECT date_trunc('month', written_at)::DATE AS month, count(*) AS n FROM ch GROUP BY ALL),
good AS (SELECT m.month, v.* FROM months m JOIN valid v ON date_trunc('month', v.written_at)::DATE <= m.month),
puts AS (SELECT month, row_key, family, qualifier, max(seq) AS seq FROM good WHERE op = 'put'
         GROUP BY month, row_key, family, qualifier),
dels AS (SELECT month, row_key, max(seq) AS dseq FROM good WHERE op = 'delete' GROUP BY month, row_key),
kept AS (
  SELECT p.month, p.row_key, p.family, p.qualifier FROM puts p LEFT JOIN dels d USING (month, row_key)
  WHERE d.dseq IS NULL OR p.seq > d.dseq
  UNION
  SELECT m.month, c.row_key, c.family, c.qualifier FROM months m CROSS JOIN cells c
  WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.month = m.month AND d.row_key = c.row_key))
SELECT m.month, (SELECT count(*) FROM valid v WHERE date_trunc('month', v.written_at)::DATE = m.month)::BIGINT AS n_valid,
       (m.n - (SELECT count(*) FROM valid v WHERE date_trunc('month', v.written_at)::DATE = m.month))::BIGINT AS n_invalid,
       (SELECT count(DISTINCT row_key) FROM kept k WHERE k.month = m.month)::BIGINT AS n_rows,
       (SELECT count(*) FROM kept k WHERE k.month = m.month)::BIGINT AS n_cells
FROM months m
"""


CHANGE_LOG_DAILY_SQL = """
WITH ch AS (SELECT DISTINCT seq, op, row_key, family, qualifier, value, written_at FROM cell_changes),
r AS (SELECT CAST(written_at AS DATE) AS day, op,
             coalesce((op = 'put' AND family IN ('description', 'courses', 'home', 'contact')
                       AND qualifier IS NOT NULL AND value IS NOT NULL) OR op = 'delete', false) AS ok
      FROM ch)
SELECT day, count(*) FILTER (WHERE ok AND op = 'put')::BIGINT AS n_puts,
       count(*) FILTER (WHERE ok AND op = 'delete')::BIGINT AS n_deletes,
       count(*)::BIGINT AS n_changes, count(*) FILTER (WHERE NOT ok)::BIGINT AS n_invalid
FROM r GROUP BY day
"""


def change_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``written_at``: distinct changes, valid puts and deletes, invalid ones."""
    classified = C.classify_changes(changes(spark, data_dir), FAMILIES)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    ok = F.col("reason").isNull()
    return classified.groupBy(utc_day.alias("day")).agg(
        F.count(F.when(ok & (F.col("op") == "put"), 1)).alias("n_puts"),
        F.count(F.when(ok & (F.col("op") == "delete"), 1)).alias("n_deletes"),
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(~ok, 1)).alias("n_invalid"))


TABLE_CELL_HISTORY_SQL = "WITH " + _CELLS_CTE + "," + _VALID_CTE + """,
versions AS (
  SELECT row_key, family, qualifier, value, NULL::BIGINT AS from_seq FROM cells
  UNION ALL SELECT row_key, family, qualifier, value, seq FROM valid WHERE op = 'put'),
ends AS (
  SELECT v.*, row_number() OVER cell AS version, lead(from_seq) OVER cell AS next_put,
         (SELECT min(d.seq) FROM valid d WHERE d.op = 'delete' AND d.row_key = v.row_key
            AND (v.from_seq IS NULL OR d.seq > v.from_seq)) AS next_delete
  FROM versions v WINDOW cell AS (PARTITION BY row_key, family, qualifier ORDER BY from_seq NULLS FIRST))
SELECT row_key, family, qualifier, version::INTEGER AS version, value, from_seq, least(next_put, next_delete) AS to_seq,
       CASE WHEN least(next_put, next_delete) = next_put THEN 'put'
            WHEN next_delete IS NOT NULL THEN 'delete' END AS ended_by
FROM ends
"""


def table_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every cell with the change that ended it, e.g. to audit or undo changes."""
    return cell_versions(snapshot_cells(spark, data_dir), valid(spark, data_dir))


_SCORES_CTE = _APPLIED + r""",
standing AS (SELECT row_key, family, qualifier, value FROM applied WHERE kept),
scores AS (SELECT row_key, qualifier AS course,
                  CASE WHEN regexp_full_match(trim(value), '[0-9]{1,9}') THEN trim(value)::INTEGER END AS score
           FROM standing WHERE family = 'courses')
"""

COURSE_SCORE_REPORT_SQL = _SCORES_CTE + """
SELECT course, count(score)::BIGINT AS n_scores, (count(*) - count(score))::BIGINT AS n_unreadable,
       avg(score) AS mean_score, median(score)::DOUBLE AS median_score, min(score) AS min_score, max(score) AS max_score
FROM scores GROUP BY course
"""


def course_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores per course, with unreadable ones counted apart."""
    return summarize_courses(new_cells(spark, data_dir))


STUDENT_RANKING_SQL = _SCORES_CTE + """,
means AS (SELECT row_key, count(score) AS n_scores, avg(score) AS mean_score FROM scores GROUP BY row_key HAVING count(score) > 0),
named AS (SELECT m.*, n.value AS name, p.value AS province FROM means m
          LEFT JOIN standing n ON n.row_key = m.row_key AND n.family = 'description' AND n.qualifier = 'Name'
          LEFT JOIN standing p ON p.row_key = m.row_key AND p.family = 'home' AND p.qualifier = 'Province')
SELECT row_key, name, province, n_scores::BIGINT AS n_scores, mean_score,
       rank() OVER (PARTITION BY province ORDER BY mean_score DESC)::BIGINT AS rank,
       count(*) OVER (PARTITION BY province)::BIGINT AS n_ranked
FROM named
"""


def student_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students ranked by their current mean score, province by province."""
    return rank_students(new_cells(spark, data_dir))
