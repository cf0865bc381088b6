"""The keyed table that is updated under its own name. All rows are made up."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from sparkanalytics.operators import cells as C
from sparkanalytics.plans import tables as plans
from sparkanalytics.session import new_work_dir
from sparkanalytics.sources import catalog, keyed_store
from sparkanalytics.streaming import tables as stream_tables
from tests.compare import assert_same_rows

CHANGES = "seq long, op string, row_key string, family string, qualifier string, value string"


@pytest.fixture
def database(spark):
    name = f"store_{uuid.uuid4().hex[:10]}"
    catalog.create_database(spark, name, new_work_dir(spark, name))
    return name


def made_store(spark, database, families=("a", "b")):
    name = f"{database}.things"
    assert keyed_store.create_store(spark, name, families, new_work_dir(spark, "things"), buckets=3)
    rows = [("1", {"x": "old", "": "blank"}, None), ("2", {}, {"y": ""}), ("3", None, {"y": "kept"})]
    keyed_store.load_rows(spark, name, spark.createDataFrame(rows, "row_key string, a map<string,string>, b map<string,string>"))
    return name


def cells(spark, name):
    return {tuple(r) for r in C.scan_cells(keyed_store.current_rows(spark, name)).collect()}


def replayed(start, changes):
    """The cells after applying distinct changes one at a time in seq order."""
    now = {c[:3]: c[3] for c in start}
    for _, op, key, family, qualifier, value in sorted(set(changes), key=lambda c: c[0]):
        if op == "put":
            now[key, family, qualifier] = value
        else:
            now = {c: v for c, v in now.items() if c[0] != key}
    return {(*c, v) for c, v in now.items()}


def test_deliveries_in_any_order_end_alike(spark, database):
    name = made_store(spark, database)
    start = cells(spark, name)
    assert start == {("1", "a", "x", "old"), ("1", "a", "", "blank"), ("2", "b", "y", ""), ("3", "b", "y", "kept")}
    chance = random.Random(2)
    changes = [(seq, "delete", chance.choice("1234"), None, None, None) if chance.random() < 0.15 else
               (seq, "put", chance.choice("1234"), chance.choice("ab"), chance.choice("xyz"), str(seq)) for seq in range(60)]
    order = changes + changes[:20]
    chance.shuffle(order)
    arrived = []
    for k in range(0, len(order), 27):
        arrived += order[k:k + 27]
        keyed_store.apply_to_store(spark, name, spark.createDataFrame(order[k:k + 27], CHANGES))
        assert cells(spark, name) == replayed(start, arrived)
    keyed_store.apply_to_store(spark, name, spark.createDataFrame(order[:27], CHANGES))  # a delivery repeated
    assert cells(spark, name) == replayed(start, changes)


def test_creating_again_keeps_the_table(spark, database):
    name = made_store(spark, database)
    before = cells(spark, name)
    assert not keyed_store.create_store(spark, name, ["other"], new_work_dir(spark, "elsewhere"))
    assert keyed_store.add_store_family(spark, name, "c") and not keyed_store.add_store_family(spark, name, "c")
    with pytest.raises(ValueError):
        keyed_store.add_store_family(spark, name, "C")
    keyed_store.apply_to_store(spark, name, spark.createDataFrame([(1, "put", "9", "c", "q", "new")], CHANGES))
    assert cells(spark, name) == before | {("9", "c", "q", "new")}


def test_a_failed_update_leaves_the_table(spark, database):
    name = made_store(spark, database)
    before = cells(spark, name)
    broken = spark.createDataFrame([(1, "put", "1", "a", "x", "new")], CHANGES).withColumn(
        "value", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        keyed_store.apply_to_store(spark, name, broken)
    assert cells(spark, name) == before


def test_an_update_shuffles_only_the_changes(spark, database):
    name = made_store(spark, database)
    changed = keyed_store.changes_by_row(spark.createDataFrame([(1, "put", "1", "a", "x", "new")], CHANGES), ["a", "b"])
    joined = spark.table(name).join(changed.repartition(3, "row_key"), "row_key", "full_outer")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    before_scan = plan[:plan.index("FileScan")]
    assert "Bucketed: true" in plan and "Exchange" not in before_scan


def test_changes_meet_by_row_before_maps_are_built(spark):
    changed = keyed_store.changes_by_row(spark.createDataFrame([(1, "put", "1", "a", "x", "new")], CHANGES), ["a", "b"])
    plan = changed._jdf.queryExecution().executedPlan().toString()  # later steps come first
    assert plan.index("partial_collect_list") < plan.index("Exchange hashpartitioning(row_key")


def test_families_without_changes_stay_as_they_are(spark, database):
    name = made_store(spark, database)
    changes = [(1, "put", "1", "b", "y", "new"), (2, "delete", "3", None, None, None)]
    keyed_store.apply_to_store(spark, name, spark.createDataFrame(changes, CHANGES))
    rows = {r.row_key: (r.a, r.b) for r in keyed_store.stored_table(spark, name).collect()}
    assert rows == {"1": ({"x": ("old", None), "": ("blank", None)}, {"y": ("new", 1)}), "2": (None, {"y": ("", None)}), "3": (None, None)}


def test_student_table_is_kept_under_its_name(spark, database, sf0001):
    table = f"{database}.students"
    first = plans.student_table_job(spark, sf0001, table, new_work_dir(spark, "first"))
    assert_same_rows(first, plans.TABLE_APPLY_CHANGES_SQL, sf0001)
    again = plans.student_table_job(spark, sf0001, table, new_work_dir(spark, "again"))
    assert_same_rows(again, plans.TABLE_APPLY_CHANGES_SQL, sf0001)


def test_monthly_deliveries(spark, sf0001, odd):
    for data_dir in (sf0001, odd):
        assert_same_rows(plans.student_table_update_job(spark, data_dir), plans.STUDENT_TABLE_UPDATES_SQL, data_dir)


def test_stream_updates_the_stored_table(spark, database):
    name = made_store(spark, database)
    start = cells(spark, name)
    arriving, work = new_work_dir(spark, "arriving"), new_work_dir(spark, "stream")
    changes = [(5, "put", "1", "a", "x", "late wins"), (2, "delete", "1", None, None, None), (7, "Put", "1", "a", "x", "bad"),
               (3, "put", "1", "a", "x", "earlier"), (7, "Put", "1", "a", "x", "bad")]
    for change in changes:  # each arrives in a batch of its own; the stream stops and restarts in between
        spark.createDataFrame([change], CHANGES).coalesce(1).write.mode("append").parquet(arriving)
        stream = spark.readStream.schema(CHANGES).parquet(arriving)
        left = stream_tables.run_apply_changes(stream, name, f"{work}/checkpoint", f"{work}/out")
    good = [c for c in changes if c[1] != "Put"]
    assert {tuple(r) for r in left.collect()} == replayed(start, good)
    assert [r.reason for r in stream_tables.current_quarantine(spark, f"{work}/out").collect()] == ["bad_op"]
