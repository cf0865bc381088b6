"""Keyed wide-column tables: the student table case worked out by hand."""

import pytest

from sparkanalytics.operators.cell_history import cell_versions
from sparkanalytics.operators import cells as C
from sparkanalytics.sources import catalog

FAMILIES = ["Description", "Courses", "Home"]


def students(spark):
    # made-up students, scores and provinces for the test
    rows = [
        ("1", {"Name": "Odile Brandt", "Height": "158"}, {"Botany": "41", "Math": "73", "Physics": "58"}, {"Province": "Northvale"}),
        ("2", {"Name": "Tomas Rey", "Height": "171"}, {"Botany": "67", "Math": "39", "Physics": "84"}, {"Province": "Eastmoor"}),
        ("3", {"Name": "Ines Falk", "Height": "190"}, {"Botany": "52", "Math": "61", "Physics": "47"}, {"Province": "Westbrook"}),
    ]
    schema = "row_key string, Description map<string,string>, Courses map<string,string>, Home map<string,string>"
    return spark.createDataFrame(rows, schema)


def changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, op string, row_key string, family string, qualifier string, value string")


def cells_of(df):
    return {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in df.collect()}


def test_scan_get_put_and_family(spark):
    table = students(spark)
    cells = C.scan_cells(table)
    assert cells.count() == 18
    homes = {r["row_key"]: r["value"] for r in C.get_family(table, table.select("row_key"), "Home").collect()}
    assert homes == {"1": "Northvale", "2": "Eastmoor", "3": "Westbrook"}
    table = C.with_family(table, "Contact")
    assert C.with_family(table, "Contact").columns == table.columns
    fams = FAMILIES + ["Contact"]
    # made-up e-mail addresses for the test
    batch = changes(spark, [(1, "put", "1", "Courses", "English", "34"), (2, "put", "2", "Courses", "English", "76"),
                            (3, "put", "3", "Courses", "English", "55"), (4, "put", "1", "Contact", "Email", "a@x.test"),
                            (6, "put", "2", "Contact", "Email", "new@x.test"), (5, "put", "2", "Contact", "Email", "old@x.test")])
    out = cells_of(C.apply_changes(C.scan_cells(table), C.valid_changes(batch, fams)))
    assert len(out) == 23 and out[("2", "Contact", "Email")] == "new@x.test"
    assert ("3", "Contact", "Email") not in out


def test_delete_then_put_brings_back_one_cell(spark):
    cells = C.scan_cells(students(spark))
    batch = changes(spark, [(10, "delete", "2", None, None, None), (11, "put", "2", "Home", "Province", "Hebei"),
                            (9, "put", "2", "Courses", "Math", "1"), (12, "delete", "404", None, None, None)])
    valid = C.valid_changes(batch, FAMILIES)
    out = cells_of(C.apply_changes(cells, valid))
    assert len(out) == 13 and out[("2", "Home", "Province")] == "Hebei"
    assert len(cells_of(C.delete_rows(cells, valid))) == 12
    again = cells_of(C.apply_changes(C.apply_changes(cells, valid), valid))
    assert again == out
    compacted = {r["seq"] for r in C.compact_changes(valid).collect()}
    assert compacted == {10, 11, 12}
    assert cells_of(C.apply_changes(cells, C.compact_changes(valid))) == out


def test_invalid_changes_are_quarantined(spark):
    batch = changes(spark, [(1, "PUT", "1", "Home", "City", "x"), (2, "put ", "1", "Home", "City", "x"),
                            (3, "put", "1", "home", "City", "x"), (4, "put", "1", "Home", None, "x"),
                            (5, "put", "1", "Home", "City", None), (6, "put", "1", "Home", "City", ""),
                            (6, "put", "1", "Home", "City", ""), (7, "Delete", "1", None, None, None)])
    bad = {r["seq"]: r["reason"] for r in C.invalid_changes(batch, FAMILIES).collect()}
    assert bad == {1: "bad_op", 2: "bad_op", 3: "unknown_family", 4: "missing_qualifier", 5: "missing_value", 7: "bad_op"}
    assert [r["seq"] for r in C.valid_changes(batch, FAMILIES).collect()] == [6]


def test_table_round_trip_and_diff(spark):
    cells = C.scan_cells(students(spark))
    wide = C.cells_to_table(cells, FAMILIES + ["Contact"])
    assert cells_of(C.scan_cells(wide, FAMILIES + ["Contact"])) == cells_of(cells)
    assert wide.where("Contact IS NOT NULL").count() == 0
    batch = C.valid_changes(changes(spark, [(1, "put", "1", "Home", "Province", "Northvale"),
                                            (2, "put", "1", "Home", "City", ""), (3, "delete", "3", None, None, None)]), FAMILIES)
    diff = {(r["row_key"], r["qualifier"]): r["change"] for r in C.diff_cells(cells, C.apply_changes(cells, batch)).collect()}
    assert diff[("1", "City")] == "added" and ("1", "Province") not in diff
    assert sum(1 for (k, _), ch in diff.items() if k == "3" and ch == "removed") == 6


def test_family_names_differing_by_case_rejected():
    with pytest.raises(ValueError):
        C.check_family_names(["home", "Home"])


def test_catalog_create_drop_twice(spark, tmp_path):
    catalog.create_database(spark, "cells_test", str(tmp_path / "db"))
    name = "cells_test.students"
    assert catalog.create_table(spark, name, FAMILIES) is True
    assert catalog.create_table(spark, name, FAMILIES) is False
    assert catalog.load_table(spark, name, students(spark))
    assert catalog.add_family(spark, name, "Contact") is True
    assert catalog.add_family(spark, name, "Contact") is False
    assert spark.table(name).where("Contact IS NULL").count() == 3
    assert catalog.drop_table(spark, name) is True
    assert catalog.drop_table(spark, name) is False
    assert not (tmp_path / "db" / "students").exists()


def test_versions_end_at_the_next_put_or_delete(spark):
    """A made-up row and cell with most of the changes, cut into periods of any size."""
    cells = spark.createDataFrame([("1", "a", "x", "old"), ("2", "a", "x", "old")], "row_key string, family string, qualifier string, value string")
    log = [(1, "put", "1", "a", "x", "p"), (2, "put", "1", "a", "y", "q"), (4, "delete", "1", None, None, None),
           (5, "delete", "1", None, None, None), (7, "put", "1", "a", "x", "p"), (9, "put", "1", "a", "x", "r")]
    valid = spark.createDataFrame(log, "seq long, op string, row_key string, family string, qualifier string, value string")
    wanted = [("1", "a", "x", 1, "old", None, 1, "put"), ("1", "a", "x", 2, "p", 1, 4, "delete"),
              ("1", "a", "x", 3, "p", 7, 9, "put"), ("1", "a", "x", 4, "r", 9, None, None),
              ("1", "a", "y", 1, "q", 2, 4, "delete"), ("2", "a", "x", 1, "old", None, None, None)]
    for size in (1, 2, 100):
        assert sorted(map(tuple, cell_versions(cells, valid, size).collect())) == wanted
    assert cell_versions(cells, valid.limit(0)).count() == 2
