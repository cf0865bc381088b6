"""The physical plans have the shape the operators are designed for."""

import os

import pytest

from sparkanalytics.plans import clustering as K
from sparkanalytics.plans import graph as G
from sparkanalytics.plans import tables as TB
from sparkanalytics.plans import text as TX


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_top_words_plan(spark, sf):
    plan = plan_of(TX.top_words_case_kept(spark, sf))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned(spark, sf):
    plan = TX.clean_word_counts(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan


def test_word_counts_aggregate_before_the_shuffle(spark, sf):
    plan = plan_of(TX.clean_word_counts(spark, sf))
    assert "partial_count" in plan


def test_pair_expansion_has_no_cartesian_product(spark, sf):
    for df in (G.friend_pairs(spark, sf), G.friend_recommendations(spark, sf), G.friend_jaccard(spark, sf)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_file_top_uses_group_limit(spark, sf):
    assert "WindowGroupLimit" in plan_of(TX.top_words_per_file(spark, sf))


def test_kmeans_assignment_needs_no_join(spark, sf):
    plan = plan_of(K.kmeans_assign(spark, sf))
    assert "Join" not in plan and "Exchange" in plan  # only the de-duplication shuffle


def test_change_application_has_no_python(spark, sf):
    plan = plan_of(TB.table_apply_changes(spark, sf))
    assert "Python" not in plan and "CartesianProduct" not in plan
