"""Every query with a DuckDB statement gives the same rows as that statement."""

import os

import pytest

from sparkanalytics.plans import clustering as K
from sparkanalytics.plans import graph as G
from sparkanalytics.plans import tables as TB
from sparkanalytics.plans import text as TX
from tests.compare import assert_same_rows

CASES = [
    (TX.word_count_job, TX.RAW_WORD_COUNTS_SQL),
    (TX.text_tokens, TX.LINE_TOKEN_COUNTS_SQL),
    (TX.text_normalize, TX.NORMALIZED_LINES_SQL),
    (TX.file_line_stats, TX.FILE_LINE_STATS_SQL),
    (TX.clean_word_counts, TX.CLEAN_WORD_COUNTS_SQL),
    (TX.top_words_job, TX.TOP_WORDS_SQL),
    (TX.top_words_report, TX.TOP_WORDS_REPORT_SQL),
    (TX.top_words_case_kept, TX.TOP_WORDS_CASE_KEPT_SQL),
    (TX.top_words_no_stop_list, TX.TOP_WORDS_NO_STOP_LIST_SQL),
    (TX.stop_list_load, TX.STOP_LIST_SQL),
    (TX.rank_saved_counts, TX.TOP_WORDS_SQL),
    (TX.top_words_per_file, TX.TOP_WORDS_PER_FILE_SQL),
    (TX.document_frequency, TX.DOCUMENT_FREQUENCY_SQL),
    (TX.stop_word_hits, TX.STOP_WORD_HITS_SQL),
    (G.friend_edges, G.FRIEND_EDGES_SQL),
    (G.friend_line_quarantine, G.FRIEND_LINE_QUARANTINE_SQL),
    (G.inverted_graph, G.INVERTED_GRAPH_SQL),
    (G.friend_pairs, G.FRIEND_PAIRS_SQL),
    (G.common_friends, G.COMMON_FRIENDS_SQL),
    (G.common_friends_report, G.COMMON_FRIENDS_REPORT_SQL),
    (G.common_friends_job, G.COMMON_FRIENDS_SQL),
    (G.common_friend_counts, G.COMMON_FRIEND_COUNTS_SQL),
    (G.friend_recommendations, G.FRIEND_RECOMMENDATIONS_SQL),
    (G.mutual_edges, G.MUTUAL_EDGES_SQL),
    (G.degree_stats, G.DEGREE_STATS_SQL),
    (G.friend_fanout, G.FRIEND_FANOUT_SQL),
    (G.friend_jaccard, G.FRIEND_JACCARD_SQL),
    (G.common_friends_top_pairs, G.TOP_COMMON_FRIEND_PAIRS_SQL),
    (K.point_parse, K.POINT_PARSE_SQL),
    (K.point_quarantine, K.POINT_QUARANTINE_SQL),
    (K.kmeans_run_seeds, K.KMEANS_RUN_SEEDS_SQL),
    (K.kmeans_assign, K.KMEANS_ASSIGN_SQL),
    (K.kmeans_step, K.KMEANS_STEP_SQL),
    (K.kmeans_member_lines, K.KMEANS_MEMBER_LINES_SQL),
    (K.kmeans_default_job, K.DEFAULT_KMEANS_HISTORY_SQL),
    (K.kmeans_labels, K.KMEANS_LABELS_SQL),
    (K.kmeans_cost_per_pass, K.KMEANS_COST_PER_PASS_SQL),
    (K.cluster_summary, K.CLUSTER_SUMMARY_SQL),
    (K.kmeans_history_roundtrip, K.DEFAULT_KMEANS_HISTORY_SQL),
    (TB.table_scan, TB.TABLE_SCAN_SQL),
    (TB.change_quarantine, TB.CHANGE_QUARANTINE_SQL),
    (TB.table_put, TB.TABLE_PUT_SQL),
    (TB.table_delete, TB.TABLE_DELETE_SQL),
    (TB.table_get_family, TB.TABLE_GET_FAMILY_SQL),
    (TB.table_apply_changes, TB.TABLE_APPLY_CHANGES_SQL),
    (TB.change_compaction, TB.CHANGE_COMPACTION_SQL),
    (TB.table_snapshot_as_of, TB.TABLE_SNAPSHOT_AS_OF_SQL),
    (TB.table_diff, TB.TABLE_DIFF_SQL),
    (TB.family_qualifier_stats, TB.FAMILY_QUALIFIER_STATS_SQL),
    (TB.table_from_cells, TB.TABLE_FROM_CELLS_SQL),
    (TB.row_change_activity, TB.ROW_CHANGE_ACTIVITY_SQL),
    (TB.table_add_family, TB.TABLE_ADD_FAMILY_SQL),
    (TB.student_table_job, TB.TABLE_APPLY_CHANGES_SQL),
    (TB.change_log_daily, TB.CHANGE_LOG_DAILY_SQL),
    (TB.course_score_report, TB.COURSE_SCORE_REPORT_SQL),
    (TB.student_ranking_job, TB.STUDENT_RANKING_SQL),
    (TX.word_trends_job, TX.WORD_TRENDS_SQL),
    (G.friend_triangles, G.FRIEND_TRIANGLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
