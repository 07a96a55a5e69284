"""Every query with DuckDB expected-result SQL must return the same rows, on clean and odd data."""

from __future__ import annotations

import pytest

from tabmend.plans import (
    attainment,
    attainment_gaps,
    crosstable,
    cwur,
    cwur_ranks,
    cwur_versions,
    directory,
    expenditure,
    indicators,
    jobs,
    panels,
    shanghai,
    spending_blocks,
    subjects,
    times,
)
from tabmend.streaming import rankings as streams
from tests.compare import assert_same

CASES = {
    "cwur_null_counts": (cwur.cwur_null_counts, cwur.CWUR_NULL_COUNTS_SQL),
    "cwur_describe": (cwur.cwur_describe, cwur.CWUR_DESCRIBE_SQL),
    "cwur_broad_impact_distinct": (cwur.cwur_broad_impact_distinct, cwur.CWUR_BROAD_IMPACT_DISTINCT_SQL),
    "cwur_broad_impact_distinct_count": (cwur.cwur_broad_impact_distinct_count, cwur.CWUR_BROAD_IMPACT_DISTINCT_COUNT_SQL),
    "cwur_broad_impact_missing_by_year": (cwur.cwur_broad_impact_missing_by_year, cwur.CWUR_BROAD_IMPACT_MISSING_BY_YEAR_SQL),
    "cwur_broad_impact_histogram": (cwur.cwur_broad_impact_histogram, cwur.CWUR_BROAD_IMPACT_HISTOGRAM_SQL),
    "cwur_score_outliers_by_year": (cwur.cwur_score_outliers_by_year, cwur.CWUR_SCORE_OUTLIERS_BY_YEAR_SQL),
    "cwur_country_year_counts": (cwur.cwur_country_year_counts, cwur.CWUR_COUNTRY_YEAR_COUNTS_SQL),
    "cwur_top3_per_country": (cwur.cwur_top3_per_country, cwur.CWUR_TOP3_PER_COUNTRY_SQL),
    "cwur_rank_change": (cwur.cwur_rank_change, cwur.CWUR_RANK_CHANGE_SQL),
    "cwur_institution_history": (cwur.cwur_institution_history, cwur.CWUR_INSTITUTION_HISTORY_SQL),
    "cwur_preview_ordered": (cwur.cwur_preview_ordered, cwur.CWUR_PREVIEW_ORDERED_SQL),
    "cwur_late_arrivals": (cwur.cwur_late_arrivals, cwur.CWUR_LATE_ARRIVALS_SQL),
    "cwur_rows_with_broad_impact": (cwur.cwur_rows_with_broad_impact, cwur.CWUR_ROWS_WITH_BROAD_IMPACT_SQL),
    "cwur_rows_with_all_features": (cwur.cwur_rows_with_all_features, cwur.CWUR_ROWS_WITH_ALL_FEATURES_SQL),
    "cwur_feature_vectors": (cwur.cwur_feature_vectors, cwur.CWUR_FEATURE_VECTORS_SQL),
    "cwur_keyed_split": (cwur.cwur_keyed_split, cwur.CWUR_KEYED_SPLIT_SQL),
    "cwur_broad_impact_patch_latest": (cwur.cwur_broad_impact_patch_latest, cwur.CWUR_BROAD_IMPACT_PATCH_LATEST_SQL),
    "cwur_revision_merge": (cwur.cwur_revision_merge, cwur.CWUR_REVISION_MERGE_SQL),
    "times_blank_counts": (times.times_blank_counts, times.TIMES_BLANK_COUNTS_SQL),
    "times_row_missing_counts": (times.times_row_missing_counts, times.TIMES_ROW_MISSING_COUNTS_SQL),
    "times_ratio_value_counts": (times.times_ratio_value_counts, times.TIMES_RATIO_VALUE_COUNTS_SQL),
    "times_ratio_modes": (times.times_ratio_modes, times.TIMES_RATIO_MODES_SQL),
    "times_ratio_top_values": (times.times_ratio_top_values, times.TIMES_RATIO_TOP_VALUES_SQL),
    "times_ratio_mode": (times.times_ratio_mode, times.TIMES_RATIO_MODE_SQL),
    "times_ratio_mode_fill": (times.times_ratio_mode_fill, times.TIMES_RATIO_MODE_FILL_SQL),
    "times_fill_constant": (times.times_fill_constant, times.TIMES_FILL_CONSTANT_SQL),
    "times_ratio_fill_by_year": (times.times_ratio_fill_by_year, times.TIMES_RATIO_FILL_BY_YEAR_SQL),
    "times_text_fields_parse": (times.times_text_fields_parse, times.TIMES_TEXT_FIELDS_PARSE_SQL),
    "times_row_validation": (times.times_row_validation, times.TIMES_ROW_VALIDATION_SQL),
    "shanghai_rows_missing_name": (shanghai.shanghai_rows_missing_name, shanghai.SHANGHAI_ROWS_MISSING_NAME_SQL),
    "shanghai_ns_mean": (shanghai.shanghai_ns_mean, shanghai.SHANGHAI_NS_MEAN_SQL),
    "shanghai_indicator_mean_fill": (shanghai.shanghai_indicator_mean_fill, shanghai.SHANGHAI_INDICATOR_MEAN_FILL_SQL),
    "shanghai_indicator_stats_by_year": (shanghai.shanghai_indicator_stats_by_year, shanghai.SHANGHAI_INDICATOR_STATS_BY_YEAR_SQL),
    "shanghai_exact_dedup": (shanghai.shanghai_exact_dedup, shanghai.SHANGHAI_EXACT_DEDUP_SQL),
    "shanghai_filter_row_audit": (shanghai.shanghai_filter_row_audit, shanghai.SHANGHAI_FILTER_ROW_AUDIT_SQL),
    "expenditure_complete_rows": (expenditure.expenditure_complete_rows, expenditure.EXPENDITURE_COMPLETE_ROWS_SQL),
    "expenditure_one_gap_rows": (expenditure.expenditure_one_gap_rows, expenditure.EXPENDITURE_ONE_GAP_ROWS_SQL),
    "expenditure_gap_routing": (expenditure.expenditure_gap_routing, expenditure.EXPENDITURE_GAP_ROUTING_SQL),
    "expenditure_missing_pattern_counts": (expenditure.expenditure_missing_pattern_counts, expenditure.EXPENDITURE_MISSING_PATTERN_COUNTS_SQL),
    "attainment_years_to_double": (attainment.attainment_years_to_double, attainment.ATTAINMENT_YEARS_TO_DOUBLE_SQL),
    "attainment_long_format": (attainment.attainment_long_format, attainment.ATTAINMENT_LONG_FORMAT_SQL),
    "attainment_series_trend": (attainment.attainment_series_trend, attainment.ATTAINMENT_SERIES_TREND_SQL),
    "attainment_year_histograms": (attainment.attainment_year_histograms, attainment.ATTAINMENT_YEAR_HISTOGRAMS_SQL),
    "attainment_boxplot_stats": (attainment.attainment_boxplot_stats, attainment.ATTAINMENT_BOXPLOT_STATS_SQL),
    "attainment_outlier_cells": (attainment.attainment_outlier_cells, attainment.ATTAINMENT_OUTLIER_CELLS_SQL),
    "table_shapes": (crosstable.table_shapes, crosstable.TABLE_SHAPES_SQL),
    "missing_audit_all_tables": (crosstable.missing_audit_all_tables, crosstable.MISSING_AUDIT_ALL_TABLES_SQL),
    "rankings_union_by_name": (crosstable.rankings_union_by_name, crosstable.RANKINGS_UNION_BY_NAME_SQL),
    "rank_text_parse": (crosstable.rank_text_parse, crosstable.RANK_TEXT_PARSE_SQL),
    "country_name_reconciliation": (crosstable.country_name_reconciliation, crosstable.COUNTRY_NAME_RECONCILIATION_SQL),
    "ranking_overlap_by_year": (crosstable.ranking_overlap_by_year, crosstable.RANKING_OVERLAP_BY_YEAR_SQL),
    "university_name_variants": (crosstable.university_name_variants, crosstable.UNIVERSITY_NAME_VARIANTS_SQL),
    "spending_vs_ranked_institutions": (crosstable.spending_vs_ranked_institutions, crosstable.SPENDING_VS_RANKED_INSTITUTIONS_SQL),
    "school_latest_ranks": (crosstable.school_latest_ranks, crosstable.SCHOOL_LATEST_RANKS_SQL),
    "times_school_country_check": (crosstable.times_school_country_check, crosstable.TIMES_SCHOOL_COUNTRY_CHECK_SQL),
    "ranking_rank_agreement_by_year": (crosstable.ranking_rank_agreement_by_year, crosstable.RANKING_RANK_AGREEMENT_BY_YEAR_SQL),
    "cwur_country_score_trend": (cwur.cwur_country_score_trend, cwur.CWUR_COUNTRY_SCORE_TREND_SQL),
    "attainment_vs_ranked_institutions": (crosstable.attainment_vs_ranked_institutions, crosstable.ATTAINMENT_VS_RANKED_INSTITUTIONS_SQL),
    "cwur_stream_null_counts": (streams.cwur_stream_null_counts, streams.CWUR_STREAM_NULL_COUNTS_SQL),
    "cwur_stream_daily_arrivals": (streams.cwur_stream_daily_arrivals, streams.CWUR_STREAM_DAILY_ARRIVALS_SQL),
    "cwur_stream_latest_upsert": (streams.cwur_stream_latest_upsert, cwur.CWUR_REVISION_MERGE_SQL),
    "cwur_rank_correction_job": (cwur_ranks.cwur_rank_correction_job, cwur_ranks.CWUR_RANK_CORRECTION_SQL),
    "times_subject_counts": (subjects.times_subject_counts, subjects.TIMES_SUBJECT_COUNTS_SQL),
    "attainment_gap_fill_job": (attainment_gaps.attainment_gap_fill_job, attainment_gaps.ATTAINMENT_GAP_FILL_SQL),
    "university_ranking_panel_job": (panels.university_ranking_panel_job, panels.UNIVERSITY_RANKING_PANEL_SQL),
    "country_education_panel_job": (panels.country_education_panel_job, panels.COUNTRY_EDUCATION_PANEL_SQL),
    "education_ranking_correlation": (panels.education_ranking_correlation, panels.EDUCATION_RANKING_CORRELATION_SQL),
    "education_spending_effect": (panels.education_spending_effect, panels.EDUCATION_SPENDING_EFFECT_SQL),
    "university_consensus_ranking": (panels.university_consensus_ranking, panels.UNIVERSITY_CONSENSUS_RANKING_SQL),
    "cwur_version_history_job": (cwur_versions.cwur_version_history_job, cwur_versions.CWUR_VERSION_HISTORY_SQL),
    "expenditure_block_consistency": (spending_blocks.expenditure_block_consistency, spending_blocks.EXPENDITURE_BLOCK_CONSISTENCY_SQL),
    "describe_all_tables": (crosstable.describe_all_tables, crosstable.DESCRIBE_ALL_TABLES_SQL),
    "university_directory_job": (directory.university_directory_job, directory.UNIVERSITY_DIRECTORY_SQL),
    "ranking_indicator_correlations": (indicators.ranking_indicator_correlations, indicators.RANKING_INDICATOR_CORRELATIONS_SQL),
    "cleaning_batch_run": (jobs.cleaning_batch_run, jobs.CLEANING_BATCH_RUN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, which):
    from tests.conftest import data_dir

    folder = data_dir(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), sql, folder)
