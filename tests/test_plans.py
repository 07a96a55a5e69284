"""Physical plans: no Python evaluation, no joins in model fills, pushdown and pruning reach the scan."""

from __future__ import annotations

import pytest

from tabmend.operators import fit_linear, impute_linear
from tabmend.plans import attainment, crosstable, cwur, expenditure, shanghai, times
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    cwur.cwur_null_counts,
    cwur.cwur_top3_per_country,
    cwur.cwur_score_outliers_by_year,
    cwur.cwur_broad_impact_patch_latest,
    times.times_ratio_fill_by_year,
    times.times_text_fields_parse,
    shanghai.shanghai_indicator_stats_by_year,
    expenditure.expenditure_gap_routing,
    attainment.attainment_year_histograms,
    attainment.attainment_outlier_cells,
    crosstable.ranking_overlap_by_year,
    crosstable.school_latest_ranks,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_linear_fill_has_no_join_or_union(spark):
    df = shanghai.shanghai(spark, data_dir("sf0.001"))
    filled = impute_linear(df, fit_linear(df, "total_score", shanghai.SCORE_FEATURES))
    plan = plan_of(filled)
    assert "Join" not in plan and "Union" not in plan


def test_panel_fill_has_no_join_or_union(spark):
    filled = expenditure.expenditure_forest_fill_1995(spark, data_dir("sf0.001"))
    plan = plan_of(filled)
    assert "Join" not in plan and "Union" not in plan


def test_rows_without_a_gap_cost_no_model_work(spark):
    """Feature vectors and forests are evaluated only in the branch for rows that miss the column."""
    df = expenditure.expenditure(spark, data_dir("sf0.001"))
    plan = plan_of(expenditure.forest_fill(df))
    assert plan.count("UDF(") > 2 and plan.count("UDF(") == plan.count("THEN UDF(")


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(cwur.cwur_rows_with_broad_impact(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(broad_impact)]" in plan
    late = plan_of(cwur.cwur_late_arrivals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<year:int,loaded_at:timestamp>" in late


def test_top3_limits_rows_before_the_shuffle(spark):
    df = cwur.cwur_top3_per_country(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
