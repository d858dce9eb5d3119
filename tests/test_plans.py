"""Physical plans: no Python in batch reports, complaints scanned at most once, filters pushed down."""

import pytest

from wardscope import jobs

REPORTS = [
    "fairness_scores", "fairness_by_category", "fairness_by_each_category", "fairness_overall",
    "fairness_overall_by_category", "fairness_tiers", "resolution_ranking", "fairness_by_month",
    "summary_stats", "approx_summary_distinct", "data_quality_profile", "status_vocabulary",
    "backlog_by_neighborhood", "category_resolution", "resolution_cells", "resolution_matrix",
    "severity_delay_points", "backlog_aging", "neighborhood_report_card", "income_band_stats",
    "disparity_ratio", "disparity_alert", "disparity_by_category", "disparity_trend_monthly",
    "band_gap_by_severity", "approx_band_percentiles", "approx_neighborhood_percentiles",
    "recommend_reallocation", "recommend_category_review", "recommend_backlog", "recommendations",
    "recommendations_filtered", "recommendations_by_neighborhood", "complaint_profile", "profile_counts",
    "profile_sample", "complaint_latest", "duplicate_complaints", "neighborhood_band_conflicts",
    "late_arrivals", "resolution_days_consistency", "ledger_build", "ledger_citations", "request_arguments",
    "batch_profiles", "attention_vs_fairness",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_and_scans_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "complaints.parquet" in line]
    assert len(scans) <= 1, (name, len(scans))


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_range_filters_reach_the_scan(spark, small_dir):
    plan = _formatted(jobs.filter_combined(spark, small_dir))
    pushed = next(line for line in plan.split("\n") if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(date_reported" in pushed and "GreaterThanOrEqual(severity,3)" in pushed


def test_projection_is_pruned(spark, small_dir):
    plan = _formatted(jobs.backlog_by_neighborhood(spark, small_dir))
    schema = next(line for line in plan.split("\n") if line.startswith("ReadSchema"))
    assert "citizen_feedback" not in schema and "neighborhood" in schema
