"""One function per named report, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.  Each
function reads only the tables it needs, with declared schemas, and returns a
lazy DataFrame; nothing is collected.  Parameters default to the values the
report is usually run with and can be passed as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.operators import (
    answers, batch, breakdowns, disparity, evidence, fairness, ledger, models, profile, quality, recommend, requests, summary)
from wardscope.operators.cube import complaint_cube, rows_as_cube
from wardscope.plans import clean_audit, dashboard, dispatch, refresh, replay, reports
from wardscope.session import scratch_path
from wardscope.sources import csv_ingest
from wardscope.sources.tables import read_table


def _complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def _cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints as one-row cube cells, for a single report: its own aggregation then combines
    map-side at the report's grain, which is coarser than the cube's."""
    return rows_as_cube(_complaints(spark, data_dir))


def _shared_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube aggregated once and written to the checkpoint folder, for reports that read it
    in several branches: complaints are then scanned once however many branches the plan has."""
    return complaint_cube(_complaints(spark, data_dir)).checkpoint(eager=True)


# --- fairness -----------------------------------------------------------------

def fairness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_scores(_cube(spark, data_dir))


def fairness_by_category(spark: SparkSession, data_dir: str, category: str = "pothole") -> DataFrame:
    return fairness.fairness_by_category(_cube(spark, data_dir), category)


def fairness_by_each_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_by_each_category(_cube(spark, data_dir))


def fairness_overall(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    return fairness.fairness_overall(_cube(spark, data_dir), category)


def fairness_overall_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_overall_by_category(_cube(spark, data_dir))


def fairness_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_tiers(_cube(spark, data_dir))


def resolution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.resolution_ranking(_cube(spark, data_dir))


def fairness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.fairness_by_month(_complaints(spark, data_dir))


def severity_adjusted_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.severity_adjusted_fairness(_cube(spark, data_dir))


# --- headline, quality ----------------------------------------------------------

def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_stats(_cube(spark, data_dir))


def approx_summary_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_summary_distinct(_complaints(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.data_quality_profile(_complaints(spark, data_dir))


def status_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.status_vocabulary(_cube(spark, data_dir))


# --- breakdowns -------------------------------------------------------------------

def backlog_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.backlog_by_neighborhood(_cube(spark, data_dir))


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open complaints per neighborhood on every past day with a change, by the current rows."""
    return breakdowns.backlog_history(
        quality.upsert_complaints(_complaints(spark, data_dir), _table(spark, data_dir, "complaint_updates")))


def category_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.category_resolution(_cube(spark, data_dir))


def resolution_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.resolution_cells(_cube(spark, data_dir))


def resolution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.resolution_matrix(_cube(spark, data_dir))


def severity_delay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.severity_delay_points(_cube(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return breakdowns.backlog_aging(_complaints(spark, data_dir), as_of)


def neighborhood_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.neighborhood_report_card(_shared_cube(spark, data_dir))


# --- disparity --------------------------------------------------------------------

def income_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.income_band_stats(_cube(spark, data_dir))


def disparity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.disparity_ratio(_cube(spark, data_dir))


def disparity_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.disparity_alert(_cube(spark, data_dir))


def disparity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.disparity_by_category(_cube(spark, data_dir))


def disparity_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.disparity_trend_monthly(_complaints(spark, data_dir))


def band_gap_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.band_gap_by_severity(_cube(spark, data_dir))


def approx_band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.approx_band_percentiles(_complaints(spark, data_dir))


def approx_neighborhood_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return disparity.approx_neighborhood_percentiles(_complaints(spark, data_dir))


def unresolved_share_by_band(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return disparity.unresolved_share_by_band(_complaints(spark, data_dir), as_of)


# --- recommendations ----------------------------------------------------------------

def recommend_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_reallocation(_cube(spark, data_dir))


def recommend_category_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_category_review(_cube(spark, data_dir))


def recommend_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_backlog(_cube(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    return recommend.recommendations(_shared_cube(spark, data_dir), limit)


def recommendations_filtered(spark: SparkSession, data_dir: str, neighborhood: str = "Ward 1",
                             limit: int = 5) -> DataFrame:
    return recommend.recommendations_filtered(_shared_cube(spark, data_dir), neighborhood, limit)


def recommendations_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommendations_by_neighborhood(_shared_cube(spark, data_dir))


def recommendations_for_subject(spark: SparkSession, data_dir: str, subject: str = "Ward 7") -> DataFrame:
    return recommend.recommendations_for_subject(_shared_cube(spark, data_dir), subject)


# --- filters and profiles -------------------------------------------------------------

def filter_combined(spark: SparkSession, data_dir: str, **criteria) -> DataFrame:
    params = dict(neighborhood="Ward 7", category="pothole", status="resolved",
                  start_date="2025-01-01", end_date="2025-06-30", min_severity=3)
    params.update(criteria)
    return profile.filter_complaints(_complaints(spark, data_dir), **params)


def filter_text(spark: SparkSession, data_dir: str, neighborhood: str = "ward 7", category: str = "POTHOLE",
                status: str = "Resolved") -> DataFrame:
    return profile.filter_complaints(_complaints(spark, data_dir), neighborhood=neighborhood,
                                     category=category, status=status)


def filter_dates(spark: SparkSession, data_dir: str, start_date: str = "2025-03-01",
                 end_date: str = "2025-03-31") -> DataFrame:
    return profile.filter_complaints(_complaints(spark, data_dir), start_date=start_date, end_date=end_date)


def filter_severity(spark: SparkSession, data_dir: str, min_severity: int = 4) -> DataFrame:
    return profile.filter_complaints(_complaints(spark, data_dir), min_severity=min_severity)


def complaint_profile(spark: SparkSession, data_dir: str, neighborhood: str | None = "Ward 7",
                      category: str | None = None, status: str | None = None, min_severity: int = 3) -> DataFrame:
    req = profile.ComplaintRequest(neighborhood=neighborhood, category=category, status=status,
                                   min_severity=min_severity)
    return profile.complaint_profile(_cube(spark, data_dir), req)


def profile_counts(spark: SparkSession, data_dir: str, neighborhood: str | None = None,
                   category: str | None = "pothole", status: str | None = None, min_severity: int = 2) -> DataFrame:
    req = profile.ComplaintRequest(neighborhood=neighborhood, category=category, status=status,
                                   min_severity=min_severity)
    return profile.profile_counts(_cube(spark, data_dir), req)


def profile_sample(spark: SparkSession, data_dir: str, neighborhood: str | None = "Ward 7",
                   category: str | None = None, status: str | None = "pending", min_severity: int = 0) -> DataFrame:
    req = profile.ComplaintRequest(neighborhood=neighborhood, category=category, status=status,
                                   min_severity=min_severity)
    return profile.profile_sample(_complaints(spark, data_dir), req)


# --- whether a gap holds up -------------------------------------------------------------

def disparity_at_equal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.disparity_at_equal_mix(_cube(spark, data_dir))


def disparity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.disparity_confidence(_cube(spark, data_dir))


def disparity_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.disparity_onset(rows_as_cube(_complaints(spark, data_dir), {"month": fairness.report_month()}))


# --- ledger ----------------------------------------------------------------------------

def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_build(_table(spark, data_dir, "decisions"), _table(spark, data_dir, "calls"))


def ledger_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_citations(_table(spark, data_dir, "calls"))


def ledger_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_affected(_table(spark, data_dir, "calls"))


def ledger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_count(_table(spark, data_dir, "ledger"))


def ledger_latest(spark: SparkSession, data_dir: str, limit: int | None = 10) -> DataFrame:
    return ledger.ledger_latest(_table(spark, data_dir, "ledger"), limit)


def ledger_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_attention(_table(spark, data_dir, "ledger"))


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_totals(_table(spark, data_dir, "ledger"))


def ledger_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_function_usage(_table(spark, data_dir, "ledger"))


def ledger_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_activity_daily(_table(spark, data_dir, "ledger"))


# --- calls and requests -------------------------------------------------------------------

def request_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_arguments(_table(spark, data_dir, "calls"))


def call_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.call_failures(_table(spark, data_dir, "calls"))


def decisions_without_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.decisions_without_calls(_table(spark, data_dir, "decisions"), _table(spark, data_dir, "calls"))


def orphan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.orphan_calls(_table(spark, data_dir, "decisions"), _table(spark, data_dir, "calls"))


def unbacked_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures in answers that no cited result contains."""
    return answers.unbacked_figures(_table(spark, data_dir, "decisions"), _table(spark, data_dir, "calls"))


def cited_figures_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each figure the assistant cited beside the one the complaints gave when it answered."""
    return replay.cited_figures_replay(
        _table(spark, data_dir, "decisions"), _table(spark, data_dir, "calls"), _complaints(spark, data_dir))


def question_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each question with the sitting it was asked in."""
    return answers.question_sessions(_table(spark, data_dir, "decisions"), gap_minutes)


# --- export hygiene ------------------------------------------------------------------------

def complaint_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.complaint_latest(_complaints(spark, data_dir))


def duplicate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_complaints(_complaints(spark, data_dir))


def neighborhood_band_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.neighborhood_band_conflicts(_cube(spark, data_dir))


def neighborhood_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.neighborhood_name_variants(_complaints(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_complaints(spark, data_dir))


def resolution_days_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resolution_days_consistency(_complaints(spark, data_dir))


# --- CSV export ingest ----------------------------------------------------------------------

def complaint_csv_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export rows: write typed rows and the quarantine under ``out_dir`` (a fresh
    folder under the checkpoint root by default) and return the typed rows as written."""
    out = out_dir or scratch_path(spark, "csv-load")
    rows = _table(spark, data_dir, "complaint_text")
    csv_ingest.ingest_export(rows, f"{out}/complaints", f"{out}/quarantine", mode="errorifexists")
    return spark.read.parquet(f"{out}/complaints")


def complaint_csv_files(spark: SparkSession, path: str, out_dir: str, date_format: str | None = None,
                        multi_line: bool = True) -> DataFrame:
    """Load CSV export files (a file, folder or pattern) as ``complaint_csv_load`` loads the table,
    and report per file what was loaded and rejected.

    ``date_format`` names a further Spark datetime pattern in which the files write dates.
    """
    return csv_ingest.import_csv_folder(spark, path, out_dir, date_format, multi_line)


def complaint_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_ingest.quarantine_rows(_table(spark, data_dir, "complaint_text"))


# --- bulk answers -----------------------------------------------------------------------------

def batch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.batch_profiles(_table(spark, data_dir, "calls"), _cube(spark, data_dir))


def batch_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.batch_dispatch(_table(spark, data_dir, "calls"), _complaints(spark, data_dir))


# --- multi-report jobs ---------------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard table under ``out_dir`` (a fresh folder under the checkpoint root by
    default) and return the headline row."""
    return dashboard.dashboard_refresh(_complaints(spark, data_dir), out_dir or scratch_path(spark, "dashboard"))


def refresh_from_changes(spark: SparkSession, data_dir: str, last_refresh: str = "2025-12-01 00:00:00",
                         out_dir: str | None = None) -> DataFrame:
    """Store the dashboard reports as of ``last_refresh``, update them from later changes only, and
    return what moved in each neighborhood. Tables go to ``out_dir`` (a fresh folder under the
    checkpoint root by default)."""
    return refresh.refresh_from_changes(
        _complaints(spark, data_dir), _table(spark, data_dir, "complaint_updates"), last_refresh,
        out_dir or scratch_path(spark, "refresh"))


def report_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four report documents under ``out_dir`` and return them as (report, document)."""
    out = out_dir or scratch_path(spark, "reports")
    cube = _shared_cube(spark, data_dir)
    docs = reports.report_documents(cube)
    reports.write_documents(docs, out)
    return spark.read.text(out).select(F.col("report"), F.col("value").alias("document"))


def attention_vs_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.attention_vs_fairness(_shared_cube(spark, data_dir), _table(spark, data_dir, "ledger"))


def clean_fairness_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge exports, status changes and raw export lines, tidy the spellings, and score the
    neighborhoods. Tables go to ``out_dir`` (a fresh folder under the checkpoint root by default)."""
    return clean_audit.clean_fairness_audit(
        _complaints(spark, data_dir), _table(spark, data_dir, "complaint_updates"),
        _table(spark, data_dir, "complaint_text"), out_dir or scratch_path(spark, "clean-audit"))


# --- predictions ---------------------------------------------------------------------------------

def resolution_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.resolution_days_model(_complaints(spark, data_dir))


def underserved_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.underserved_forecast(_complaints(spark, data_dir))


def resolution_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean absolute error of the duration model beside the pair-mean baseline."""
    return models.model_report(_complaints(spark, data_dir))


def underserved_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighborhood forecast replayed month by month against what happened next."""
    return models.forecast_backtest(_complaints(spark, data_dir))


def complaint_update_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes that name no known complaint: rows and distinct ids."""
    return quality.unknown_update_ids(_complaints(spark, data_dir), _table(spark, data_dir, "complaint_updates"))
