"""JSON documents, bulk dispatch and the dashboard agree with the single reports."""

import json
import os

import pandas as pd

from wardscope import jobs


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_report_documents_match_reports(spark, sf_dir):
    docs = {r.report: json.loads(r.document) for r in jobs.report_json_export(spark, sf_dir).collect()}
    assert set(docs) == {"summary", "fairness", "disparity", "recommendations"}
    assert docs["summary"] == _rows(jobs.summary_stats(spark, sf_dir))[0]
    overall = _rows(jobs.fairness_overall(spark, sf_dir))[0]
    overall.pop("neighborhoods_scored")
    scores = sorted(_rows(jobs.fairness_scores(spark, sf_dir)), key=lambda r: r["position"])
    for s in scores:
        s.pop("position")
    fair = docs["fairness"]
    assert fair.pop("neighborhood_breakdown") == scores
    assert fair == overall
    bands = {r["income_band"]: r for r in _rows(jobs.income_band_stats(spark, sf_dir))}
    for b in bands.values():
        b.pop("income_band")
        b.pop("position")
    assert docs["disparity"]["income_band_comparison"] == bands
    ratio = _rows(jobs.disparity_ratio(spark, sf_dir))[0]
    assert docs["disparity"]["disparity_ratio"] == ratio["disparity_ratio"]
    recs = sorted(_rows(jobs.recommendations(spark, sf_dir)), key=lambda r: r["position"])
    rdoc = docs["recommendations"]
    assert rdoc["recommendations"] == [{k: r[k] for k in ("priority", "action", "reason", "impact")} for r in recs]
    assert rdoc["total_recommendations"] == (recs[0]["total_recommendations"] if recs else 0)


def test_dashboard_headline_agrees_with_reports(spark, sf_dir, tmp_path):
    head = _rows(jobs.dashboard_refresh(spark, sf_dir, str(tmp_path / "dash")))[0]
    summ = _rows(jobs.summary_stats(spark, sf_dir))[0]
    for k in ("total_complaints", "resolved", "pending", "resolution_rate"):
        assert head[k] == summ[k]
    overall = _rows(jobs.fairness_overall(spark, sf_dir))[0]
    assert head["overall_fairness_score"] == overall["overall_fairness_score"]
    assert head["most_disadvantaged"] == overall["most_disadvantaged"]
    flagged = sum(1 for r in _rows(jobs.fairness_scores(spark, sf_dir)) if r["is_disadvantaged"])
    assert head["disadvantaged_count"] == flagged
    alert = _rows(jobs.disparity_alert(spark, sf_dir))[0]
    assert (head["disparity_ratio"], head["alert"]) == (alert["disparity_ratio"], alert["alert"])
    for name in ("summary", "fairness", "tiers", "ranking", "band", "matrix", "scatter", "recommendations"):
        assert os.path.isdir(tmp_path / "dash" / name)


def test_report_card_agrees_with_the_single_reports(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        c = pd.read_parquet(os.path.join(data_dir, "complaints.parquet"))
        c = c[c.neighborhood.notna()]
        card = {r.neighborhood: r for r in jobs.neighborhood_report_card(spark, data_dir).collect()}
        scores = {r.neighborhood: r for r in jobs.fairness_scores(spark, data_dir).collect()}
        tiers = {r.neighborhood: r.tier for r in jobs.fairness_tiers(spark, data_dir).collect()}
        ranks = {r.neighborhood: r.position for r in jobs.resolution_ranking(spark, data_dir).collect()}
        backlog = {r.neighborhood: r.open_complaints for r in jobs.backlog_by_neighborhood(spark, data_dir).collect()}
        assert set(card) == set(scores) | set(backlog)
        for name, r in card.items():
            rows = c[c.neighborhood == name]
            resolved = rows[rows.status == "resolved"]
            long_waits = int((resolved.resolution_days > 14).sum())
            assert r.open_complaints == backlog.get(name, 0)
            assert r.long_waits == long_waits
            assert r.long_wait_share == (long_waits / len(resolved) if len(resolved) else None)
            s = scores.get(name)
            assert r.fairness_score == (s.fairness_score if s else None)
            assert r.is_disadvantaged == (s.is_disadvantaged if s else None)
            assert r.tier == tiers.get(name) and r.speed_rank == ranks.get(name)
