"""Held-out accuracy of the duration model and consistency of the forecast."""

import math

from pyspark.sql import functions as F

from wardscope import jobs
from wardscope.operators import models
from wardscope.sources.tables import read_table


def test_duration_model_beats_pair_means_on_held_out_rows(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        complaints = read_table(spark, data_dir, "complaints")
        preds = jobs.resolution_days_model(spark, data_dir)
        rows = preds.collect()
        assert len(rows) == len({r.id for r in rows})
        assert all(r.predicted_days is not None and math.isfinite(r.predicted_days) for r in rows)
        test_ids = {r.id for r in models.labelled_rows(complaints).where(models.is_test()).select("id").distinct().collect()}
        assert {r.id for r in rows} == test_ids
        assert all(r.id % 10 == 0 for r in rows)
        report = models.model_report(complaints).first()
        assert report.model_mae <= report.baseline_mae


def test_forecast_rows_and_backtest(spark, sf_dir):
    complaints = read_table(spark, sf_dir, "complaints")
    fc = jobs.underserved_forecast(spark, sf_dir)
    rows = fc.collect()
    scored = jobs.fairness_by_month(spark, sf_dir).select("neighborhood").distinct().count()
    assert len(rows) == scored == len({r.neighborhood for r in rows})
    assert all(r.predicted_disadvantaged == (r.risk_ratio > 1.3) for r in rows if r.risk_ratio is not None)
    last = complaints.agg(F.max("date_reported")).first()[0]
    assert all(r.forecast_month.year * 12 + r.forecast_month.month == last.year * 12 + last.month + 1 for r in rows)
    bt = models.forecast_backtest(complaints).first()
    assert bt.true_alarms + bt.false_alarms + bt.missed <= bt.cases and bt.correct <= bt.cases
