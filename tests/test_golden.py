"""Hand-worked expectations on a small export built here (made-up complaints, with odd rows:
an unreadable date and duration, a NaN, a null neighborhood, 'Resolved' and 'rejected')."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from wardscope.operators import disparity, fairness
from wardscope.operators.cube import complaint_cube
from wardscope.sources.csv_ingest import load_complaint_rows
from wardscope.sources.tables import COMPLAINT_TEXT_SCHEMA

EXPORT = '''id,category,neighborhood,income_band,severity,status,date_reported,date_resolved,resolution_days,citizen_feedback
1,pothole,Ward 1,low,4,resolved,2025-01-01,2025-01-15,14,slow
2,water_leak,Ward 1,low,5,resolved,2025-01-02,2025-01-24,22,"slow, ""very"" slow"
3,pothole,Ward 1,low,3,pending,2025-01-03,,,
4,noise,Ward 1,low,2,in_progress,2025-01-04,,,N/A
5,pothole,Ward 2,high,4,resolved,2025-01-05,2025-01-06,1,fine
6,noise,Ward 2,high,3,resolved,2025-01-06,2025-01-08,2,fine
7,pothole,Ward 10,medium,3,resolved,2025-01-07,2025-01-20,13,
8,noise,Ward 10,low,2,resolved,2025-01-08,2025-01-21,13,
9,garbage,Ward 3,medium,1,resolved,2025-01-09,unknown,soon,
10,garbage,,high,2,resolved,2025-01-10,2025-01-15,5,
11,noise,Ward 10,medium,,pending,2025-01-11,,NaN,
12,garbage,Ward 10,medium,4,pending,2025-01-12,,,
13,pothole,Ward 10,medium,5,in_progress,2025-01-13,,,
14,pothole,Ward 4,low,5,pending,2025-01-14,,,
15,noise,Ward 2,high,1,Resolved,2025-01-15,2025-01-24,9,
16,garbage,Ward 2,high,2,rejected,2025-01-16,,,
'''


@pytest.fixture(scope="module")
def complaints(spark):
    rows = list(csv.reader(io.StringIO(EXPORT)))[1:]
    text = spark.createDataFrame([("edge.csv", i + 2, *r) for i, r in enumerate(rows)], COMPLAINT_TEXT_SCHEMA)
    return load_complaint_rows(text).drop("source_file", "line_no").withColumn(
        "received_at", F.col("date_reported"))


@pytest.fixture(scope="module")
def cube(complaints):
    return complaint_cube(complaints)


def test_load_reads_odd_fields(complaints):
    rows = {r.id: r for r in complaints.collect()}
    assert len(rows) == 16
    assert rows[9].date_resolved is None and rows[9].resolution_days is None
    assert rows[11].resolution_days is None and rows[11].severity is None
    assert rows[10].neighborhood is None
    assert rows[2].citizen_feedback == 'slow, "very" slow'
    assert rows[4].citizen_feedback is None


def test_fairness_scores(cube):
    got = [r.asDict() for r in fairness.fairness_scores(cube).orderBy("position").collect()]
    expected = [
        ("Ward 2", "high", 2, 0, 1.5, 3.5, 0.15, 15.0, False),
        ("Ward 1", "low", 2, 2, 18.0, 4.5, 1.8, 20.0, True),
        ("Ward 10", "medium", 2, 3, 13.0, 2.5, 1.3, 70.0, False),
        ("Ward 3", "medium", 1, 0, None, 1.0, None, 100.0, False),
    ]
    assert [(r["neighborhood"], r["income_band"], r["total_complaints"], r["pending_complaints"],
             r["avg_resolution_days"], r["avg_severity"], r["deviation_ratio"], r["fairness_score"],
             r["is_disadvantaged"]) for r in got] == expected
    assert [r["position"] for r in got] == [1, 2, 3, 4]
    tiers = {r.neighborhood: r.tier for r in fairness.fairness_tiers(cube).collect()}
    assert tiers == {"Ward 2": "poor", "Ward 1": "poor", "Ward 10": "fair", "Ward 3": "fair"}


def test_fairness_overall_and_category(cube):
    o = fairness.fairness_overall(cube).first()
    assert (o.overall_fairness_score, o.global_avg_resolution_days, o.most_disadvantaged, o.category_filter,
            o.neighborhoods_scored) == (51.2, 10.0, "Ward 2", "all categories", 4)
    pot = {r.neighborhood: r for r in fairness.fairness_by_category(cube, "POTHOLE").collect()}
    assert {k: v.fairness_score for k, v in pot.items()} == {"Ward 2": 10.7, "Ward 1": 50.0, "Ward 10": 60.7}
    assert {k: v.pending_complaints for k, v in pot.items()} == {"Ward 2": 0, "Ward 1": 2, "Ward 10": 3}
    assert fairness.fairness_overall(cube, "POTHOLE").first().global_avg_resolution_days == 9.3


def test_disparity(cube):
    bands = {r.income_band: r for r in disparity.income_band_stats(cube).collect()}
    assert {b: (r.avg_resolution_days, r.median_resolution_days, r.avg_severity, r.total_complaints,
                r.complaints_over_14_days, r.position) for b, r in bands.items()} == {
        "low": (16.3, 14.0, 3.7, 3, 1, 1), "medium": (13.0, 13.0, 2.0, 2, 0, 2), "high": (2.7, 2.0, 3.0, 3, 0, 3)}
    d = disparity.disparity_ratio(cube).first()
    assert (d.low_avg, d.high_avg, d.disparity_ratio) == (16.3, 2.7, 6.0)
    assert "6.0" in d.disparity_summary
    assert disparity.disparity_alert(cube).first().alert is True
