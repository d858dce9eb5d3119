"""Results that must be exact: ratios at a limit, means near a rounding boundary, late and repeated rows."""

import datetime as dt

from pyspark.sql import functions as F

from wardscope.operators import breakdowns, fairness, quality
from wardscope.operators.cube import rows_as_cube
from wardscope.operators.ledger import neighborhoods_in
from wardscope.sources.csv_ingest import load_complaint_rows, quarantine_rows
from wardscope.sources.tables import COMPLAINT_TEXT_SCHEMA, COMPLAINTS_SCHEMA, UPDATES_SCHEMA

DAY = dt.datetime(2025, 3, 1, 8)


def complaint(number, ward, days, reported=DAY, received=DAY, status="resolved"):
    return (number, "pothole", ward, "low", 3, status, reported, None, days, None, received)


def test_ratio_at_the_limit_is_not_flagged(spark):
    rows = [complaint(i, "A" if i < 3 else "B", float(d)) for i, d in enumerate((4, 4, 5, 2, 2, 3))]
    scores = fairness.fairness_scores(rows_as_cube(spark.createDataFrame(rows, COMPLAINTS_SCHEMA)))
    assert {r["neighborhood"]: r["is_disadvantaged"] for r in scores.collect()} == {"A": False, "B": False}


def test_means_keep_full_precision(spark):
    rows = [complaint(i, "A", d) for i, d in enumerate((1.0, 1.0, 2.0))]
    cube = rows_as_cube(spark.createDataFrame(rows, COMPLAINTS_SCHEMA))
    assert abs(breakdowns.category_resolution(cube).first()["avg_resolution_days"] - 4 / 3) < 1e-15


def test_update_batches_merge_in_any_order(spark):
    base = spark.createDataFrame([complaint(1, "A", 1.0, status="pending")], COMPLAINTS_SCHEMA)
    change = lambda status, day: spark.createDataFrame(
        [(1, status, None, None, None, DAY + dt.timedelta(days=day))], UPDATES_SCHEMA)
    early, late = change("in_progress", 5), change("resolved", 10)
    merged = [quality.upsert_complaints(quality.upsert_complaints(base, a), b).collect()
              for a, b in ((early, late), (late, early))]
    assert merged[0] == merged[1]
    assert (merged[0][0]["status"], merged[0][0]["updated_at"]) == ("resolved", DAY + dt.timedelta(days=10))


def test_only_whole_results_without_errors_name_neighborhoods(spark):
    """Made-up results: valid, followed by other text, an error, not an object, null."""
    good = '{"by_neighborhood": {"Ward 1": 2}}'
    results = [good, good + " junk", '{"error": "x", "by_neighborhood": {"Ward 1": 2}}', "[1]", None]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(results)], "i int, r string")
    named = rows.select("i", neighborhoods_in(F.col("r")).alias("names")).orderBy("i").collect()
    assert [r["names"] for r in named] == [["Ward 1"], [], [], [], []]


def test_values_with_a_trailing_newline_are_quarantined(spark):
    """Deliberately corrupted export rows."""
    row = lambda number, key, day: ("f.csv", number, key, "pothole", "Ward 1", "low", "3", "pending", day, "", "", "")
    rows = spark.createDataFrame(
        [row(2, "5\n", "2025-01-01"), row(3, "6", "2025-01-01\n"), row(4, "7", "2025-01-01")], COMPLAINT_TEXT_SCHEMA)
    assert [r["id"] for r in load_complaint_rows(rows).collect()] == [7]
    assert quarantine_rows(rows).count() == 2


def test_durations_that_cannot_be_added_count_as_missing(spark):
    rows = [complaint(1, "A", 4.0), complaint(2, "A", float("nan")), complaint(3, "A", 1e19), complaint(4, "B", 4.0)]
    scores = fairness.fairness_scores(rows_as_cube(spark.createDataFrame(rows, COMPLAINTS_SCHEMA)))
    assert {(r["neighborhood"], r["total_complaints"], r["avg_resolution_days"], r["fairness_score"])
            for r in scores.collect()} == {("A", 3, 4.0, 100.0), ("B", 1, 4.0, 100.0)}
