"""Dashboard reports updated from changes against reports computed from all rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows_of
from wardscope import jobs
from wardscope.operators.breakdowns import neighborhood_report_card
from wardscope.operators.cube import complaint_cube
from wardscope.operators.quality import upsert_complaints
from wardscope.plans.dashboard import report_tables
from wardscope.plans.refresh import StoredDashboard
from wardscope.sources.tables import COMPLAINTS_SCHEMA, UPDATES_SCHEMA, read_table


def _same(left, right):
    a, b = left.toPandas(), right.toPandas()
    assert rows_of(a, a.columns) == rows_of(b, a.columns)


def _day(number):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=number)


def test_changes_move_complaints_between_cells(spark, tmp_path):
    # Invented complaints: 1 and 2 share a cell; 1, which holds its smallest id and first date, leaves it.
    def complaint(number, status, received, ward="Ward 1", days=None):
        return (number, "noise", ward, "low", 3, status, _day(number), None, days, "made up", _day(received))

    def rows(*complaints):
        return spark.createDataFrame(list(complaints), COMPLAINTS_SCHEMA)

    def changes(*updates):
        return spark.createDataFrame(list(updates), UPDATES_SCHEMA)

    stored = StoredDashboard(spark, str(tmp_path / "dashboard"))
    batches = [
        (rows(complaint(1, "pending", 10), complaint(2, "pending", 10), complaint(3, "resolved", 10, days=4.0)),
         changes((9, "resolved", None, 1.0, None, _day(40)))),
        # Complaint 9 arrives after its change was, but was exported before it.
        (rows(complaint(9, "pending", 20), complaint(3, "resolved", 20, ward="Ward 2", days=4.0)),
         changes((1, "resolved", _day(21), 20.0, None, _day(21)))),
        # The same changes once more, and an older one that no longer counts.
        (rows(complaint(9, "pending", 20)),
         changes((1, "resolved", _day(21), 20.0, None, _day(21)), (1, "in_progress", None, None, None, _day(12)))),
    ]
    exported, updates = rows(), changes()
    for number, (new_rows, new_changes) in enumerate(batches):
        stored.apply(number, new_rows, new_changes)
        exported, updates = exported.unionByName(new_rows), updates.unionByName(new_changes)
        _same(stored.cube(number), complaint_cube(upsert_complaints(exported, updates)))
    _same(stored.cube(2), stored.cube(1))
    stored.apply(1, *batches[1])
    _same(stored.cube(1), stored.cube(2))


def test_reports_equal_a_full_refresh(spark, odd_dir, tmp_path):
    complaints, updates = (read_table(spark, odd_dir, name) for name in ("complaints", "complaint_updates"))
    since = F.lit("2025-09-01 00:00:00").cast("timestamp_ntz")
    moved = jobs.refresh_from_changes(spark, odd_dir, "2025-09-01 00:00:00", str(tmp_path / "dashboard"))
    before = complaint_cube(upsert_complaints(
        complaints.where(F.col("received_at") < since), updates.where(F.col("updated_at") < since))).checkpoint()
    after = complaint_cube(upsert_complaints(complaints, updates)).checkpoint()
    stored = StoredDashboard(spark, str(tmp_path / "dashboard"))
    for name, report in report_tables(after).items():
        _same(stored.report(name, 1), report)
    card = ["neighborhood", "fairness_score", "is_disadvantaged", "open_complaints"]
    now, then = (neighborhood_report_card(cube).select(*card).toPandas() for cube in (after, before))
    got = moved.toPandas()
    assert set(got.neighborhood) == set(now.neighborhood) | set(then.neighborhood)
    assert rows_of(got[got.neighborhood.isin(now.neighborhood)], card) == rows_of(now, card)
    old = ["neighborhood", "score_before", "disadvantaged_before", "open_before"]
    assert rows_of(got[got.neighborhood.isin(then.neighborhood)], old) == rows_of(then, card)
    assert (got[~got.neighborhood.isin(now.neighborhood)].open_complaints == 0).all()
    assert (got[~got.neighborhood.isin(then.neighborhood)].open_before == 0).all()


def test_stored_versions_leave_out_texts_that_no_report_shows(spark, tmp_path):
    stored = StoredDashboard(spark, str(tmp_path / "dashboard"))
    complaint = (1, "noise", "Ward 1", "low", 3, "pending", _day(1), None, None, "made up", _day(2))
    stored.apply(0, spark.createDataFrame([complaint], COMPLAINTS_SCHEMA), spark.createDataFrame([], UPDATES_SCHEMA))
    written = spark.read.parquet(str(tmp_path / "dashboard" / "versions"))
    assert written.count() == 1 and "citizen_feedback" not in written.schema.simpleString()
