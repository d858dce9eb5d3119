"""Streaming queries on small rows built here (made-up complaints and assistant turns), fed in two
landing steps with a stop in between."""

import datetime as dt

from wardscope.sources.tables import COMPLAINTS_SCHEMA
from wardscope.streaming import queries as sq

T = dt.datetime(2025, 3, 1, 8, 0, 0)


def row(i, nb, status, received_days, band="low", days=5.0, reported_days=0):
    return (i, "pothole", nb, band, 3, status, T + dt.timedelta(days=reported_days), None, days, None,
            T + dt.timedelta(days=received_days))


FIRST = [
    row(1, "Ward 1", "pending", 0),
    row(2, "Ward 1", "resolved", 0, days=10.0),
    row(3, "Ward 2", "in_progress", 1, band="high", days=None),
    row(3, "Ward 2", "in_progress", 1, band="high", days=None),   # exact repeat
    row(4, None, "pending", 1),
]
SECOND = [
    row(1, "Ward 1", "resolved", 3, days=4.0),                    # re-export: no longer open
    row(3, "Ward 2", "in_progress", 1, band="high", days=None),   # repeat arriving in a later batch
    row(5, "Ward 2", "resolved", 4, band="high", days=2.0, reported_days=-150),  # reported long before
]


def _land(spark, folder, rows, part):
    spark.createDataFrame(rows, COMPLAINTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={part}")


def _run_twice(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    _land(spark, landing, FIRST, 1)
    start(sq.file_stream(spark, f"{landing}/*", COMPLAINTS_SCHEMA)).awaitTermination()
    _land(spark, landing, SECOND, 2)
    start(sq.file_stream(spark, f"{landing}/*", COMPLAINTS_SCHEMA)).awaitTermination()


def test_neighbouring_ids_are_looked_up_as_one_range(spark):
    rows = spark.range(1000).where("id < 500 OR id > 900")
    stored = spark.range(-5, 1005)
    near = sq._near_ids(rows)
    assert str(near).count(">=") == 2
    kept = {r[0] for r in stored.where(near).collect()}
    assert kept == {*range(500), *range(901, 1000)}
