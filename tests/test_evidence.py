"""Intervals, equal mix and onset of gaps, and the clean audit, on made-up complaints."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from wardscope import jobs
from wardscope.operators import evidence, fairness, quality
from wardscope.operators.cube import rows_as_cube
from wardscope.plans.clean_audit import clean_fairness_audit
from wardscope.sources.csv_ingest import load_complaint_rows
from wardscope.sources.tables import COMPLAINT_TEXT_SCHEMA, COMPLAINTS_SCHEMA, UPDATES_SCHEMA, read_table

DAY = dt.datetime(2025, 1, 10, 8)


def complaint(number, ward="A", band="low", days=1.0, category="noise", severity=3, reported=DAY, status="resolved"):
    return (number, category, ward, band, severity, status, reported, None, days, None, DAY)


def frame(spark, rows):
    return spark.createDataFrame(rows, COMPLAINTS_SCHEMA)


def test_interval_holds_the_stated_share_of_draws(spark):
    rng = np.random.default_rng(1)
    waits = {("low", "noise"): rng.exponential(12, 40).round(1), ("high", "noise"): rng.exponential(6, 35).round(1),
             ("low", None): np.full(50, 9.0), ("high", None): np.full(45, 3.0), ("low", "garbage"): np.ones(40)}
    rows = [complaint(i, band=band, category=category, days=float(d))
            for (band, category), own in waits.items() for i, d in enumerate(own)]
    found = {(r["scope"], r["category"]): r for r in evidence.disparity_confidence(rows_as_cube(frame(spark, rows))).collect()}
    again = evidence.disparity_confidence(rows_as_cube(frame(spark, rows[::-1]).repartition(5))).collect()
    assert sorted(map(str, found.values())) == sorted(map(str, again))
    assert set(found) == {("city", ""), ("category", "noise")}
    city = {band: np.concatenate([own for (b, _), own in waits.items() if b == band]) for band in ("low", "high")}
    for key, low, high in ((("city", ""), city["low"], city["high"]),
                           (("category", "noise"), waits["low", "noise"], waits["high", "noise"])):
        row = found[key]
        assert (row["low_rows"], row["high_rows"]) == (len(low), len(high))
        assert abs(row["ratio"] - low.mean() / high.mean()) < 1e-9
        drawn = rng.choice(low, (20_000, len(low))).mean(axis=1) / rng.choice(high, (20_000, len(high))).mean(axis=1)
        assert 0.005 <= (drawn <= row["lower"]).mean() <= 0.05 and 0.005 <= (drawn >= row["upper"]).mean() <= 0.05


def test_no_gap_is_left_when_days_depend_on_the_mix_only(spark):
    rows = [complaint(i, band=band, category=category, days=days) for band, counts in
            (("low", (9, 3, 1)), ("high", (2, 7, 0)), (None, (1, 1, 1)), ("medium", (0, 0, 2)))
            for (category, days), count in zip((("noise", 20.1), (None, 0.7), ("garbage", 5.0)), counts, strict=True)
            for i in range(count)]
    found = {r["income_band"]: r for r in evidence.disparity_at_equal_mix(rows_as_cube(frame(spark, rows))).collect()}
    assert {band: (r["resolved"], r["shared_rows"], r["equal_mix_ratio"]) for band, r in found.items()} == {
        "low": (13, 12, 1.0), "high": (9, 9, 1.0), "medium": (2, 0, None)}
    assert found["low"]["raw_ratio"] > 2 and found["high"]["raw_ratio"] == 1.0


def test_planted_shift_is_dated(spark):
    rows = []
    for month in range(1, 13):
        for i in range(8):
            reported = dt.datetime(2025, month, 3 + i)
            rows += [complaint(i, "Became slow", days=30.0 if month >= 8 else 5.0, reported=reported),
                     complaint(i, "Became fast", days=5.0 if month >= 4 else 40.0, reported=reported)]
            rows += [complaint(i, "Steady", days=6.0, reported=reported)] * 6
    cube = rows_as_cube(frame(spark, rows + [complaint(1, "Once")]), {"month": fairness.report_month()})
    found = {r["neighborhood"]: (r["change_month"], r["change"]) for r in evidence.disparity_onset(cube).collect()}
    assert found["Became slow"] == (dt.date(2025, 8, 1), "began")
    assert found["Became fast"] == (dt.date(2025, 4, 1), "ended")
    assert found["Steady"][1] == "none" and "Once" not in found


def test_open_backlog_adds_up(spark, sf_dir):
    history = jobs.backlog_history(spark, sf_dir).toPandas().sort_values(["neighborhood", "day"])
    assert (history["open_complaints"] >= 0).all()
    current = quality.upsert_complaints(read_table(spark, sf_dir, "complaints"), read_table(spark, sf_dir, "complaint_updates"))
    waiting = current.where("status IN ('pending', 'in_progress') AND date_reported IS NOT NULL").groupBy("neighborhood").count()
    left = {name: count for name, count in history.groupby("neighborhood")["open_complaints"].last().items() if count}
    assert left == {r["neighborhood"]: r["count"] for r in waiting.where("neighborhood IS NOT NULL").collect()}


def test_clean_audit_scores_each_complaint_once(spark, tmp_path):
    complaints = frame(spark, [
        complaint(1, "Ward 3", days=4.0), complaint(1, "Ward 3", days=4.0), complaint(2, "WARD  3 ", status="pending"),
        complaint(3, "ward 4", days=9.0, status=" Resolved", category="Road  damage")])
    updates = spark.createDataFrame([(2, "RESOLVED", None, 8.0, None, DAY + dt.timedelta(days=1))], UPDATES_SCHEMA)
    # Made-up export lines: a known id, two lines of a new one, an unreadable one.
    line = lambda number, key, days, file="b.csv": (
        file, number, key, "noise", " ward 4", "low", "2", "in progress" if days is None else "resolved", "2025-01-02", "", days or "", "")
    lines = spark.createDataFrame([line(2, "1", "99"), line(9, "5", "1", "a.csv"), line(3, "5", "3"), line(4, "?", "7"),
                                   line(5, "6", None)], COMPLAINT_TEXT_SCHEMA)
    scores = {r["neighborhood"]: r for r in clean_fairness_audit(complaints, updates, lines, str(tmp_path / "out")).collect()}
    assert {ward: (r["total_complaints"], r["pending_complaints"], r["avg_resolution_days"]) for ward, r in scores.items()} == {
        "ward 3": (2, 0, 6.0), "ward 4": (2, 1, 6.0)}
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).first()["raw_id"] == "?"
    clean = spark.read.parquet(str(tmp_path / "out/complaints"))
    assert sorted(r["id"] for r in clean.collect()) == [1, 2, 3, 5, 6]
    assert clean.where("id = 3").first()["category"] == "road_damage"


def test_clean_audit_equals_scores_of_the_clean_table(spark, sf_dir, tmp_path):
    """The written clean table, read by SQL, gives the same scores; names keep no case or outer spaces."""
    read = lambda name: read_table(spark, sf_dir, name)
    found = clean_fairness_audit(read("complaints"), read("complaint_updates"), read("complaint_text"), str(tmp_path / "out"))
    spark.read.parquet(str(tmp_path / "out/complaints")).coalesce(1).write.parquet(str(tmp_path / "clean"))
    part = next((tmp_path / "clean").glob("*.parquet"))
    (tmp_path / "complaints.parquet").write_bytes(part.read_bytes())
    assert_same(found, duck(str(tmp_path), fairness.FAIRNESS_SCORES_SQL))
    ids = read("complaints").select("id").union(load_complaint_rows(read("complaint_text")).select("id")).distinct()
    assert spark.read.parquet(str(tmp_path / "out/complaints")).count() == ids.count()
    shouted = read("complaints").withColumn("neighborhood", F.concat(F.lit(" "), F.upper("neighborhood"), F.lit("\t")))
    again = clean_fairness_audit(shouted.unionByName(shouted.limit(50)), read("complaint_updates"), read("complaint_text"),
                                 str(tmp_path / "again"))
    assert sorted(again.collect()) == sorted(found.collect())
