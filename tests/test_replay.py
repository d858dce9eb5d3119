"""Cited figures against answering the same calls on the complaints received by then."""

import datetime as dt
import json

import pytest

from wardscope.operators.fairness import score_neighborhoods
from wardscope.plans.replay import FIGURES, cited_figures_replay, in_order, totals_as_of
from wardscope.sources.tables import CALLS_SCHEMA, COMPLAINTS_SCHEMA, DECISIONS_SCHEMA, read_table


def tables(spark, folder):
    return (read_table(spark, folder, name) for name in ("decisions", "calls", "complaints"))


def figure_of(function_name, result):
    document = json.loads(result) if result else {}
    value = document.get(FIGURES[function_name])
    return None if value is None else float(value)


def test_only_figures_that_are_numbers_are_checked(spark):
    at = dt.datetime(2025, 5, 1, 9)
    summary = "tool_get_summary_stats"
    results = ['{"total_complaints": 0}', '{"total_complaints": "0"}', '{"error": "x"}', None, "[1]", '{"total_complaints": 0} x',
               '{"total_complaints": 0.0}', '{"total_complaints": null}', '{"total_complaints": 2}']
    calls = [(1, i, summary, None, result) for i, result in enumerate(results)] * 2
    calls += [(9, 0, summary, None, results[0]), (1, 20, "other", None, results[0]),
              (1, 21, summary, "no json", results[0]), (1, 22, "tool_get_disparity_report", None, '{"disparity_ratio": 1.5}')]
    complaints = spark.createDataFrame([], COMPLAINTS_SCHEMA)
    found = cited_figures_replay(
        spark.createDataFrame([(1, at, "?", "")] * 2, DECISIONS_SCHEMA), spark.createDataFrame(calls, CALLS_SCHEMA), complaints)
    assert sorted((r["call_seq"], r["cited"], r["replayed"], r["confirmed"]) for r in found.collect()) == [
        (0, 0.0, 0.0, True), (6, 0.0, 0.0, True), (8, 2.0, 0.0, False), (21, 0.0, None, False), (22, 1.5, None, False)]


def test_running_totals_equal_adding_up(spark):
    hour = 3_600_000_000
    events = [("a", hour * (i * 7 % 5) + i * 11, i) for i in range(40)] + [(None, 5, 3), ("a", 100, None)]
    moments = [(key, at) for key in ("a", None, "b") for at in (-1, 0, 5, 100, 2 * hour, 2 * hour + 66, 9 * hour)]
    found = totals_as_of(spark.createDataFrame(events, "k string, at long, v long"),
                         spark.createDataFrame(moments * 2, "k string, at long"), ["k"], ["v"])
    assert {(r["k"], r["at"]): r["v"] for r in found.collect()} == {
        (key, at): sum(known) if (known := [v for k, t, v in events if k == key and t <= at and v is not None]) else None
        for key, at in moments}


def test_neighborhoods_with_known_totals_are_scored_where_they_are(spark):
    totals = spark.range(4).selectExpr(
        "id AS decision_key", "'Ward 1' AS neighborhood", "'low' AS income_band", "1L AS total_complaints", "1L AS open_rows",
        "13.0BD AS days_sum", "1L AS days_n", "20.0BD AS scope_sum", "2L AS scope_n", "1.0BD AS sev_sum", "1L AS sev_n")
    scored = score_neighborhoods(totals, ["decision_key"], totals_known=True).select("fairness_score", "is_disadvantaged")
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in scored.collect()] == [(70.0, False)] * 4


def test_questions_meet_the_totals_before_their_slot(spark):
    day = 24 * 3_600_000_000
    events = spark.createDataFrame([("a", 0, 1), ("a", 9 * day, 2), ("b", 30 * day, 4), ("b", 50 * day, 8)], "k string, at long, n long")
    questions = spark.createDataFrame([(30 * day, 1), (30 * day - 1, 2)], "at long, question int")
    rows = in_order(events, questions, ["k"], ["n"]).collect()
    assert sorted((r["slot"], r["turn"], r["k"], r["n"]) for r in rows if r["turn"] < 2) == [(7, 0, "a", 3), (7, 1, "b", 4)]
    assert [r["question"] for r in rows if r["turn"] == 2] == [2, 1]
    assert [r["turn"] for r in rows] == [0, 2, 1, 2]
