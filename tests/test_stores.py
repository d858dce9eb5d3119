"""Tables written batch by batch: numbering, reruns, failed writes and resets, on small frames built here."""

import datetime as dt

import pytest

from wardscope.operators.ledger import ledger_build
from wardscope.sources.tables import CALLS_SCHEMA, DECISIONS_SCHEMA

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def _entries(spark, keys):
    # Invented questions and answers for the test.
    decisions = spark.createDataFrame(
        [(k, T0 + dt.timedelta(minutes=k), f"question {k}", "x" * 600 if k == 4 else f"answer {k}") for k in keys],
        DECISIONS_SCHEMA)
    calls = spark.createDataFrame(
        [(1, 0, "tool_query_complaints", "{}", '{"by_neighborhood": {"Ward 1": 3}}'),
         (1, 1, "tool_query_complaints", "{}", '{"by_neighborhood": {"Ward 2": 1}}'),
         (2, 0, "tool_compute_fairness", "{}", '{"neighborhood_breakdown": [{"neighborhood": "Ward 1"}, {"neighborhood": "Ward 2"}]}'),
         (2, 1, "tool_query_complaints", "{}", '{"by_neighborhood": {"Ward 2": 5}}'),
         (3, 0, "tool_get_recommendations", '{"neighborhood": "Ward 3"}', '{"total_recommendations": 1}'),
         (3, 1, "tool_unknown", "{}", None)],
        CALLS_SCHEMA)
    return ledger_build(decisions, calls)


def test_ledger_build_cases(spark):
    rows = {r.decision_key: r for r in _entries(spark, [1, 2, 3, 4]).collect()}
    assert (len(rows[1].functions_called), len(rows[1].data_points_cited), rows[1].neighborhoods_affected) == (2, 1, ["Ward 2"])
    assert (len(rows[2].functions_called), len(rows[2].data_points_cited), rows[2].neighborhoods_affected) == (2, 2, ["Ward 1", "Ward 2"])
    assert (len(rows[3].functions_called), len(rows[3].data_points_cited), rows[3].neighborhoods_affected) == (2, 1, [])
    assert (rows[4].functions_called, rows[4].data_points_cited, rows[4].neighborhoods_affected) == ([], [], [])
    assert len(rows[4].response) == 500
