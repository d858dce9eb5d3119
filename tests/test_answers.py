"""Unbacked figures and freshly answered questions, against plain Python."""

import datetime as dt
import json
import re

from wardscope.operators.answers import question_sessions, unbacked_figures
from wardscope.operators.ledger import ledger_build
from wardscope.sources.tables import CALLS_SCHEMA, DECISIONS_SCHEMA, read_table

T0 = dt.datetime(2025, 5, 1, 9)


def figures(text):
    return {float(f) for f in re.findall(r"[0-9]+(?:\.[0-9]+)?", text)}


def walk(value):
    if isinstance(value, dict):
        return set().union(*(figures(k) | walk(v) for k, v in value.items()), set())
    if isinstance(value, list):
        return set().union(*map(walk, value), set())
    if isinstance(value, str):
        return figures(value)
    return {abs(float(value))} if isinstance(value, (int, float)) and not isinstance(value, bool) else set()


def backed_by(result):
    try:
        doc = json.loads(result) if result is not None else None
    except ValueError:
        return set()
    return walk(doc) if isinstance(doc, dict) and "error" not in doc else set()


def check_figures(spark, decisions, calls):
    expected = {}
    cited = {r["decision_key"]: r["data_points_cited"] for r in ledger_build(decisions, calls).collect()}
    for row in decisions.dropDuplicates(["decision_key"]).collect():
        stated = figures(re.sub(r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "", row["response"] or ""))
        if stated:
            backed = set().union(*(backed_by(c["result"]) for c in cited[row["decision_key"]]), set())
            expected[row["decision_key"]] = (len(stated), sorted(stated - backed))
    found = {r["decision_key"]: (r["figures"], r["unbacked"]) for r in unbacked_figures(decisions, calls).collect()}
    assert found == expected
    return found


def test_figures_equal_a_walk_through_the_results(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        assert check_figures(spark, *(read_table(spark, data_dir, name) for name in ("decisions", "calls")))


def test_figures_at_any_depth(spark):
    # Made-up answers and results.
    result = json.dumps({"Ward 12": [[{"a": -3.50, "note": 'up "7" \\ of 8 é'}], 1200, True, None], "big": 1.5e3})
    answers = ["1,200 of 12 wards, 3.5 days, 7 and 8.0", "1500 and 1,5000 and 9", "none", None, "5", "6", "7 8"]
    decisions = spark.createDataFrame([(i, T0, "?", a) for i, a in enumerate(answers)] + [(0, T0, "?", answers[0])], DECISIONS_SCHEMA)
    results = [result, result, result, result, '{"error": 5}', "[6]", result + " 7"]
    calls = spark.createDataFrame([(i, 0, "tool_query_complaints", None, r) for i, r in enumerate(results)], CALLS_SCHEMA)
    assert check_figures(spark, decisions, calls) == {
        0: (5, []), 1: (4, [1.0, 9.0, 5000.0]), 4: (1, [5.0]), 5: (1, [6.0]), 6: (2, [7.0, 8.0])}


def test_sessions_split_only_after_more_than_the_gap(spark):
    minutes = [0, 30, 60, 90.001, 500, 500, 470.0]
    rows = [(i, T0 + dt.timedelta(minutes=m), "?", None) for i, m in enumerate(minutes)]
    found = {r["decision_key"]: tuple(r)[3:] for r in question_sessions(spark.createDataFrame(rows, DECISIONS_SCHEMA)).collect()}
    assert found == {0: (1, 3), 1: (2, 3), 2: (3, 3), 3: (1, 1), 6: (1, 3), 4: (2, 3), 5: (3, 3)}
