"""Ledger and call analytics: DuckDB statements where SQL states the result, brute force elsewhere."""

import json
import os

import pytest

from tests.conftest import assert_same, duck
from wardscope import jobs
from wardscope.config import KNOWN_FUNCTIONS
from wardscope.operators import ledger


def _names(result):
    """Brute-force reading of the names a cited result mentions."""
    if result is None:
        return []
    try:
        doc = json.loads(result)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    out = []
    for item in doc.get("neighborhood_breakdown") or [] if isinstance(doc.get("neighborhood_breakdown"), list) else []:
        if isinstance(item, dict) and isinstance(item.get("neighborhood"), str):
            out.append(item["neighborhood"])
    by = doc.get("by_neighborhood")
    if isinstance(by, dict):
        out.extend(by.keys())
    return out


def brute_citations(calls_pdf):
    calls = calls_pdf.drop_duplicates(subset=["decision_key", "call_seq"])
    out = {}
    for key, grp in calls.groupby("decision_key"):
        grp = grp.sort_values("call_seq")
        called = [(r.function_name, r.args_json) for r in grp.itertuples()]
        cited = {}
        for r in grp.itertuples():
            if r.function_name in KNOWN_FUNCTIONS:
                cited[r.function_name] = r.result_json
        names = sorted({n for res in cited.values() for n in _names(res)})
        out[int(key)] = (called, sorted(cited.items()), names, len(grp),
                         int(sum(1 for r in grp.itertuples() if r.function_name not in KNOWN_FUNCTIONS)))
    return out


def test_citations_match_brute_force(spark, sf_dir, odd_dir):
    import pandas as pd
    for data_dir in (sf_dir, odd_dir):
        calls_pdf = pd.read_parquet(os.path.join(data_dir, "calls.parquet"))
        expected = brute_citations(calls_pdf)
        got = {r.decision_key: ([(c.function, c.args) for c in r.functions_called],
                                [(d.function, d.result) for d in r.data_points_cited],
                                None, r.calls_made, r.unknown_calls)
               for r in jobs.ledger_citations(spark, data_dir).collect()}
        affected = {r.decision_key: list(r.neighborhoods_affected) for r in jobs.ledger_affected(spark, data_dir).collect()}
        assert set(got) == set(expected)
        for key, (called, cited, names, made, unknown) in expected.items():
            g = got[key]
            assert g[0] == called and g[1] == cited and g[3] == made and g[4] == unknown, key
            assert affected[key] == names, key


def test_ledger_build_trims_and_fills(spark, sf_dir):
    import pandas as pd
    decisions = pd.read_parquet(os.path.join(sf_dir, "decisions.parquet")).drop_duplicates(subset=["decision_key"])
    rows = {r.decision_key: r for r in jobs.ledger_build(spark, sf_dir).collect()}
    assert set(rows) == set(int(k) for k in decisions.decision_key)
    for d in decisions.itertuples():
        r = rows[int(d.decision_key)]
        expect = None if d.response is None else d.response[:500]
        assert r.response == expect
        assert r.functions_called is not None and r.neighborhoods_affected is not None


def brute_arguments(fn, args):
    """The argument rules, written plainly in Python."""
    takes = {"tool_query_complaints": ("neighborhood", "category", "status", "min_severity"),
             "tool_compute_fairness": ("category",), "tool_get_recommendations": ("neighborhood",)}
    empty = {"neighborhood": None, "category": None, "status": None, "min_severity": None}
    if args is None or args == "":
        doc = {}
    else:
        try:
            doc = json.loads(args)
        except ValueError:
            return empty, "bad_json"
        if not isinstance(doc, dict):
            return empty, "bad_json"
    if fn not in KNOWN_FUNCTIONS:
        return empty, "unknown_function"
    out = dict(empty)
    for key in takes.get(fn, ()):
        if key not in doc or doc[key] is None:
            continue
        v = doc[key]
        if key == "min_severity":
            import re
            if isinstance(v, bool):
                return empty, "bad_argument"
            if isinstance(v, (int, float)):
                if float(v) != int(v) or abs(v) > 2**31 - 1:
                    return empty, "bad_argument"
                n = int(v)
            elif isinstance(v, str):
                if v == "":
                    n = 0
                elif re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                    n = int(v)
                    if abs(n) > 2**31 - 1:
                        return empty, "bad_argument"
                else:
                    return empty, "bad_argument"
            else:
                return empty, "bad_argument"
            out[key] = n if n != 0 else None
        else:
            if not isinstance(v, str):
                return empty, "bad_argument"
            out[key] = v if v != "" else None
    return out, None


def test_request_arguments_match_brute_force(spark, sf_dir, odd_dir):
    import pandas as pd
    for data_dir in (sf_dir, odd_dir):
        calls = pd.read_parquet(os.path.join(data_dir, "calls.parquet")).drop_duplicates(subset=["decision_key", "call_seq"])
        got = {(r.decision_key, r.call_seq): r for r in jobs.request_arguments(spark, data_dir).collect()}
        assert len(got) == len(calls)
        for c in calls.itertuples():
            params, err = brute_arguments(c.function_name, c.args_json)
            r = got[(c.decision_key, c.call_seq)]
            assert r.args_error == err, (c.args_json, c.function_name, r)
            assert (r.neighborhood, r.category, r.status, r.min_severity) == (
                params["neighborhood"], params["category"], params["status"], params["min_severity"]), (c.args_json, r)


def test_ledger_latest_all_entries_numbered(spark, sf_dir):
    rows = jobs.ledger_latest(spark, sf_dir, limit=0).select("position", "id").collect()
    ids = sorted((r.id for r in rows), reverse=True)
    assert [r.id for r in sorted(rows, key=lambda r: r.position)] == ids
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_ledger_latest_rejects_negative(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.ledger_latest(spark, sf_dir, limit=-1)


def test_attention_vs_fairness_matches_sql(spark, sf_dir, odd_dir):
    from wardscope.operators import fairness
    for data_dir in (sf_dir, odd_dir):
        assert_same(jobs.attention_vs_fairness(spark, data_dir), duck(data_dir, fairness.ATTENTION_VS_FAIRNESS_SQL))


def test_call_failures_match_brute_force(spark, sf_dir, odd_dir):
    import pandas as pd
    for data_dir in (sf_dir, odd_dir):
        calls = pd.read_parquet(os.path.join(data_dir, "calls.parquet")).drop_duplicates(subset=["decision_key", "call_seq"])
        expected = {}
        for c in calls.itertuples():
            _, err = brute_arguments(c.function_name, c.args_json)
            failure = err
            if failure is None:
                doc = None
                try:
                    doc = json.loads(c.result_json) if c.result_json is not None else None
                except ValueError:
                    doc = None
                if isinstance(doc, dict) and "error" in doc:
                    failure = "error_result"
                elif c.result_json is None:
                    failure = "no_result"
            if failure:
                expected[(c.decision_key, c.call_seq)] = (c.function_name, failure)
        got = {(r.decision_key, r.call_seq): (r.function_name, r.failure)
               for r in jobs.call_failures(spark, data_dir).collect()}
        assert got == expected


def test_names_found_once_per_result_are_used(spark):
    calls = spark.createDataFrame(
        [(1, 0, "tool_query_complaints", "{}", "{}", ["Ward 9"]), (1, 1, "tool_query_complaints", "{}", "{}", ["Ward 2", None, "Ward 1"])],
        "decision_key long, call_seq long, function_name string, args_json string, result_json string, neighborhoods array<string>")
    assert ledger.citations(calls).first()["neighborhoods_affected"] == ["Ward 1", "Ward 2"]
    assert ledger.citations(calls.drop("neighborhoods")).first()["neighborhoods_affected"] == []
