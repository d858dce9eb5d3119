"""Each report against DuckDB SQL stating the same result, on the sf0.01 and odd tables."""

import pytest

from tests.conftest import assert_same, duck
from wardscope import jobs
from wardscope.operators import  disparity


def test_disparity_ratio_numbers(spark, sf_dir):
    got = jobs.disparity_ratio(spark, sf_dir).drop("disparity_summary")
    assert_same(got, duck(sf_dir, disparity.DISPARITY_RATIO_NUMBERS_SQL))


def test_approx_distinct_within_two_percent(spark, sf_dir, odd_dir):
    import pandas as pd, os, math
    for data_dir in (sf_dir, odd_dir):
        c = pd.read_parquet(os.path.join(data_dir, "complaints.parquet"))
        got = jobs.approx_summary_distinct(spark, data_dir).first()
        assert got.rows == len(c)
        for col, name in (("id", "ids"), ("neighborhood", "neighborhoods"), ("category", "categories"),
                          ("citizen_feedback", "feedback_texts")):
            exact = c[col].dropna().nunique()
            assert abs(getattr(got, name) - exact) <= math.ceil(0.02 * exact), (name, getattr(got, name), exact)


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n and v in values


def test_approx_percentiles_within_rank_error(spark, sf_dir, odd_dir):
    import pandas as pd, os
    for data_dir in (sf_dir, odd_dir):
        c = pd.read_parquet(os.path.join(data_dir, "complaints.parquet"))
        r = c[(c.status == "resolved") & c.resolution_days.notna()]
        for row in jobs.approx_band_percentiles(spark, data_dir).collect():
            vals = sorted(r[r.income_band == row.income_band].resolution_days)
            assert row.n == len(vals)
            for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                assert _rank_ok(vals, q, v), (row.income_band, q, v)
        for row in jobs.approx_neighborhood_percentiles(spark, data_dir).collect():
            vals = sorted(r[r.neighborhood == row.neighborhood].resolution_days)
            assert row.n == len(vals)
            for q, v in ((0.5, row.p50), (0.9, row.p90)):
                assert _rank_ok(vals, q, v), (row.neighborhood, q, v)


def test_recommendations_for_one_subject(spark, sf_dir):
    every = jobs.recommendations_for_subject(spark, sf_dir, "").toPandas()
    name = every["subject"].iloc[0]
    kept = jobs.recommendations_for_subject(spark, sf_dir, name.upper()).toPandas()
    expected = every[every["subject"].str.lower() == name.lower()]
    assert list(kept["rule"]) == list(expected["rule"])
    assert list(kept["position"]) == list(range(1, len(expected) + 1))
    assert jobs.recommendations_for_subject(spark, sf_dir, name[:-1]).count() == 0
