"""Bulk answers equal answering each request on its own."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

from wardscope import jobs


def r1(total, count):
    if not count:
        return None
    return float((Decimal(str(total)) / Decimal(count)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def one_profile(c, req):
    m = pd.Series(True, index=c.index)
    for k in ("neighborhood", "category", "status"):
        v = getattr(req, k)
        if v:
            m &= c[k].str.lower() == v.lower()
    if req.min_severity:
        m &= c["severity"] >= req.min_severity
    s = c[m]
    res = s[s["status"] == "resolved"]
    days = res["resolution_days"].dropna()
    sev = s["severity"].dropna()
    return (len(s), int((s["status"] == "resolved").sum()), int(s["status"].isin(["pending", "in_progress"]).sum()),
            r1(sum(Decimal(str(x)) for x in days), len(days)), r1(int(sev.sum()), len(sev)),
            s["neighborhood"].dropna().nunique())


def test_batch_profiles_equal_single_requests(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        c = pd.read_parquet(os.path.join(data_dir, "complaints.parquet"))
        reqs = {(r.decision_key, r.call_seq): r for r in jobs.request_arguments(spark, data_dir).collect()
                if r.function_name == "tool_query_complaints" and r.args_error is None}
        got = {(r.decision_key, r.call_seq): r for r in jobs.batch_profiles(spark, data_dir).collect()}
        assert set(got) == set(reqs)
        cache = {}
        for key, req in reqs.items():
            sig = (req.neighborhood, req.category, req.status, req.min_severity)
            if sig not in cache:
                cache[sig] = one_profile(c, req)
            g = got[key]
            assert (g.total_matching, g.resolved, g.pending, g.avg_resolution_days, g.avg_severity,
                    g.matched_neighborhoods) == cache[sig], (sig, g)
