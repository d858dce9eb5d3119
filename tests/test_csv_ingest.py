"""The export load against the rules written out plainly in Python."""

import datetime as dt
import os
import re

import pandas as pd

from wardscope import jobs
from wardscope.sources.csv_ingest import load_complaint_rows
from wardscope.config import NULL_TOKENS
from wardscope.sources.tables import TEXT_FIELDS

DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?")


def py_date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text)
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = (int(m[4]), int(m[5]), int(m[6])) if m[4] else (0, 0, 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def py_load(row):
    f = {k: (None if row[k] in NULL_TOKENS else row[k]) for k in row.index if k not in ("source_file", "line_no")}
    if row["id"] == "id":
        return "header", None
    if f["id"] is None or not re.fullmatch(r"[+-]?[0-9]+", f["id"]) or not (-2**63 <= int(f["id"]) < 2**63):
        return "bad_id", None
    reported = py_date(f["date_reported"])
    if f["date_reported"] is not None and reported is None:
        return "bad_date_reported", None
    sev = None
    if f["severity"] is not None and re.fullmatch(r"\s*[+-]?[0-9]+(\.0+)?\s*", f["severity"]):
        v = int(float(f["severity"].strip()))
        sev = v if -2**31 <= v < 2**31 else None
    days = None
    if f["resolution_days"] is not None and re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", f["resolution_days"]):
        days = float(f["resolution_days"].strip())
    return None, (int(f["id"]), f["category"], f["neighborhood"], f["income_band"], sev, f["status"], reported,
                  py_date(f["date_resolved"]), days, f["citizen_feedback"])


def test_csv_load_and_quarantine_match_rules(spark, sf_dir, odd_dir):
    for data_dir in (sf_dir, odd_dir):
        text = pd.read_parquet(os.path.join(data_dir, "complaint_text.parquet"))
        loaded = {(r.source_file, r.line_no): r for r in jobs.complaint_csv_load(spark, data_dir).collect()}
        quarantined = {(r.source_file, r.line_no): r for r in jobs.complaint_csv_quarantine(spark, data_dir).collect()}
        headers = 0
        for _, row in text.iterrows():
            key = (row["source_file"], row["line_no"])
            reason, typed = py_load(row)
            if reason == "header":
                headers += 1
                assert key not in loaded and key not in quarantined
            elif reason:
                q = quarantined[key]
                assert q.reason == reason and q.raw_id == row["id"] and q.raw_date_reported == row["date_reported"]
            else:
                r = loaded[key]
                got = (r.id, r.category, r.neighborhood, r.income_band, r.severity, r.status, r.date_reported,
                       r.date_resolved, r.resolution_days, r.citizen_feedback)
                assert got == typed, (key, got, typed)
        assert len(loaded) + len(quarantined) + headers == len(text)


def test_csv_files_round_trip(spark, tmp_path):
    from wardscope.sources.csv_ingest import read_export_csv
    from wardscope.sources.tables import COMPLAINTS_SCHEMA, TEXT_FIELDS
    # Made-up complaints; feedback with a comma, doubled quotes and a line break.
    t = dt.datetime(2025, 2, 3, 4, 5, 6)
    rows = [
        (1, "pothole", "Ward 1", "low", 3, "resolved", t, t + dt.timedelta(days=2), 2.0, 'deep, "very" deep', t),
        (2, "noise", "Ward 2", "high", None, "pending", t, None, None, "line one\nline two", t),
        (-3, "garbage", None, "medium", 5, "in_progress", dt.datetime(2024, 2, 29), None, 1.5, None, t),
    ]
    src = spark.createDataFrame(rows, COMPLAINTS_SCHEMA).select(*TEXT_FIELDS)
    folder = str(tmp_path / "export")
    src.coalesce(1).write.options(header=True, escape='"', quote='"',
                                  timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(folder)
    text = read_export_csv(spark, folder, multi_line=True)
    assert text.where(text.source_file.isNull()).count() == 0
    loaded = load_complaint_rows(text).select(*TEXT_FIELDS)
    assert sorted(loaded.collect()) == sorted(src.collect())


def test_csv_files_with_another_date_format(spark, tmp_path):
    # Made-up export lines.
    (tmp_path / "export.csv").write_text(
        ",".join(TEXT_FIELDS) + "\n"
        "1,noise,Ward 1,low,2,resolved,04/03/2025,2025-03-09 10:00:00,5,ok\n"
        "2,noise,Ward 1,low,2,pending,2025-02-30,,,\n")
    jobs.complaint_csv_files(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"), "dd/MM/yyyy")
    rows = spark.read.parquet(str(tmp_path / "out/complaints")).collect()
    assert [(r.id, r.date_reported, r.date_resolved) for r in rows] == [
        (1, dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 9, 10))]
    refused = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert [(r.raw_id, r.reason) for r in refused] == [("2", "bad_date_reported")]


def test_csv_folder_is_read_by_header_and_reported_per_file(spark, tmp_path):
    # Made-up export files: usual columns, another order with more and fewer columns, no lines at all.
    folder = tmp_path / "exports"
    (folder / "source_file=march+april 2025.csv").mkdir(parents=True)
    header = ",".join(TEXT_FIELDS)
    (folder / "a.csv").write_text(
        f'{header}\n1,noise,Ward 1,low,2,resolved,2025-03-04,,5,"first, ""second""\nthird line"\n{header}\nx,noise,,,,,,,,\n')
    (folder / "source_file=march+april 2025.csv" / "part-0.csv").write_text(
        "extra,category,status,id,date_reported\n?,pothole,pending,7,05/03/2025\n?,garbage,resolved,8,2025-03-01\n")
    (folder / "none.csv").write_text(header + "\n")
    report = jobs.complaint_csv_files(spark, str(folder), str(tmp_path / "out"), "dd/MM/yyyy")
    assert sorted(tuple(r) for r in report.collect()) == [
        ("a.csv", 1, 1, 1, dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 4)),
        ("march+april 2025.csv", 2, 0, 0, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 5)),
        ("none.csv", 0, 0, 0, None, None)]
    rows = {r.id: r for r in spark.read.parquet(str(tmp_path / "out/complaints")).collect()}
    assert rows[1].citizen_feedback == 'first, "second"\nthird line'
    assert (rows[7].category, rows[7].status, rows[7].neighborhood, rows[7].severity) == ("pothole", "pending", None, None)
