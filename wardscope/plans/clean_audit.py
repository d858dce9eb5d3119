"""One clean table of complaints from exports, status changes and raw files, and its fairness scores."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions.expressions import tidy_spaces
from wardscope.operators.cube import rows_as_cube
from wardscope.operators.fairness import fairness_scores
from wardscope.operators.quality import upsert_complaints
from wardscope.sources.csv_ingest import ingest_export
from wardscope.sources.tables import MERGED_COMPLAINTS_SCHEMA

_LINE = ("source_file", "line_no")


def tidy_name(c: str) -> Column:
    """Lower-case text with single inner spaces and none at its ends; null if nothing is left."""
    return F.nullif(F.lower(tidy_spaces(c)), F.lit(""))


def tidy_complaints(complaints: DataFrame) -> DataFrame:
    """Neighborhoods, bands, categories and statuses in one spelling each."""
    return complaints.withColumns({
        **{name: tidy_name(name) for name in ("neighborhood", "income_band")},
        **{name: F.replace(tidy_name(name), F.lit(" "), F.lit("_")) for name in ("category", "status")}})


def merge_sources(complaints: DataFrame, updates: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Every complaint once: its current row, or its last export line if the table doesn't know its id."""
    current = upsert_complaints(complaints, updates)
    fields = [name for name in MERGED_COMPLAINTS_SCHEMA.fieldNames() if name in export_lines.columns]
    last = export_lines.groupBy("id").agg(F.max_by(F.struct(*fields[1:]), F.struct(*_LINE)).alias("line"))
    new = last.select("id", "line.*").join(complaints.select("id").distinct(), "id", "left_anti")
    return current.unionByName(new, allowMissingColumns=True)


def clean_fairness_audit(complaints: DataFrame, updates: DataFrame, export_rows: DataFrame, out_dir: str,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score the neighborhoods on clean, current complaints.

    Writes four tables under ``out_dir``, which must not hold them yet: loaded (the typed export
    lines), quarantine (unreadable ones, with file, line and reason), complaints (clean, each id
    once) and scores. Returns the scores as written.
    """
    spark = complaints.sparkSession
    place = {name: os.path.join(out_dir, name) for name in ("loaded", "quarantine", "complaints", "scores")}
    ingest_export(export_rows, place["loaded"], place["quarantine"], mode="errorifexists")
    merged = merge_sources(complaints, updates, spark.read.parquet(place["loaded"]))
    tidy_complaints(merged).write.parquet(place["complaints"])
    fairness_scores(rows_as_cube(spark.read.parquet(place["complaints"])), config).write.parquet(place["scores"])
    return spark.read.parquet(place["scores"])
