"""Declared schemas of the audit tables and a reader that applies them.

Reading with a declared schema skips inference (no extra pass over the files at
scale) and fixes types: timestamps are ``TIMESTAMP_NTZ`` (wall-clock, no zone).
Parquet projection and filters still push down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLAINTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("income_band", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_reported", T.TimestampNTZType()),
    T.StructField("date_resolved", T.TimestampNTZType()),
    T.StructField("resolution_days", T.DoubleType()),
    T.StructField("citizen_feedback", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

COMPLAINT_COLUMNS: tuple[str, ...] = tuple(f.name for f in COMPLAINTS_SCHEMA.fields)

UPDATES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_resolved", T.TimestampNTZType()),
    T.StructField("resolution_days", T.DoubleType()),
    T.StructField("citizen_feedback", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Raw export rows: every complaint field still text.
TEXT_FIELDS: tuple[str, ...] = (
    "id", "category", "neighborhood", "income_band", "severity", "status",
    "date_reported", "date_resolved", "resolution_days", "citizen_feedback",
)
COMPLAINT_TEXT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
)

MERGED_COMPLAINTS_SCHEMA = T.StructType(
    COMPLAINTS_SCHEMA.fields + [T.StructField("updated_at", T.TimestampNTZType())]
)

DECISIONS_SCHEMA = T.StructType([
    T.StructField("decision_key", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
    T.StructField("response", T.StringType()),
])

CALLS_SCHEMA = T.StructType([
    T.StructField("decision_key", T.LongType()),
    T.StructField("call_seq", T.LongType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("args_json", T.StringType()),
    T.StructField("result_json", T.StringType()),
])

CALL_ENTRY = T.StructType([
    T.StructField("function", T.StringType()),
    T.StructField("args", T.StringType()),
])
CITATION_ENTRY = T.StructType([
    T.StructField("function", T.StringType()),
    T.StructField("result", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("query", T.StringType()),
    T.StructField("functions_called", T.ArrayType(CALL_ENTRY)),
    T.StructField("data_points_cited", T.ArrayType(CITATION_ENTRY)),
    T.StructField("response", T.StringType()),
    T.StructField("neighborhoods_affected", T.ArrayType(T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "complaints": COMPLAINTS_SCHEMA,
    "complaint_updates": UPDATES_SCHEMA,
    "complaint_text": COMPLAINT_TEXT_SCHEMA,
    "decisions": DECISIONS_SCHEMA,
    "calls": CALLS_SCHEMA,
    "ledger": LEDGER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
