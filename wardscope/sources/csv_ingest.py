"""Typed ingest of complaint CSV exports, with a quarantine for unreadable rows.

Export rows arrive with every field as text (``complaint_text``, or CSV files
read with ``read_export_csv``).  The load:

* drops repeated header lines (id field exactly 'id');
* turns the missing-value tokens into nulls in every field;
* quarantines rows whose id is not an integer that fits a bigint ('bad_id') or
  whose report date is present but not a real date in one of the accepted
  formats ('bad_date_reported');
* parses the resolve date the same way, leniently (unreadable becomes null),
  durations as any written number, severity as a whole number;
* keeps every other field exactly as written.

Dates are checked for their shape with a regex and then cast to a timestamp
without time zone, so impossible dates (2025-02-30, hour 25) are rejected and
the result does not depend on the session time zone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardscope.config import NULL_TOKENS
from wardscope.sources.tables import COMPLAINT_TEXT_SCHEMA, TEXT_FIELDS

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_WHOLE = r"^\s*[+-]?[0-9]+(\.0+)?\s*\z"

TYPED_COLUMNS: tuple[str, ...] = (
    "source_file", "line_no", "id", "category", "neighborhood", "income_band", "severity", "status",
    "date_reported", "date_resolved", "resolution_days", "citizen_feedback",
)
# Why a repeated header line is dropped; it is not quarantined.
HEADER = "header"
QUARANTINE_COLUMNS: tuple[str, ...] = ("source_file", "line_no", "reason", "raw_id", "raw_date_reported")


def _source_name(path: Column) -> Column:
    """The name of an export file. One that Spark wrote into a folder ``source_file=<name>`` has that name."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(decoded, r"/source_file=([^/]+)/[^/]*$", 1)
    return F.coalesce(F.nullif(folder, F.lit("")), F.regexp_extract(decoded, r"([^/]*)$", 1))


def export_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files at ``path``: a file, a pattern, or a folder with its subfolders. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return [row["path"] for row in files.select("path").orderBy("path").collect()]


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV export files as text fields, found by each file's own header; adds ``source_file``.

    Headers are read first, one line a file, and files with the same header are then read
    together. Fields that a file lacks are null, further ones are ignored. Doubled quotes are
    unescaped. ``multi_line`` allows quoted line breaks; turning it off lets Spark split large
    files, for exports that are known to have none. ``line_no`` is unknown to the CSV reader and
    is left null.
    """
    options = {"header": True, "escape": '"', "quote": '"', "multiLine": multi_line, "mode": "PERMISSIVE",
               "nullValue": "\u0000", "emptyValue": ""}

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**options).csv(file).columns)

    files = export_files(spark, path)
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, columns in zip(files, pool.map(header, files), strict=True):
            by_header.setdefault(columns, []).append(file)
    rows = spark.createDataFrame([], COMPLAINT_TEXT_SCHEMA)
    for columns, alike in by_header.items():
        if columns:
            schema = StructType([StructField(name, StringType()) for name in columns])
            read = spark.read.schema(schema).options(**options).csv(alike)
            rows = rows.unionByName(read.select(
                _source_name(F.col("_metadata.file_path")).alias("source_file"),
                F.lit(None).cast("bigint").alias("line_no"),
                *[F.col(f"`{name}`") if name in columns else F.lit(None).cast("string").alias(name) for name in TEXT_FIELDS]))
    return rows


def null_token(c: Column) -> Column:
    """The field, or null when it is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' as TIMESTAMP_NTZ; else null.

    Texts in ``date_format``, a Spark datetime pattern, are read too when one is given.
    """
    parsed = F.when(text.rlike(_DATE_SHAPE), text.try_cast("timestamp_ntz"))
    if date_format is None:
        return parsed
    return F.coalesce(parsed, F.try_to_timestamp(text, F.lit(date_format)).cast("timestamp_ntz"))


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_rows(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Every export line with its typed fields and the ``reason`` it is not kept for, null if it is."""
    cleaned = rows.select(
        "source_file", "line_no",
        F.col("id").alias("raw_id"), F.col("date_reported").alias("raw_date_reported"),
        *[null_token(F.col(name)).alias(name) for name in TEXT_FIELDS],
    )
    id_value = F.when(F.col("id").rlike(_INTEGER), F.col("id").try_cast("bigint"))
    reported = parse_timestamp(F.col("date_reported"), date_format)
    reason = (
        F.when(F.col("raw_id") == F.lit("id"), F.lit(HEADER))
        .when(id_value.isNull(), F.lit("bad_id"))
        .when(F.col("date_reported").isNotNull() & reported.isNull(), F.lit("bad_date_reported"))
    )
    return cleaned.select(
        "source_file", "line_no", "raw_id", "raw_date_reported", reason.alias("reason"),
        id_value.alias("id"),
        "category", "neighborhood", "income_band",
        F.when(F.col("severity").rlike(_WHOLE), _stripped(F.col("severity")).try_cast("decimal(38,6)").try_cast("int"))
         .alias("severity"),
        "status",
        reported.alias("date_reported"),
        parse_timestamp(F.col("date_resolved"), date_format).alias("date_resolved"),
        F.when(F.col("resolution_days").rlike(_NUMBER), _stripped(F.col("resolution_days")).try_cast("double"))
         .alias("resolution_days"),
        "citizen_feedback",
    )


def load_complaint_rows(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Typed complaint rows for every kept export line (source_file and line_no copied)."""
    return parse_rows(rows, date_format).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine_rows(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Rejected export lines with the reason and the two raw fields as written."""
    return parse_rows(rows, date_format).where(F.col("reason") != HEADER).select(*QUARANTINE_COLUMNS)


def ingest_export(rows: DataFrame, complaints_path: str, quarantine_path: str, mode: str = "append",
                  date_format: str | None = None) -> None:
    """Write kept rows to the complaints table and rejected rows to the quarantine table.

    The parsed rows are written once to the complaints folder; the quarantine
    is a second, cheap pass over the same input filtered to rejected rows.
    """
    load_complaint_rows(rows, date_format).write.mode(mode).parquet(complaints_path)
    quarantine_rows(rows, date_format).write.mode(mode).parquet(quarantine_path)


def import_csv_folder(spark: SparkSession, path: str, out_dir: str, date_format: str | None = None,
                      multi_line: bool = True) -> DataFrame:
    """Load every CSV export file at ``path`` and report per file what became of its lines.

    Writes the kept rows to ``<out_dir>/complaints`` and the rejected ones, with file and reason,
    to ``<out_dir>/quarantine``; neither may exist yet. The report has one row per file, also for
    one without lines: loaded, quarantined and headers (repeated ones) add up to its lines.
    """
    # The files are parsed once; the tables and the report read the parsed rows.
    parsed = parse_rows(read_export_csv(spark, path, multi_line), date_format).checkpoint(eager=True)
    kept, reason = F.col("reason").isNull(), F.col("reason")
    parsed.where(kept).select(*TYPED_COLUMNS).write.parquet(f"{out_dir}/complaints")
    parsed.where(reason != HEADER).select(*QUARANTINE_COLUMNS).write.parquet(f"{out_dir}/quarantine")
    files = spark.createDataFrame([(file,) for file in export_files(spark, path)], "path string").select(
        _source_name(F.col("path")).alias("source_file")).distinct()
    counted = parsed.groupBy("source_file").agg(
        F.count_if(kept).alias("loaded"), F.count_if(reason != HEADER).alias("quarantined"),
        F.count_if(reason == HEADER).alias("headers"),
        F.min(F.when(kept, F.col("date_reported"))).alias("first_reported"),
        F.max(F.when(kept, F.col("date_reported"))).alias("last_reported"))
    return files.join(counted, "source_file", "left").fillna(0, ["loaded", "quarantined", "headers"])


__all__ = [
    "COMPLAINT_TEXT_SCHEMA",
    "import_csv_folder",
    "ingest_export",
    "load_complaint_rows",
    "parse_timestamp",
    "quarantine_rows",
    "read_export_csv",
]
