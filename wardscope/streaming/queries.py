"""Streaming queries over complaint, decision and call files arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_open, is_resolved, r1_exact
from wardscope.functions.expressions import usable_days
from wardscope.operators.cube import EXACT, exact_mean
from wardscope.operators.disparity import alert_expr, rounded_ratio
from wardscope.operators.ledger import ledger_build
from wardscope.sources.tables import (
    CALLS_SCHEMA, COMPLAINT_COLUMNS, COMPLAINTS_SCHEMA, DECISIONS_SCHEMA, LEDGER_SCHEMA,
)


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(landing))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- ingest ----------------------------------------------------------------------------------


# --- backlog counts --------------------------------------------------------------------------

_BACKLOG_SCHEMA = T.StructType([
    T.StructField("neighborhood", T.StringType()), T.StructField("open_complaints", T.LongType()),
    T.StructField("total_complaints", T.LongType()),
])
_VERSION = T.StructType([COMPLAINTS_SCHEMA[name] for name in ("received_at", "status", "neighborhood")])
_CHANGE_SCHEMA = T.StructType([
    COMPLAINTS_SCHEMA["id"], T.StructField("latest", _VERSION), T.StructField("before", _VERSION),
])
ID_SPANS = 64


def _near_ids(rows: DataFrame) -> Column:
    """A filter for stored rows: ids within the (at most ``ID_SPANS``) spans that ``rows`` touches.

    New complaints have new ids and changes mostly concern recent ones, so the spans leave out
    most stored files.
    """
    first, last = rows.agg(F.min("id"), F.max("id")).first()
    near = F.col("id").isNull()
    if first is not None:
        width = (last - first) // ID_SPANS + 1
        spans = rows.where("id IS NOT NULL").groupBy(F.floor((F.col("id") - first) / width).alias("span")).agg(
            F.min("id").alias("low"), F.max("id").alias("high"))
        # Neighbouring spans make one range: every stored row is tested against every range.
        ranges = []
        for span, low, high in sorted(spans.collect()):
            if ranges and span == ranges[-1][0] + 1:
                low = ranges.pop()[1]
            ranges.append((span, low, high))
        for _, low, high in ranges:
            near = near | F.col("id").between(low, high)
    return near


# --- daily counts ----------------------------------------------------------------------------

_DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("complaints", T.LongType()), T.StructField("resolved", T.LongType()),
])


# --- disparity alert ----------------------------------------------------------------------------

_ALERT_SCHEMA = T.StructType([
    T.StructField("low_avg", T.DoubleType()), T.StructField("high_avg", T.DoubleType()),
    T.StructField("disparity_ratio", T.DoubleType()), T.StructField("alert", T.BooleanType()),
])


# --- ledger append -------------------------------------------------------------------------------

_ENTRY_SCHEMA = T.StructType([T.StructField("decision_key", T.LongType())] + LEDGER_SCHEMA.fields)
_MARK_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])
