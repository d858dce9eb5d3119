"""Reviewing the assistant's answers: figures without a source, and the sittings questions were asked in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.expressions import wall_micros
from wardscope.operators.ledger import backing, citations

_FIGURE = r"[0-9]+(?:\.[0-9]+)?"
# A comma that groups thousands: after a digit and before exactly three.
_GROUPING = r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))"
_JSON_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _numbers(texts: Column) -> Column:
    return F.array_distinct(F.transform(texts, lambda t: F.abs(t.cast("double"))))


def figures_in(text: Column) -> Column:
    """The distinct figures written in a text, as numbers."""
    return _numbers(F.regexp_extract_all(text, F.lit(_FIGURE), F.lit(0)))


def figures_backed_by(result: Column) -> Column:
    """Every number in a JSON object at any depth, and every figure in its texts and keys.

    The object is cut into its texts and its numbers, whatever contains them, so no depth is assumed.
    """
    tokens = F.regexp_extract_all(result, F.lit(f"{_JSON_TEXT}|{_JSON_NUMBER}"), F.lit(0))
    quoted = F.filter(tokens, lambda t: t.startswith('"'))
    # Read back as JSON, so that escaped characters count as what they stand for.
    texts = F.from_json(F.concat(F.lit("["), F.array_join(quoted, ","), F.lit("]")), "array<string>")
    return F.concat(_numbers(F.filter(tokens, lambda t: ~t.startswith('"'))), figures_in(F.array_join(texts, "\n")))


def unbacked_figures(decisions: DataFrame, calls: DataFrame) -> DataFrame:
    """Per answer that states figures: how many distinct ones, and those that no cited result contains.

    Signs and units don't belong to a figure, '1,200' is 1200 and 3.0 equals 3. Results that are
    null, not one JSON object, or an error back nothing.
    """
    answers = decisions.dropDuplicates(["decision_key"]).select(
        "decision_key", figures_in(F.regexp_replace("response", _GROUPING, "")).alias("stated")).where(F.size("stated") > 0)
    backed = F.flatten(F.filter(
        F.transform("data_points_cited", lambda cited: figures_backed_by(backing(cited["result"]))), lambda f: f.isNotNull()))
    cited = citations(calls).select("decision_key", backed.alias("backed"))
    return answers.join(cited, "decision_key", "left").select(
        "decision_key", F.size("stated").cast("bigint").alias("figures"),
        F.array_sort(F.array_except("stated", F.coalesce("backed", F.array().cast("array<double>")))).alias("unbacked"))


def question_sessions(decisions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each question with its sitting: a new one begins after more than ``gap_minutes`` without a question.

    Time is cut into slots as long as the gap. Questions in one slot always belong together, so
    sittings are found among the slots, of which there are few however many questions are asked,
    and only a slot's own questions are sorted in one task.
    """
    gap = gap_minutes * 60_000_000
    questions = decisions.dropDuplicates(["decision_key"]).select(
        "decision_key", "logged_at", wall_micros("logged_at").alias("at")).withColumn("slot", F.floor(F.col("at") / gap))
    in_time = Window.orderBy("slot")
    begins = F.col("first_at") - F.lag("last_at").over(in_time) > gap
    slots = (
        questions.groupBy("slot").agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("asked"),
            F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
        .withColumn("session", F.count_if(begins).over(in_time)))
    of_session = Window.partitionBy("session")
    sittings = slots.select(
        "slot", F.min("first").over(of_session).alias("session_start"), F.max("last").over(of_session).alias("session_end"),
        (F.sum("asked").over(of_session.orderBy("slot")) - F.col("asked")).alias("asked_before"),
        F.sum("asked").over(of_session).alias("session_questions"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy("at", "decision_key"))
    return questions.withColumn("place", place).join(sittings, "slot").select(
        "decision_key", "session_start", "session_end",
        (F.col("asked_before") + F.col("place")).alias("question_no"), "session_questions")


QUESTION_SESSIONS_SQL = """
WITH asked AS (SELECT decision_key, any_value(logged_at) AS t FROM decisions GROUP BY decision_key),
begun AS (SELECT *, coalesce(t - lag(t) OVER (ORDER BY t, decision_key) > INTERVAL 30 MINUTE, false) AS new FROM asked),
numbered AS (SELECT *, count(*) FILTER (WHERE new) OVER (ORDER BY t, decision_key ROWS UNBOUNDED PRECEDING) AS s FROM begun)
SELECT decision_key, min(t) OVER (PARTITION BY s) AS session_start, max(t) OVER (PARTITION BY s) AS session_end,
       row_number() OVER (PARTITION BY s ORDER BY t, decision_key) AS question_no,
       count(*) OVER (PARTITION BY s) AS session_questions
FROM numbered
"""
