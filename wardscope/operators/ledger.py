"""Audit ledger: building entries from decisions and calls, and analysing the stored ledger.

An entry records, for one answered question, every function call in order, the
figures cited (the last result of each known function, errors included; calls
to unknown functions are listed but not cited), the answer trimmed to 500
characters and the neighborhoods the cited figures name.

Calls are grouped once per decision (a single shuffle on ``decision_key``); the
per-decision arrays are then shaped with higher-order functions inside that
group, so no second aggregation over calls is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, KNOWN_FUNCTIONS, AuditConfig
from wardscope.functions.expressions import has_error_key, json_object
from wardscope.functions.numbering import number_rows


def _known() -> Column:
    return F.array(*[F.lit(f) for f in KNOWN_FUNCTIONS])


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per (decision_key, call_seq); repeated rows of a call are copies of each other."""
    return calls.dropDuplicates(["decision_key", "call_seq"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used: JSON is slow to parse."""
    return F.element_at(F.transform(F.array(value), use), 1)


def backing(result: Column) -> Column:
    """A cited result that holds data: one whole JSON object without an 'error' key, otherwise null."""
    return _once(json_object(result), lambda whole: F.when(~F.array_contains(F.json_object_keys(whole), "error"), whole))


def neighborhoods_in(result: Column) -> Column:
    """Names a cited result mentions: each object's 'neighborhood' in a 'neighborhood_breakdown'
    array and each key of a 'by_neighborhood' object.  Null results, text that is not one whole
    JSON object, and objects with an 'error' key give []."""
    none = F.array().cast("array<string>")

    def names_in(whole: Column) -> Column:
        breakdown = F.from_json(F.get_json_object(whole, "$.neighborhood_breakdown"), "array<string>")
        names = F.transform(F.coalesce(breakdown, none), lambda item: F.get_json_object(item, "$.neighborhood"))
        return F.concat(names, F.coalesce(F.json_object_keys(F.get_json_object(whole, "$.by_neighborhood")), none))

    return _once(backing(result), names_in)


def citations(calls: DataFrame) -> DataFrame:
    """Per decision_key in calls: ordered calls, citations, affected names and call counts.

    ``calls`` can bring the ``neighborhoods`` that each result mentions, so that a result which
    many calls share is parsed once.
    """
    known = ["neighborhoods"] if "neighborhoods" in calls.columns else []
    grouped = distinct_calls(calls).groupBy("decision_key").agg(
        F.sort_array(F.collect_list(F.struct("call_seq", "function_name", "args_json", "result_json", *known))).alias("calls"),
        F.count(F.lit(1)).cast("bigint").alias("calls_made"),
        F.count(F.when(~F.col("function_name").isin(*KNOWN_FUNCTIONS), F.lit(1))).cast("bigint").alias("unknown_calls"),
    )
    called = F.transform("calls", lambda c: F.struct(c["function_name"].alias("function"), c["args_json"].alias("args")))
    known_called = F.array_sort(F.array_distinct(F.filter(
        F.transform("calls", lambda c: c["function_name"]), lambda f: F.array_contains(_known(), f))))
    last = F.transform(known_called, lambda f: F.element_at(F.filter("calls", lambda c: c["function_name"] == f), -1))
    cited = F.transform("last", lambda c: F.struct(c["function_name"].alias("function"), c["result_json"].alias("result")))
    named = F.transform("last", lambda c: c["neighborhoods"] if known else neighborhoods_in(c["result_json"]))
    affected = F.array_sort(F.array_distinct(F.filter(F.flatten(named), lambda x: x.isNotNull())))
    return grouped.withColumn("last", last).select(
        "decision_key", called.alias("functions_called"), cited.alias("data_points_cited"), "calls_made", "unknown_calls",
        affected.alias("neighborhoods_affected"))


def ledger_citations(calls: DataFrame) -> DataFrame:
    return citations(calls).select("decision_key", "functions_called", "data_points_cited", "calls_made", "unknown_calls")


def ledger_affected(calls: DataFrame) -> DataFrame:
    return citations(calls).select("decision_key", "neighborhoods_affected")


def ledger_build(decisions: DataFrame, calls: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One entry per distinct decision_key of decisions; decisions without calls get empty arrays.

    Both sides are hash-partitioned on decision_key by their own aggregation, so
    the join adds no further exchange.
    """
    d = decisions.dropDuplicates(["decision_key"])
    c = citations(calls)
    empty_calls = F.array().cast("array<struct<function:string,args:string>>")
    empty_cited = F.array().cast("array<struct<function:string,result:string>>")
    return d.join(c, "decision_key", "left").select(
        "decision_key",
        "logged_at",
        "query",
        F.coalesce("functions_called", empty_calls).alias("functions_called"),
        F.coalesce("data_points_cited", empty_cited).alias("data_points_cited"),
        F.substring("response", 1, config.response_chars).alias("response"),
        F.coalesce("neighborhoods_affected", F.array().cast("array<string>")).alias("neighborhoods_affected"),
    )


# --- analytics on the stored ledger -------------------------------------------------

def ledger_count(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).cast("bigint").alias("entries"))


def ledger_latest(ledger: DataFrame, limit: int | None = 10) -> DataFrame:
    """Newest entries first by id (insertion order); ``None`` or 0 returns every entry.

    A positive limit plans as a distributed top-k.  Every entry is numbered with
    a sort and per-partition offsets instead of a single-partition window.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    cols = ["id", "logged_at", "query", "response", "neighborhoods_affected"]
    if limit:
        top = ledger.orderBy(F.desc("id")).limit(limit).select(*cols)
        return top.select(F.row_number().over(Window.orderBy(F.desc("id"))).cast("bigint").alias("position"), *cols)
    return number_rows(ledger.select(*cols), [F.desc("id")], "position").select("position", *cols)


def _mentions(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", F.posexplode("neighborhoods_affected").alias("pos", "neighborhood"))


def ledger_attention(ledger: DataFrame) -> DataFrame:
    """Mentions per exact name, most first; ties in first-seen order (entry id, then place)."""
    per_name = _mentions(ledger).where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("mentions"),
        F.min(F.struct("id", "pos")).alias("first_seen"),
    )
    # One row per distinct name, so the ordering window is small.
    w = Window.orderBy(F.desc("mentions"), F.col("first_seen"))
    return per_name.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "neighborhood", "mentions", F.col("first_seen.id").alias("first_id"),
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    entries = ledger.agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.coalesce(F.size("functions_called"), F.lit(0))), F.lit(0)).cast("bigint").alias("calls"),
    )
    names = _mentions(ledger).where(F.col("neighborhood").isNotNull()).select("neighborhood").distinct() \
        .agg(F.count(F.lit(1)).cast("bigint").alias("neighborhoods"))
    # Both sides are global aggregates (one row each).
    return entries.crossJoin(names).select("entries", "neighborhoods", "calls")


def ledger_function_usage(ledger: DataFrame) -> DataFrame:
    """Per function text: calls, entries calling it, entries citing it and cited error results."""
    called = ledger.select("id", F.explode("functions_called").alias("c")).select("id", F.col("c.function").alias("function"))
    per_entry = called.groupBy("function", "id").agg(F.count(F.lit(1)).alias("k"))
    usage = per_entry.groupBy("function").agg(
        F.sum("k").cast("bigint").alias("calls"), F.count(F.lit(1)).cast("bigint").alias("entries"))
    cited = ledger.select("id", F.explode("data_points_cited").alias("d")).select(
        "id", F.col("d.function").alias("function"),
        has_error_key("d.result").alias("is_error"),
    )
    cited_entry = cited.groupBy("function", "id").agg(F.count(F.when(F.col("is_error"), F.lit(1))).alias("errors"))
    cite_usage = cited_entry.groupBy("function").agg(
        F.count(F.lit(1)).cast("bigint").alias("cited_entries"), F.sum("errors").cast("bigint").alias("error_citations"))
    return usage.join(cite_usage, usage["function"].eqNullSafe(cite_usage["function"]), "left").select(
        usage["function"], "calls", "entries",
        F.coalesce("cited_entries", F.lit(0)).cast("bigint").alias("cited_entries"),
        F.coalesce("error_citations", F.lit(0)).cast("bigint").alias("error_citations"),
    )


def ledger_activity_daily(ledger: DataFrame) -> DataFrame:
    day = F.to_date("logged_at")
    per_day = ledger.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.sum(F.coalesce(F.size("functions_called"), F.lit(0))).cast("bigint").alias("calls"),
        F.sum(F.coalesce(F.size("data_points_cited"), F.lit(0))).cast("bigint").alias("citations"),
    )
    names = ledger.select(day.alias("day"), F.explode("neighborhoods_affected").alias("neighborhood")) \
        .where(F.col("neighborhood").isNotNull()).distinct() \
        .groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("neighborhoods"))
    return per_day.join(names, "day", "left").select(
        "day", "entries", "calls", "citations", F.coalesce("neighborhoods", F.lit(0)).cast("bigint").alias("neighborhoods"))


LEDGER_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS entries FROM ledger"

LEDGER_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS BIGINT) AS position,
       id, logged_at, query, response, neighborhoods_affected
FROM ledger ORDER BY id DESC LIMIT 10
"""

LEDGER_ATTENTION_SQL = """
WITH m AS (
  SELECT id, unnest(generate_series(1, len(neighborhoods_affected))) AS pos, neighborhoods_affected AS arr FROM ledger
  WHERE neighborhoods_affected IS NOT NULL AND len(neighborhoods_affected) > 0
), n AS (SELECT id, pos, arr[pos] AS neighborhood FROM m)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, min(id * 1000000 + pos)) AS BIGINT) AS position,
       neighborhood, CAST(count(*) AS BIGINT) AS mentions, CAST(min(id) AS BIGINT) AS first_id
FROM n WHERE neighborhood IS NOT NULL GROUP BY neighborhood
"""

LEDGER_TOTALS_SQL = """
SELECT CAST((SELECT count(*) FROM ledger) AS BIGINT) AS entries,
       CAST((SELECT count(DISTINCT x) FROM (SELECT unnest(neighborhoods_affected) AS x FROM ledger)) AS BIGINT) AS neighborhoods,
       CAST((SELECT coalesce(sum(coalesce(len(functions_called), 0)), 0) FROM ledger) AS BIGINT) AS calls
"""

LEDGER_FUNCTION_USAGE_SQL = """
WITH c AS (SELECT id, unnest(functions_called).function AS function FROM ledger),
d AS (SELECT id, unnest(data_points_cited) AS d FROM ledger),
dc AS (SELECT id, d.function AS function,
              coalesce(list_contains(json_keys(CASE WHEN json_valid(d.result) AND json_type(d.result) = 'OBJECT' THEN d.result END), 'error'), false) AS is_error
       FROM d),
u AS (SELECT function, count(*) AS calls, count(DISTINCT id) AS entries FROM c GROUP BY function),
v AS (SELECT function, count(DISTINCT id) AS cited_entries, count(*) FILTER (WHERE is_error) AS error_citations FROM dc GROUP BY function)
SELECT u.function, CAST(calls AS BIGINT) AS calls, CAST(entries AS BIGINT) AS entries,
       CAST(coalesce(cited_entries, 0) AS BIGINT) AS cited_entries, CAST(coalesce(error_citations, 0) AS BIGINT) AS error_citations
FROM u LEFT JOIN v ON u.function IS NOT DISTINCT FROM v.function
"""

LEDGER_ACTIVITY_DAILY_SQL = """
WITH d AS (
  SELECT CAST(logged_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS entries,
         CAST(sum(coalesce(len(functions_called), 0)) AS BIGINT) AS calls,
         CAST(sum(coalesce(len(data_points_cited), 0)) AS BIGINT) AS citations
  FROM ledger GROUP BY 1
), n AS (
  SELECT day, count(DISTINCT x) AS neighborhoods
  FROM (SELECT CAST(logged_at AS DATE) AS day, unnest(neighborhoods_affected) AS x FROM ledger) GROUP BY day
)
SELECT d.day, entries, calls, citations, CAST(coalesce(n.neighborhoods, 0) AS BIGINT) AS neighborhoods
FROM d LEFT JOIN n USING (day)
"""


def attention_vs_fairness(cube: DataFrame, ledger: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each scored neighborhood's fairness beside how often the ledger names it (exact text)."""
    from wardscope.operators.fairness import fairness_scores

    scores = fairness_scores(cube, config).select("neighborhood", "fairness_score", "is_disadvantaged")
    mentions = _mentions(ledger).where(F.col("neighborhood").isNotNull()).groupBy("neighborhood") \
        .agg(F.count(F.lit(1)).alias("mentions"))
    # A global aggregate: one row.
    total = mentions.agg(F.sum("mentions").alias("total"))
    joined = scores.join(mentions.select("neighborhood", "mentions"), "neighborhood", "left").crossJoin(total)
    m = F.coalesce(F.col("mentions"), F.lit(0)).cast("bigint")
    return joined.select(
        "neighborhood", "fairness_score", "is_disadvantaged", m.alias("mentions"),
        F.when(F.coalesce(F.col("total"), F.lit(0)) > 0, m / F.col("total")).alias("attention_share"),
    )

