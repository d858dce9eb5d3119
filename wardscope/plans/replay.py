"""Check the figures the assistant cited against the complaints as they stood when it answered.

Answering each call on its own copy of the table would scan the complaints once per answer.
Instead every figure is built from running totals: complaints are events, answers ask for the
totals at their time, and the scores and rules then work on those totals. Totals with many keys
(requests, neighborhoods) are kept by tasks that read some days in order, so that they are
neither joined nor shuffled once per answer.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import (
    DEFAULT_CONFIG, FN_DISPARITY, FN_FAIRNESS, FN_QUERY, FN_RECOMMEND, FN_SUMMARY, AuditConfig)
from wardscope.functions import is_open, is_resolved, r1_exact
from wardscope.functions.expressions import json_object, usable_days, wall_micros
from wardscope.operators import fairness, recommend
from wardscope.operators.batch import TEXT_KEYS, WILD, request_keys
from wardscope.operators.cube import EXACT, exact_mean
from wardscope.operators.disparity import rounded_ratio
from wardscope.operators.ledger import distinct_calls
from wardscope.operators.requests import request_arguments

# The figure that stands for each function's result.
FIGURES = {
    FN_QUERY: "total_matching",
    FN_FAIRNESS: "overall_fairness_score",
    FN_DISPARITY: "disparity_ratio",
    FN_RECOMMEND: "total_recommendations",
    FN_SUMMARY: "total_complaints",
}
CALL_KEY = ["decision_key", "call_seq"]
_SLOT_MICROS = 3_600_000_000
_SLOT_DAYS = 4


def totals_as_of(events: DataFrame, moments: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """For each row of ``moments`` (``keys``, ``at``) the sums over its key's ``events`` up to ``at``, included.

    Time is cut into hours. Running sums over a key's hours give what came before, and only an
    hour's own events are sorted together, so no task sorts all events of a frequent key. Keys
    can be null. Moments without earlier events get nulls.
    """
    wanted = moments.select(*keys, "at").distinct().select(
        "*", *[F.lit(None).cast(events.schema[s].dataType).alias(s) for s in sums], F.lit(True).alias("asked"))
    rows = events.select(*keys, "at", *sums, F.lit(False).alias("asked")).unionByName(wanted) \
        .withColumn("slot", F.floor(F.col("at") / _SLOT_MICROS))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(*keys, "slot").agg(*[F.sum(s).alias(s) for s in sums], F.max("asked").alias("asked"))
    before = slots.select(
        *[F.col(k).alias(f"slot_{k}") for k in (*keys, "slot")], "asked", *[F.sum(s).over(earlier).alias(f"before_{s}") for s in sums]
    ).where("asked").drop("asked")
    # The frame ends with the last event of the same microsecond.
    within = Window.partitionBy(*keys, "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.select(*keys, "slot", "at", "asked", *[F.sum(s).over(within).alias(s) for s in sums]).where("asked")
    same = [F.col(k).eqNullSafe(F.col(f"slot_{k}")) for k in (*keys, "slot")]
    return inside.join(before, same).select(*keys, "at", *[
        F.when(F.col(s).isNotNull() | F.col(f"before_{s}").isNotNull(),
               F.coalesce(s, F.lit(0)) + F.coalesce(f"before_{s}", F.lit(0))).alias(s) for s in sums])


def cited_figures(calls: DataFrame) -> DataFrame:
    """(decision_key, call_seq, function_name, figure, cited) of every call whose result holds its figure as a number."""
    fields = ", ".join(f"{name}: VARIANT" for name in FIGURES.values())
    names = F.create_map(*[F.lit(text) for pair in FIGURES.items() for text in pair])
    read = distinct_calls(calls).where(F.col("function_name").isin(*FIGURES)).select(
        *CALL_KEY, "function_name", names[F.col("function_name")].alias("figure"),
        F.from_json(json_object("result_json"), f"struct<{fields}>").alias("result"))
    value = F.coalesce(*[F.when(F.col("function_name") == fn, F.col(f"result.{name}")) for fn, name in FIGURES.items()])
    kind = F.schema_of_variant(value)
    return read.where(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")).select(
        *CALL_KEY, "function_name", "figure", F.try_variant_get(value, "$", "double").alias("cited"))


def in_order(events: DataFrame, questions: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``events`` (``keys``, ``at``, ``sums``) and ``questions`` (``at``, any columns) in the order of time.

    A partition holds whole slots of some days. Each slot begins with the totals of its keys
    before it, so a task that reads on from there knows the totals at every question, and keeps
    nothing but one row of totals per key. ``turn`` is 0 for those totals, 1 for events and 2 for questions.
    """
    slot = F.floor(F.col("at") / (_SLOT_DAYS * 24 * _SLOT_MICROS)).alias("slot")
    asked = questions.select("*", slot, F.lit(2).alias("turn"))
    slots = asked.select(F.col("slot").alias("asked_slot")).distinct()
    in_time = Window.partitionBy(*keys).orderBy("slot")
    so_far = (
        events.groupBy(*keys, slot).agg(*[F.sum(s).alias(s) for s in sums])
        .select(*keys, "slot", F.lead("slot").over(in_time).alias("until"), *[F.sum(s).over(in_time).alias(s) for s in sums]))
    # There are few slots, however many rows.
    later = (F.col("asked_slot") > F.col("slot")) & (F.col("until").isNull() | (F.col("asked_slot") <= F.col("until")))
    before = so_far.join(F.broadcast(slots), later).select(
        *keys, *sums, F.col("asked_slot").alias("slot"), F.lit(0).alias("turn"), F.lit(None).cast("long").alias("at"))
    within = events.select(*keys, *sums, "at", slot, F.lit(1).alias("turn")).join(
        F.broadcast(slots), F.col("slot") == F.col("asked_slot"), "left_semi")
    rows = before.unionByName(within).unionByName(asked, allowMissingColumns=True)
    return rows.repartition("slot").sortWithinPartitions("slot", F.col("at").asc_nulls_first(), "turn")


def _count_matching(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answers each question of ``in_order`` with the number of complaints that match its request.

    Complaints are counted under every combination of criteria that a request can set.
    """
    current, counts = None, {}
    for frame in frames:
        answers = []
        columns = ("slot", "turn", "k_neighborhood", "k_category", "k_status", "k_severity", "n", *CALL_KEY)
        for slot, turn, neighborhood, category, status, severity, n, *call in zip(*[frame[c].tolist() for c in columns]):
            if slot != current:
                current, counts = slot, defaultdict(Counter)
            if turn == 2:
                matching = counts[neighborhood, category, status]
                answers.append((*call, sum(k for level, k in matching.items() if severity == 0 or level >= severity)))
            else:
                for key in product((neighborhood, WILD), (category, WILD), (status, WILD)):
                    counts[key][severity] += n
        yield pd.DataFrame(answers, columns=[*CALL_KEY, "replayed"]).astype("int64")


def _matching_at(complaints: DataFrame, requests: DataFrame) -> DataFrame:
    """(decision_key, call_seq, replayed): the complaints that match each of ``requests`` at its time."""
    criteria = [F.concat(F.lit("="), F.lower(name)).alias(f"k_{name}") for name in TEXT_KEYS]
    # An unknown severity is below every level that a request can ask for.
    severity = F.coalesce(F.col("severity").cast("long"), F.lit(-2 ** 40)).alias("k_severity")
    keys = ["k_neighborhood", "k_category", "k_status", "k_severity"]
    events = complaints.select(*criteria, severity, "at", F.lit(1).cast("long").alias("n"))
    asked = request_keys(requests).select(*CALL_KEY, "at", *keys[:3], F.col("k_severity").cast("long").alias("k_severity"))
    rows = in_order(events, asked, keys, ["n"]).fillna(0, ["n", *CALL_KEY])
    return rows.mapInPandas(_count_matching, "decision_key long, call_seq long, replayed long")


_PLACE_SUMS = ("days", "micros", "days_n", "total_complaints", "open_rows")
_PLACE_SCHEMA = (
    "decision_key long, call_seq long, needle string, neighborhood string, days long, micros long, days_n long, "
    "total_complaints long, open_rows long, scope_days long, scope_micros long, scope_n long, most_open boolean")
_ANSWER_ROWS = 50_000


def _place_batch(answers: list[tuple]) -> pa.RecordBatch:
    """One row per call and neighborhood from (decision_key, call_seq, needle, names, totals, place with most open)."""
    *call, names, totals, top = zip(*answers)
    sizes = [len(t) for t in totals]
    of_row = np.repeat(np.arange(len(answers)), sizes)
    whole = np.array([t[:, :3].sum(axis=0) for t in totals])[of_row]
    most_open = np.zeros(len(of_row), bool)
    most_open[[start + place for start, place in zip(np.cumsum([0, *sizes]), top) if place is not None]] = True
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind).take(pa.array(of_row)) for values, kind in zip(call, types)]
        + [pa.concat_arrays(names)] + [pa.array(column) for column in (*np.concatenate(totals).T, *whole.T, most_open)],
        names=[field.split()[0] for field in _PLACE_SCHEMA.split(", ")])


def _place_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers each question of ``in_order`` with the totals of every neighborhood in its scope."""
    current, answers, rows = None, [], 0
    for batch in batches:
        sums = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in _PLACE_SUMS])
        columns = ("slot", "turn", "scope", "neighborhood", *CALL_KEY, "needle")
        for i, (slot, turn, scope, place, *call) in enumerate(zip(*[batch.column(c).to_pylist() for c in columns])):
            if slot != current:
                current, places, totals, names = slot, defaultdict(dict), {}, {}
            known = places[scope]
            if turn < 2:
                if place not in known:
                    known[place] = len(known)
                    names.pop(scope, None)
                    if scope not in totals:
                        totals[scope] = np.zeros((64, len(_PLACE_SUMS)), "int64")
                    elif len(known) > len(totals[scope]):
                        totals[scope] = np.concatenate([totals[scope], np.zeros_like(totals[scope])])
                totals[scope][known[place]] += sums[i]
            elif known:
                if scope not in names:
                    names[scope] = pa.array(list(known), pa.string())
                now = totals[scope][:len(known)].copy()
                waiting = now[:, -1].copy()
                if None in known:
                    waiting[known[None]] = 0
                most = waiting.max()
                top = min(np.flatnonzero(waiting == most).tolist(), key=list(known).__getitem__) if most > 0 else None
                answers.append((*call, names[scope], now, top))
                rows += len(known)
                if rows >= _ANSWER_ROWS:
                    yield _place_batch(answers)
                    answers, rows = [], 0
    if answers:
        yield _place_batch(answers)


def _scores_at(complaints: DataFrame, questions: DataFrame, config: AuditConfig) -> DataFrame:
    """Per call of ``questions`` (scope, at, needle): the overall fairness score at its time, and how many
    neighborhoods have an action, to send resources or to clear the most open complaints, that contains ``needle``.

    A scope is a lower-cased category behind '=', or '*' for all complaints. Neighborhoods are
    scored in the task that added up their totals, so only one row per call is shuffled.
    """
    days = _resolved_days()
    # Whole days and the rest apart, so that no sum is too large for a long.
    whole = F.floor(days).cast("long")
    events = complaints.where(is_resolved() | is_open()).select(
        F.explode(F.array(F.lit(WILD), F.concat(F.lit("="), F.lower("category")))).alias("scope"), "neighborhood", "at",
        F.coalesce(whole, F.lit(0)).alias("days"),
        F.coalesce(((days - whole) * 1_000_000).cast("long"), F.lit(0)).alias("micros"),
        days.isNotNull().cast("long").alias("days_n"), is_resolved().cast("long").alias("total_complaints"),
        is_open().cast("long").alias("open_rows")).where(F.col("scope").isNotNull())
    rows = in_order(events, questions, ["scope", "neighborhood"], _PLACE_SUMS).fillna(0, [*_PLACE_SUMS])

    def exact(whole_days: str, micros: str) -> Column:
        part = F.col(micros).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")
        return (F.col(whole_days).cast("decimal(18,0)") + part).cast(EXACT)

    # A band and severities appear in reports only, not in the figures.
    totals = rows.select("slot", "turn", "scope", "neighborhood", *CALL_KEY, "needle", *_PLACE_SUMS) \
        .mapInArrow(_place_totals, _PLACE_SCHEMA).select(
            *CALL_KEY, "needle", "neighborhood", "days_n", "total_complaints", "open_rows", "most_open", "scope_n",
            exact("days", "micros").alias("days_sum"), exact("scope_days", "scope_micros").alias("scope_sum"),
            F.lit(None).cast("string").alias("income_band"), F.lit(None).cast(EXACT).alias("sev_sum"),
            F.lit(None).cast("long").alias("sev_n"))
    scored = fairness.score_neighborhoods(totals, CALL_KEY, config, totals_known=True)

    def named_in(action: Column, when: Column) -> Column:
        return F.count_if(when & F.col("neighborhood").isNotNull() & F.contains(F.lower(action), F.col("needle")))

    return scored.groupBy(*CALL_KEY).agg(
        fairness.overall_score().alias("overall"),
        (named_in(recommend.reallocate_action(), F.col("is_disadvantaged") & (F.col("total_complaints") > 0))
         + named_in(recommend.backlog_action(), F.col("most_open"))).alias("actions"))


def _resolved_days() -> Column:
    return F.when(is_resolved(), usable_days("resolution_days").cast(EXACT))


def _resolved_sums() -> list[Column]:
    days = _resolved_days()
    return [days.alias("days_sum"), days.isNotNull().cast("long").alias("days_n")]


def _disparity_at(complaints: DataFrame, moments: DataFrame, config: AuditConfig) -> DataFrame:
    """(at, replayed): the low-over-high ratio of rounded mean days at each of ``moments``."""
    bands = complaints.where(is_resolved() & F.col("income_band").isin(config.low_band, config.high_band))
    both = moments.select("at", F.explode(F.array(F.lit(config.low_band), F.lit(config.high_band))).alias("income_band"))
    totals = totals_as_of(bands.select("income_band", "at", *_resolved_sums()), both, ["income_band"], ["days_sum", "days_n"])
    mean = r1_exact(exact_mean("days_sum", "days_n"))
    low, high = (F.max(F.when(F.col("income_band") == band, mean)) for band in (config.low_band, config.high_band))
    return totals.groupBy("at").agg(rounded_ratio(low, high).alias("replayed"))


def _reviews_at(complaints: DataFrame, asked: DataFrame, config: AuditConfig) -> DataFrame:
    """(at, needle, reviews): how many actions to review a category contain ``needle`` at each of ``asked``.

    A time has at most one such action per category, and meets only its own questions.
    """
    everything = F.lit(WILD).alias("scope")
    resolved = complaints.where(is_resolved()).select(everything, "category", "at", *_resolved_sums())
    named = asked.select(everything, "at").distinct().join(resolved.select("scope", "category").distinct(), "scope")
    per_category = totals_as_of(resolved, named, ["category"], ["days_sum", "days_n"])
    slow = recommend.slow_categories(per_category, ["at"], config).select("at", recommend.review_action().alias("action"))
    return asked.distinct().join(slow, "at").where(F.contains(F.lower("action"), F.col("needle"))) \
        .groupBy("at", "needle").agg(F.count(F.lit(1)).alias("reviews"))


def cited_figures_replay(decisions: DataFrame, calls: DataFrame, complaints: DataFrame,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each cited figure beside the one that the same call gives on the complaints received by then.

    Returns decision_key, call_seq, function_name, figure (its name in the result), cited,
    replayed (null where the arguments are unusable or nothing could be computed) and confirmed.
    Calls of unknown decisions, and results that don't hold their figure as a number, are left
    out. Complaints received after an answer don't change its rows.
    """
    logged = decisions.dropDuplicates(["decision_key"]).select("decision_key", wall_micros("logged_at").alias("at"))
    cited = cited_figures(calls).join(logged, "decision_key").checkpoint(eager=True)
    usable = request_arguments(calls).where(F.col("args_error").isNull()).drop("function_name", "args_error")
    asked = cited.join(usable, CALL_KEY).checkpoint(eager=True)
    of = {fn: asked.where(F.col("function_name") == fn) for fn in FIGURES}
    received = complaints.select(
        "neighborhood", "category", "income_band", "status", "severity", "resolution_days", wall_micros("received_at").alias("at"))

    query = _matching_at(received, of[FN_QUERY])

    summaries = of[FN_SUMMARY].select(*CALL_KEY, "at")
    rows = received.select("at", F.lit(WILD).alias("scope"), F.lit(1).cast("long").alias("replayed"))
    summary = summaries.join(
        totals_as_of(rows, summaries.withColumn("scope", F.lit(WILD)), ["scope"], ["replayed"]), "at"
    ).select(*CALL_KEY, F.coalesce("replayed", F.lit(0)).alias("replayed"))

    scope = F.when(F.coalesce("category", F.lit("")) == "", F.lit(WILD)).otherwise(F.concat(F.lit("="), F.lower("category")))
    # Recommendations rest on the scores of all complaints.
    scores = of[FN_FAIRNESS].select(*CALL_KEY, "at", scope.alias("scope"), F.lit(None).cast("string").alias("needle"))
    advice = of[FN_RECOMMEND].select(
        *CALL_KEY, "at", F.lit(WILD).alias("scope"), F.lower(F.coalesce("neighborhood", F.lit(""))).alias("needle"))
    found = _scores_at(received, scores.unionByName(advice), config).checkpoint(eager=True)
    fair = scores.join(found, CALL_KEY).select(*CALL_KEY, F.col("overall").alias("replayed"))
    reviews = _reviews_at(received, advice.select("at", "needle"), config)
    recommended = advice.join(found, CALL_KEY, "left").join(reviews, ["at", "needle"], "left").select(
        *CALL_KEY, (F.coalesce("actions", F.lit(0)) + F.coalesce("reviews", F.lit(0))).alias("replayed"))

    compared = of[FN_DISPARITY].select(*CALL_KEY, "at")
    disparity = compared.join(_disparity_at(received, compared, config), "at").select(*CALL_KEY, "replayed")

    replayed = None
    for part in (query, summary, fair, recommended, disparity):
        part = part.withColumn("replayed", F.col("replayed").cast("double"))
        replayed = part if replayed is None else replayed.unionByName(part)
    return cited.join(replayed, CALL_KEY, "left").select(
        *CALL_KEY, "function_name", "figure", "cited", "replayed",
        F.coalesce(F.col("cited") == F.col("replayed"), F.lit(False)).alias("confirmed"))
