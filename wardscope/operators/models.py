"""Predictive reports: resolution days of a complaint, and which neighborhoods will become
disadvantaged next month.

Both models are fitted with Spark aggregations and windows, so fitting scales
like any grouped report and never gathers training rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_resolved
from wardscope.operators.fairness import fairness_by_month
from wardscope.session import scratch_path

# Back-off levels of the duration model, finest first: each is a set of feature columns.
LEVELS: tuple[tuple[str, ...], ...] = (
    ("neighborhood", "category", "severity", "month_of_year"),
    ("neighborhood", "category", "severity"),
    ("neighborhood", "category"),
    ("category", "income_band", "severity"),
    ("category", "income_band"),
    ("category",),
    (),
)
FEATURES = ("neighborhood", "category", "income_band", "severity", "month_of_year")


def labelled_rows(complaints: DataFrame) -> DataFrame:
    """Resolved complaints with a non-negative duration, with the model's features."""
    return complaints.where(is_resolved() & F.col("resolution_days").isNotNull() & (F.col("resolution_days") >= 0)) \
        .select("id", "received_at", "resolution_days", "neighborhood", "category", "income_band", "severity",
                F.month("date_reported").alias("month_of_year"))


def is_test(id_col: str = "id") -> Column:
    """Held-out rows: id divisible by 10."""
    return F.pmod(F.col(id_col), F.lit(10)) == 0


def fit_duration_model(train: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median duration and row count of every feature group of every back-off level.

    Medians minimise absolute error within a group and ignore the long tail of
    very slow cases.  Each group's median comes from a mergeable quantile sketch,
    so groups of any size are fitted in a fixed amount of memory.  All levels are
    fitted in one pass and written to the shared scratch folder, where predictions
    read them; ``level`` is the grouping id of a level's features.
    """
    path = scratch_path(train.sparkSession, "duration-model")
    fitted = train.groupingSets([[F.col(k) for k in keys] for keys in LEVELS], *[F.col(k) for k in FEATURES]).agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
        F.percentile_approx("resolution_days", 0.5, accuracy).alias("m"))
    fitted.write.parquet(path)
    return train.sparkSession.read.schema(fitted.schema).parquet(path)


def level_groups(model: DataFrame, number: int) -> DataFrame:
    """The fitted groups of one back-off level, columns marked with its number."""
    keys = LEVELS[number]
    level = int("".join("0" if k in keys else "1" for k in FEATURES), 2)
    return model.where(F.col("level") == level).select(
        *[F.col(k).alias(f"l{number}_{k}") for k in keys], F.col("n").alias(f"n{number}"), F.col("m").alias(f"m{number}"))


def predict_durations(model: DataFrame, rows: DataFrame, parent_rows: int = 50) -> DataFrame:
    """Each row's prediction: its groups' medians, blended from the coarsest level to the finest.

    A group's median weighs as many rows as it was fitted on, the coarser prediction
    ``parent_rows``, so small groups lean on what they are part of.

    Feature nulls form their own groups (null-safe joins), so every row gets a
    prediction; the last level (no keys) always applies.
    """
    out = rows
    for i, keys in enumerate(LEVELS):
        table = level_groups(model, i)
        if keys:
            cond = [F.col(k).eqNullSafe(F.col(f"l{i}_{k}")) for k in keys]
            out = out.join(table, cond, "left").drop(*[f"l{i}_{k}" for k in keys])
        else:
            # The overall level has one group at most.
            out = out.join(F.broadcast(table), F.lit(True), "left")
    pred = F.col(f"m{len(LEVELS) - 1}").cast("double")
    for i in reversed(range(len(LEVELS) - 1)):
        blend = (F.col(f"n{i}") * F.col(f"m{i}") + parent_rows * pred) / (F.col(f"n{i}") + parent_rows)
        pred = F.coalesce(blend, pred)
    return out.withColumn("predicted_days", pred.cast("double")) \
        .drop(*[f"{p}{i}" for i in range(len(LEVELS)) for p in ("n", "m")])


# Which of an id's rows counts: the latest, ties by its features; the label has no say.
_LATEST = ("received_at", "neighborhood", "category", "income_band", "severity", "month_of_year")


def resolution_days_model(complaints: DataFrame, parent_rows: int = 50) -> DataFrame:
    """One prediction per distinct held-out id (its latest row's features), fitted on training rows only."""
    rows = labelled_rows(complaints)
    model = fit_duration_model(rows.where(~is_test()))
    predicted = predict_durations(model, rows.where(is_test()), parent_rows)
    return predicted.groupBy("id").agg(
        F.max_by("predicted_days", F.struct(*_LATEST)).alias("predicted_days"))


def pair_mean_baseline(complaints: DataFrame) -> DataFrame:
    """The baseline predictor: training mean of the exact (neighborhood, category) pair, else
    the overall training mean.  One prediction per held-out id."""
    rows = labelled_rows(complaints)
    train = rows.where(~is_test())
    pairs = train.groupBy("neighborhood", "category").agg(F.avg("resolution_days").alias("pair_mean"))
    overall = train.agg(F.avg("resolution_days").alias("overall_mean"))
    test = rows.where(is_test())
    # `overall` is a global aggregate: one row.
    joined = test.join(pairs, ["neighborhood", "category"], "left").crossJoin(F.broadcast(overall))
    return joined.groupBy("id").agg(F.max_by(F.coalesce("pair_mean", "overall_mean"),
                                             F.struct(*_LATEST)).alias("predicted_days"))


def held_out_error(complaints: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean absolute error over every held-out row, each against its id's prediction."""
    test = labelled_rows(complaints).where(is_test()).select("id", "resolution_days")
    return test.join(predictions, "id").agg(
        F.avg(F.abs(F.col("resolution_days") - F.col("predicted_days"))).alias("mae"),
        F.count(F.lit(1)).alias("rows"))


def model_report(complaints: DataFrame, min_rows: int = 50) -> DataFrame:
    """Held-out mean absolute error of the model beside the pair-mean baseline's."""
    model = held_out_error(complaints, resolution_days_model(complaints, min_rows)).select(
        F.col("mae").alias("model_mae"), F.col("rows").alias("test_rows"))
    base = held_out_error(complaints, pair_mean_baseline(complaints)).select(F.col("mae").alias("baseline_mae"))
    # Both sides are global aggregates: one row each.
    return model.crossJoin(base)


# --- which neighborhoods will become disadvantaged ------------------------------------------

def _monthly_history(complaints: DataFrame, config: AuditConfig, prior_rows: float) -> DataFrame:
    """Monthly ratios shrunk toward 1 by evidence: (n * ratio + prior_rows) / (n + prior_rows)."""
    m = fairness_by_month(complaints, config)
    raw = F.coalesce(F.col("deviation_ratio"), F.lit(1.0))
    n = F.col("total_complaints").cast("double")
    return m.select(
        "month", "neighborhood", raw.alias("raw_ratio"),
        ((n * raw + F.lit(prior_rows)) / (n + F.lit(prior_rows))).alias("ratio"),
        "is_disadvantaged", "pending_complaints", "total_complaints")


def _risk(history: DataFrame, alpha: float) -> DataFrame:
    """Exponentially weighted ratio per neighborhood up to each month (windows per neighborhood)."""
    w = Window.partitionBy("neighborhood").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.row_number().over(Window.partitionBy("neighborhood").orderBy("month"))
    h = history.withColumn("k", idx)
    # ewma_t = sum_j alpha (1-alpha)^(t-j) x_j  + (1-alpha)^t x_0 ; computed with running sums of scaled values.
    decay = 1.0 - alpha
    h = h.withColumn("scaled", F.col("ratio") * F.pow(F.lit(1.0 / decay), F.col("k")))
    h = h.withColumn("risk_ratio", F.sum("scaled").over(w) * F.lit(alpha) * F.pow(F.lit(decay), F.col("k"))
                     + F.first("ratio").over(w) * F.pow(F.lit(decay), F.col("k")))
    return h.drop("scaled")


def underserved_forecast(complaints: DataFrame, alpha: float = 0.5, prior_rows: float = 10.0,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """For the month after the last reported month: each neighborhood's risk ratio (an
    exponentially weighted mean of its monthly deviation ratios, each shrunk toward 1 when the
    month has few resolved complaints) and whether it is forecast to be disadvantaged (risk above
    the disadvantaged cut-off)."""
    h = _risk(_monthly_history(complaints, config, prior_rows), alpha)
    latest = h.groupBy("neighborhood").agg(
        F.max_by(F.struct("risk_ratio", "raw_ratio", "is_disadvantaged", "k", "month"), "month").alias("s"))
    # A global aggregate: one row holding the last month seen anywhere.
    last = complaints.agg(F.max(F.trunc(F.col("date_reported").cast("date"), "month")).alias("last_month"))
    return latest.crossJoin(last).select(
        "neighborhood",
        F.add_months(F.col("last_month"), 1).alias("forecast_month"),
        F.round(F.col("s.risk_ratio"), 4).alias("risk_ratio"),
        (F.col("s.risk_ratio") > F.lit(config.disadvantaged_ratio)).alias("predicted_disadvantaged"),
        F.col("s.raw_ratio").alias("last_ratio"),
        F.col("s.is_disadvantaged").alias("last_disadvantaged"),
        F.col("s.month").alias("last_scored_month"),
        F.col("s.k").cast("bigint").alias("months_scored"),
    )


def forecast_backtest(complaints: DataFrame, alpha: float = 0.5, prior_rows: float = 10.0,
                      config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replays the forecast month by month: the risk known after month m against the flag in
    month m+1, beside the naive forecast 'same flag as this month'.  One row of counts."""
    h = _risk(_monthly_history(complaints, config, prior_rows), alpha)
    nxt = h.select("neighborhood", F.add_months("month", -1).alias("month"),
                   F.col("is_disadvantaged").alias("actual"))
    pairs = h.join(nxt, ["neighborhood", "month"])
    pred = F.col("risk_ratio") > F.lit(config.disadvantaged_ratio)
    return pairs.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count(F.when(pred & F.col("actual"), 1)).alias("true_alarms"),
        F.count(F.when(pred & ~F.col("actual"), 1)).alias("false_alarms"),
        F.count(F.when(~pred & F.col("actual"), 1)).alias("missed"),
        F.count(F.when(pred == F.col("actual"), 1)).alias("correct"),
        F.count(F.when(F.col("is_disadvantaged") == F.col("actual"), 1)).alias("naive_correct"),
    )
