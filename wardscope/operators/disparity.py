"""Income-band comparison, the low-over-high disparity ratio, the equity alert and
their per-category, per-month and per-severity variants, plus approximate
percentiles for very large tables.

The ratio is taken from the *rounded* band means (r1), and the alert fires on the
rounded ratio, so an unrounded 2.04 does not fire.  A zero high-band mean gives
no ratio, but still fires the alert when the low-band mean is positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_open, is_resolved, r1_exact
from wardscope.functions.expressions import wall_micros
from wardscope.operators.cube import EXACT, exact_mean, rows_as_cube, weighted_count, weighted_sum
from wardscope.operators.fairness import report_month


def band_position(band: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """1, 2, 3 for low, medium, high; 0 for any other spelling."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(b) for b in config.bands]), band), F.lit(0)
    ).cast("bigint")


def income_band_stats(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null band over resolved rows: r1 mean and median days, r1 mean severity,
    count, and rows waiting strictly more than the long-wait cut-off.

    One pass: resolved cells are folded to (band, days) value counts; windows per
    band give the cumulative counts for the exact median, and the same rows give
    the sums, so the plan has a single branch.
    """
    resolved = cube.where(is_resolved() & F.col("income_band").isNotNull())
    values = resolved.groupBy("income_band", "resolution_days").agg(
        F.sum("n").alias("c"),
        weighted_sum("severity").alias("sev_sum"),
        weighted_count("severity").alias("sev_n"),
    )
    known = F.col("resolution_days").isNotNull()
    w_run = Window.partitionBy("income_band").orderBy(F.col("resolution_days").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("income_band")
    ranked = values.withColumn("cum", F.sum(F.when(known, F.col("c")).otherwise(F.lit(0))).over(w_run)) \
                   .withColumn("valued", F.sum(F.when(known, F.col("c")).otherwise(F.lit(0))).over(w_all))
    lo = F.floor((F.col("valued") + 1) / 2)
    hi = F.floor(F.col("valued") / 2) + 1
    stats = ranked.groupBy("income_band").agg(
        F.sum(F.when(known, F.col("resolution_days").cast(EXACT) * F.col("c"))).alias("days_sum"),
        F.sum(F.when(known, F.col("c"))).alias("days_n"),
        F.sum("sev_sum").alias("sev_sum"),
        F.sum("sev_n").alias("sev_n"),
        F.sum("c").cast("bigint").alias("total_complaints"),
        F.coalesce(F.sum(F.when(F.col("resolution_days") > F.lit(config.long_wait_days), F.col("c"))), F.lit(0))
         .cast("bigint").alias("complaints_over_14_days"),
        F.min(F.when(known & (F.col("cum") >= lo), F.col("resolution_days"))).alias("_lo"),
        F.min(F.when(known & (F.col("cum") >= hi), F.col("resolution_days"))).alias("_hi"),
    )
    median = (F.col("_lo").cast(EXACT) + F.col("_hi").cast(EXACT)) / F.lit(2)
    return stats.select(
        "income_band",
        band_position(F.col("income_band"), config).alias("position"),
        r1_exact(exact_mean("days_sum", "days_n")).alias("avg_resolution_days"),
        r1_exact(median).alias("median_resolution_days"),
        r1_exact(exact_mean("sev_sum", "sev_n")).alias("avg_severity"),
        "total_complaints",
        "complaints_over_14_days",
    )


def rounded_ratio(low: Column, high: Column) -> Column:
    """r1(low / high) on the rounded means, computed exactly; null when either is null or high is 0."""
    return r1_exact(F.try_divide(low.cast(EXACT), F.nullif(high.cast(EXACT), F.lit(0))))


def alert_expr(ratio: Column, low: Column, high: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """Alert when the rounded ratio is above the cut-off, or the high mean is 0 and the low one positive."""
    return F.coalesce(ratio > F.lit(config.alert_ratio), F.lit(False)) | F.coalesce(
        (high == F.lit(0.0)) & (low > F.lit(0.0)), F.lit(False)
    )


def disparity_ratio(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: rounded low and high band means and severities, their ratio and a sentence."""
    stats = income_band_stats(cube, config)
    low, high = F.lit(config.low_band), F.lit(config.high_band)
    row = stats.agg(
        F.max(F.when(F.col("income_band") == low, F.col("avg_resolution_days"))).alias("low_avg"),
        F.max(F.when(F.col("income_band") == high, F.col("avg_resolution_days"))).alias("high_avg"),
        F.max(F.when(F.col("income_band") == low, F.col("avg_severity"))).alias("low_severity"),
        F.max(F.when(F.col("income_band") == high, F.col("avg_severity"))).alias("high_severity"),
    ).withColumn("disparity_ratio", rounded_ratio(F.col("low_avg"), F.col("high_avg")))
    sentence = F.format_string(
        "Mean days, low over high band: %s. Mean severity: low %s, high %s.",
        F.col("disparity_ratio"),
        F.coalesce(F.col("low_severity").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("high_severity").cast("string"), F.lit("n/a")),
    )
    summary = F.when(
        F.col("disparity_ratio").isNull() | (F.col("disparity_ratio") == F.lit(0.0)),
        F.lit("No ratio: a band has no resolved complaints with days above zero."),
    ).otherwise(sentence)
    return row.select("low_avg", "high_avg", "low_severity", "high_severity", "disparity_ratio",
                      summary.alias("disparity_summary"))


def disparity_alert(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The equity alert from the disparity ratio."""
    d = disparity_ratio(cube, config)
    return d.select(
        "disparity_ratio",
        alert_expr(F.col("disparity_ratio"), F.col("low_avg"), F.col("high_avg"), config).alias("alert"),
    )


def _grouped_disparity(cube: DataFrame, keys: Sequence[str], config: AuditConfig) -> DataFrame:
    band = F.col("income_band")
    low = band == F.lit(config.low_band)
    high = band == F.lit(config.high_band)
    g = cube.where(is_resolved()).groupBy(*keys).agg(
        weighted_sum("resolution_days", when=low).alias("low_sum"),
        weighted_count("resolution_days", when=low).alias("low_days_n"),
        weighted_sum("resolution_days", when=high).alias("high_sum"),
        weighted_count("resolution_days", when=high).alias("high_days_n"),
        weighted_count(when=low).alias("low_n"),
        weighted_count(when=high).alias("high_n"),
    )
    g = g.withColumn("low_avg", r1_exact(exact_mean("low_sum", "low_days_n"))) \
         .withColumn("high_avg", r1_exact(exact_mean("high_sum", "high_days_n")))
    g = g.withColumn("disparity_ratio", rounded_ratio(F.col("low_avg"), F.col("high_avg")))
    return g.withColumn("alert", alert_expr(F.col("disparity_ratio"), F.col("low_avg"), F.col("high_avg"), config))


def disparity_by_category(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low-over-high ratio and alert for every non-null category with a resolved row."""
    g = _grouped_disparity(cube.where(F.col("category").isNotNull()), ["category"], config)
    return g.select("category", "low_avg", "high_avg", "disparity_ratio", "alert")


def disparity_trend_monthly(complaints: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low-over-high ratio and alert for each report month with a resolved row."""
    cube = rows_as_cube(
        complaints.where(F.col("date_reported").isNotNull() & is_resolved()),
        extra_keys={"month": report_month()},
    )
    g = _grouped_disparity(cube, ["month"], config)
    return g.select("month", "low_avg", "high_avg", "disparity_ratio", "alert")


def band_gap_by_severity(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low and high band waits compared within each severity level."""
    g = _grouped_disparity(cube.where(F.col("severity").isNotNull()), ["severity"], config)
    return g.select("severity", "low_n", "high_n", "low_avg", "high_avg", "disparity_ratio")


def approx_band_percentiles(complaints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of resolution days per band from mergeable quantile sketches.

    Each group keeps a sketch of O(accuracy) entries whatever its size, merged
    map-side; rank error is about 1/accuracy of the group size.
    """
    rows = complaints.where(is_resolved() & F.col("resolution_days").isNotNull() & F.col("income_band").isNotNull())
    q = F.percentile_approx("resolution_days", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("income_band").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "income_band", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_neighborhood_percentiles(complaints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50 and p90 of resolution days per neighborhood from quantile sketches."""
    rows = complaints.where(is_resolved() & F.col("resolution_days").isNotNull() & F.col("neighborhood").isNotNull())
    q = F.percentile_approx("resolution_days", [0.5, 0.9], accuracy)
    return rows.groupBy("neighborhood").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "neighborhood", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def unresolved_share_by_band(complaints: DataFrame, as_of: str) -> DataFrame:
    """Per income band, the share of complaints still waiting after each day, open ones counted.

    The product-limit estimate: an open complaint counts as waiting up to its age at ``as_of``
    and says nothing about later days. The windows run over one row per band and day.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    days = F.col("resolution_days")
    closed = is_resolved() & (days >= 0) & (days < float("inf"))
    waiting = is_open() & (F.col("date_reported") <= end)
    age = F.floor((wall_micros(end) - wall_micros("date_reported")) / F.lit(86_400_000_000))
    by_day = (
        complaints.where(F.col("income_band").isNotNull() & (closed | waiting))
        .select("income_band", is_resolved().alias("closed"), F.when(is_resolved(), F.floor(days)).otherwise(age).alias("day"))
        .groupBy("income_band", "day").agg(F.count_if("closed").alias("resolved"), F.count(F.lit(1)).alias("leaving"))
    )
    band = Window.partitionBy("income_band")
    still = F.lit(1.0) - F.col("resolved") / F.col("at_risk")
    return (
        by_day.withColumn("at_risk", F.sum("leaving").over(band.orderBy(F.desc("day"))))
        .withColumn("unresolved_share", F.product(still).over(band.orderBy("day")))
        .where(F.col("resolved") > 0)
        .select("income_band", "day", "resolved", "at_risk", "unresolved_share")
    )


INCOME_BAND_STATS_SQL = """
SELECT income_band,
       CAST(CASE income_band WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END AS BIGINT) AS position,
       round_even(sum(CAST(resolution_days AS DECIMAL(18,3))) * 10 / count(resolution_days), 0) / 10 AS avg_resolution_days,
       round_even(median(CAST(resolution_days AS DECIMAL(18,3))) * 10, 0) / 10 AS median_resolution_days,
       round_even(sum(severity) * 10 / count(severity), 0) / 10 AS avg_severity,
       CAST(count(*) AS BIGINT) AS total_complaints,
       CAST(count(*) FILTER (WHERE resolution_days > 14) AS BIGINT) AS complaints_over_14_days
FROM complaints WHERE status = 'resolved' AND income_band IS NOT NULL GROUP BY income_band
"""

_BANDS_SQL = """
WITH b AS (
  SELECT income_band, round_even(sum(CAST(resolution_days AS DECIMAL(18,3))) * 10 / count(resolution_days), 0) / 10 AS m, round_even(sum(severity) * 10 / count(severity), 0) / 10 AS s
  FROM complaints WHERE status = 'resolved' AND income_band IN ('low', 'high') GROUP BY income_band
), r AS (
  SELECT max(m) FILTER (WHERE income_band = 'low') AS low_avg, max(m) FILTER (WHERE income_band = 'high') AS high_avg,
         max(s) FILTER (WHERE income_band = 'low') AS low_severity, max(s) FILTER (WHERE income_band = 'high') AS high_severity
  FROM b
), d AS (
  SELECT *, round_even(round(low_avg * 10) * 10 / nullif(round(high_avg * 10), 0), 0) / 10 AS disparity_ratio FROM r
)
"""

DISPARITY_ALERT_SQL = _BANDS_SQL + """
SELECT disparity_ratio, coalesce(disparity_ratio > 2, false) OR coalesce(high_avg = 0 AND low_avg > 0, false) AS alert FROM d
"""

DISPARITY_RATIO_NUMBERS_SQL = _BANDS_SQL + """
SELECT low_avg, high_avg, low_severity, high_severity, disparity_ratio FROM d
"""

_GROUPED_SQL = """
WITH g AS (
  SELECT {key},
         CAST(count(*) FILTER (WHERE income_band = 'low') AS BIGINT) AS low_n,
         CAST(count(*) FILTER (WHERE income_band = 'high') AS BIGINT) AS high_n,
         round_even(sum(CAST(resolution_days AS DECIMAL(18,3))) FILTER (WHERE income_band = 'low') * 10 / count(resolution_days) FILTER (WHERE income_band = 'low'), 0) / 10 AS low_avg,
         round_even(sum(CAST(resolution_days AS DECIMAL(18,3))) FILTER (WHERE income_band = 'high') * 10 / count(resolution_days) FILTER (WHERE income_band = 'high'), 0) / 10 AS high_avg
  FROM (SELECT *, {key_expr} AS {key} FROM complaints WHERE status = 'resolved' AND {key_expr} IS NOT NULL) x
  GROUP BY {key}
), d AS (
  SELECT *, round_even(round(low_avg * 10) * 10 / nullif(round(high_avg * 10), 0), 0) / 10 AS disparity_ratio,
  FROM g
)
"""

DISPARITY_BY_CATEGORY_SQL = _GROUPED_SQL.format(key="category", key_expr="category") + """
SELECT category, low_avg, high_avg, disparity_ratio,
       coalesce(disparity_ratio > 2, false) OR coalesce(high_avg = 0 AND low_avg > 0, false) AS alert FROM d
"""

DISPARITY_TREND_MONTHLY_SQL = _GROUPED_SQL.format(
    key="month", key_expr="CAST(date_trunc('month', date_reported) AS DATE)") + """
SELECT month, low_avg, high_avg, disparity_ratio,
       coalesce(disparity_ratio > 2, false) OR coalesce(high_avg = 0 AND low_avg > 0, false) AS alert FROM d
"""

BAND_GAP_BY_SEVERITY_SQL = _GROUPED_SQL.format(key="severity", key_expr="severity") + """
SELECT severity, low_n, high_n, low_avg, high_avg, disparity_ratio FROM d
"""

UNRESOLVED_SHARE_BY_BAND_SQL = """
WITH waits AS (
  SELECT income_band, true AS closed, CAST(floor(resolution_days) AS BIGINT) AS day FROM complaints
  WHERE status = 'resolved' AND resolution_days >= 0 AND isfinite(resolution_days)
  UNION ALL
  SELECT income_band, false, date_sub('day', date_reported, TIMESTAMP '2026-01-01') FROM complaints
  WHERE status IN ('pending', 'in_progress') AND date_reported <= TIMESTAMP '2026-01-01'
), days AS (
  SELECT income_band, day, count(*) FILTER (closed) AS resolved, count(*) AS leaving
  FROM waits WHERE income_band IS NOT NULL GROUP BY income_band, day
), risks AS (
  SELECT *, CAST(sum(leaving) OVER (PARTITION BY income_band ORDER BY day DESC) AS BIGINT) AS at_risk FROM days
)
SELECT income_band, day, resolved, at_risk,
       product(1 - resolved / at_risk) OVER (PARTITION BY income_band ORDER BY day) AS unresolved_share
FROM risks QUALIFY resolved > 0
"""
