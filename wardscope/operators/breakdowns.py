"""Backlog, per-category and per-cell resolution times, the heatmap matrix, the
severity scatter, backlog aging and the neighborhood report card."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_open, is_resolved, r1_exact
from wardscope.functions.expressions import wall_micros
from wardscope.operators.cube import exact_mean, weighted_count, weighted_sum
from wardscope.operators.fairness import resolution_ranking, score_cells, tier
from wardscope.operators.quality import COMPLAINT_UPSERT_SQL

_MICROS_PER_DAY = 86_400_000_000


def backlog_by_neighborhood(cube: DataFrame) -> DataFrame:
    """Open complaints per non-null neighborhood (exact text)."""
    return (
        cube.where(is_open() & F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(F.sum("n").cast("bigint").alias("open_complaints"))
    )


def _mean_days(keys: list[str], cube: DataFrame, exact: bool = False) -> DataFrame:
    mean = exact_mean("days_sum", "days_n")
    return cube.where(is_resolved()).groupBy(*keys).agg(
        weighted_sum("resolution_days").alias("days_sum"),
        weighted_count("resolution_days").alias("days_n"),
        F.sum("n").cast("bigint").alias("resolved_count"),
    ).select(
        *keys,
        (mean if exact else mean.cast("double")).alias("avg_resolution_days"),
        "resolved_count",
    )


def backlog_history(current: DataFrame) -> DataFrame:
    """Open complaints per neighborhood at the end of every day on which some opened or closed.

    ``current`` holds each complaint once. A complaint counts from its report day to its resolve
    day, which is never taken to be earlier; resolved ones without a resolve date and other
    statuses are left out. Only openings and closings are counted and added up, so a complaint
    costs two rows at most, however long it stays open.
    """
    opened_on, resolved_on = F.to_date("date_reported"), F.to_date("date_resolved")
    known = current.where(
        F.col("neighborhood").isNotNull() & F.col("date_reported").isNotNull()
        & (is_open() | (is_resolved() & F.col("date_resolved").isNotNull())))
    event = lambda day, opened, closed: F.struct(
        day.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    closing = F.when(is_resolved(), event(F.greatest(opened_on, resolved_on), 0, 1))
    events = known.select("neighborhood", F.explode(F.array_compact(F.array(event(opened_on, 1, 0), closing))).alias("event"))
    days = events.groupBy("neighborhood", "event.day").agg(
        F.sum("event.opened").alias("opened"), F.sum("event.closed").alias("closed"))
    so_far = Window.partitionBy("neighborhood").orderBy("day")
    return days.withColumn("open_complaints", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def category_resolution(cube: DataFrame) -> DataFrame:
    """Unrounded mean days and count of resolved complaints per non-null category."""
    return _mean_days(["category"], cube.where(F.col("category").isNotNull()))


def resolution_cells(cube: DataFrame, exact: bool = False) -> DataFrame:
    """Unrounded mean days and count of resolved complaints per (neighborhood, category).

    ``exact`` keeps the mean as a decimal for later rounding."""
    return _mean_days(
        ["neighborhood", "category"],
        cube.where(F.col("neighborhood").isNotNull() & F.col("category").isNotNull()),
        exact,
    )


def resolution_matrix(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Neighborhoods x the six categories, r1 of each cell's mean; other spellings are not columns.

    The pivot values are given, so Spark plans no extra job to discover them and
    the schema does not depend on the data.
    """
    cells = resolution_cells(cube, exact=True).where(F.col("category").isin(*config.categories))
    return (
        cells.groupBy("neighborhood")
        .pivot("category", list(config.categories))
        .agg(F.first(r1_exact("avg_resolution_days")))
        .select("neighborhood", *[F.col(c).cast("double").alias(c) for c in config.categories])
    )


def severity_delay_points(cube: DataFrame) -> DataFrame:
    """Weighted scatter points: resolved rows per distinct (severity, days, band), nulls as groups."""
    return (
        cube.where(is_resolved())
        .groupBy("severity", "resolution_days", "income_band")
        .agg(F.sum("n").cast("bigint").alias("points"))
    )


def backlog_aging(complaints: DataFrame, as_of: str | dt.datetime = "2026-01-01 00:00:00") -> DataFrame:
    """Open complaints per neighborhood and age bucket as of a moment.

    age_days is whole days from date_reported to ``as_of``, rounded down; buckets
    0-7 (negative ages too), 8-30, 31-90, over_90, and 'unknown' without a date.
    """
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    age_micros = wall_micros(as_of_lit) - wall_micros("date_reported")
    age = F.floor(age_micros / F.lit(_MICROS_PER_DAY))
    bucket = (
        F.when(F.col("date_reported").isNull(), F.lit("unknown"))
        .when(age <= 7, F.lit("0-7"))
        .when(age <= 30, F.lit("8-30"))
        .when(age <= 90, F.lit("31-90"))
        .otherwise(F.lit("over_90"))
    )
    return (
        complaints.where(is_open() & F.col("neighborhood").isNotNull())
        .groupBy(F.col("neighborhood"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("open_complaints"),
             F.min("date_reported").alias("oldest_reported"))
    )


def neighborhood_report_card(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score, tier, flag, speed rank, backlog and long waits for every neighborhood with a
    resolved or an open complaint.  Score columns are null without a resolved row.
    """
    counts = cube.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        weighted_count(when=is_open()).alias("open_complaints"),
        weighted_count(when=is_resolved()).alias("resolved_rows"),
        weighted_count(when=is_resolved() & (F.col("resolution_days") > F.lit(config.long_wait_days))).alias("long_waits"),
    ).where((F.col("open_complaints") > 0) | (F.col("resolved_rows") > 0))
    scores = score_cells(cube, config=config).where(F.col("neighborhood").isNotNull()).select(
        "neighborhood", "fairness_score", "is_disadvantaged"
    )
    ranks = resolution_ranking(cube, config).select("neighborhood", F.col("position").alias("speed_rank"))
    return (
        counts.join(scores, "neighborhood", "left")
        .join(ranks, "neighborhood", "left")
        .select(
            "neighborhood",
            "fairness_score",
            tier(F.col("fairness_score"), config).alias("tier"),
            "is_disadvantaged",
            F.col("speed_rank").cast("bigint").alias("speed_rank"),
            "open_complaints",
            "long_waits",
            F.when(F.col("resolved_rows") > 0, F.col("long_waits") / F.col("resolved_rows")).alias("long_wait_share"),
        )
    )


BACKLOG_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood, CAST(count(*) AS BIGINT) AS open_complaints FROM complaints
WHERE status IN ('pending', 'in_progress') AND neighborhood IS NOT NULL GROUP BY neighborhood
"""

CATEGORY_RESOLUTION_SQL = """
SELECT category, avg(resolution_days) AS avg_resolution_days, CAST(count(*) AS BIGINT) AS resolved_count
FROM complaints WHERE status = 'resolved' AND category IS NOT NULL GROUP BY category
"""

RESOLUTION_CELLS_SQL = """
SELECT neighborhood, category, avg(resolution_days) AS avg_resolution_days, CAST(count(*) AS BIGINT) AS resolved_count
FROM complaints WHERE status = 'resolved' AND category IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY neighborhood, category
"""

RESOLUTION_MATRIX_SQL = """
WITH cells AS (
  SELECT neighborhood, category, round_even(sum(CAST(resolution_days AS DECIMAL(18,3))) * 10 / count(resolution_days), 0) / 10 AS v FROM complaints
  WHERE status = 'resolved' AND neighborhood IS NOT NULL
    AND category IN ('pothole', 'streetlight', 'garbage', 'water_leak', 'noise', 'road_damage')
  GROUP BY neighborhood, category
)
SELECT neighborhood,
       max(v) FILTER (WHERE category = 'pothole') AS pothole,
       max(v) FILTER (WHERE category = 'streetlight') AS streetlight,
       max(v) FILTER (WHERE category = 'garbage') AS garbage,
       max(v) FILTER (WHERE category = 'water_leak') AS water_leak,
       max(v) FILTER (WHERE category = 'noise') AS noise,
       max(v) FILTER (WHERE category = 'road_damage') AS road_damage
FROM cells GROUP BY neighborhood
"""

SEVERITY_DELAY_POINTS_SQL = """
SELECT severity, resolution_days, income_band, CAST(count(*) AS BIGINT) AS points
FROM complaints WHERE status = 'resolved' GROUP BY severity, resolution_days, income_band
"""

BACKLOG_AGING_SQL = """
WITH o AS (
  SELECT neighborhood, date_reported,
         floor(date_diff('microsecond', date_reported, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS age
  FROM complaints WHERE status IN ('pending', 'in_progress') AND neighborhood IS NOT NULL
)
SELECT neighborhood,
       CASE WHEN date_reported IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE 'over_90' END AS bucket,
       CAST(count(*) AS BIGINT) AS open_complaints, min(date_reported) AS oldest_reported
FROM o GROUP BY ALL
"""

BACKLOG_HISTORY_SQL = f"""
WITH current_rows AS ({COMPLAINT_UPSERT_SQL}),
known AS (SELECT neighborhood, status, CAST(date_reported AS DATE) AS a, CAST(date_resolved AS DATE) AS b FROM current_rows
               WHERE neighborhood IS NOT NULL AND date_reported IS NOT NULL
                 AND (status IN ('pending', 'in_progress') OR (status = 'resolved' AND date_resolved IS NOT NULL))),
events AS (SELECT neighborhood, a AS day, 1 AS o, 0 AS c FROM known
           UNION ALL SELECT neighborhood, greatest(a, b), 0, 1 FROM known WHERE status = 'resolved')
SELECT neighborhood, day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed,
       CAST(sum(sum(o - c)) OVER (PARTITION BY neighborhood ORDER BY day) AS BIGINT) AS open_complaints
FROM events GROUP BY neighborhood, day
"""
