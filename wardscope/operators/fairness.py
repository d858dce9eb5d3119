"""Neighborhood fairness scores and the citywide headline.

For a scope of resolved complaints (all of them, one category, each month ...):

    G       = mean resolution_days over every resolved row in scope, rows with a
              null neighborhood included
    ratio   = neighborhood mean / G when G > 0, null when the mean is null; else 1
    score   = r1(100 - |ratio - 1| * 100) clamped to [0, 100]; 100 when ratio is null
    flag    = ratio > 1.3 (unrounded)

The penalty is symmetric while the flag is one-sided, so the lowest score (the
``most_disadvantaged`` neighborhood of the headline) can be the *fastest* ward.
Severity is reported but does not enter the score.  Open counts
(``pending_complaints``) are taken over the whole table, not the scope, unless
the scope is a time partition.

All functions take a complaint cube (see ``cube``) and work on its cells; the
windows used for the baseline and the ordering run over one row per
neighborhood, never over complaints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_open, is_resolved, r1, r1_exact, r2
from wardscope.operators.cube import exact_mean, rows_as_cube, weighted_count, weighted_sum

SCORE_COLUMNS: tuple[str, ...] = (
    "position", "neighborhood", "income_band", "total_complaints", "pending_complaints",
    "avg_resolution_days", "avg_severity", "deviation_ratio", "fairness_score", "is_disadvantaged",
)


def score_cells(
    cube: DataFrame,
    scope: Column | None = None,
    partition: Sequence[str] = (),
    opens_in_partition: bool = False,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score neighborhoods of a cube, separately for each value of the ``partition`` columns.

    Returns one row per (partition, neighborhood) with a resolved row in scope,
    the null neighborhood included (it carries the baseline but no position),
    with the report columns plus ``baseline_days`` (unrounded G) and
    ``ratio_raw`` (unrounded ratio).
    """
    part = list(partition)
    in_scope = is_resolved() if scope is None else (is_resolved() & scope)
    # One aggregate over the cube carries every population the score needs:
    # in-scope resolved rows (sums, counts, smallest id per band) and open rows.
    by_band = cube.groupBy(*part, "neighborhood", "income_band").agg(
        weighted_count(when=in_scope).alias("total"),
        weighted_sum("resolution_days", when=in_scope).alias("days_sum"),
        weighted_count("resolution_days", when=in_scope).alias("days_n"),
        weighted_sum("severity", when=in_scope).alias("sev_sum"),
        weighted_count("severity", when=in_scope).alias("sev_n"),
        F.min(F.when(in_scope, F.col("min_id"))).alias("min_id"),
        weighted_count(when=is_open()).alias("open_rows"),
    )
    # Fold bands, keeping the band of the smallest in-scope id (ties: smallest band, null first).
    nb = by_band.groupBy(*part, "neighborhood").agg(
        F.sum("total").cast("bigint").alias("total_complaints"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.sum("sev_sum").alias("sev_sum"),
        F.sum("sev_n").alias("sev_n"),
        F.min_by("income_band", F.when(F.col("min_id").isNotNull(), F.struct("min_id", "income_band"))).alias("income_band"),
        F.sum("open_rows").alias("open_rows"),
    )
    # Where open counts ignore the partition, a neighborhood's opens across all partitions.
    if part and not opens_in_partition:
        nb = nb.withColumn("open_rows", F.sum("open_rows").over(Window.partitionBy("neighborhood")))
    return score_neighborhoods(nb, part, config)


def score_neighborhoods(nb: DataFrame, partition: Sequence[str] = (), config: AuditConfig = DEFAULT_CONFIG,
                        totals_known: bool = False) -> DataFrame:
    """Score neighborhoods from their totals, one row per (partition, neighborhood).

    Expects total_complaints, days_sum, days_n, sev_sum, sev_n (of resolved rows in scope),
    income_band and open_rows. Windows run over these rows only. With ``totals_known`` the rows
    carry their partition's sums, scope_sum and scope_n, already. Then each is scored by itself,
    without a shuffle, as long as ``position`` isn't used.
    """
    part = list(partition)
    if not totals_known:
        scope_window = Window.partitionBy(*part)
        nb = nb.withColumn("scope_sum", F.sum("days_sum").over(scope_window)) \
               .withColumn("scope_n", F.sum("days_n").over(scope_window))
        nb = nb.where(F.col("total_complaints") > 0)
    nb = nb.withColumn("baseline_days", exact_mean("scope_sum", "scope_n"))

    mean = exact_mean("days_sum", "days_n")
    baseline = F.col("baseline_days").cast("double")
    # From sums and counts, not from means: a ratio of exactly 1.3 must not come out above it.
    product = lambda total, count: F.col(total).cast("decimal(22,6)") * F.col(count).cast("decimal(12,0)")
    ratio = (
        F.when((baseline > 0) & mean.isNull(), F.lit(None).cast("double"))
        .when(baseline > 0, product("days_sum", "scope_n").cast("double") / product("scope_sum", "days_n").cast("double"))
        .otherwise(F.lit(1.0))
    )
    nb = nb.withColumn("ratio_raw", ratio)
    penalty = F.lit(100.0) - F.abs(F.col("ratio_raw") - F.lit(1.0)) * F.lit(100.0)
    score = F.when(F.col("ratio_raw").isNull(), F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), r1(penalty)))
    )
    order = Window.partitionBy(*part).orderBy(
        F.col("neighborhood").isNull(), F.col("fairness_score"), F.col("neighborhood")
    )
    return (
        nb.withColumn("pending_complaints", F.coalesce(F.col("open_rows"), F.lit(0)).cast("bigint"))
        .withColumn("avg_resolution_days", r1_exact(mean))
        .withColumn("avg_severity", r1_exact(exact_mean("sev_sum", "sev_n")))
        .withColumn("deviation_ratio", r2(F.col("ratio_raw")))
        .withColumn("fairness_score", score)
        .withColumn("is_disadvantaged", F.coalesce(F.col("ratio_raw") > F.lit(config.disadvantaged_ratio), F.lit(False)))
        .withColumn("position", F.when(F.col("neighborhood").isNotNull(), F.row_number().over(order)).cast("bigint"))
    )


def _detail(scored: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    return scored.where(F.col("neighborhood").isNotNull()).select(*leading, *SCORE_COLUMNS)


def fairness_scores(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every neighborhood with a resolved complaint, worst score first (``position``)."""
    return _detail(score_cells(cube, config=config))


def category_scope(category: str) -> Column:
    """Cells whose category equals ``category`` ignoring case (untrimmed)."""
    return F.lower(F.col("category")) == F.lower(F.lit(category))


def fairness_by_category(cube: DataFrame, category: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores with both the neighborhood rows and the baseline limited to one category.

    Open counts still cover every category.
    """
    return _detail(score_cells(cube, scope=category_scope(category), config=config))


def _with_category_scope(cube: DataFrame) -> DataFrame:
    return cube.withColumn("category_filter", F.lower(F.col("category")))


def score_each_category(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``score_cells`` once per lower-cased category, in one plan."""
    return score_cells(
        _with_category_scope(cube),
        scope=F.col("category_filter").isNotNull(),
        partition=["category_filter"],
        config=config,
    )


def fairness_by_each_category(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``fairness_by_category`` for every lower-cased category at once, each with its own baseline."""
    return _detail(score_each_category(cube, config), leading=["category_filter"])


def overall_score() -> Column:
    """Mean of the rounded scores of named neighborhoods, summed as whole tenths; an aggregate."""
    tenths = F.when(F.col("neighborhood").isNotNull() & (F.col("total_complaints") > 0),
                    F.rint(F.col("fairness_score") * 10).cast("bigint"))
    return F.when(F.count(tenths) > 0, F.rint(F.sum(tenths) / F.count(tenths)) / F.lit(10.0))


def headline(scored: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Per partition of scored rows: mean of the rounded scores (summed as whole tenths), r1
    baseline, lowest-scoring neighborhood and the number scored."""
    named = F.col("neighborhood").isNotNull()
    out = scored.groupBy(*partition).agg(
        overall_score().alias("overall_fairness_score"),
        F.count(F.when(named, F.lit(1))).alias("neighborhoods_scored"),
        F.max("baseline_days").alias("baseline_days"),
        F.min_by(F.col("neighborhood"), F.when(named, F.col("position"))).alias("most_disadvantaged"),
    )
    return out.select(
        *partition,
        "overall_fairness_score",
        r1_exact("baseline_days").alias("global_avg_resolution_days"),
        F.col("most_disadvantaged"),
        F.col("neighborhoods_scored").cast("bigint").alias("neighborhoods_scored"),
    )


def fairness_overall(cube: DataFrame, category: str | None = None,
                     config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row headline: mean of rounded scores (summed as whole tenths), r1 baseline,
    lowest-scoring neighborhood (possibly the fastest one), category used, count scored.
    """
    scope = category_scope(category) if category else None
    scored = score_cells(cube, scope=scope, config=config)
    head = headline(scored, [])
    # A global aggregate yields its one row even on an empty scope; the category
    # text is constant, so no join is needed.
    return head.select(
        "overall_fairness_score",
        "global_avg_resolution_days",
        "most_disadvantaged",
        F.lit(category if category else "all categories").alias("category_filter"),
        "neighborhoods_scored",
    )


def fairness_overall_by_category(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``fairness_overall`` for every lower-cased category at once."""
    return headline(score_each_category(cube, config), ["category_filter"])


def tier(score: Column, config: AuditConfig = DEFAULT_CONFIG) -> Column:
    """poor below 40, watch below 70, else fair (on the rounded score); null for a null score."""
    return (
        F.when(score < F.lit(config.poor_below), F.lit("poor"))
        .when(score < F.lit(config.watch_below), F.lit("watch"))
        .when(score.isNotNull(), F.lit("fair"))
    )


def fairness_tiers(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    scores = fairness_scores(cube, config)
    return scores.select("neighborhood", "fairness_score", tier(F.col("fairness_score"), config).alias("tier"))


def resolution_ranking(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fastest first by rounded mean days; null means last; ties by name."""
    scores = fairness_scores(cube, config)
    w = Window.orderBy(F.col("avg_resolution_days").asc_nulls_last(), F.col("neighborhood"))
    return scores.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "neighborhood", "avg_resolution_days", "income_band",
    )


def report_month(date_col: str = "date_reported") -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def fairness_by_month(complaints: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores recomputed for each report month: that month's resolved rows, baseline and open rows."""
    cube = rows_as_cube(
        complaints.where(F.col("date_reported").isNotNull()),
        extra_keys={"month": report_month()},
    )
    scored = score_cells(cube, partition=["month"], opens_in_partition=True, config=config)
    return scored.where(F.col("neighborhood").isNotNull()).select(
        "month", "neighborhood", "total_complaints", "pending_complaints",
        "avg_resolution_days", "deviation_ratio", "fairness_score", "is_disadvantaged",
    )


def severity_adjusted_fairness(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores that compare a neighborhood's waits with those expected from its complaints' severities.

    A complaint's expected days are the citywide mean of its severity (null its own group), so a
    ward with many urgent or many minor complaints is judged by what such complaints take elsewhere.
    """
    by_severity = Window.partitionBy("severity")
    usual = exact_mean(F.sum("days").over(by_severity), F.sum("rows").over(by_severity)).cast("decimal(22,12)")
    wards = (
        cube.where(is_resolved() & F.col("resolution_days").isNotNull())
        .groupBy("neighborhood", "severity")
        .agg(weighted_sum("resolution_days").alias("days"), weighted_count().alias("rows"))
        .withColumn("expected", usual * F.col("rows").cast("decimal(12,0)"))
        .where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(F.sum("days").alias("days"), F.sum("expected").alias("expected"), F.sum("rows").alias("resolved_count"))
    )
    # Twelve places: the last bits of the quotient must not lift a ratio of exactly 1.3 above it.
    quotient = F.round(F.try_divide(F.col("days").cast("double"), F.col("expected").cast("double")), 12)
    ratio = F.when(F.col("expected") > 0, quotient).otherwise(F.lit(1.0))
    score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), r1(F.lit(100.0) - F.abs(F.col("ratio") - 1) * 100)))
    return wards.withColumn("ratio", ratio).withColumn("adjusted_score", score).select(
        F.row_number().over(Window.orderBy("adjusted_score", "neighborhood")).cast("bigint").alias("position"),
        "neighborhood", "resolved_count",
        r1_exact(exact_mean("days", "resolved_count")).alias("avg_resolution_days"),
        r1_exact(F.col("expected") / F.col("resolved_count").cast("decimal(12,0)")).alias("expected_days"),
        r2("ratio").alias("adjusted_ratio"), "adjusted_score",
        (F.col("ratio") > config.disadvantaged_ratio).alias("is_disadvantaged"),
    )


# DuckDB statements over a `complaints` view that state the same results; the
# test suite runs them beside the Spark plans.
_SCORED_SQL = """
WITH res AS (
  SELECT * FROM complaints WHERE status = 'resolved' {scope}
), g AS (
  SELECT sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS g, sum(CAST(resolution_days AS DECIMAL(18,3))) AS g_sum, count(resolution_days) AS g_n FROM res
), nb AS (
  SELECT neighborhood, count(*) AS total_complaints,
         sum(CAST(resolution_days AS DECIMAL(18,3))) AS sum_days, count(resolution_days) AS n_days, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS mean_days,
         sum(severity) AS sum_sev, count(severity) AS n_sev,
         first(income_band ORDER BY id ASC, income_band ASC NULLS FIRST) AS income_band
  FROM res WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), opens AS (
  SELECT neighborhood, count(*) AS open_rows FROM complaints
  WHERE status IN ('pending', 'in_progress') GROUP BY neighborhood
), rated AS (
  SELECT nb.*, g.g, coalesce(opens.open_rows, 0) AS pending_complaints,
         CASE WHEN g.g > 0 THEN mean_days / g.g ELSE 1.0::DOUBLE END AS ratio
  FROM nb CROSS JOIN g LEFT JOIN opens USING (neighborhood)
), scored AS (
  SELECT *, CASE WHEN ratio IS NULL THEN 100.0::DOUBLE
                 ELSE least(100.0::DOUBLE, greatest(0.0::DOUBLE,
                      round_even((100.0::DOUBLE - abs(ratio - 1.0::DOUBLE) * 100.0::DOUBLE) * 10, 0) / 10)) END
              AS fairness_score
  FROM rated
)
"""

FAIRNESS_SCORES_SQL = _SCORED_SQL.format(scope="") + """
SELECT CAST(row_number() OVER (ORDER BY fairness_score, neighborhood) AS BIGINT) AS position,
       neighborhood, income_band, CAST(total_complaints AS BIGINT) AS total_complaints,
       CAST(pending_complaints AS BIGINT) AS pending_complaints,
       round_even(sum_days * 10 / n_days, 0) / 10 AS avg_resolution_days,
       round_even(sum_sev * 10 / n_sev, 0) / 10 AS avg_severity,
       round_even(ratio * 100, 0) / 100 AS deviation_ratio,
       fairness_score, coalesce(ratio > 1.3, false) AS is_disadvantaged
FROM scored
"""

FAIRNESS_BY_POTHOLE_SQL = _SCORED_SQL.format(scope="AND lower(category) = 'pothole'") + """
SELECT CAST(row_number() OVER (ORDER BY fairness_score, neighborhood) AS BIGINT) AS position,
       neighborhood, income_band, CAST(total_complaints AS BIGINT) AS total_complaints,
       CAST(pending_complaints AS BIGINT) AS pending_complaints,
       round_even(sum_days * 10 / n_days, 0) / 10 AS avg_resolution_days,
       round_even(sum_sev * 10 / n_sev, 0) / 10 AS avg_severity,
       round_even(ratio * 100, 0) / 100 AS deviation_ratio,
       fairness_score, coalesce(ratio > 1.3, false) AS is_disadvantaged
FROM scored
"""

FAIRNESS_OVERALL_SQL = _SCORED_SQL.format(scope="") + """
SELECT CASE WHEN count(s.neighborhood) > 0
            THEN round_even(sum(CAST(round_even(s.fairness_score * 10, 0) AS BIGINT)) / count(s.neighborhood), 0) / 10
       END AS overall_fairness_score,
       round_even(max(g.g_sum) * 10 / max(g.g_n), 0) / 10 AS global_avg_resolution_days,
       arg_min(s.neighborhood, (s.fairness_score, s.neighborhood)) AS most_disadvantaged,
       'all categories' AS category_filter,
       CAST(count(s.neighborhood) AS BIGINT) AS neighborhoods_scored
FROM g LEFT JOIN scored s ON true
"""

FAIRNESS_TIERS_SQL = _SCORED_SQL.format(scope="") + """
SELECT neighborhood, fairness_score,
       CASE WHEN fairness_score < 40 THEN 'poor' WHEN fairness_score < 70 THEN 'watch' ELSE 'fair' END AS tier
FROM scored
"""

RESOLUTION_RANKING_SQL = _SCORED_SQL.format(scope="") + """
SELECT CAST(row_number() OVER (ORDER BY round_even(sum_days * 10 / n_days, 0) / 10 ASC NULLS LAST, neighborhood) AS BIGINT)
         AS position,
       neighborhood, round_even(sum_days * 10 / n_days, 0) / 10 AS avg_resolution_days, income_band
FROM scored
"""

FAIRNESS_BY_EACH_CATEGORY_SQL = """
WITH res AS (
  SELECT *, lower(category) AS category_filter FROM complaints
  WHERE status = 'resolved' AND category IS NOT NULL
), g AS (
  SELECT category_filter, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS g, sum(CAST(resolution_days AS DECIMAL(18,3))) AS g_sum, count(resolution_days) AS g_n FROM res GROUP BY category_filter
), nb AS (
  SELECT category_filter, neighborhood, count(*) AS total_complaints,
         sum(CAST(resolution_days AS DECIMAL(18,3))) AS sum_days, count(resolution_days) AS n_days, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS mean_days,
         sum(severity) AS sum_sev, count(severity) AS n_sev,
         first(income_band ORDER BY id ASC, income_band ASC NULLS FIRST) AS income_band
  FROM res WHERE neighborhood IS NOT NULL GROUP BY category_filter, neighborhood
), opens AS (
  SELECT neighborhood, count(*) AS open_rows FROM complaints
  WHERE status IN ('pending', 'in_progress') GROUP BY neighborhood
), rated AS (
  SELECT nb.*, g.g, coalesce(opens.open_rows, 0) AS pending_complaints,
         CASE WHEN g.g > 0 THEN mean_days / g.g ELSE 1.0::DOUBLE END AS ratio
  FROM nb JOIN g USING (category_filter) LEFT JOIN opens USING (neighborhood)
), scored AS (
  SELECT *, CASE WHEN ratio IS NULL THEN 100.0::DOUBLE
                 ELSE least(100.0::DOUBLE, greatest(0.0::DOUBLE,
                      round_even((100.0::DOUBLE - abs(ratio - 1.0::DOUBLE) * 100.0::DOUBLE) * 10, 0) / 10)) END
              AS fairness_score
  FROM rated
)
SELECT category_filter,
       CAST(row_number() OVER (PARTITION BY category_filter ORDER BY fairness_score, neighborhood) AS BIGINT)
         AS position,
       neighborhood, income_band, CAST(total_complaints AS BIGINT) AS total_complaints,
       CAST(pending_complaints AS BIGINT) AS pending_complaints,
       round_even(sum_days * 10 / n_days, 0) / 10 AS avg_resolution_days,
       round_even(sum_sev * 10 / n_sev, 0) / 10 AS avg_severity,
       round_even(ratio * 100, 0) / 100 AS deviation_ratio,
       fairness_score, coalesce(ratio > 1.3, false) AS is_disadvantaged
FROM scored
"""

FAIRNESS_OVERALL_BY_CATEGORY_SQL = """
WITH res AS (
  SELECT *, lower(category) AS category_filter FROM complaints
  WHERE status = 'resolved' AND category IS NOT NULL
), g AS (
  SELECT category_filter, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS g, sum(CAST(resolution_days AS DECIMAL(18,3))) AS g_sum, count(resolution_days) AS g_n FROM res GROUP BY category_filter
), nb AS (
  SELECT category_filter, neighborhood, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS mean_days
  FROM res WHERE neighborhood IS NOT NULL GROUP BY category_filter, neighborhood
), scored AS (
  SELECT g.category_filter, g.g, g.g_sum, g.g_n, nb.neighborhood,
         CASE WHEN nb.neighborhood IS NULL THEN NULL
              WHEN mean_days IS NULL THEN 100.0::DOUBLE
              ELSE least(100.0::DOUBLE, greatest(0.0::DOUBLE, round_even((100.0::DOUBLE - abs(
                 (CASE WHEN g.g > 0 THEN mean_days / g.g ELSE 1.0::DOUBLE END) - 1.0::DOUBLE) * 100.0::DOUBLE) * 10, 0) / 10))
         END AS fairness_score
  FROM g LEFT JOIN nb USING (category_filter)
)
SELECT category_filter,
       CASE WHEN count(neighborhood) > 0
            THEN round_even(sum(CAST(round_even(fairness_score * 10, 0) AS BIGINT)) / count(neighborhood), 0) / 10
       END AS overall_fairness_score,
       round_even(max(g_sum) * 10 / max(g_n), 0) / 10 AS global_avg_resolution_days,
       arg_min(neighborhood, (fairness_score, neighborhood)) AS most_disadvantaged,
       CAST(count(neighborhood) AS BIGINT) AS neighborhoods_scored
FROM scored GROUP BY category_filter
"""

FAIRNESS_BY_MONTH_SQL = """
WITH base AS (
  SELECT *, CAST(date_trunc('month', date_reported) AS DATE) AS month FROM complaints
  WHERE date_reported IS NOT NULL
), res AS (
  SELECT * FROM base WHERE status = 'resolved'
), g AS (
  SELECT month, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS g, sum(CAST(resolution_days AS DECIMAL(18,3))) AS g_sum, count(resolution_days) AS g_n FROM res GROUP BY month
), nb AS (
  SELECT month, neighborhood, count(*) AS total_complaints, sum(CAST(resolution_days AS DECIMAL(18,3))) AS sum_days, count(resolution_days) AS n_days, sum(CAST(resolution_days AS DECIMAL(18,3))) / count(resolution_days) AS mean_days
  FROM res WHERE neighborhood IS NOT NULL GROUP BY month, neighborhood
), opens AS (
  SELECT month, neighborhood, count(*) AS open_rows FROM base
  WHERE status IN ('pending', 'in_progress') GROUP BY month, neighborhood
), rated AS (
  SELECT nb.*, coalesce(opens.open_rows, 0) AS pending_complaints,
         CASE WHEN g.g > 0 THEN mean_days / g.g ELSE 1.0::DOUBLE END AS ratio
  FROM nb JOIN g USING (month) LEFT JOIN opens USING (month, neighborhood)
)
SELECT month, neighborhood, CAST(total_complaints AS BIGINT) AS total_complaints,
       CAST(pending_complaints AS BIGINT) AS pending_complaints,
       round_even(sum_days * 10 / n_days, 0) / 10 AS avg_resolution_days,
       round_even(ratio * 100, 0) / 100 AS deviation_ratio,
       CASE WHEN ratio IS NULL THEN 100.0::DOUBLE
            ELSE least(100.0::DOUBLE, greatest(0.0::DOUBLE,
                 round_even((100.0::DOUBLE - abs(ratio - 1.0::DOUBLE) * 100.0::DOUBLE) * 10, 0) / 10)) END
         AS fairness_score,
       coalesce(ratio > 1.3, false) AS is_disadvantaged
FROM rated
"""

ATTENTION_VS_FAIRNESS_SQL = _SCORED_SQL.format(scope="").rstrip() + """
, m AS (
  SELECT x AS neighborhood, count(*) AS mentions FROM (SELECT unnest(neighborhoods_affected) AS x FROM ledger)
  WHERE x IS NOT NULL GROUP BY x
), t AS (SELECT sum(mentions) AS total FROM m)
SELECT s.neighborhood, s.fairness_score, coalesce(s.ratio > 1.3, false) AS is_disadvantaged,
       CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions,
       CASE WHEN coalesce(t.total, 0) > 0 THEN coalesce(m.mentions, 0) / t.total END AS attention_share
FROM scored s LEFT JOIN m USING (neighborhood) CROSS JOIN t
"""

SEVERITY_ADJUSTED_FAIRNESS_SQL = """
WITH waits AS (
  SELECT neighborhood, severity, CAST(resolution_days AS DECIMAL(18,3)) AS days
  FROM complaints WHERE status = 'resolved' AND resolution_days IS NOT NULL
), usual AS (
  SELECT severity, sum(days) / count(*) AS mean_days FROM waits GROUP BY severity
), wards AS (
  SELECT neighborhood, count(*) AS n, sum(days) AS days, sum(mean_days) AS expected
  FROM waits JOIN usual ON waits.severity IS NOT DISTINCT FROM usual.severity
  WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), rated AS (
  SELECT *, CASE WHEN expected > 0 THEN round(days / expected, 12) ELSE 1.0::DOUBLE END AS ratio FROM wards
), scored AS (
  SELECT *, least(100.0::DOUBLE, greatest(0.0::DOUBLE,
            round_even((100.0::DOUBLE - abs(ratio - 1) * 100) * 10, 0) / 10)) AS adjusted_score FROM rated
)
SELECT CAST(row_number() OVER (ORDER BY adjusted_score, neighborhood) AS BIGINT) AS position,
       neighborhood, n AS resolved_count, round_even(days * 10 / n, 0) / 10 AS avg_resolution_days,
       round_even(expected * 10 / n, 0) / 10 AS expected_days, round_even(ratio * 100, 0) / 100 AS adjusted_ratio,
       adjusted_score, ratio > 1.3 AS is_disadvantaged
FROM scored
"""
