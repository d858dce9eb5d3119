"""Does a gap between income bands or neighborhoods hold up?

Three looks behind the plain ratios: what is left of a gap at the same mix of complaints, how far
chance alone could move it, and since when a neighborhood has waited longer than the city.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.functions import is_resolved
from wardscope.functions.expressions import safe_ratio
from wardscope.operators.cube import exact_mean, weighted_sum


def _positive_ratio(above: Column, below: Column) -> Column:
    """above / below as a double, null unless ``below`` is positive."""
    return F.when(below > 0, safe_ratio(above, below))


def _timed(cube: DataFrame) -> DataFrame:
    return cube.where(is_resolved() & F.col("resolution_days").isNotNull())


def disparity_at_equal_mix(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each band's mean wait over the high band's, as it is and for the same mix of complaints.

    For the second ratio both bands' means are taken per category and severity and averaged with
    the city's number of complaints as weights, over the pairs that both bands have.
    """
    cells = _timed(cube).groupBy("category", "severity", "income_band").agg(
        weighted_sum("resolution_days").alias("days"), F.sum("n").alias("rows"))
    pair, high = Window.partitionBy("category", "severity"), F.col("income_band") == config.high_band
    mean = exact_mean("days", "rows").cast("double")
    compared = (
        cells.withColumn("weight", F.sum("rows").over(pair)).withColumn("own", mean)
        .withColumn("high", F.max(F.when(high, mean)).over(pair))
        .withColumn("shared", F.col("high").isNotNull()))
    bands = compared.where(F.col("income_band").isNotNull()).groupBy("income_band").agg(
        F.sum("rows").alias("resolved"), F.sum("days").alias("days"),
        F.coalesce(F.sum(F.when(F.col("shared"), F.col("rows"))), F.lit(0)).alias("shared_rows"),
        # Sums over equal rows in equal order, so that the high band's ratio to itself is 1.
        F.sum(F.when(F.col("shared"), F.col("own") * F.col("weight"))).alias("own"),
        F.sum(F.when(F.col("shared"), F.col("high") * F.col("weight"))).alias("high"))
    band_mean = exact_mean("days", "resolved").cast("double")
    # One row per band.
    high_mean = F.max(F.when(high, band_mean)).over(Window.partitionBy())
    return bands.select("income_band", "resolved", "shared_rows", _positive_ratio(band_mean, high_mean).alias("raw_ratio"),
                        _positive_ratio(F.col("own"), F.col("high")).alias("equal_mix_ratio"))


def disparity_confidence(cube: DataFrame, draws: int = 2000, least_rows: int = 30,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The low-over-high ratio of mean waits with a 95% interval, for the city and every category.

    A Poisson bootstrap: in each draw, a row counts as often as a Poisson number with mean 1
    says. Equal rows are drawn together, with their own count as the mean, and seeded by a hash
    of what they have in common, so reruns agree however the rows are stored. The sums of all
    draws are whole numbers, which Spark adds up in any order to the same result.
    """
    # Whole days and their millionths, so that sums stay exact within 64 bits.
    day = F.floor("resolution_days")
    cells = _timed(cube).where(F.col("income_band").isin(config.low_band, config.high_band)).groupBy(
        "category", "income_band", day.alias("day"),
        F.round((F.col("resolution_days") - day) * 1_000_000).cast("long").alias("millionths"),
    ).agg(F.sum("n").alias("rows")).withColumn("seed", F.xxhash64("category", "income_band", "day", "millionths"))

    def draw(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (category, band), own in frame.groupby(["category", "income_band"], dropna=False):
                # The actual rows come first, the draws after them.
                rows, days, millionths = np.zeros((3, draws + 1), dtype=np.int64)
                for cell in own.itertuples():
                    drawn = np.random.Generator(np.random.Philox(key=cell.seed % (1 << 64))).poisson(cell.rows, draws)
                    drawn = np.append(cell.rows, drawn)
                    rows += drawn
                    days += drawn * cell.day
                    millionths += drawn * cell.millionths
                yield pd.DataFrame({"category": category if isinstance(category, str) else None, "income_band": band,
                                    "draw": np.arange(draws + 1), "rows": rows, "days": days, "millionths": millionths})

    sums = cells.mapInPandas(
        draw, "category string, income_band string, draw int, rows long, days long, millionths long"
    ).withColumn("days", F.col("days").cast("decimal(30,0)") + F.col("millionths") / F.lit(1_000_000).cast("decimal(7,0)"))
    low, high = (F.col("income_band") == band for band in (config.low_band, config.high_band))
    totals = (
        sums.withColumn("scope", F.explode(F.array(F.lit("city"), F.lit("category"))))
        .where((F.col("scope") == "city") | F.col("category").isNotNull())
        .groupBy("scope", F.when(F.col("scope") == "city", "").otherwise(F.col("category")).alias("category"), "draw")
        .agg(*[F.sum(F.when(band, value)).cast("double").alias(f"{name}_{what}")
               for name, band in (("low", low), ("high", high))
               for what, value in (("rows", F.col("rows")), ("days", F.col("days")))]))
    mean = {name: safe_ratio(f"{name}_days", f"{name}_rows") for name in ("low", "high")}
    actual = F.col("draw") == 0
    of_actual = lambda value: F.max(F.when(actual, value))
    return (
        totals.withColumn("drawn", _positive_ratio(mean["low"], mean["high"]))
        .groupBy("scope", "category")
        .agg(of_actual(F.col("low_rows")).cast("long").alias("low_rows"),
             of_actual(F.col("high_rows")).cast("long").alias("high_rows"), of_actual(F.col("drawn")).alias("ratio"),
             F.percentile(F.when(~actual, F.col("drawn")), F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
        .where((F.col("low_rows") >= least_rows) & (F.col("high_rows") >= least_rows) & F.col("ratio").isNotNull())
        .select("scope", "category", "low_rows", "high_rows", "ratio",
                F.col("limits")[0].alias("lower"), F.col("limits")[1].alias("upper")))


def disparity_onset(monthly_cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The month in which each neighborhood's waits shifted most against the city's.

    Takes a cube with the report ``month`` as an extra key. A neighborhood's days beyond the
    city's mean of the same month, less their own average, are added up month by month; the
    shift follows the month where that sum is furthest from 0. ``change`` says whether the
    neighborhood became disadvantaged there or stopped being so.
    """
    months = _timed(monthly_cube).where(F.col("month").isNotNull()).groupBy("neighborhood", "month").agg(
        weighted_sum("resolution_days").alias("days"), F.sum("n").alias("rows"))
    city = Window.partitionBy("month")
    # From here on there is one row per neighborhood and month.
    months = months.withColumn(
        "expected", exact_mean(F.sum("days").over(city), F.sum("rows").over(city)).cast("double") * F.col("rows")
    ).withColumn("days", F.col("days").cast("double")).where(F.col("neighborhood").isNotNull())
    own = Window.partitionBy("neighborhood")
    so_far = own.orderBy("month")
    excess = F.col("days") - F.col("expected")
    months = (
        months.withColumn("average", F.sum(excess).over(own) / F.sum("rows").over(own))
        .withColumn("running", F.sum(excess - F.col("rows") * F.col("average")).over(so_far))
        .withColumn("next_month", F.lead("month").over(so_far))
        .withColumn("days_so_far", F.sum("days").over(so_far)).withColumn("expected_so_far", F.sum("expected").over(so_far))
        .withColumn("all_days", F.sum("days").over(own)).withColumn("all_expected", F.sum("expected").over(own)))
    # Rounded, so that sums which only differ by rounding count as tied.
    furthest = F.struct(-F.round(F.abs("running"), 6), F.col("month"))
    chosen = months.where(F.col("next_month").isNotNull()).groupBy("neighborhood").agg(F.min_by(
        F.struct("next_month", "days_so_far", "expected_so_far", "all_days", "all_expected"), furthest).alias("at"))
    before = _positive_ratio(F.col("at.days_so_far"), F.col("at.expected_so_far"))
    after = _positive_ratio(F.col("at.all_days") - F.col("at.days_so_far"),
                            F.col("at.all_expected") - F.col("at.expected_so_far"))
    limit = config.disadvantaged_ratio
    return chosen.select(
        "neighborhood", F.col("at.next_month").alias("change_month"), before.alias("ratio_before"), after.alias("ratio_after")
    ).withColumn("change", F.when((F.col("ratio_before") <= limit) & (F.col("ratio_after") > limit), "began")
                 .when((F.col("ratio_before") > limit) & (F.col("ratio_after") <= limit), "ended").otherwise("none"))


DISPARITY_AT_EQUAL_MIX_SQL = """
WITH r AS (SELECT *, coalesce(category, '<none>') AS c, coalesce(severity, -99) AS s FROM complaints
           WHERE status = 'resolved' AND isfinite(resolution_days)),
cells AS (SELECT c, s, income_band AS b, count(*) AS n, avg(resolution_days) AS m FROM r GROUP BY ALL),
city AS (SELECT c, s, count(*) AS w FROM r GROUP BY ALL),
mix AS (SELECT own.b, sum(own.n) AS shared_rows, sum(w * own.m) / sum(w) AS own_mean, sum(w * high.m) / sum(w) AS high_mean
        FROM cells own JOIN cells high ON own.c = high.c AND own.s = high.s AND high.b = 'high'
        JOIN city ON city.c = own.c AND city.s = own.s GROUP BY own.b),
high AS (SELECT avg(resolution_days) AS m FROM r WHERE income_band = 'high')
SELECT income_band, count(*) AS resolved, CAST(coalesce(any_value(shared_rows), 0) AS BIGINT) AS shared_rows,
       CASE WHEN any_value(high.m) > 0 THEN avg(resolution_days) / any_value(high.m) END AS raw_ratio,
       CASE WHEN any_value(high_mean) > 0 THEN any_value(own_mean) / any_value(high_mean) END AS equal_mix_ratio
FROM r CROSS JOIN high LEFT JOIN mix ON mix.b = income_band WHERE income_band IS NOT NULL GROUP BY income_band
"""

DISPARITY_ONSET_SQL = """
WITH r AS (SELECT neighborhood, CAST(date_trunc('month', date_reported) AS DATE) AS month, resolution_days AS d,
                  avg(resolution_days) OVER (PARTITION BY date_trunc('month', date_reported)) AS city
           FROM complaints WHERE status = 'resolved' AND date_reported IS NOT NULL AND isfinite(resolution_days)),
e AS (SELECT *, avg(d - city) OVER (PARTITION BY neighborhood) AS own FROM r WHERE neighborhood IS NOT NULL),
m AS (SELECT neighborhood, month, sum(d - city - own) AS part FROM e GROUP BY ALL),
t AS (SELECT *, sum(part) OVER (PARTITION BY neighborhood ORDER BY month) AS running,
             lead(month) OVER (PARTITION BY neighborhood ORDER BY month) AS next_month FROM m),
shift AS (SELECT neighborhood, next_month AS change_month FROM t WHERE next_month IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY neighborhood ORDER BY round(abs(running), 6) DESC, month) = 1),
x AS (SELECT neighborhood, change_month,
        sum(d) FILTER (WHERE month < change_month) / nullif(greatest(sum(city) FILTER (WHERE month < change_month), 0), 0) AS ratio_before,
        sum(d) FILTER (WHERE month >= change_month) / nullif(greatest(sum(city) FILTER (WHERE month >= change_month), 0), 0) AS ratio_after
      FROM e JOIN shift USING (neighborhood) GROUP BY ALL)
SELECT *, CASE WHEN ratio_before <= 1.3 AND ratio_after > 1.3 THEN 'began'
               WHEN ratio_before > 1.3 AND ratio_after <= 1.3 THEN 'ended' ELSE 'none' END AS change
FROM x
"""
