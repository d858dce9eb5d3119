"""The complaint cube: complaints pre-aggregated on every column the reports group or filter on.

Grain: (neighborhood, category, income_band, status, severity, resolution_days)
plus any extra keys the caller names (for example the report month).  Each cell
carries

* ``n``              rows in the cell, repeats included;
* ``min_id``         smallest complaint id in the cell (picks a neighborhood's band);
* ``first_reported`` / ``last_reported``  date_reported bounds (summary date range).

Every report in the dashboard (scores, bands, medians, matrix, scatter, rules)
is a function of these cells, so the complaints table is scanned once and the
shuffle carries only map-side partial aggregates.  The number of cells is bounded
by the value domains (wards x categories x bands x statuses x severities x
distinct durations), not by the number of complaints, which is what keeps the
second-level aggregates and their single-partition windows cheap at any scale.
Operators that take a cube also accept the output of ``rows_as_cube``, which
turns raw complaints into one-row cells without aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscope.functions.expressions import usable_days

CUBE_KEYS: tuple[str, ...] = (
    "neighborhood", "category", "income_band", "status", "severity", "resolution_days",
)


def _cube_keys() -> list[Column]:
    return [usable_days(k).alias(k) if k == "resolution_days" else F.col(k) for k in CUBE_KEYS]


def complaint_cube(complaints: DataFrame, extra_keys: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate complaints to cube cells; ``extra_keys`` adds named key expressions to the grain."""
    keys = _cube_keys()
    keys += [expr.alias(name) for name, expr in (extra_keys or {}).items()]
    return complaints.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("min_id"),
        F.min("date_reported").alias("first_reported"),
        F.max("date_reported").alias("last_reported"),
    )


def rows_as_cube(complaints: DataFrame, extra_keys: dict[str, Column] | None = None) -> DataFrame:
    """Raw complaints in cube shape, one cell per row (no shuffle)."""
    cols = _cube_keys()
    cols += [expr.alias(name) for name, expr in (extra_keys or {}).items()]
    return complaints.select(
        *cols,
        F.lit(1).cast("bigint").alias("n"),
        F.col("id").alias("min_id"),
        F.col("date_reported").alias("first_reported"),
        F.col("date_reported").alias("last_reported"),
    )


# Sums of durations and severities are exact decimals: means such as 32.95 sit
# exactly on a rounding boundary, and a float sum, whose last bits depend on
# partition order, would round them either way.  The sums run over cube cells,
# not complaints, so the decimal arithmetic costs next to nothing.
EXACT = "decimal(24,6)"


def weighted_sum(value: str | Column, when: Column | None = None) -> Column:
    """Exact sum of ``value`` over the rows a cell stands for (value * n), optionally only where ``when``."""
    v = F.col(value) if isinstance(value, str) else value
    term = v.cast(EXACT) * F.col("n")
    return F.sum(term if when is None else F.when(when, term))


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """total / count as a decimal with 19 places, null when count is 0 or null.

    With fewer than 10^12 rows no mean is nearer than that to a rounding boundary without
    lying on it, so rounding and comparing the quotient equals doing so with the true mean.
    """
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("decimal(22,6)"), F.nullif(c, F.lit(0)).cast("decimal(12,0)"))


def weighted_count(value: str | Column | None = None, when: Column | None = None) -> Column:
    """Rows (n) where ``value`` is not null and ``when`` holds; bigint, 0 when none."""
    cond = F.lit(True)
    if value is not None:
        v = F.col(value) if isinstance(value, str) else value
        cond = v.isNotNull()
    if when is not None:
        cond = cond & when
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")
