"""Export hygiene: the current row per complaint, duplicates, band conflicts, arrival
lag, stored-versus-derived durations, and merging later status changes.

Picking the current row per id uses an aggregate, ``max(struct(...))``, rather
than a window: the aggregate combines map-side, so an id repeated millions of
times is reduced in every task before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.expressions import tidy_spaces, wall_micros
from wardscope.sources.tables import COMPLAINT_COLUMNS

_MICROS_PER_DAY = 86_400_000_000.0
_CHANGED = ("status", "date_resolved", "resolution_days", "citizen_feedback")


def _day_gap(later: str, earlier: str) -> Column:
    """(later - earlier) in days as a double, on wall-clock values; null if either is null."""
    return (wall_micros(later) - wall_micros(earlier)) / F.lit(_MICROS_PER_DAY)


def _current_rows(df: DataFrame, key: str, time_col: str, value_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest time, then the greatest status (nulls lowest), then the
    other columns, as a struct ``cur``; plus ``copies`` (rows with the key)."""
    order = [time_col, "status"] + [c for c in value_cols if c not in (time_col, "status")]
    return df.groupBy(key).agg(
        F.max(F.struct(*order)).alias("cur"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def complaint_latest(complaints: DataFrame) -> DataFrame:
    """One current row per id (latest received_at, then greatest status) with its copy count."""
    others = [c for c in COMPLAINT_COLUMNS if c != "id"]
    cur = _current_rows(complaints, "id", "received_at", others)
    return cur.select("id", *[F.col(f"cur.{c}").alias(c) for c in others], "copies").select(*COMPLAINT_COLUMNS, "copies")


def duplicate_complaints(complaints: DataFrame) -> DataFrame:
    """Ids on two or more rows: copies, distinct versions (all columns, nulls equal), statuses, arrival span."""
    versions = complaints.groupBy(*COMPLAINT_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return versions.groupBy("id").agg(
        F.sum("k").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).where(F.col("copies") >= 2)


def neighborhood_band_conflicts(cube: DataFrame) -> DataFrame:
    """Neighborhoods whose rows carry two or more distinct non-null bands (from the cube)."""
    per_band = cube.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood", "income_band") \
        .agg(F.sum("n").alias("k"))
    named = F.col("income_band").isNotNull()
    out = per_band.groupBy("neighborhood").agg(
        F.array_sort(F.collect_list(F.when(named, F.col("income_band")))).alias("bands"),
        F.sum("k").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~named, F.col("k"))), F.lit(0)).cast("bigint").alias("null_band_rows"),
        # most rows first, ties to the smallest band: minimise (-rows, band)
        F.min_by(F.col("income_band"), F.when(named, F.struct((-F.col("k")).alias("neg"), F.col("income_band")))).alias("majority_band"),
    )
    return out.where(F.size("bands") >= 2)


def neighborhood_name_variants(complaints: DataFrame) -> DataFrame:
    """Spellings of a neighborhood that differ only in case or white space, with the rows of each.

    ``preferred`` is the group's most frequent spelling, ties to the smallest text. The windows
    run over one row per spelling.
    """
    group = Window.partitionBy("group_name")
    return (
        complaints.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("group_name", F.lower(tidy_spaces("neighborhood")))
        .withColumn("variants", F.count(F.lit(1)).over(group))
        .withColumn("preferred", F.first("neighborhood").over(group.orderBy(F.desc("rows"), "neighborhood")))
        .where(F.col("variants") > 1)
        .select("group_name", "neighborhood", "rows", "variants", "preferred")
    )


def late_arrivals(complaints: DataFrame) -> DataFrame:
    """Per report month: rows, rows later than 1/7/30 days, the largest lag and early arrivals."""
    lag = _day_gap("received_at", "date_reported")
    rows = complaints.where(F.col("date_reported").isNotNull()).select(
        F.trunc(F.col("date_reported").cast("date"), "month").alias("month"), lag.alias("lag"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("lag") > 1, F.lit(1))).cast("bigint").alias("late_1d"),
        F.count(F.when(F.col("lag") > 7, F.lit(1))).cast("bigint").alias("late_7d"),
        F.count(F.when(F.col("lag") > 30, F.lit(1))).cast("bigint").alias("late_30d"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).cast("bigint").alias("negative_lag"),
    )


def resolution_days_consistency(complaints: DataFrame) -> DataFrame:
    """Per neighborhood (null its own group): stored days against the date gap."""
    rows = complaints.where(
        F.col("date_reported").isNotNull() & F.col("date_resolved").isNotNull() & F.col("resolution_days").isNotNull()
    ).select("neighborhood", "resolution_days", _day_gap("date_resolved", "date_reported").alias("gap"))
    return rows.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count(F.when(F.abs(F.col("gap") - F.col("resolution_days")) > 1, F.lit(1))).cast("bigint").alias("mismatched"),
        F.count(F.when(F.col("gap") < 0, F.lit(1))).cast("bigint").alias("resolved_before_reported"),
        F.count(F.when(F.col("resolution_days") < 0, F.lit(1))).cast("bigint").alias("negative_days"),
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per id, the change with the latest updated_at, then the greatest status (nulls lowest)."""
    cur = _current_rows(updates, "id", "updated_at", list(_CHANGED))
    return cur.select("id", F.col("cur.updated_at").alias("updated_at"),
                      *[F.col(f"cur.{c}").alias(c) for c in _CHANGED])


def upsert_complaints(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Each complaint once with its current values: the latest export row, overwritten by the
    latest change made after that row was received.  Where ``complaints`` already carries
    ``updated_at``, only later changes apply and the stored time stays otherwise, so batches of
    updates give the same table in any order, however often they are applied.

    Both sides are reduced to one row per id by their own aggregation before the
    join, so the join is one-to-one and co-partitioned on id.
    """
    base_cols = [c for c in complaints.columns if c in COMPLAINT_COLUMNS]
    base = complaint_latest(complaints.select(*base_cols)).drop("copies")
    upd = latest_updates(updates).select("id", *[F.col(c).alias(f"u_{c}") for c in ("updated_at", *_CHANGED)])
    if "updated_at" in complaints.columns:
        changed = complaints.groupBy("id").agg(F.max("updated_at").alias("stored_at"))
        base = base.join(changed, "id", "left")
    else:
        base = base.withColumn("stored_at", F.lit(None).cast("timestamp_ntz"))
    joined = base.join(upd, "id", "left")
    applies = F.coalesce(F.col("u_updated_at") > F.greatest("received_at", "stored_at"), F.lit(False))
    out = [F.when(applies, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) if c in _CHANGED else F.col(c)
           for c in COMPLAINT_COLUMNS]
    return joined.select(*out, F.when(applies, F.col("u_updated_at")).otherwise(F.col("stored_at")).alias("updated_at"))


def merge_updates(table, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into complaints kept as a ``BatchTable`` of whole snapshots, the newest of
    which counts: write the merged table as the next one and return it.  Merging the same updates
    again writes an identical snapshot."""
    last = table.last()
    number = 0 if last is None else last
    return table.write(number + 1, upsert_complaints(table.of(number), updates))


def unknown_update_ids(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """One row: update rows (and distinct ids) naming no complaint."""
    ids = complaints.select("id").distinct()
    stray = updates.join(ids, "id", "left_anti")
    return stray.agg(F.count(F.lit(1)).cast("bigint").alias("update_rows"),
                     F.count_distinct("id").cast("bigint").alias("ids"))


_ALL = ("id, category, neighborhood, income_band, severity, status, date_reported, date_resolved, "
        "resolution_days, citizen_feedback, received_at")

COMPLAINT_LATEST_SQL = f"""
SELECT {_ALL}, copies FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS copies,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, status DESC NULLS LAST,
           category DESC NULLS LAST, neighborhood DESC NULLS LAST, income_band DESC NULLS LAST,
           severity DESC NULLS LAST, date_reported DESC NULLS LAST, date_resolved DESC NULLS LAST,
           resolution_days DESC NULLS LAST, citizen_feedback DESC NULLS LAST) AS rn
  FROM complaints
) WHERE rn = 1
"""

DUPLICATE_COMPLAINTS_SQL = f"""
WITH v AS (SELECT {_ALL}, count(*) AS k FROM complaints GROUP BY ALL)
SELECT id, CAST(sum(k) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       list_sort(list_distinct(list(status))) AS statuses,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v GROUP BY id HAVING sum(k) >= 2
"""

NEIGHBORHOOD_BAND_CONFLICTS_SQL = """
WITH b AS (SELECT neighborhood, income_band, count(*) AS k FROM complaints WHERE neighborhood IS NOT NULL GROUP BY ALL)
SELECT neighborhood, list_sort(list(income_band) FILTER (WHERE income_band IS NOT NULL)) AS bands,
       CAST(sum(k) AS BIGINT) AS rows, CAST(coalesce(sum(k) FILTER (WHERE income_band IS NULL), 0) AS BIGINT) AS null_band_rows,
       arg_min(income_band, (-k, income_band)) FILTER (WHERE income_band IS NOT NULL) AS majority_band
FROM b GROUP BY neighborhood HAVING count(income_band) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', date_reported) AS DATE) AS month,
         date_diff('microsecond', date_reported, received_at) / 86400000000.0 AS lag
  FROM complaints WHERE date_reported IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_7d,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_30d,
       max(lag) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_lag
FROM r GROUP BY month
"""

RESOLUTION_DAYS_CONSISTENCY_SQL = """
WITH r AS (
  SELECT neighborhood, resolution_days,
         date_diff('microsecond', date_reported, date_resolved) / 86400000000.0 AS gap
  FROM complaints WHERE date_reported IS NOT NULL AND date_resolved IS NOT NULL AND resolution_days IS NOT NULL
)
SELECT neighborhood, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE abs(gap - resolution_days) > 1) AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE gap < 0) AS BIGINT) AS resolved_before_reported,
       CAST(count(*) FILTER (WHERE resolution_days < 0) AS BIGINT) AS negative_days
FROM r GROUP BY neighborhood
"""

COMPLAINT_UPSERT_SQL = f"""
WITH base AS (
  SELECT {_ALL} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, status DESC NULLS LAST,
             category DESC NULLS LAST, neighborhood DESC NULLS LAST, income_band DESC NULLS LAST,
             severity DESC NULLS LAST, date_reported DESC NULLS LAST, date_resolved DESC NULLS LAST,
             resolution_days DESC NULLS LAST, citizen_feedback DESC NULLS LAST) AS rn
    FROM complaints) WHERE rn = 1
), upd AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, status DESC NULLS LAST,
             date_resolved DESC NULLS LAST, resolution_days DESC NULLS LAST, citizen_feedback DESC NULLS LAST) AS rn
    FROM complaint_updates) WHERE rn = 1
)
SELECT b.id, b.category, b.neighborhood, b.income_band, b.severity,
       CASE WHEN u.updated_at > b.received_at THEN u.status ELSE b.status END AS status,
       b.date_reported,
       CASE WHEN u.updated_at > b.received_at THEN u.date_resolved ELSE b.date_resolved END AS date_resolved,
       CASE WHEN u.updated_at > b.received_at THEN u.resolution_days ELSE b.resolution_days END AS resolution_days,
       CASE WHEN u.updated_at > b.received_at THEN u.citizen_feedback ELSE b.citizen_feedback END AS citizen_feedback,
       b.received_at,
       CASE WHEN u.updated_at > b.received_at THEN u.updated_at END AS updated_at
FROM base b LEFT JOIN upd u USING (id)
"""

COMPLAINT_UPDATE_ORPHANS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS update_rows, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM complaint_updates WHERE id NOT IN (SELECT id FROM complaints WHERE id IS NOT NULL)
"""

NEIGHBORHOOD_NAME_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT neighborhood, count(*) AS rows,
         lower(trim(regexp_replace(neighborhood,
           '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS group_name
  FROM complaints WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT group_name, neighborhood, rows, count(*) OVER (PARTITION BY group_name) AS variants,
       first(neighborhood) OVER (PARTITION BY group_name ORDER BY rows DESC, neighborhood) AS preferred
FROM spellings QUALIFY variants > 1
"""
