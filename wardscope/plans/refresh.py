"""Dashboard reports kept up to date from changes alone.

Three kinds of tables lie under one folder, each written batch by batch:

* ``versions``  per complaint id, its latest export row and its latest status change. A batch holds
  the ids it touched. Taking the later of two versions gives the same result in any order and
  however often it is done, so late and repeated changes do no harm.
* ``cube``      the complaint cube after each batch, as large as the value domains.
* one table for each dashboard report, after each batch.

A batch subtracts the former rows of its complaints from the cube and adds their new ones.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.operators.breakdowns import neighborhood_report_card
from wardscope.operators.cube import CUBE_KEYS, complaint_cube, rows_as_cube
from wardscope.plans.dashboard import report_tables
from wardscope.sources.store import BatchTable
from wardscope.sources.tables import COMPLAINTS_SCHEMA, UPDATES_SCHEMA

_CHANGED = ("status", "date_resolved", "resolution_days")


def _version(schema: StructType, time: str) -> StructType:
    """The columns but ``id``, in the order that decides which of two rows is the later one.

    The residents' texts are left out: no report shows them, and they are most of a row.
    """
    first = [schema[time], schema["status"]]
    return StructType(first + [f for f in schema.fields if f.name not in ("id", time, "status", "citizen_feedback")])


EXPORTED, CHANGE = _version(COMPLAINTS_SCHEMA, "received_at"), _version(UPDATES_SCHEMA, "updated_at")
VERSIONS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("exported", EXPORTED), StructField("change", CHANGE)])
CUBE_SCHEMA = StructType(
    [COMPLAINTS_SCHEMA[name] for name in CUBE_KEYS]
    + [StructField("n", LongType()), StructField("min_id", LongType()),
       StructField("first_reported", COMPLAINTS_SCHEMA["date_reported"].dataType),
       StructField("last_reported", COMPLAINTS_SCHEMA["date_reported"].dataType)])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its latest export row and its latest change, each null if there is none."""
    return versions.groupBy("id").agg(F.max("exported").alias("exported"), F.max("change").alias("change"))


def versions_of(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """The versions that export rows and status changes bring."""
    exported = complaints.select("id", F.struct(*EXPORTED.fieldNames()).alias("exported"))
    changes = updates.select("id", F.struct(*CHANGE.fieldNames()).alias("change"))
    return latest_versions(exported.unionByName(changes, allowMissingColumns=True))


def current_complaints(versions: DataFrame) -> DataFrame:
    """Each exported complaint with the values of its latest change, if that came after the export row."""
    applies = F.coalesce(F.col("change.updated_at") > F.col("exported.received_at"), F.lit(False))
    return versions.where(F.col("exported").isNotNull()).select("id", *[
        (F.when(applies, F.col(f"change.{name}")).otherwise(F.col(f"exported.{name}")) if name in _CHANGED
         else F.col(f"exported.{name}")).alias(name)
        for name in EXPORTED.fieldNames()])


def _same_cell(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for key in CUBE_KEYS:
        same = same & left[key].eqNullSafe(right[key])
    return same


def changed_cube(cube: DataFrame, gone: DataFrame, added: DataFrame, current: DataFrame) -> DataFrame:
    """``cube`` without the complaints ``gone`` and with those ``added``; ``current`` are all after that.

    Counts are added and subtracted. A cell's smallest id and report dates can't be, so cells that
    lost a complaint holding one of them, and have others left, are counted anew from ``current``.
    """
    bounds = ("min_id", "first_reported", "last_reported")
    less = complaint_cube(gone).select(
        *CUBE_KEYS, (-F.col("n")).alias("n"), *[F.col(b).alias(f"gone_{b}") for b in bounds])
    cells = (
        cube.unionByName(complaint_cube(added)).unionByName(less, allowMissingColumns=True)
        .groupBy(*CUBE_KEYS).agg(
            F.sum("n").alias("n"), F.min("min_id").alias("min_id"), F.min("first_reported").alias("first_reported"),
            F.max("last_reported").alias("last_reported"), F.min("gone_min_id").alias("gone_min_id"),
            F.min("gone_first_reported").alias("gone_first_reported"),
            F.max("gone_last_reported").alias("gone_last_reported"))
        .where(F.col("n") > 0)
        .withColumn("stale", F.coalesce(F.col("gone_min_id") <= F.col("min_id"), F.lit(False))
                    | F.coalesce(F.col("gone_first_reported") <= F.col("first_reported"), F.lit(False))
                    | F.coalesce(F.col("gone_last_reported") >= F.col("last_reported"), F.lit(False)))
        .checkpoint(eager=True))
    kept = cells.where(~F.col("stale")).select(*CUBE_SCHEMA.fieldNames())
    stale = cells.where("stale").select(*CUBE_KEYS)
    if stale.isEmpty():
        return kept
    rows = rows_as_cube(current).withColumnsRenamed({"min_id": "id", "first_reported": "date_reported"})
    return kept.unionByName(complaint_cube(rows.join(stale, _same_cell(rows, stale), "left_semi")))


class StoredDashboard:
    """Dashboard reports under ``root``, brought up to date batch by batch.

    Batches are numbered in the order they are applied. One that runs again, after a stop or by
    mistake, starts from the batches before it and replaces its own rows only.
    """

    def __init__(self, spark: SparkSession, root: str, config: AuditConfig = DEFAULT_CONFIG):
        self.spark, self.root, self.config = spark, root.rstrip("/"), config
        self.versions = self._table("versions", VERSIONS_SCHEMA)
        self.cubes = self._table("cube", CUBE_SCHEMA)

    def _table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, os.path.join(self.root, name), schema)

    def cube(self, batch: int) -> DataFrame:
        """The complaint cube after ``batch``."""
        return self.cubes.of(batch)

    def report(self, name: str, batch: int) -> DataFrame:
        """A dashboard report after ``batch``."""
        return self._table(name, report_tables(self.cube(batch), self.config)[name].schema).of(batch)

    def apply(self, batch: int, complaints: DataFrame, updates: DataFrame) -> None:
        """Take in new export rows and status changes, and write every report anew from the changed cube."""
        last = self.cubes.every().where(F.col("batch") < batch).agg(F.max("batch")).first()[0]
        brought = versions_of(complaints, updates)
        # The first batch has nothing to be compared with, and is stored as it comes.
        cube = (complaint_cube(current_complaints(self.versions.write(batch, brought))) if last is None
                else self._changed(batch, last, brought))
        reports = report_tables(self.cubes.write(batch, cube), self.config)
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:  # small jobs that share the executors
            list(pool.map(lambda name: self._table(name, reports[name].schema).write(batch, reports[name]), reports))

    def _changed(self, batch: int, last: int, brought: DataFrame) -> DataFrame:
        """Store the versions ``brought`` by ``batch`` and return the cube after ``last`` with what they change."""
        earlier, brought = self.versions.before(batch), brought.checkpoint(eager=True)
        known = latest_versions(earlier.join(brought.select("id"), "id", "left_semi")).checkpoint(eager=True)
        touched = self.versions.write(batch, latest_versions(known.unionByName(brought)))
        counted = ("id", "date_reported", *CUBE_KEYS)
        before, after = (current_complaints(rows).select(*counted) for rows in (known, touched))
        everything = current_complaints(latest_versions(earlier.unionByName(touched)))
        return changed_cube(self.cubes.of(last), before.exceptAll(after), after.exceptAll(before), everything)


def refresh_from_changes(complaints: DataFrame, updates: DataFrame, last_refresh: str, root: str,
                         config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """What moved in each neighborhood since ``last_refresh`` (a wall-clock time).

    Stores the reports as of that time under ``root``, then updates them from the later export rows
    and status changes only. Returns one row per neighborhood of either report card: its score,
    flag and open complaints now and before. A neighborhood that a card lacks has no open complaints there.
    """
    since = F.lit(last_refresh).cast("timestamp_ntz")
    stored = StoredDashboard(complaints.sparkSession, root, config)
    received, updated = F.col("received_at") < since, F.col("updated_at") < since
    stored.apply(0, complaints.where(received), updates.where(updated))
    stored.apply(1, complaints.where(~received), updates.where(~updated))

    def card(batch: int, score: str, flag: str, backlog: str) -> DataFrame:
        return neighborhood_report_card(stored.cube(batch), config).select(
            "neighborhood", F.col("fairness_score").alias(score), F.col("is_disadvantaged").alias(flag),
            F.col("open_complaints").alias(backlog))

    now = card(1, "fairness_score", "is_disadvantaged", "open_complaints")
    then = card(0, "score_before", "disadvantaged_before", "open_before")
    return now.join(then, "neighborhood", "full").fillna(0, ["open_complaints", "open_before"])
