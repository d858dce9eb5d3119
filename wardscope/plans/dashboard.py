"""Recompute every dashboard report from one snapshot of the complaints.

The complaints are scanned once, into the complaint cube, which is
checkpointed to the shared checkpoint folder; every report is computed from
that cube and written as its own table.  The headline row is then computed
from the written tables, so each figure agrees with the tables of the same run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscope.config import DEFAULT_CONFIG, AuditConfig
from wardscope.operators import breakdowns, disparity, fairness, recommend, summary
from wardscope.operators.cube import complaint_cube

REPORT_TABLES = ("summary", "fairness", "tiers", "ranking", "band", "matrix", "scatter", "recommendations")


def report_tables(cube: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    return {
        "summary": summary.summary_stats(cube),
        "fairness": fairness.fairness_scores(cube, config),
        "tiers": fairness.fairness_tiers(cube, config),
        "ranking": fairness.resolution_ranking(cube, config),
        "band": disparity.income_band_stats(cube, config),
        "matrix": breakdowns.resolution_matrix(cube, config),
        "scatter": breakdowns.severity_delay_points(cube),
        "recommendations": recommend.recommendations(cube, None, config),
    }


def dashboard_refresh(complaints: DataFrame, out_dir: str, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write every report table under ``out_dir`` (a folder that does not exist yet) and return
    the one-row headline."""
    spark = complaints.sparkSession
    cube = complaint_cube(complaints).checkpoint(eager=True)
    tables = report_tables(cube, config)

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(os.path.join(out_dir, name))

    # The report jobs are independent and each is small once the cube exists, so they
    # are submitted together and share the executors instead of queueing one by one.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables))
    read = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in REPORT_TABLES}

    head = read["summary"].select("total_complaints", "resolved", "pending", "resolution_rate")
    scores = read["fairness"].agg(
        F.when(F.count(F.lit(1)) > 0,
               F.rint(F.sum(F.rint(F.col("fairness_score") * 10).cast("bigint")) / F.count(F.lit(1))) / F.lit(10.0))
        .alias("overall_fairness_score"),
        F.min_by("neighborhood", "position").alias("most_disadvantaged"),
        F.count(F.when(F.col("is_disadvantaged"), F.lit(1))).cast("bigint").alias("disadvantaged_count"),
    )
    bands = read["band"]
    ratio = bands.agg(
        F.max(F.when(F.col("income_band") == F.lit(config.low_band), F.col("avg_resolution_days"))).alias("low_avg"),
        F.max(F.when(F.col("income_band") == F.lit(config.high_band), F.col("avg_resolution_days"))).alias("high_avg"),
    ).select(disparity.rounded_ratio(F.col("low_avg"), F.col("high_avg")).alias("disparity_ratio"), "low_avg", "high_avg")
    ratio = ratio.select("disparity_ratio",
                         disparity.alert_expr(F.col("disparity_ratio"), F.col("low_avg"), F.col("high_avg"), config)
                         .alias("alert"))
    recs = read["recommendations"].agg(F.coalesce(F.max("total_recommendations"), F.lit(0)).cast("bigint")
                                       .alias("total_recommendations"))
    # Each part is a global aggregate over a written report table: one row each.
    return head.crossJoin(scores).crossJoin(ratio).crossJoin(recs).select(
        "total_complaints", "resolved", "pending", "resolution_rate", "overall_fairness_score",
        "most_disadvantaged", "disadvantaged_count", "disparity_ratio", "alert", "total_recommendations",
    )
