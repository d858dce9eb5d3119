"""Session settings the audit relies on, and the shared scratch location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session running the audit should carry.  Times are wall-clock
# (TIMESTAMP_NTZ), so the zone only matters for `localtimestamp` defaults.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wardscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session names none: scratch data must live where every
    executor can reach it, never on one machine's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate tables."""
    return os.path.join(checkpoint_root(spark), f"wardscope-{label}-{uuid.uuid4().hex[:12]}")
