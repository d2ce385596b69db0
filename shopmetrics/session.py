"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables, models or reports put them under the
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopmetrics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, the session's table warehouse, which a cluster keeps
    on shared storage, holds a ``shopmetrics-work`` folder instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return f"{warehouse.rstrip('/')}/shopmetrics-work"
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def job_dir(spark: SparkSession, name: str, run_unique: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``run_unique`` the folder gets a fresh suffix, for scratch output that
    must not collide with concurrent runs.
    """
    base = f"{shared_dir(spark)}/shopmetrics/{name}"
    if run_unique:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
