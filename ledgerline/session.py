"""Session helpers: the settings the jobs expect and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Time zone UTC keeps record-time windows and
# dates on the broker clock; AQE re-plans joins and splits skewed partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the session options the jobs rely on and return the session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder iterative jobs cut their lineage in.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  A local
    session that names none gets one under its warehouse directory.  On a cluster that
    folder could be one machine's own, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints/{sc.applicationId}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
