"""Session construction and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "shoplake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staging and job outputs.

    The cluster names it in ``spark.checkpoint.dir``; without it a job on a
    cluster fails. A local session uses the warehouse folder instead and
    registers it as the checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    conf = spark.conf
    sc = spark.sparkContext
    base = conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        base = warehouse.rstrip("/") + "/_shoplake_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}/{uuid.uuid4().hex}"


def s3a_conf(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Hadoop settings for an S3-compatible object store.

    Credentials are not set here: the S3A connector reads them from its
    default provider chain (environment variables, instance profiles).
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
