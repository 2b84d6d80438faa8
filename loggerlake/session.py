"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "loggerlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Times are UTC throughout, adaptive execution re-plans joins and skewed
    partitions at runtime, and partition overwrites are dynamic so that an
    archive upsert rewrites only the partitions it touches.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints must live on storage every
    executor can reach, so the folder comes from the cluster setting and is
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def _full_address(spark: SparkSession, path: str) -> str:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the checkpoint root for one job over given inputs.

    Re-running the same job on the same inputs finds its own state again,
    which is what makes streaming jobs restartable. Inputs are told apart by
    their full address, however the path is written.
    """
    digest = hashlib.sha1("\x00".join(_full_address(spark, p) for p in inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/loggerlake/{job}-{digest}"


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/loggerlake/{job}-{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder if nothing else is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{checkpoint_root(spark)}/loggerlake/rdd"
    sc.setCheckpointDir(folder)
    return folder
