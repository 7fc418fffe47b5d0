"""Session settings the jobs rely on, and where they keep intermediate state.

Every job works in naive local time stored as ``timestamp_ntz``; the session
time zone is pinned to UTC so that conversions between zoned and naive
timestamps never shift a value.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes. Adaptive execution re-plans joins at run time
#: (a side that turns out small is broadcast, skewed partitions are split).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "cadence", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from the session conf.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder (HDFS, S3,
    ...); iterative jobs cut their lineage there. Only a local-mode session
    without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="cadence-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they produce.

    ``cadence.output.dir`` wins when set; otherwise a ``cadence-output``
    folder beside the checkpoints, which is shared on a cluster.
    """
    configured = spark.conf.get("cadence.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/cadence-output"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """``df`` written to the shared checkpoint folder and read back, which
    cuts its lineage: a lost executor then recomputes from the written data,
    not from the start of an iterative job."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def by_shuffle(df):
    """``df`` as one side of a join that shuffles both. A broadcast copy goes
    through the driver. Spark judges by the size of compressed files, which can
    be a small part of what their rows take there."""
    return df.hint("merge")
