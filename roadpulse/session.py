"""Session settings and the shared work folder.

Jobs that publish tables or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (a laptop, a test) gets
a private folder; on a cluster the setting is required, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "roadpulse", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_conf(spark: SparkSession) -> None:
    """Pin the settings results depend on: zoneless times read as UTC wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering a private one only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs publish and checkpoint there")
    local = tempfile.mkdtemp(prefix="roadpulse-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/roadpulse/{name}/{uuid.uuid4().hex}"
