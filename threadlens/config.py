"""Session settings and shared work folders.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by every executor, so
written tables and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a session running these jobs at scale should carry. Adaptive
# execution coalesces small shuffle partitions, splits skewed join partitions
# (one hot video can hold a large share of all pages) and converts joins to
# broadcast joins when a side proves small at run time.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let a join on (crawl, video, page, item) reuse data already hash
    # partitioned by (crawl, video, page) instead of shuffling it again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# The subset of the settings above that can be changed on a running session.
RUNTIME_CONF = ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.requireAllClusterKeysForCoPartition")


def build_session(app_name: str = "threadlens", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`SCALE_CONF` applied (plus ``extra``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (time zone, overwrite mode, co-partitioning)."""
    for key in RUNTIME_CONF:
        spark.conf.set(key, SCALE_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder shared by all executors")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/threadlens/{job}/{uuid.uuid4().hex}"
