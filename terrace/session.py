"""Spark session settings and the shared storage locations jobs write to.

Every job writes its layers (bronze, silver, gold, control tables, stream
checkpoints) below one shared root. On a cluster that root is the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach;
jobs read it from the session and never fall back to a machine-local
temporary folder. Only when the setting is absent (a laptop or a test) do we
fall back to the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC wall-clock semantics for timestamps, ANSI
# arithmetic (errors instead of silent wrap-around; parsing uses try_*
# functions), and adaptive execution so joins pick broadcast or sort-merge
# from runtime sizes and skewed partitions are split.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "terrace",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when given; on a cluster leave it out
    and let the cluster's own ``spark.checkpoint.dir`` stand.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def session_with(spark: SparkSession, **settings: str) -> SparkSession:
    """A second session on the same cluster with the settings of ``spark`` and some of
    its own (dots written as ``__``), so that a job's settings touch no other job."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    for key, value in settings.items():
        other.conf.set(key.replace("__", "."), value)
    return other


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: ``spark.checkpoint.dir`` if set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_root(spark)}/rdd-checkpoints"
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete folders."""
    return f"{shared_root(spark)}/terrace/{job}/run-{uuid.uuid4().hex[:12]}"
