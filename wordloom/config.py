"""Session settings and the shared folders that jobs write to.

Jobs write their tables below an output root and cut lineage in the cluster's
checkpoint folder. Both are read from the session: ``spark.checkpoint.dir`` names
the shared checkpoint folder and ``spark.wordloom.outputDir`` the output root
(default: ``<checkpoint dir>/wordloom-tables``). Only a local session that has no
checkpoint folder gets a fresh one of its own, so tests and laptops work out of
the box while a cluster never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.wordloom.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a session should carry for these jobs: adaptive execution (coalescing,
# skew-join splitting, runtime broadcast), UTC time and an explicit broadcast limit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wordloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context. A local session without one
    gets a fresh folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running wordloom jobs")
    local = tempfile.mkdtemp(prefix="wordloom-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/wordloom-tables"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
