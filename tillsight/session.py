"""Session settings and the shared storage folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates; adaptive re-planning that coalesces
# shuffle partitions to a target size (not to the core count) and splits skewed
# join partitions; scan splits sized for large Parquet files; checkpoint files
# removed once nothing refers to them; no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillsight", master: str | None = None,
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


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and saved models.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors cannot share a local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="tillsight-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, steps: list[Callable], most: int = 4) -> list:
    """The results of ``steps`` that don't need each other, run up to ``most`` at once.

    Cores that one step leaves idle, for instance between the short passes of boosting, serve the others."""
    with ThreadPool(max(1, min(most, len(steps)))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda step: step()), steps, chunksize=1)


def checkpointed(df):
    """``df`` materialized to the shared checkpoint folder, cutting its lineage.

    Used where a result feeds several later steps or must not be recomputed
    (positions, trained-model reports); a lost executor then costs a re-read
    of the stored files, not a re-run of the whole plan."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
