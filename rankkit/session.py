"""Session settings and shared storage locations.

Jobs that must store state (round-by-round ranks, daily merges, stored
indexes) write under a folder that every executor can reach. On a cluster
that folder is the one named by ``spark.checkpoint.dir``; the library reads
it from the session and never invents a machine-local one there.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here relies on: UTC time, adaptive execution with
#: skew-join splitting, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads the session's checkpoint directory. Only a local-mode session
    without one (tests, a laptop) gets a fresh folder of its own; a cluster
    session without one is an error, since a machine-local folder would be
    invisible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running stateful rankkit jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankkit-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Interpret timestamps in UTC. Jobs that cut data into calendar days or
    clock hours call this first, so their boundaries are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
