"""Session defaults and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes. AQE re-plans joins and coalesces shuffle
#: partitions at run time; skew-join splitting guards the hot item and the
#: hot customer in the sales data; the session clock is UTC so that dates and
#: timestamps mean the same on every executor.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults.

    ``conf`` holds extra settings by full Spark key, passed as
    ``build_session(**{"spark.sql.shuffle.partitions": "400"})``; they
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the session-level defaults on an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set, because a
    machine-local folder is not visible to other executors. Only a local-mode
    session without the setting gets a fresh scratch folder, which also
    becomes its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"
