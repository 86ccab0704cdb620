"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions, and
# timestamps are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cleanframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, so it is read from the
    session. Only a local-mode session without the setting gets a fresh
    folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "cleanframe writes its tables under spark.checkpoint.dir; "
            "set it to a shared folder for this cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cleanframe-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Version of the layout of written tables and streaming state. A new layout
# starts in a new folder instead of resuming state it cannot read.
LAYOUT_VERSION = "1"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for one job's tables."""
    return "/".join([checkpoint_root(spark), "cleanframe", f"v{LAYOUT_VERSION}", *parts])


def input_tag(*paths: str) -> str:
    """A short stable tag that keeps outputs of different inputs apart."""
    joined = "|".join(os.path.abspath(p) if "://" not in p else p for p in paths)
    return hashlib.sha1(joined.encode("utf-8")).hexdigest()[:12]
