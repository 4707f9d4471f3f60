"""Session settings and shared storage locations.

All jobs assume instants are shown and bucketed in UTC, so ``use_utc`` pins the
session time zone.  Jobs that write (warehouse tables, stream checkpoints,
exports) keep their files under one shared folder: the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be visible to every executor
(HDFS, S3, ABFS, a shared mount); a machine-local folder would lose data when
an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so month, year and date casts agree everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a cluster the setting is required: writing jobs need a location every
    executor can reach.  Only in local mode, where driver and executors share
    one machine, an unset folder is replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running writing jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
        path = sc.getCheckpointDir()
    path = str(path).rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` adds a unique leaf for one run."""
    base = "/".join([shared_dir(spark), "tally", *parts])
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base
