"""Session helpers shared by the jobs: time zone and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "worklog-work"


def use_utc(spark: SparkSession) -> None:
    """Session settings every job relies on.

    Epoch seconds are formatted and truncated to dates in UTC, and adaptive
    execution stays on so skewed join partitions (a few very active users or a
    standing ticket) are split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting wins.  Only when it is unset (a local session) is a
    folder under the SQL warehouse taken and registered as the checkpoint dir;
    a cluster whose warehouse is a local path has no folder that its machines share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/" + WORK_SUBDIR
    sc.setCheckpointDir(configured)
    # setCheckpointDir appends a per-application folder; use what it chose.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
