"""Session settings the jobs rely on, and where they keep their work files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Bar dates are wall-clock session times without a zone; converting them to
    Spark timestamps in a UTC session keeps the wall-clock value, so the
    calendar day of ``date`` is the day the feed meant.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their tables under it, never in a machine-local
    temporary folder.  The setting is read from the session; it is an error for
    it to be missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/barsmith-{label}-{uuid.uuid4().hex[:12]}"
