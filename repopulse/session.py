"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the metrics rely on.

    Calendar days, week buckets and display labels are defined in UTC, so the
    session time zone is forced to UTC. AQE stays on so that joins against small
    per-repository tables become broadcasts only when their measured size allows.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a repeated JSON key keeps its last value
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, quarantines and stream checkpoints live under it, never in a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/repopulse/{name}-{uuid.uuid4().hex[:12]}"
