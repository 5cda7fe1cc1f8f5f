"""Session helpers: a sensible local session and the shared work folder for stored state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "orderlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for laptops and tests. On a cluster use the cluster's own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir).

    Stored tables, stream checkpoints and lineage cuts all live below it, so every
    executor can reach them. Raises when the session names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/orderlens/{label}-{uuid.uuid4().hex[:12]}"
