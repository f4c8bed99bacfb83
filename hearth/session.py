"""Session settings the library expects, and where it keeps its own files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every hearth job relies on: adaptive execution (runtime broadcast
# of small join sides, skew-join splitting, partition coalescing) and UTC
# session time, so that timestamps print and truncate the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # JSON objects with a repeated key keep the last value instead of failing.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str | None = None, app_name: str = "hearth", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); hearth never invents a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for tables and stream checkpoints."""
    return os.path.join(checkpoint_root(spark), "hearth", *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables that one run of a job writes."""
    return work_dir(spark, "runs", name, uuid.uuid4().hex)
