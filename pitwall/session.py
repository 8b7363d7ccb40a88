"""Session helpers: a configured SparkSession and the shared work folder.

Streaming checkpoints and stored tables live under the cluster's shared
``spark.checkpoint.dir``; a job never writes to a machine-local folder on a
cluster. Only a local session without that setting gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "pitwall", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the pipeline relies on: ANSI on, UTC, AQE with skew handling."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new temporary folder is
    created and recorded in the session; on a cluster the setting is required."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder the executors can all reach")
        base = tempfile.mkdtemp(prefix="pitwall-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared work root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/pitwall/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
