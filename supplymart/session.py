"""Session helpers: the shared folder and per-job storage spaces."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "supplymart", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes (small sides are
    broadcast only once their materialised size is known) and splits skewed
    shuffle partitions, which the hot products and warehouses of the data need.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming deduplication keeps every distinct row seen as state.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, published datasets and stream checkpoints live under it so
    every executor can reach them.  Only in local mode may the session leave it
    unset; a private local folder is then created and set.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        path = configured
    else:
        path = spark.sparkContext.getCheckpointDir()
        if not path:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors can reach")
            path = tempfile.mkdtemp(prefix="supplymart-")
            spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_space(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/supplymart/{job_name}-{uuid.uuid4().hex[:10]}"
