"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps read in UTC, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splitting,
# broadcast conversion only when the measured side is small).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication keys, per-record latest rows) can grow
    # large; RocksDB keeps it off the JVM heap and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shiftlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext).  If neither is set, a run in one local process, as in
    tests, makes and registers a fresh folder; on a cluster a folder of one
    machine would lose data, so a missing setting is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # SparkContext appends a random sub-folder; use its parent as the root.
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    # Unset (a local run): register a fresh folder on the SparkContext, whose
    # checkpoint folder later calls pick up through getCheckpointDir().
    local_dir = tempfile.mkdtemp(prefix="shiftlens-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return checkpoint_root(spark)


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "jobs", job, run)
