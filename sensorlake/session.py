"""Spark session defaults for the telemetry jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: times are UTC instants (devices send zoneless
# text meaning UTC), and adaptive execution re-plans joins and skewed shuffles.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store for streams with large keyed state (per-device windows, de-duplication):
# RocksDB keeps state off the JVM heap and checkpoints only changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "sensorlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with the defaults the jobs assume.

    ``shuffle_partitions`` also fixes the number of state partitions of a
    streaming query when its checkpoint is first created, so size it for the
    largest expected state before the first start.
    """
    builder = SparkSession.builder.appName(app_name)
    if rocksdb_state:
        for k, v in ROCKSDB_STATE_CONF.items():
            builder = builder.config(k, v)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the operators assume (safe on a running session)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediates.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system every
    executor can reach); the job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` only where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # spark.checkpoint.dir cannot change on a running session; the context's folder can.
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir() or fallback
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Shared folder for a job's written tables: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_sensorlake"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under :func:`work_root`."""
    import uuid

    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex[:16]}"
