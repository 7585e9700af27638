"""Spark session settings and the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marque") -> SparkSession:
    """A session configured for the catalog jobs (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # JSON and regex work is CPU-heavy per byte: keep small shuffles
        # spread over the cores instead of coalescing them into one task
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # lineage cuts go once nothing refers to them any more
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # streaming state (seen request ids, windows) lives in RocksDB on
        # local disk instead of the executor heap
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming state, stream outputs and lineage cuts.

    It is the one that ``spark.checkpoint.dir`` names. Where that is unset, a
    folder under the session's warehouse takes its place, which every
    executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        root = root or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    root = root or posixpath.join(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "_work")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")
