"""Session settings the jobs rely on, and the shared folder they work in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, the zone event times are written in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


# Groups with sketches that one task aggregates by hash before it turns to sorting.
SKETCH_GROUPS_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SKETCH_GROUPS = 8192


def configure_streaming(spark: SparkSession) -> SparkSession:
    """UTC, plus the RocksDB state store unless the session already chose a provider.

    Gold state holds one row per machine and plant; RocksDB keeps it on local
    disk instead of on the executor heap, and with changelog checkpointing
    each micro-batch uploads only the rows it changed. The provider is
    recorded in each checkpoint, so set it before a query's first start and
    keep it.
    """
    configure(spark)
    if spark.conf.get(SKETCH_GROUPS_KEY) == "128":  # Spark's default
        spark.conf.set(SKETCH_GROUPS_KEY, str(SKETCH_GROUPS))
    if spark.conf.get(PROVIDER_KEY, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG_KEY, None) in (None, "false"):
            spark.conf.set(CHANGELOG_KEY, "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints and intermediate tables must live where every
    executor and a restarted driver can see them, so a machine-local folder
    is never used as a fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running stream jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/shopfloor/{name}-{uuid.uuid4().hex[:12]}"
