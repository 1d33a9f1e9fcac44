"""Session settings the jobs rely on, and the shared working folder.

Jobs that cut lineage or stage intermediate tables do so under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system every
executor and the driver can reach, so a lost executor's work can be re-read
rather than recomputed, and nothing lands on one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for a session built by the command-line runner. AQE re-plans
# joins from measured sizes, coalesces small shuffle partitions and splits
# skewed ones; Parquet filters reach the scan.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "bytemeter", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Refuses to guess: a machine-local fallback would lose data when an
    executor goes away.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf_root:
            spark.sparkContext.setCheckpointDir(conf_root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's staged tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
