"""Session settings the jobs are tuned for.

``SESSION_CONF`` is what a cluster deployment should set (for example in
``spark-defaults.conf``); ``local_session`` applies it to a local session for
development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_CONF: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones
    # (the hot business and the heaviest users), and switch joins to
    # broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only sides the planner has measured below this size.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (review ids seen, running aggregates per key) grows with
    # the data; RocksDB keeps it off the JVM heap, and changelog checkpoints
    # write only what each micro-batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "ratecraft",
    driver_memory: str = "16g",
) -> SparkSession:
    """A ``local[cores]`` session with ``SESSION_CONF``.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    b = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in SESSION_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
