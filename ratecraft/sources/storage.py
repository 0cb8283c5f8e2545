"""Where jobs write their tables, and how they read them back.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, so that written tables and checkpoints survive the
loss of any executor.  Each run takes a fresh sub-folder; nothing is ever
deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; a storage that can't be asked raises."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``; none if its folder is missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [f.getPath().toString() for f in found or []]


def write_bytes(spark: SparkSession, data: bytes, path: str) -> None:
    """Write a small file at ``path``, on whatever storage it names, replacing what was there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, True)
    try:
        out.write(data)
    finally:
        out.close()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when only that is set.
    When neither is configured, a folder under the SQL warehouse directory
    (which a cluster keeps on shared storage) is taken and recorded as the
    session's checkpoint folder, so every later job agrees on it.  A cluster
    whose warehouse is on a local disk has no shared folder, which is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_ratecraft_work")
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ratecraft/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/ratecraft/_checkpoints")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of it, cutting the lineage."""
    write_table(df, path)
    return spark.read.parquet(path)
