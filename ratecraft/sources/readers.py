"""Scans of the input tables, always under a declared schema.

Tables are stored one per name under a folder (``<folder>/<name>.parquet``).
``text_files`` turns the original CSV and JSON exports into such a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
