"""The original exports: CSV ratings and JSON lines, read into the typed tables.

Ratings and predictions are CSV files of (user, business, value) without a line
number.  Profiles, check-ins, tips and reviews hold one JSON object per line.
Any of them may be a folder of files, which then follow each other by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.sources.loaders import drop_header_echoes
from ratecraft.sources.schemas import TABLE_SCHEMAS
from ratecraft.sources.storage import materialize

CSV_TABLES = ["train_ratings", "val_ratings", "predictions"]
#: Quotes inside quoted fields are doubled; spaces are part of a field.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "timeZone": "UTC"}


def read_csv_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of a ratings or predictions file, without any header line; fields go by position.

    Any other line with a malformed number or missing fields stops the read
    and is named in the error.
    """
    *ids, value = [f for f in TABLE_SCHEMAS[name].fields if f.name != "line_no"]
    fields = T.StructType([*ids, value, T.StructField("_malformed", T.StringType())])
    options = CSV_OPTIONS | {"columnNameOfCorruptRecord": "_malformed"}
    lines = drop_header_echoes(spark.read.schema(fields).options(**options).csv(path))
    wrong = F.raise_error(F.concat(F.lit(f"malformed line in {name}: "), "_malformed")).cast(value.dataType)
    checked = F.when(F.col("_malformed").isNull(), F.col(value.name)).otherwise(wrong)
    return lines.select(*[f.name for f in ids], checked.alias(value.name))


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One row per JSON object; absent fields are null and a malformed line stops the read."""
    return spark.read.schema(TABLE_SCHEMAS[name]).options(mode="FAILFAST", **JSON_OPTIONS).json(path)


def with_line_numbers(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """``lines``, a scan of text files, with ``line_no`` from 1 in file order.

    Tasks read blocks of files in any order, so rows are first written to
    ``folder`` with their block and their place in the task.  Only the row
    counts of the blocks are summed up in one task.
    """
    placed = lines.select(
        *lines.columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )
    stored = materialize(spark, placed, folder)
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_at") - F.col("_first") + 1
    return stored.join(starts, ["_file", "_block"]).select(number.alias("line_no"), *lines.columns)


def import_table(spark: SparkSession, files_dir: str, name: str, folder: str) -> DataFrame:
    """Read ``<files_dir>/<name>.csv`` or ``.json`` and write it as ``<folder>/<name>.parquet``."""
    if name not in CSV_TABLES:
        table = read_json_lines(spark, f"{files_dir}/{name}.json", name)
    else:
        table = read_csv_lines(spark, f"{files_dir}/{name}.csv", name)
        if "line_no" in TABLE_SCHEMAS[name].names:
            table = with_line_numbers(spark, table, f"{folder}/_lines/{name}")
    return materialize(spark, table, f"{folder}/{name}.parquet")
