"""Dense integer codes for string ids, for the heaviest per-pair steps.

Hashing and sorting tens of millions of (user, business) string pairs costs
about twice as much as the same work on two longs, where Spark's fixed-width
hash map and prefix sort apply.  Jobs that explode the rating matrix encode
the ids once, do the work on codes, and decode only the final rows.

Codes come from ``monotonically_increasing_id`` (partition index in the high
bits, row number in the low bits), so no single task numbers all ids.  The
business dictionary is range-sorted first, which makes its codes increase
with ``business_id``: ordering or breaking ties by code is ordering by id.
Codes depend on the partitioning they were made in, so callers write a
dictionary once and read it back before joining it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize


def ordered_codes(ids: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """(id_col, code_col) for the distinct ids, codes increasing with the id."""
    return (
        ids.select(id_col)
        .where(F.col(id_col).isNotNull())
        .distinct()
        .orderBy(id_col)
        .withColumn(code_col, F.monotonically_increasing_id())
    )


def unordered_codes(ids: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """(id_col, code_col) for the distinct ids, in no particular order."""
    return (
        ids.select(id_col)
        .where(F.col(id_col).isNotNull())
        .distinct()
        .withColumn(code_col, F.monotonically_increasing_id())
    )


def numbered(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts them in their order, from 0 and without gaps.

    The rows are written to ``folder`` with their partition and place there;
    the only thing counted in one task is a row per partition.
    """
    stored = materialize(rows.sparkSession, rows.withColumn("_code", F.monotonically_increasing_id()), folder)
    stored = stored.withColumn("_part", F.shiftright("_code", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = F.col("_code") - F.shiftleft(F.col("_part"), 33)
    return stored.join(starts, "_part").select(*rows.columns, (F.col("_start") + within).alias(name))


def encode(df: DataFrame, dictionary: DataFrame, id_col: str, code_col: str, as_col: str | None = None) -> DataFrame:
    """Replace ``as_col`` (default ``id_col``) of ``df`` by its code, under the same name.

    Rows whose id is not in the dictionary are dropped (inner join).
    """
    target = as_col or id_col
    d = dictionary.select(F.col(id_col).alias(target), F.col(code_col).alias("_code"))
    out = df.join(d, target, "inner").drop(target).withColumnRenamed("_code", target)
    return out.select(*df.columns)


def decode(df: DataFrame, dictionary: DataFrame, id_col: str, code_col: str, as_col: str | None = None) -> DataFrame:
    """Replace the code in ``as_col`` (default ``id_col``) by the id it stands for."""
    target = as_col or id_col
    d = dictionary.select(F.col(code_col).alias(target), F.col(id_col).alias("_id"))
    out = df.join(d, target, "inner").drop(target).withColumnRenamed("_id", target)
    return out.select(*df.columns)
