"""Dealing the rows of a key to tasks so that every two of them meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meeting_blocks(rows: DataFrame, key: str, within: Column, size: int) -> DataFrame:
    """``rows`` with a column ``block``; any two rows with the same ``key`` share one.

    A key with more than ``size`` rows is cut into parts by the hash of
    ``within``, and each pair of parts gets a block of its own, so no block
    has more than about 2 x ``size`` rows.  Rows of such keys are repeated
    once for every part.  Pairs within one part meet in several blocks.
    """
    hot = rows.groupBy(key).count().filter(F.col("count") > size)
    hot = hot.select(key, F.ceil(F.col("count") / size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(within), F.col("parts")).cast("int")
    return (
        rows.join(hot, key, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
        .drop("parts", "part", "other")
    )
