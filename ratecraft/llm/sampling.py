"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, size: int, key: str) -> DataFrame:
    """All of ``rows`` if there are at most ``size``, else about ``size`` of them.

    Chosen by a hash of ``key``, so every run takes the same ones.
    """
    n = rows.count()
    if n <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < round(1e6 * size / n))
