"""Column expressions shared by the feature, evaluation and split operators.

Every helper returns a native ``Column`` so that it runs inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel string a profile export writes for an empty list.
EMPTY_LIST_SENTINEL = "None"
# The separator between list items in profile exports (comma, then one space).
LIST_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_count(c: str | Column) -> Column:
    """Number of items in a ``', '``-joined list; exactly ``'None'`` counts 0.

    No trimming: ``''`` counts 1, ``'a,b'`` counts 1 and ``'a, '`` counts 2.
    NULL stays NULL.
    """
    col = _col(c)
    pieces = F.size(F.split(col, LIST_SEPARATOR, -1)).cast("bigint")
    return F.when(col.isNull(), F.lit(None).cast("bigint")).when(
        col == F.lit(EMPTY_LIST_SENTINEL), F.lit(0).cast("bigint")
    ).otherwise(pieces)


def map_value_sum(c: str | Column) -> Column:
    """Sum of a map's values: an empty map gives 0, a NULL value makes it NULL."""
    return F.aggregate(F.map_values(_col(c)), F.lit(0).cast("bigint"), lambda acc, v: acc + v)


def map_value_sum_skip_nulls(c: str | Column) -> Column:
    """Sum of a map's non-NULL values; an empty or NULL map gives 0."""
    return F.coalesce(
        F.aggregate(
            F.map_values(_col(c)),
            F.lit(0).cast("bigint"),
            lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")),
        ),
        F.lit(0).cast("bigint"),
    )


def row_sum(cols: list[str | Column]) -> Column:
    """Plain ``+`` over several columns, so any NULL makes the sum NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    col = _col(c)
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def rating_problem(c: str | Column, low: float = 1.0, high: float = 5.0) -> Column:
    """Why a star value is unusable ('null_stars', 'not_finite', 'out_of_range'), else NULL."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("null_stars"))
        .when(~is_finite(col), F.lit("not_finite"))
        .when((col < low) | (col > high), F.lit("out_of_range"))
    )


def error_bucket(d: str | Column, buckets: int = 5) -> Column:
    """Band of a residual: k for k <= d < k+1, the last band open-ended.

    Negative, NULL and NaN residuals fall in no band (NULL), as the original
    scorer counted only non-negative residuals.
    """
    col = _col(d)
    top = buckets - 1
    return F.when(
        col.isNotNull() & ~F.isnan(col) & (col >= 0),
        F.least(F.floor(col), F.lit(top)).cast("int"),
    )


def rank_key(c: str | Column, digits: int = 9) -> Column:
    """Value rounded for ranking, so float noise never decides an order."""
    return F.round(_col(c), digits)


def stable_percent(seed: int | str, *cols: str | Column) -> Column:
    """Hash bucket 0..99 of ``seed|c1|c2...``: the first 8 hex digits of the MD5,
    read as an unsigned integer, modulo 100.  Independent of row order and of
    partitioning, so a split can be recomputed anywhere."""
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(c) for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100))
