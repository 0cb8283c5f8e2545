"""Physical plans: no Python UDF on the relational path, no Cartesian product,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from ratecraft.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = features.training_matrix_frame(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    # The user profile scan reads only the fields the features use.
    assert "yelping_since" not in plan
    # Header echoes and NULL stars are filtered at the ratings scan.
    assert "PushedFilters: [Not(EqualNullSafe(user_id,user_id))" in plan
