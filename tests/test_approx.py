"""Approximate operators against exact answers computed by brute force."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from ratecraft.plans import evaluation, ratings
from ratecraft.sources import loaders as L


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_business_raters_within_bounds(spark, scale):
    tdir = tables_dir(scale)
    got = {r[0]: r[1] for r in ratings.approx_business_raters(spark, tdir).collect()}
    exact = {
        r[0]: r[1]
        for r in L.load(spark, tdir, "train_ratings")
        .groupBy("business_id")
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert set(got) == set(exact)
    rel = []
    for b, n in exact.items():
        e = got[b]
        if n <= 100:
            assert abs(e - n) <= 1, (b, n, e)
        assert abs(e - n) <= 0.10 * n, (b, n, e)
        rel.append(abs(e - n) / n)
    within3 = sum(1 for x in rel if x <= 0.03) / len(rel)
    assert within3 >= 0.99


def test_approx_error_quantiles_rank_bounds(spark):
    tdir = tables_dir("sf0.1")
    got = evaluation.approx_error_quantiles(spark, tdir).first()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW val_ratings AS SELECT * FROM read_parquet('{tdir}/val_ratings.parquet')")
    con.execute(f"CREATE VIEW predictions AS SELECT * FROM read_parquet('{tdir}/predictions.parquet')")
    vals = sorted(r[0] for r in con.execute(
        f"SELECT abs_residual FROM ({evaluation.ALIGN_PREDICTIONS_SQL}) a").fetchall())
    n = len(vals)
    assert got["n_matched"] == n
    for p, q in ((0.5, got["q50"]), (0.9, got["q90"]), (0.99, got["q99"])):
        lo = max(0, int(p * n - 0.001 * n) - 1)
        hi = min(n - 1, int(p * n + 0.001 * n) + 1)
        assert vals[lo] <= q <= vals[hi], (p, q, vals[lo], vals[hi])
