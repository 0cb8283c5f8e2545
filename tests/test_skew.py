"""Joins and counts that a dominant user must not pile up in one task."""

from __future__ import annotations

import tempfile
from ratecraft.operators import similarity


def test_a_very_active_user_shuffles_no_pairs(spark):
    # One user rated 600 businesses, which make 179,700 pairs; a second one shares three of them.
    rows = [("u", f"b{i:03}", float(i % 5 + 1)) for i in range(600)] + [("v", f"b00{i}", float(i + 1)) for i in (1, 3, 7)]
    r = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    sums = similarity.co_rating_sums(r, min_corated=2)
    got = {(x.business_i, x.business_j): (x.n, x.sx, x.sy, x.sxy) for x in sums.collect()}
    assert got == {
        ("b001", "b003"): (2, 4.0, 8.0, 16.0),
        ("b001", "b007"): (2, 4.0, 11.0, 22.0),
        ("b003", "b007"): (2, 8.0, 11.0, 44.0),
    }
    plan = sums._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert plan.count("HashAggregate") >= 2 and "explode(_lefts" in plan
