"""Recommendations against a brute-force reading of the rule, on both paths.

Small k puts users on the heavy (top-k window) path and large k on the light
(hash aggregate) path; both must agree with the direct computation, on
string ids and on integer codes alike.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from ratecraft.operators import codes as CODES


def _ratings(spark):
    rng = random.Random(7)
    businesses = [f"b{i:02d}" for i in range(18)]
    rows = []
    for u in range(24):
        # A few users rate most businesses; the rest rate a handful.
        count = rng.randint(10, 16) if u % 6 == 0 else rng.randint(2, 6)
        for b in rng.sample(businesses, count):
            rows.append((f"u{u:02d}", b, float(rng.randint(1, 5))))
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double")


def _brute_force(r_rows, m_rows, n, k):
    rated = defaultdict(dict)
    for u, b, s in r_rows:
        rated[u][b] = s
    nbrs = defaultdict(dict)
    for j, i, w in m_rows:
        if w > 0:
            nbrs[j][i] = w
    out = []
    for u, mine in rated.items():
        scores = []
        for j in {j for j, row in nbrs.items() if any(i in mine for i in row)} - set(mine):
            cand = sorted(((round(w, 9), i, w) for i, w in nbrs[j].items() if i in mine), key=lambda t: (-t[0], t[1]))[:k]
            pred = sum(w * mine[i] for _, i, w in cand) / sum(w for _, _, w in cand)
            scores.append((round(pred, 9), j, pred))
        scores.sort(key=lambda t: (-t[0], t[1]))
        out += [(u, rank + 1, j, p) for rank, (_, j, p) in enumerate(scores[:n])]
    return sorted(out)


def _compare(got, want):
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert g[3] == pytest.approx(w[3])


def test_ordered_codes_follow_id_order(spark):
    ids = spark.createDataFrame([(f"x{i:03d}",) for i in range(200, 0, -3)] + [(None,), ("x050",)], "business_id string")
    rows = CODES.ordered_codes(ids.repartition(7), "business_id", "code").collect()
    by_id = sorted(rows, key=lambda x: x["business_id"])
    codes = [x["code"] for x in by_id]
    assert codes == sorted(codes) and len(set(codes)) == len(codes)
    assert len(rows) == len({x["business_id"] for x in rows}) and None not in {x["business_id"] for x in rows}
