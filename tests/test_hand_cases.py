"""Hand-sized cases with known answers: list counts, map sums, evaluation, CF."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from ratecraft.functions.columns import error_bucket, list_count, map_value_sum, stable_percent
from ratecraft.operators import ratings as RT
from ratecraft.operators import similarity as SIM


@pytest.mark.parametrize(
    "text,expected",
    [("None", 0), ("none", 1), ("", 1), ("a", 1), ("a, b", 2), ("a,b", 1), ("a, ", 2), (None, None)],
)
def test_list_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(list_count("s")).first()[0] == expected


def test_map_value_sum(spark):
    schema = T.StructType([T.StructField("m", T.MapType(T.StringType(), T.LongType()))])
    df = spark.createDataFrame([({"a": 2, "b": 3},), ({},), (None,), ({"a": None},)], schema)
    assert [r[0] for r in df.select(map_value_sum("m")).collect()] == [5, 0, None, None]


def test_error_bucket_edges(spark):
    df = spark.createDataFrame(
        [(0.0,), (0.999,), (1.0,), (3.5,), (4.0,), (9.0,), (-0.5,), (None,), (float("nan"),)], "d double"
    )
    assert [r[0] for r in df.select(error_bucket("d")).collect()] == [0, 0, 1, 3, 4, 4, None, None, None]


def test_stable_percent_is_order_free(spark):
    df = spark.createDataFrame([("u1", "b1"), ("u2", "b2")], "user_id string, business_id string")
    a = sorted(df.select(stable_percent(1000, "user_id", "business_id")).collect())
    b = sorted(df.repartition(7).select(stable_percent(1000, "user_id", "business_id")).collect())
    assert a == b and all(0 <= r[0] < 100 for r in a)


def _truth_preds(spark):
    # Seven pairs whose residuals hit every band edge: 0, 1, 2, 3, 4, -0.5, -3.
    pred = [3.0, 4.0, 4.0, 4.0, 5.0, 3.5, 2.0]
    stars = [3.0, 3.0, 2.0, 1.0, 1.0, 4.0, 5.0]
    truth = spark.createDataFrame(
        [("u", f"k{i}", s, i) for i, s in enumerate(stars, 1)],
        "user_id string, business_id string, stars double, line_no long",
    )
    preds = spark.createDataFrame(
        [("u", f"k{i}", p, i) for i, p in enumerate(pred, 1)],
        "user_id string, business_id string, prediction double, line_no long",
    )
    return truth, preds


def _cf_ratings(spark):
    grid = {
        "u1": {"A": 5, "B": 4, "C": 1, "D": 3, "E": 4},
        "u2": {"A": 3, "B": 3, "C": 3, "D": 3, "E": 5},
        "u3": {"A": 1, "B": 2, "C": 5, "D": 3, "E": 3},
        "u4": {"B": 5, "C": 2, "D": 4, "E": 3},
    }
    rows = [(u, b, float(s)) for u, items in grid.items() for b, s in items.items()]
    return spark.createDataFrame(rows, "user_id string, business_id string, stars double")


def test_pearson_hand_case(spark):
    r = _cf_ratings(spark)
    w = {(x["business_i"], x["business_j"]): x["w"] for x in SIM.item_pearson_similarity(r).collect()}
    assert w[("A", "B")] == pytest.approx(1.0)
    assert w[("A", "C")] == pytest.approx(-1.0)
    assert w[("A", "E")] == pytest.approx(0.5)
    assert ("A", "D") not in w  # D is constant over A's co-raters


def test_pearson_chunking_is_exact(spark):
    r = _cf_ratings(spark)
    whole = sorted(map(tuple, SIM.item_pearson_similarity(r).collect()))
    chunked = sorted(map(tuple, SIM.item_pearson_similarity(r, chunk_size=2).collect()))
    assert [x[:2] for x in whole] == [x[:2] for x in chunked]
    for a, b in zip(whole, chunked):
        assert a[2] == pytest.approx(b[2]) and a[3] == b[3]


def test_mean_fallback_sources(spark):
    r = _cf_ratings(spark)
    pairs = spark.createDataFrame([("u9", "A"), ("u4", "Z"), ("u9", "Z")], "user_id string, business_id string")
    got = {(x[0], x[1]): (x[2], x[3]) for x in RT.mean_fallback_predict(pairs, r).collect()}
    assert got[("u9", "A")] == (pytest.approx(3.0), "business_mean")
    assert got[("u4", "Z")] == (pytest.approx(3.5), "user_mean")
    assert got[("u9", "Z")][1] == "global_mean"
    assert math.isclose(got[("u9", "Z")][0], 62 / 19)
