"""Nearest places against plain distances to all of them."""

from __future__ import annotations

import math
import random

from ratecraft.operators.nearby import nearest_places


def km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_places_equal_a_full_search(spark):
    r = random.Random(6)
    # Made-up places: a crowded street, one crowded spot, the date line, the poles, and remote ones.
    spots = [(40 + r.random() / 500, -3 + r.random() / 500) for _ in range(200)] + [(40.001, -3.001)] * 40
    spots += [(10 + r.random(), r.choice([-1, 1]) * (180 - r.random() / 10)) for _ in range(30)]
    spots += [(90.0, 0.0), (-90.0, 50.0), (-40.0, 100.0), (0.0, 0.0)] + [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)]
    places = [(f"b{i:03}", *p) for i, p in enumerate(spots)]
    odd = [("n1", None, 1.0), ("n2", 1.0, float("nan")), ("n3", float("inf"), 1.0)]
    targets = [p for i, p in enumerate(places) if i % 3]
    make = lambda rows: spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    found = nearest_places(make(places + odd), make(targets + odd), 5).collect()
    want = {}
    for name, *spot in places:
        near = sorted((round(km(spot, there), 6), other) for other, *there in targets if other != name)[:5]
        want |= {(name, i + 1): other for i, (_, other) in enumerate(near)}
    assert {(x.business_id, x["rank"]): x.neighbour_id for x in found} == want
    assert len(found) == len(want)


def test_fewer_targets_than_asked_for(spark):
    rows = [("a", 0.0, 0.0), ("b", 0.0, 180.0), ("c", 5.0, 5.0)]
    places = spark.createDataFrame(rows, "business_id string, latitude double, longitude double")
    found = nearest_places(places, places.filter("business_id != 'c'"), 10).collect()
    assert sorted((x.business_id, x["rank"], x.neighbour_id) for x in found) == [
        ("a", 1, "b"), ("b", 1, "a"), ("c", 1, "a"), ("c", 2, "b"),
    ]
    assert nearest_places(places, places.filter("false"), 10).count() == 0
