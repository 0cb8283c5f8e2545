"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred: a check-in's slot
counts must come back as a map, and counters as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven compliment counters of a user profile, in export order.
COMPLIMENT_COLUMNS = [
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
]

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRAIN_RATINGS = _struct(("user_id", S), ("business_id", S), ("stars", D))

VAL_RATINGS = _struct(("line_no", L), ("user_id", S), ("business_id", S), ("stars", D))

PREDICTIONS = _struct(("line_no", L), ("user_id", S), ("business_id", S), ("prediction", D))

USER_PROFILES = _struct(
    ("user_id", S),
    ("review_count", L),
    ("yelping_since", TS),
    ("friends", S),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("fans", L),
    ("elite", S),
    ("average_stars", D),
    *[(c, L) for c in COMPLIMENT_COLUMNS],
)

BUSINESS_PROFILES = _struct(
    ("business_id", S),
    ("name", S),
    ("city", S),
    ("state", S),
    ("latitude", D),
    ("longitude", D),
    ("stars", D),
    ("review_count", L),
    ("is_open", L),
    ("categories", S),
)

CHECKINS = _struct(("business_id", S), ("time", T.MapType(S, L, True)))

TIPS = _struct(
    ("user_id", S), ("business_id", S), ("text", S), ("date", TS), ("likes", L)
)

REVIEWS = _struct(
    ("review_id", S),
    ("user_id", S),
    ("business_id", S),
    ("stars", D),
    ("useful", L),
    ("funny", L),
    ("cool", L),
    ("text", S),
    ("date", TS),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "train_ratings": TRAIN_RATINGS,
    "val_ratings": VAL_RATINGS,
    "predictions": PREDICTIONS,
    "user_profiles": USER_PROFILES,
    "business_profiles": BUSINESS_PROFILES,
    "checkins": CHECKINS,
    "tips": TIPS,
    "reviews": REVIEWS,
}

# Fields the user features read; a profile missing any of them is unusable.
USER_REQUIRED = [
    "user_id",
    "useful",
    "funny",
    "cool",
    "review_count",
    "friends",
    "fans",
    "elite",
    "average_stars",
    *COMPLIMENT_COLUMNS,
]

# Fields the business features read.
BUSINESS_REQUIRED = ["business_id", "stars", "review_count"]
