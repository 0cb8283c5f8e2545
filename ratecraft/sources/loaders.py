"""Validation of every input table: keep usable rows, quarantine the rest.

Each ``classify_*`` function adds a ``reason`` column that is NULL for a
usable row and names the problem otherwise.  The ``*_rows`` functions return
the usable rows in the shape later operators expect, lazily, so they compose
into larger plans without extra scans.  ``ingest`` writes both sides of a
classification in one pass, as one table partitioned by ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.columns import is_finite, rating_problem
from ratecraft.sources.readers import read_table
from ratecraft.sources.schemas import BUSINESS_REQUIRED, USER_REQUIRED
from ratecraft.sources.storage import write_table

# A header line echoed into the data: its user_id field is the header name.
HEADER_USER_ID = "user_id"

PAIR = ["user_id", "business_id"]


def drop_header_echoes(df: DataFrame) -> DataFrame:
    """Drop rows whose user_id is exactly the header text ``'user_id'``."""
    return df.where(~F.col("user_id").eqNullSafe(F.lit(HEADER_USER_ID)))


def _null_fields(names: list[str]) -> F.Column:
    """Comma-joined names of the NULL fields among ``names`` (NULL when none)."""
    listed = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in names])
    return F.when(listed != F.lit(""), F.concat(F.lit("missing:"), listed))


# ---------------------------------------------------------------- ratings


def classify_ratings(raw: DataFrame, value: str = "stars") -> DataFrame:
    """Header echoes dropped; ``reason`` set for NULL, non-finite or out-of-range stars."""
    return drop_header_echoes(raw).withColumn("reason", rating_problem(value))


def train_rating_rows(raw: DataFrame) -> DataFrame:
    """Valid training ratings, every occurrence kept: (user_id, business_id, stars)."""
    return (
        classify_ratings(raw).where(F.col("reason").isNull()).select("user_id", "business_id", "stars")
    )


def last_line_per_pair(rows: DataFrame, value: str) -> DataFrame:
    """One row per exact pair: ``value`` and ``line_no`` of its largest line_no.

    A hash aggregate with map-side partial combining; no sort, no window.
    """
    return rows.groupBy(*PAIR).agg(
        F.max_by(F.col(value), F.col("line_no")).alias(value),
        F.max("line_no").alias("line_no"),
    )


def truth_rows(raw_val: DataFrame) -> DataFrame:
    """Validation truth: last valid line per pair, (user_id, business_id, stars, line_no)."""
    valid = classify_ratings(raw_val).where(F.col("reason").isNull())
    return last_line_per_pair(valid, "stars")


def score_pair_rows(raw_val: DataFrame) -> DataFrame:
    """Pairs to score, one per line of the validation file, stars ignored."""
    return drop_header_echoes(raw_val).select("line_no", "user_id", "business_id")


def classify_predictions(raw: DataFrame) -> DataFrame:
    return drop_header_echoes(raw).withColumn(
        "reason",
        F.when(F.col("prediction").isNull(), F.lit("null_prediction")).when(
            ~is_finite("prediction"), F.lit("not_finite")
        ),
    )


def prediction_rows(raw: DataFrame) -> DataFrame:
    """Submitted predictions: last usable line per pair, values not clamped."""
    valid = classify_predictions(raw).where(F.col("reason").isNull())
    return last_line_per_pair(valid, "prediction").select(
        "user_id", "business_id", "prediction", "line_no"
    )


# ---------------------------------------------------------------- profiles


def classify_users(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _null_fields(USER_REQUIRED))


def user_profile_rows(raw: DataFrame) -> DataFrame:
    """User profiles with every field the features need; repeats kept."""
    cond = F.lit(True)
    for n in USER_REQUIRED:
        cond = cond & F.col(n).isNotNull()
    return raw.where(cond)


def classify_businesses(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _null_fields(BUSINESS_REQUIRED))


def business_profile_rows(raw: DataFrame) -> DataFrame:
    """Business profiles that ``classify_businesses`` accepts; other fields untouched."""
    return classify_businesses(raw).where(F.col("reason").isNull()).drop("reason")


def classify_checkins(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", F.when(F.col("time").isNull(), F.lit("null_time")))


def checkin_rows(raw: DataFrame) -> DataFrame:
    """Check-in rows with a slot map (possibly empty); a business may have several."""
    return raw.where(F.col("time").isNotNull()).select("business_id", "time")


# ---------------------------------------------------------------- tips and reviews


def classify_tips(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", F.when(F.col("likes").isNull(), F.lit("null_likes")))


def tip_rows(raw: DataFrame) -> DataFrame:
    """(user_id, business_id, likes double) per tip with likes; copies kept."""
    return raw.where(F.col("likes").isNotNull()).select(
        "user_id", "business_id", F.col("likes").cast("double").alias("likes")
    )


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """One row per review_id; re-delivered copies are equal, so any copy serves."""
    return raw.dropDuplicates(["review_id"])


def classify_reviews(raw: DataFrame) -> DataFrame:
    return distinct_reviews(raw).withColumn(
        "reason", F.when(F.col("useful").isNull(), F.lit("null_useful"))
    )


def review_rows(raw: DataFrame) -> DataFrame:
    """(review_id, user_id, business_id, useful double), one per distinct review."""
    return (
        distinct_reviews(raw.select("review_id", "user_id", "business_id", "useful"))
        .where(F.col("useful").isNotNull())
        .select("review_id", "user_id", "business_id", F.col("useful").cast("double").alias("useful"))
    )


# ---------------------------------------------------------------- lazy loaders by name


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Usable rows of input table ``name``, as the operators consume them."""
    raw = read_table(spark, tables_dir, _SOURCE[name])
    return _ROWS[name](raw)


_SOURCE = {
    "train_ratings": "train_ratings",
    "truth": "val_ratings",
    "score_pairs": "val_ratings",
    "predictions": "predictions",
    "user_profiles": "user_profiles",
    "business_profiles": "business_profiles",
    "checkins": "checkins",
    "tips": "tips",
    "reviews": "reviews",
}

_ROWS = {
    "train_ratings": train_rating_rows,
    "truth": truth_rows,
    "score_pairs": score_pair_rows,
    "predictions": prediction_rows,
    "user_profiles": user_profile_rows,
    "business_profiles": business_profile_rows,
    "checkins": checkin_rows,
    "tips": tip_rows,
    "reviews": review_rows,
}


# ---------------------------------------------------------------- one-pass ingest


def ingest(
    spark: SparkSession, classified: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write a classified table once, partitioned by ``status``, and scan both parts.

    Returns ``(accepted, quarantined)``; accepted rows lose the ``reason``
    column, quarantined rows keep it.  One scan of the input feeds both.
    """
    staged = classified.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    )
    write_table(staged, out_dir, partition_by=["status"])
    schema = T.StructType(
        [f for f in staged.schema.fields if f.name != "status"]
        + [T.StructField("status", T.StringType(), True)]
    )
    stored = spark.read.schema(schema).parquet(out_dir)
    accepted = stored.where(F.col("status") == "accepted").drop("status", "reason")
    quarantined = stored.where(F.col("status") == "quarantine").drop("status")
    return accepted, quarantined
