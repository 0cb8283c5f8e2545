"""The rating matrix and the statistics built on it.

``rating_matrix`` collapses valid training ratings to one row per exact
(user, business) pair holding the mean of its stars.  Every similarity,
fallback and recommendation operator reads this matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import stable_percent

PAIR = ["user_id", "business_id"]

# Seed of the original 60/20/20 split of the ratings.
SPLIT_SEED = 1000


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """R: (user_id, business_id, stars) with stars the mean over the pair's rows."""
    return ratings.groupBy(*PAIR).agg(F.avg("stars").alias("stars"))


def business_rating_stats(r: DataFrame) -> DataFrame:
    """Raters and mean stars per business over R."""
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("stars").alias("mean_stars")
    )


def user_rating_stats(r: DataFrame) -> DataFrame:
    """Rated businesses and mean stars per user over R."""
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rated"), F.avg("stars").alias("mean_stars")
    )


def global_mean(r: DataFrame) -> float | None:
    """Mean of all stars in R: one aggregate returning a single number."""
    return r.agg(F.avg("stars")).first()[0]


def with_mean_fallback(
    scored: DataFrame, r: DataFrame, prediction: str = "prediction", source_value: str | None = None
) -> DataFrame:
    """Fill a missing ``prediction`` with business mean, then user mean, then global mean.

    Adds ``source`` naming where each value came from.  Both statistics tables
    are one row per key, so the joins never multiply rows.
    """
    g = global_mean(r)
    b = business_rating_stats(r).select("business_id", F.col("mean_stars").alias("_b_mean"))
    u = user_rating_stats(r).select("user_id", F.col("mean_stars").alias("_u_mean"))
    joined = scored.join(b, "business_id", "left").join(u, "user_id", "left")
    own = F.col(prediction)
    src = (
        F.when(own.isNotNull(), F.lit(source_value))
        .when(F.col("_b_mean").isNotNull(), F.lit("business_mean"))
        .when(F.col("_u_mean").isNotNull(), F.lit("user_mean"))
        .otherwise(F.lit("global_mean"))
    )
    value = F.coalesce(own, F.col("_b_mean"), F.col("_u_mean"), F.lit(g).cast("double"))
    return joined.withColumn("source", src).withColumn(prediction, value).drop("_b_mean", "_u_mean")


def mean_fallback_predict(pairs: DataFrame, r: DataFrame) -> DataFrame:
    """Baseline: business mean, else user mean, else global mean, per distinct pair."""
    distinct = pairs.select(*PAIR).distinct().withColumn("prediction", F.lit(None).cast("double"))
    return with_mean_fallback(distinct, r).select(*PAIR, "prediction", "source")


def split_ratings(ratings: DataFrame, seed: int = SPLIT_SEED, weights=(60, 20, 20)) -> DataFrame:
    """Tag each rating 'train', 'val' or 'test' by a stable MD5 bucket of its pair.

    All rows of a pair share a split, and the result depends on neither row
    order nor partitioning, so no shuffle is needed.
    """
    h = stable_percent(seed, "user_id", "business_id")
    a, b, _ = weights
    split = F.when(h < a, F.lit("train")).when(h < a + b, F.lit("val")).otherwise(F.lit("test"))
    return ratings.select("user_id", "business_id", "stars", split.alias("split"))


# ---------------------------------------------------------------- data checks


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs with more than one valid training row and how far their stars differ."""
    return (
        ratings.groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("stars").alias("n_distinct_stars"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
        )
        .where(F.col("n_rows") > 1)
    )


def unknown_references(
    sources: dict[str, DataFrame], user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Per source: rows whose user, business or both have no profile row.

    Profiles are reduced to their distinct ids and semi-joined in, so repeated
    profile rows never multiply the counted rows.
    """
    uids = user_profiles.select("user_id").distinct().withColumn("_u", F.lit(True))
    bids = business_profiles.select("business_id").distinct().withColumn("_b", F.lit(True))
    parts = []
    for name, df in sources.items():
        tagged = (
            df.select("user_id", "business_id")
            .join(uids, "user_id", "left")
            .join(bids, "business_id", "left")
        )
        uu = F.col("_u").isNull()
        ub = F.col("_b").isNull()
        parts.append(
            tagged.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(uu).cast("bigint").alias("n_unknown_user"),
                F.count_if(ub).cast("bigint").alias("n_unknown_business"),
                F.count_if(uu & ub).cast("bigint").alias("n_unknown_both"),
            ).select(F.lit(name).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_val_overlap(r: DataFrame, truth: DataFrame) -> DataFrame:
    """Pairs in both R and truth, with the training mean and the truth."""
    return r.select(*PAIR, F.col("stars").alias("train_stars")).join(
        truth.select(*PAIR, F.col("stars").alias("val_stars")), PAIR, "inner"
    )


def cold_start_pairs(pairs: DataFrame, r: DataFrame) -> DataFrame:
    """Distinct pairs to score whose user or business has no row in R."""
    users = r.select("user_id").distinct().withColumn("user_known", F.lit(True))
    items = r.select("business_id").distinct().withColumn("business_known", F.lit(True))
    tagged = (
        pairs.select(*PAIR)
        .distinct()
        .join(users, "user_id", "left")
        .join(items, "business_id", "left")
        .select(
            *PAIR,
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("business_known", F.lit(False)).alias("business_known"),
        )
    )
    return tagged.where(~F.col("user_known") | ~F.col("business_known"))


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """User ids with several profile rows, and how many distinct rows they have.

    Ids are counted first (a narrow aggregate); only the profiles of repeated
    ids are then compared over all columns, where two NULLs count as equal.
    """
    repeated = (
        profiles.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    distinct_rows = (
        profiles.join(repeated.select("user_id"), "user_id", "left_semi")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return repeated.join(distinct_rows, "user_id", "inner")
