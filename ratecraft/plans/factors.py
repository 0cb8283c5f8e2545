"""Rating prediction by hidden taste factors of users and businesses."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import ratings as R
from ratecraft.operators.codes import numbered
from ratecraft.plans.ratings import rating_matrix
from ratecraft.sources import loaders as L
from ratecraft.sources.storage import ensure_checkpoint_dir, materialize, run_dir

#: Ratings that a user's or business's offset is shrunk by, as if it had this many average ones.
SHRINKAGE = 5.0


def offsets(r: DataFrame, key: str, value: F.Column) -> DataFrame:
    """Mean of ``value`` per ``key``, drawn towards 0 where there are few ratings."""
    return r.groupBy(key).agg((F.sum(value) / (F.count("*") + SHRINKAGE)).alias(f"{key}_offset"))


def predict_ratings_factors(
    spark: SparkSession, tables_dir: str, rank: int = 8, rounds: int = 8, penalty: float = 0.3
) -> DataFrame:
    """A predicted rating for every distinct validation pair, and where it comes from.

    A rating is the global mean, a user and a business offset, and the product
    of two factor vectors learned from what the offsets leave.  Pairs with an
    unknown user or business get the mean fallback.  Offsets, factors and
    predictions are written under the job's folder.
    """
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "rating_factors")
    r = materialize(spark, rating_matrix(spark, tables_dir), f"{folder}/ratings")
    mean = R.global_mean(r) or 0.0
    businesses = offsets(r, "business_id", F.col("stars") - mean)
    left = r.join(businesses, "business_id")
    users = offsets(left, "user_id", F.col("stars") - mean - F.col("business_id_offset"))
    # The factor model needs integers for ids.
    businesses = materialize(spark, numbered(businesses, "business_id_number", f"{folder}/numbered_businesses"), f"{folder}/businesses")
    users = materialize(spark, numbered(users, "user_id_number", f"{folder}/numbered_users"), f"{folder}/users")
    base = F.lit(mean) + F.col("user_id_offset") + F.col("business_id_offset")
    known = r.join(businesses, "business_id").join(users, "user_id").withColumn("left", F.col("stars") - base)
    als = ALS(
        rank=rank, maxIter=rounds, regParam=penalty, seed=1000, checkpointInterval=3,
        userCol="user_id_number", itemCol="business_id_number", ratingCol="left",
    )
    model = als.fit(known.select("user_id_number", "business_id_number", F.col("left").cast("float")))
    model.write().overwrite().save(f"{folder}/model")

    pairs = L.load(spark, tables_dir, "score_pairs")
    fallback = R.mean_fallback_predict(pairs, r)
    found = fallback.join(users, "user_id", "left").join(businesses, "business_id", "left")
    found = found.fillna(-1, ["user_id_number", "business_id_number"])
    scored = model.setPredictionCol("factors").transform(found)
    both = (F.col("user_id_number") >= 0) & (F.col("business_id_number") >= 0)
    result = scored.select(
        "user_id",
        "business_id",
        F.when(both, base + F.coalesce(F.nanvl("factors", F.lit(0.0)), F.lit(0.0))).otherwise(F.col("prediction")).alias("prediction"),
        F.when(both, "factors").otherwise(F.col("source")).alias("source"),
    )
    return materialize(spark, result, f"{folder}/predictions")
