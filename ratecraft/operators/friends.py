"""Recommendations from what a user's friends rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import EMPTY_LIST_SENTINEL, LIST_SEPARATOR, rank_key
from ratecraft.operators.skew import product_join


def friendships(profiles: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) over all profile rows; nobody is their own friend."""
    return (
        profiles.where(F.col("friends") != F.lit(EMPTY_LIST_SENTINEL))
        .select("user_id", F.explode(F.split("friends", LIST_SEPARATOR, -1)).alias("friend_id"))
        .where(F.col("friend_id") != F.col("user_id"))
        .distinct()
    )


def friend_recommendations(r: DataFrame, friends: DataFrame, n: int = 10, liked: float = 4.0) -> DataFrame:
    """Per user, the n unrated businesses that most friends rated ``liked`` or more.

    Ties go to the higher mean stars over all friends who rated the business,
    then to the smaller id.  A popular friend with many ratings is split by
    both, so their followers' rows spread over many tasks.
    """
    ratings = r.select(F.col("user_id").alias("friend_id"), "business_id", "stars")
    seen = product_join(friends, ratings, "friend_id", "user_id", "business_id")
    candidates = (
        seen.groupBy("user_id", "business_id")
        .agg(F.count_if(F.col("stars") >= liked).alias("n_friends"), F.avg("stars").alias("friend_stars"))
        .where("n_friends > 0")
        .join(r.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(
        F.desc("n_friends"), rank_key("friend_stars").desc(), F.asc("business_id")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "business_id", "n_friends", "friend_stars")
    )
