"""Rating-matrix statistics, the mean baseline, the split, and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import ratings as RT
from ratecraft.operators.approx import approx_distinct_per_key
from ratecraft.plans.ingest import (
    LOAD_SCORE_PAIRS_SQL,
    LOAD_TRAIN_RATINGS_SQL,
    LOAD_VAL_RATINGS_SQL,
)
from ratecraft.sources import loaders as L
from ratecraft.sources.readers import read_table
from ratecraft.sources.storage import run_dir, write_table


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R: one row per exact pair with the mean of its valid training stars."""
    return RT.rating_matrix(L.load(spark, tables_dir, "train_ratings"))


def business_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_raters and mean_stars per business over R."""
    return RT.business_rating_stats(rating_matrix(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_rated and mean_stars per user over R."""
    return RT.user_rating_stats(rating_matrix(spark, tables_dir))


def mean_fallback_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline prediction of each distinct validation pair from means of R."""
    return RT.mean_fallback_predict(L.load(spark, tables_dir, "score_pairs"), rating_matrix(spark, tables_dir))


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid training row tagged train/val/test; each split written as its own table."""
    tagged = RT.split_ratings(L.load(spark, tables_dir, "train_ratings"))
    out = run_dir(spark, "split_ratings")
    write_table(tagged, out, partition_by=["split"])
    return spark.read.parquet(out).select("user_id", "business_id", "stars", "split")


def duplicate_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with several valid training rows and the spread of their stars."""
    return RT.duplicate_rating_pairs(L.load(spark, tables_dir, "train_ratings"))


def unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ratings table, rows naming a user or business without a profile."""
    sources = {
        "train_ratings": L.drop_header_echoes(read_table(spark, tables_dir, "train_ratings")),
        "val_ratings": L.drop_header_echoes(read_table(spark, tables_dir, "val_ratings")),
    }
    return RT.unknown_references(
        sources,
        read_table(spark, tables_dir, "user_profiles"),
        read_table(spark, tables_dir, "business_profiles"),
    )


def train_val_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs in both training ratings and validation truth."""
    return RT.train_val_overlap(rating_matrix(spark, tables_dir), L.load(spark, tables_dir, "truth"))


def cold_start_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs to score whose user or business has no training rating."""
    return RT.cold_start_pairs(L.load(spark, tables_dir, "score_pairs"), rating_matrix(spark, tables_dir))


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids with several profile rows: rows and distinct rows."""
    return RT.duplicate_profiles(read_table(spark, tables_dir, "user_profiles"))


def approx_business_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per business.

    A HyperLogLog sketch with 2^14 registers (standard error about 0.8%) built
    from two hash aggregates: the hot business never holds more than 2^14
    rows, and businesses with few raters are counted almost exactly.
    """
    ratings = L.load(spark, tables_dir, "train_ratings")
    return approx_distinct_per_key(ratings, "business_id", "user_id", precision=14).select(
        "business_id", F.col("approx_distinct").alias("approx_raters")
    )


_R = f"(SELECT user_id, business_id, avg(stars) AS stars FROM ({LOAD_TRAIN_RATINGS_SQL}) v GROUP BY ALL)"
_PAIRS = f"(SELECT DISTINCT user_id, business_id FROM ({LOAD_SCORE_PAIRS_SQL}) s)"

RATING_MATRIX_SQL = _R

BUSINESS_RATING_STATS_SQL = f"""
SELECT business_id, count(*) AS n_raters, avg(stars) AS mean_stars FROM {_R} r GROUP BY business_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_rated, avg(stars) AS mean_stars FROM {_R} r GROUP BY user_id
"""

MEAN_FALLBACK_PREDICT_SQL = f"""
WITH r AS {_R},
b AS (SELECT business_id, avg(stars) AS m FROM r GROUP BY business_id),
u AS (SELECT user_id, avg(stars) AS m FROM r GROUP BY user_id),
g AS (SELECT avg(stars) AS m FROM r)
SELECT p.user_id, p.business_id,
       coalesce(b.m, u.m, (SELECT m FROM g)) AS prediction,
       CASE WHEN b.m IS NOT NULL THEN 'business_mean' WHEN u.m IS NOT NULL THEN 'user_mean'
            ELSE 'global_mean' END AS source
FROM {_PAIRS} p LEFT JOIN b ON p.business_id = b.business_id LEFT JOIN u ON p.user_id = u.user_id
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, business_id, stars,
       CASE WHEN h < 60 THEN 'train' WHEN h < 80 THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('1000|' || user_id || '|' || business_id), 1, 8)) AS UBIGINT) % 100 AS h
      FROM ({LOAD_TRAIN_RATINGS_SQL}) v) s
"""

DUPLICATE_RATING_PAIRS_SQL = f"""
SELECT user_id, business_id, count(*) AS n_rows, count(DISTINCT stars) AS n_distinct_stars,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM ({LOAD_TRAIN_RATINGS_SQL}) v GROUP BY user_id, business_id HAVING count(*) > 1
"""

UNKNOWN_REFERENCES_SQL = """
WITH rows AS (
  SELECT 'train_ratings' AS source, user_id, business_id FROM train_ratings
  WHERE user_id IS DISTINCT FROM 'user_id'
  UNION ALL
  SELECT 'val_ratings', user_id, business_id FROM val_ratings WHERE user_id IS DISTINCT FROM 'user_id'
), t AS (
  SELECT source,
         user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AS uu,
         business_id NOT IN (SELECT business_id FROM business_profiles) AS ub
  FROM rows
)
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE uu) AS n_unknown_user,
       count(*) FILTER (WHERE ub) AS n_unknown_business, count(*) FILTER (WHERE uu AND ub) AS n_unknown_both
FROM t GROUP BY source
"""

TRAIN_VAL_OVERLAP_SQL = f"""
SELECT r.user_id, r.business_id, r.stars AS train_stars, t.stars AS val_stars
FROM {_R} r JOIN ({LOAD_VAL_RATINGS_SQL}) t ON r.user_id = t.user_id AND r.business_id = t.business_id
"""

COLD_START_PAIRS_SQL = f"""
WITH r AS {_R}, p AS {_PAIRS},
k AS (
  SELECT p.user_id, p.business_id,
         p.user_id IN (SELECT user_id FROM r) AS user_known,
         p.business_id IN (SELECT business_id FROM r) AS business_known
  FROM p
)
SELECT * FROM k WHERE NOT user_known OR NOT business_known
"""

DUPLICATE_PROFILES_SQL = """
SELECT user_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_profiles d WHERE d.user_id = u.user_id)) AS n_distinct
FROM user_profiles u GROUP BY user_id HAVING count(*) > 1
"""
