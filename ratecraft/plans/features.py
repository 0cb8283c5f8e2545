"""Feature-table jobs of the rating model.

Each job reads the input tables it needs from ``tables_dir``, validates them
with the loaders, and returns its feature table.  The two matrix jobs also
write their table under the shared folder and return a scan of it, so that
model fitting and scoring start from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import features as FT
from ratecraft.sources import loaders as L
from ratecraft.sources.readers import read_table
from ratecraft.sources.storage import materialize, run_dir


def _inputs(spark: SparkSession, tables_dir: str):
    users = FT.user_features(L.load(spark, tables_dir, "user_profiles"))
    businesses = FT.business_features(L.load(spark, tables_dir, "business_profiles"))
    checkins = FT.checkin_features(L.load(spark, tables_dir, "checkins"))
    return users, businesses, checkins


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine user features of every usable profile row."""
    return FT.user_features(L.load(spark, tables_dir, "user_profiles"))


def business_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """business_stars and business_total_stars of every usable business profile."""
    return FT.business_features(L.load(spark, tables_dir, "business_profiles"))


def checkin_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check-in total of every check-in row."""
    return FT.checkin_features(L.load(spark, tables_dir, "checkins"))


def training_matrix_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feature table as a lazy plan (not written)."""
    ratings = L.load(spark, tables_dir, "train_ratings")
    return FT.training_matrix(ratings, *_inputs(spark, tables_dir))


def scoring_matrix_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unlabelled feature table of the validation pairs as a lazy plan."""
    pairs = L.load(spark, tables_dir, "score_pairs")
    return FT.scoring_matrix(pairs, *_inputs(spark, tables_dir))


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature table, written to the shared folder and scanned back."""
    return materialize(spark, training_matrix_frame(spark, tables_dir), run_dir(spark, "training_matrix"))


def scoring_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled feature table, written to the shared folder and scanned back."""
    return materialize(spark, scoring_matrix_frame(spark, tables_dir), run_dir(spark, "scoring_matrix"))


def tip_likes_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_tips and total likes per exact pair, over every tip row."""
    return FT.tip_likes_per_pair(read_table(spark, tables_dir, "tips"))


def review_useful_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews and total useful votes per exact pair."""
    return FT.review_useful_per_pair(read_table(spark, tables_dir, "reviews"))


def enriched_training_matrix_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.enrich_with_pair_features(
        training_matrix_frame(spark, tables_dir),
        tip_likes_per_pair(spark, tables_dir),
        review_useful_per_pair(spark, tables_dir),
    )


def enriched_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature table plus tip_likes and review_useful per pair."""
    return enriched_training_matrix_frame(spark, tables_dir)


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, business_id, label and the 12 features as an array, NULL as -1."""
    return FT.assemble(training_matrix_frame(spark, tables_dir))


USER_FEATURES_SQL = """
SELECT user_id,
  useful AS user_useful, funny AS user_funny, cool AS user_cool, review_count AS user_review_count,
  CASE WHEN friends IS NULL THEN NULL WHEN friends = 'None' THEN 0
       ELSE len(string_split(friends, ', ')) END AS user_friend_count,
  fans AS user_fans,
  CASE WHEN elite IS NULL THEN NULL WHEN elite = 'None' THEN 0
       ELSE len(string_split(elite, ', ')) END AS user_elite_count,
  average_stars AS user_average_stars,
  compliment_hot + compliment_more + compliment_profile + compliment_cute + compliment_list
  + compliment_note + compliment_plain + compliment_cool + compliment_funny + compliment_writer
  + compliment_photos AS user_compliments
FROM ({users}) u
"""

BUSINESS_FEATURES_SQL = """
SELECT business_id, stars AS business_stars, CAST(stars * review_count AS DOUBLE) AS business_total_stars
FROM ({businesses}) b
"""

CHECKIN_FEATURES_SQL = """
SELECT business_id,
  CASE WHEN len(map_values("time")) = 0 THEN 0
       WHEN list_count(map_values("time")) < len(map_values("time")) THEN NULL
       ELSE list_sum(map_values("time")) END AS checkin_sum
FROM ({checkins}) c
"""

FEATURE_LIST_SQL = """
  u.user_useful, u.user_funny, u.user_cool, u.user_review_count, u.user_friend_count, u.user_fans,
  u.user_elite_count, u.user_average_stars, u.user_compliments,
  bc.business_stars, bc.business_total_stars, bc.checkin_sum
"""

BUSINESS_SIDE_SQL = """
SELECT coalesce(b.business_id, c.business_id) AS business_id,
       b.business_stars, b.business_total_stars, c.checkin_sum
FROM ({bf}) b FULL OUTER JOIN ({cf}) c ON b.business_id = c.business_id
"""


def _feature_sql_parts(ingest_sql) -> dict[str, str]:
    uf = USER_FEATURES_SQL.format(users=ingest_sql.LOAD_USER_PROFILES_SQL)
    bf = BUSINESS_FEATURES_SQL.format(businesses=ingest_sql.LOAD_BUSINESS_PROFILES_SQL)
    cf = CHECKIN_FEATURES_SQL.format(checkins=ingest_sql.LOAD_CHECKINS_SQL)
    return {"uf": uf, "bf": bf, "cf": cf, "side": BUSINESS_SIDE_SQL.format(bf=bf, cf=cf)}


def _build_sql():
    from ratecraft.plans import ingest as I

    p = _feature_sql_parts(I)
    training = f"""
SELECT r.user_id, r.business_id, r.stars, {FEATURE_LIST_SQL}
FROM ({I.LOAD_TRAIN_RATINGS_SQL}) r
LEFT JOIN ({p['uf']}) u ON r.user_id = u.user_id
LEFT JOIN ({p['side']}) bc ON r.business_id = bc.business_id
"""
    scoring = f"""
SELECT r.line_no, r.user_id, r.business_id, {FEATURE_LIST_SQL}
FROM ({I.LOAD_SCORE_PAIRS_SQL}) r
LEFT JOIN ({p['uf']}) u ON r.user_id = u.user_id
LEFT JOIN ({p['side']}) bc ON r.business_id = bc.business_id
"""
    tips = """
SELECT user_id, business_id, count(*) AS n_tips, CAST(sum(likes) AS BIGINT) AS tip_likes
FROM tips GROUP BY user_id, business_id
"""
    reviews = """
SELECT user_id, business_id, count(*) AS n_reviews, CAST(sum(useful) AS BIGINT) AS review_useful
FROM (SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
             any_value(useful) AS useful FROM reviews GROUP BY review_id) r
GROUP BY user_id, business_id
"""
    enriched = f"""
SELECT m.*, t.tip_likes, v.review_useful
FROM ({training}) m
LEFT JOIN ({tips}) t ON m.user_id = t.user_id AND m.business_id = t.business_id
LEFT JOIN ({reviews}) v ON m.user_id = v.user_id AND m.business_id = v.business_id
"""
    return p, training, scoring, tips, reviews, enriched


(
    _PARTS,
    TRAINING_MATRIX_SQL,
    SCORING_MATRIX_SQL,
    TIP_LIKES_PER_PAIR_SQL,
    REVIEW_USEFUL_PER_PAIR_SQL,
    ENRICHED_TRAINING_MATRIX_SQL,
) = _build_sql()
USER_FEATURES_FULL_SQL = _PARTS["uf"]
BUSINESS_FEATURES_FULL_SQL = _PARTS["bf"]
CHECKIN_FEATURES_FULL_SQL = _PARTS["cf"]
