"""Streaming jobs run over an input folder until it is drained.

Each job starts its query against ``tables_dir`` with a new checkpoint and
output folder under the shared folder, waits until every available file is
processed, and returns the resulting table.  Restarting a query on the same
checkpoint continues where it stopped (see ``ratecraft.streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.sources import loaders as L
from ratecraft.sources.storage import exists, run_dir
from ratecraft.streaming import jobs as S


def _paths(spark: SparkSession, name: str) -> S.StreamPaths:
    base = run_dir(spark, name)
    return S.StreamPaths(f"{base}/checkpoint", f"{base}/table")


def stream_ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted training ratings after ingesting every arriving file once."""
    p = _paths(spark, "stream_ingest_ratings")
    S.run_to_completion(S.start_ingest_ratings(spark, tables_dir, p))
    return S.ingested_ratings(spark, p.output)


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct review_id, all nine columns."""
    p = _paths(spark, "stream_ingest_reviews")
    S.run_to_completion(S.start_ingest_reviews(spark, tables_dir, p))
    return spark.read.parquet(p.output)


def stream_business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-business review statistics."""
    p = _paths(spark, "stream_business_review_stats")
    S.run_to_completion(S.start_business_review_stats(spark, tables_dir, p))
    return S.changelog_table(spark, p.output, ["business_id"], S.BUSINESS_REVIEW_STATS_SCHEMA)


def stream_checkin_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-business check-in totals."""
    p = _paths(spark, "stream_checkin_totals")
    S.run_to_completion(S.start_checkin_totals(spark, tables_dir, p))
    return S.changelog_table(spark, p.output, ["business_id"], S.CHECKIN_TOTALS_SCHEMA)


def stream_tip_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-pair tip counts and likes."""
    p = _paths(spark, "stream_tip_likes")
    S.run_to_completion(S.start_tip_likes(spark, tables_dir, p))
    return S.changelog_table(spark, p.output, ["user_id", "business_id"], S.TIP_LIKES_SCHEMA)


def stream_evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation report, replaced after every micro-batch, once all files have been read."""
    p = _paths(spark, "stream_evaluate_predictions")
    truth = L.load(spark, tables_dir, "truth")
    S.run_to_completion(S.start_latest_predictions(spark, tables_dir, p, truth=truth))
    report = S.report_path(p.output)
    return spark.read.parquet(report) if exists(spark, report) else S.current_report(spark, p.output, truth)


def stream_score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions appended for every arriving validation line, from the saved model."""
    from ratecraft.plans.model import _lazy_feature_inputs, fitted_model

    model, _, _ = fitted_model(spark, tables_dir)
    p = _paths(spark, "stream_score_pairs")
    users, businesses, checkins = _lazy_feature_inputs(spark, tables_dir)
    S.run_to_completion(S.start_score_pairs(spark, tables_dir, p, model, users, businesses, checkins))
    return spark.read.parquet(p.output)


STREAM_INGEST_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date) = 1
"""

STREAM_BUSINESS_REVIEW_STATS_SQL = f"""
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS mean_stars,
       max(date) AS last_review_at
FROM ({STREAM_INGEST_REVIEWS_SQL}) r GROUP BY business_id
"""

STREAM_CHECKIN_TOTALS_SQL = """
SELECT business_id, count(*) AS n_rows,
       CAST(coalesce(sum(coalesce(list_sum(map_values("time")), 0)), 0) AS BIGINT) AS checkins
FROM checkins GROUP BY business_id
"""
