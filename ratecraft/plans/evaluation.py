"""Evaluation jobs: score a predictions table against the validation truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import evaluation as EV
from ratecraft.plans.ingest import LOAD_PREDICTIONS_SQL, LOAD_VAL_RATINGS_SQL
from ratecraft.sources import loaders as L


def _truth_and_predictions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.load(spark, tables_dir, "truth"), L.load(spark, tables_dir, "predictions")


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs with prediction, stars, residual and absolute residual."""
    return EV.align_predictions(*_truth_and_predictions(spark, tables_dir))


def missing_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truth pairs that no usable prediction covers."""
    return EV.missing_predictions(*_truth_and_predictions(spark, tables_dir))


def surplus_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted pairs without usable truth."""
    return EV.surplus_predictions(*_truth_and_predictions(spark, tables_dir))


def absolute_error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows: matched pairs per absolute-error band."""
    return EV.absolute_error_histogram(*_truth_and_predictions(spark, tables_dir))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row: coverage counts, sse, rmse, rmse_matched and the signed histogram."""
    return EV.evaluation_report(*_truth_and_predictions(spark, tables_dir))


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_matched and approximate 50th, 90th and 99th percentiles of absolute error."""
    return EV.absolute_error_quantiles(*_truth_and_predictions(spark, tables_dir))


_T = f"({LOAD_VAL_RATINGS_SQL})"
_P = f"({LOAD_PREDICTIONS_SQL})"

ALIGN_PREDICTIONS_SQL = f"""
SELECT t.user_id, t.business_id, p.prediction, t.stars,
       p.prediction - t.stars AS residual, abs(p.prediction - t.stars) AS abs_residual
FROM {_T} t JOIN {_P} p ON t.user_id = p.user_id AND t.business_id = p.business_id
"""

MISSING_PREDICTIONS_SQL = f"""
SELECT t.user_id, t.business_id, t.stars FROM {_T} t
WHERE NOT EXISTS (SELECT 1 FROM {_P} p WHERE p.user_id = t.user_id AND p.business_id = t.business_id)
"""

SURPLUS_PREDICTIONS_SQL = f"""
SELECT p.user_id, p.business_id, p.prediction FROM {_P} p
WHERE NOT EXISTS (SELECT 1 FROM {_T} t WHERE p.user_id = t.user_id AND p.business_id = t.business_id)
"""

ABSOLUTE_ERROR_HISTOGRAM_SQL = f"""
WITH a AS ({ALIGN_PREDICTIONS_SQL}),
b AS (SELECT CAST(least(floor(abs_residual), 4) AS INTEGER) AS bucket FROM a)
SELECT k.bucket, CAST(k.bucket AS DOUBLE) AS lower_bound,
       CAST((SELECT count(*) FROM b WHERE b.bucket = k.bucket) AS BIGINT) AS n
FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(5)) k
"""

EVALUATE_PREDICTIONS_SQL = f"""
WITH t AS {_T}, p AS {_P},
a AS (SELECT p.prediction - t.stars AS d FROM t JOIN p USING (user_id, business_id)),
c AS (
  SELECT (SELECT count(*) FROM t) AS n_truth,
         (SELECT count(*) FROM p) AS n_predicted,
         (SELECT count(*) FROM a) AS n_matched,
         (SELECT count(*) FROM t WHERE NOT EXISTS
            (SELECT 1 FROM p WHERE p.user_id = t.user_id AND p.business_id = t.business_id)) AS n_missing,
         coalesce((SELECT sum(d * d) FROM a), 0.0) AS sse,
         (SELECT count(*) FROM a WHERE d >= 0 AND d < 1) AS bucket_0,
         (SELECT count(*) FROM a WHERE d >= 1 AND d < 2) AS bucket_1,
         (SELECT count(*) FROM a WHERE d >= 2 AND d < 3) AS bucket_2,
         (SELECT count(*) FROM a WHERE d >= 3 AND d < 4) AS bucket_3,
         (SELECT count(*) FROM a WHERE d >= 4) AS bucket_4
)
SELECT n_truth, n_predicted, n_matched, n_missing, sse,
       CASE WHEN n_predicted > 0 THEN sqrt(sse / n_predicted) END AS rmse,
       CASE WHEN n_matched > 0 THEN sqrt(sse / n_matched) END AS rmse_matched,
       bucket_0, bucket_1, bucket_2, bucket_3, bucket_4
FROM c
"""
