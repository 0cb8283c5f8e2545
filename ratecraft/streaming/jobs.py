"""Structured Streaming jobs over files arriving in an input folder.

Every job reads new files matching a pattern under a declared schema, keeps
its progress and state in a checkpoint folder, and writes through a sink
that is exactly-once across restarts:

* append-only outputs use Spark's file sink, whose commit log makes a
  restarted batch replace, never repeat, its files;
* running aggregates use update mode into a changelog: each micro-batch
  writes the new values of the keys it changed into its own
  ``batch=<id>`` partition (a retried batch overwrites it), and the current
  table is the latest value per key across batches.  Now and then the current
  table is written as a snapshot, from which readers go on, so that reading
  costs the present keys and a few batches, not the whole history.

``run_to_completion`` drains what is available and stops
(``Trigger.AvailableNow``); a long-running deployment starts the same query
with a processing-time trigger instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.columns import map_value_sum_skip_nulls
from ratecraft.operators import evaluation as EV
from ratecraft.sources import loaders as L
from ratecraft.sources.schemas import TABLE_SCHEMAS
from ratecraft.sources.storage import exists, matching

PAIR = ["user_id", "business_id"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its output."""

    checkpoint: str
    output: str


def read_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of ``table`` in ``source_dir``, as a stream.

    These are the files named ``<table>*.parquet`` and, where that is a folder,
    the files in it, whatever their names.
    """
    r = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{source_dir}/{table}*.parquet")


def run_to_completion(query) -> None:
    """Wait for an AvailableNow query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- changelog tables


def changelog_writer(output: str):
    """foreachBatch sink: write the batch's changed keys into ``batch=<id>``.

    Overwriting only that partition makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{output}/batch={batch_id}")
        )

    return write


#: Batches after which a changelog's current table is written as a snapshot.
SNAPSHOT_EVERY = 20


def latest_snapshot(spark: SparkSession, output: str) -> int | None:
    """The last batch that the newest finished snapshot of a changelog holds."""
    done = matching(spark, f"{output}_snapshots/upto=*/_SUCCESS")
    return max((int(p.split("upto=")[-1].split("/")[0]) for p in done), default=None)


def write_snapshot(spark: SparkSession, output: str, keys: list[str], schema: T.StructType, batch_id: int) -> None:
    """Write the current table after ``batch_id``.

    Readers take a snapshot only once its success marker is there, and the
    batches stay, so a stop at any point loses nothing.  A repeated batch has
    the same rows, so a finished snapshot is left as it is.
    """
    done = latest_snapshot(spark, output)
    if done is None or done < batch_id:
        table = changelog_table(spark, output, keys, schema)
        table.write.mode("overwrite").parquet(f"{output}_snapshots/upto={batch_id}")


def changelog_table(spark: SparkSession, output: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table of a changelog: for each key, its row from the latest batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not exists(spark, output):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(full).parquet(output)
    upto = latest_snapshot(spark, output)
    if upto is not None:
        before = spark.read.schema(schema).parquet(f"{output}_snapshots/upto={upto}")
        log = log.where(F.col("batch") > upto).unionByName(before.withColumn("batch", F.lit(upto).cast("bigint")))
    values = [c for c in schema.names if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- ingest streams


def start_ingest_ratings(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Validate arriving training ratings; accepted and quarantined rows in one file sink."""
    raw = read_stream(spark, source_dir, "train_ratings", max_files_per_trigger)
    staged = L.classify_ratings(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    )
    return (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .partitionBy("status")
        .trigger(availableNow=True)
        .start(paths.output)
    )


def ingested_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Accepted rows of the ingest sink (only committed files are read)."""
    return spark.read.parquet(output).where(F.col("status") == "accepted").select(
        "user_id", "business_id", "stars"
    )


def start_ingest_reviews(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Keep each review_id once, however late or often it arrives.

    Deduplication state is kept per review_id in the state store (no
    watermark, so nothing is ever dropped as late); it is partitioned by
    review_id across tasks.
    """
    raw = read_stream(spark, source_dir, "reviews", max_files_per_trigger)
    return (
        raw.dropDuplicates(["review_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.output)
    )


# ---------------------------------------------------------------- running aggregates


def _start_changelog(agg: DataFrame, paths: StreamPaths, keys: list[str], schema: T.StructType, after_batch=None):
    write = changelog_writer(paths.output)

    def update(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_snapshot(batch.sparkSession, paths.output, keys, schema, batch_id)
        if after_batch:
            after_batch()

    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(update)
        .trigger(availableNow=True)
        .start()
    )


BUSINESS_REVIEW_STATS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("n_rated", T.LongType()),
        T.StructField("mean_stars", T.DoubleType()),
        T.StructField("last_review_at", T.TimestampType()),
    ]
)


def start_business_review_stats(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Per business: distinct reviews, rated reviews, mean stars, latest date."""
    raw = read_stream(spark, source_dir, "reviews", max_files_per_trigger)
    agg = (
        raw.dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_rated"),
            F.avg("stars").alias("mean_stars"),
            F.max("date").alias("last_review_at"),
        )
    )
    return _start_changelog(agg, paths, ["business_id"], BUSINESS_REVIEW_STATS_SCHEMA)


CHECKIN_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("checkins", T.LongType()),
    ]
)


def start_checkin_totals(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Per business: check-in rows and the running total of all slot counts."""
    raw = read_stream(spark, source_dir, "checkins", max_files_per_trigger)
    agg = raw.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(map_value_sum_skip_nulls("time")).cast("bigint").alias("checkins"),
    )
    return _start_changelog(agg, paths, ["business_id"], CHECKIN_TOTALS_SCHEMA)


TIP_LIKES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("n_tips", T.LongType()),
        T.StructField("tip_likes", T.LongType()),
    ]
)


def start_tip_likes(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
):
    """Per pair: tips delivered and total likes (NULL while every likes is NULL)."""
    raw = read_stream(spark, source_dir, "tips", max_files_per_trigger)
    agg = raw.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_tips"), F.sum("likes").cast("bigint").alias("tip_likes")
    )
    return _start_changelog(agg, paths, PAIR, TIP_LIKES_SCHEMA)


LATEST_PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def start_latest_predictions(
    spark: SparkSession,
    source_dir: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    truth: DataFrame | None = None,
):
    """Per pair, the usable prediction with the largest line_no seen so far.

    With ``truth``, every micro-batch also replaces the report at
    ``report_path(paths.output)``.
    """

    def report() -> None:
        current_report(spark, paths.output, truth).write.mode("overwrite").parquet(report_path(paths.output))

    raw = read_stream(spark, source_dir, "predictions", max_files_per_trigger)
    valid = L.classify_predictions(raw).where(F.col("reason").isNull())
    agg = valid.groupBy(*PAIR).agg(
        F.max_by("prediction", "line_no").alias("prediction"), F.max("line_no").alias("line_no")
    )
    return _start_changelog(agg, paths, PAIR, LATEST_PREDICTION_SCHEMA, report if truth is not None else None)


def report_path(output: str) -> str:
    return f"{output}_report"


def current_report(spark: SparkSession, output: str, truth: DataFrame) -> DataFrame:
    """The evaluation report of the latest predictions against the truth table."""
    latest = changelog_table(spark, output, PAIR, LATEST_PREDICTION_SCHEMA)
    return EV.evaluation_report(truth, latest)


# ---------------------------------------------------------------- scoring stream


def start_score_pairs(
    spark: SparkSession,
    source_dir: str,
    paths: StreamPaths,
    model,
    users: DataFrame,
    businesses: DataFrame,
    checkins: DataFrame,
    max_files_per_trigger: int | None = None,
):
    """Score arriving validation pairs with a saved model; append predictions.

    Each micro-batch of pairs is joined to the static feature tables
    (stream-static joins) and scored; the file sink commits each batch once.
    """
    from ratecraft.operators import features as FT

    raw = read_stream(spark, source_dir, "val_ratings", max_files_per_trigger)
    # Scoring costs far more than reading, so each file's pairs go to all cores.
    pairs = L.score_pair_rows(raw).repartition(spark.sparkContext.defaultParallelism)
    matrix = FT.scoring_matrix(pairs, users, businesses, checkins)
    assembled = FT.assemble(matrix, model.feature_columns, keys=("line_no", "user_id", "business_id"), label=None)
    scored = model.predict(assembled).select(
        "line_no", "user_id", "business_id", F.col("prediction").cast("double")
    )
    return (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.output)
    )
