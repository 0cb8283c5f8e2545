"""Streaming jobs: the drained result equals the batch job, across restarts.

Each input table is cut into several files.  A first run sees only some of
them and stops; the remaining files then arrive and the query restarts on the
same checkpoint.  The final table must equal the batch result over the whole
table: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, spark_rows, tables_dir
from ratecraft.plans import streams
from ratecraft.sources import loaders as L
from ratecraft.sources.readers import read_table
from ratecraft.streaming import jobs as S


def _split_table(src_dir: str, table: str, dst_dir: str, parts: int) -> list[str]:
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    n = t.num_rows
    step = max(1, -(-n // parts))
    names = []
    for i in range(0, n, step):
        name = f"{dst_dir}/{table}-{i // step:04d}.parquet"
        names.append(name)
    return [(names[k], t.slice(k * step, step)) for k in range(len(names))]


def _run_in_two_deliveries(spark, table, start, result, scale="sf0.01"):
    src = tables_dir(scale)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = S.StreamPaths(f"{work}/checkpoint", f"{work}/table")
    pieces = _split_table(src, table, inbox, 4)
    for name, part in pieces[:2]:
        pq.write_table(part, name)
    S.run_to_completion(start(spark, inbox, paths, 1))
    for name, part in pieces[2:]:
        pq.write_table(part, name)
    S.run_to_completion(start(spark, inbox, paths, 1))
    # A restart with nothing new must change nothing.
    S.run_to_completion(start(spark, inbox, paths, 1))
    return result(spark, paths.output)


def test_stream_ingest_ratings(spark):
    got = _run_in_two_deliveries(spark, "train_ratings", S.start_ingest_ratings, S.ingested_ratings)
    want = L.load(spark, tables_dir("sf0.01"), "train_ratings")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stream_ingest_reviews(spark):
    got = _run_in_two_deliveries(
        spark, "reviews", S.start_ingest_reviews, lambda s, out: s.read.parquet(out)
    )
    want = read_table(spark, tables_dir("sf0.01"), "reviews").dropDuplicates(["review_id"])
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_stream_business_review_stats(spark):
    got = _run_in_two_deliveries(
        spark,
        "reviews",
        S.start_business_review_stats,
        lambda s, out: S.changelog_table(s, out, ["business_id"], S.BUSINESS_REVIEW_STATS_SCHEMA),
    )
    from pyspark.sql import functions as F

    want = (
        read_table(spark, tables_dir("sf0.01"), "reviews")
        .dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_rated"),
            F.avg("stars").alias("mean_stars"),
            F.max("date").alias("last_review_at"),
        )
    )
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stream_checkin_totals(spark):
    got = _run_in_two_deliveries(
        spark,
        "checkins",
        S.start_checkin_totals,
        lambda s, out: S.changelog_table(s, out, ["business_id"], S.CHECKIN_TOTALS_SCHEMA),
    )
    import duckdb

    want = duckdb.sql(
        f"""SELECT business_id, count(*) AS n_rows,
                   CAST(coalesce(sum(coalesce(list_sum(map_values("time")), 0)), 0) AS BIGINT) AS checkins
            FROM read_parquet('{tables_dir("sf0.01")}/checkins.parquet') GROUP BY business_id"""
    ).fetchall()
    from conftest import normalized_rows

    assert_same_rows(spark_rows(got), normalized_rows(want))


def test_snapshots_replace_the_history(spark, scratch_dir):
    out = f"{scratch_dir}/changelog"
    schema = S.CHECKIN_TOTALS_SCHEMA
    write = S.changelog_writer(out)
    table = lambda: {tuple(r) for r in S.changelog_table(spark, out, ["business_id"], schema).collect()}
    batches = [[("a", 1, 1), ("b", 1, 5)], [("a", 2, 3)], [("c", 1, 0)]]
    for i, rows in enumerate(batches[:2]):
        write(spark.createDataFrame(rows, schema), i)
    S.write_snapshot(spark, out, ["business_id"], schema, 1)
    assert S.latest_snapshot(spark, out) == 1
    write(spark.createDataFrame(batches[2], schema), 2)
    want = {("a", 2, 3), ("b", 1, 5), ("c", 1, 0)}
    assert table() == want
    # Old batches are no longer read: their contents don't matter any more.
    write(spark.createDataFrame([("a", 9, 9)], schema), 0)
    assert table() == want
    # A snapshot that was stopped halfway has no success marker and is ignored.
    spark.createDataFrame([("x", 1, 1)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{out}_snapshots/upto=2"
    )
    assert S.latest_snapshot(spark, out) == 1 and table() == want
    S.write_snapshot(spark, out, ["business_id"], schema, 2)
    assert S.latest_snapshot(spark, out) == 2 and table() == want


def test_streams_write_snapshots(spark, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 1)
    outputs = []

    def read(s, out):
        outputs.append(out)
        return S.changelog_table(s, out, ["business_id"], S.CHECKIN_TOTALS_SCHEMA)

    got = _run_in_two_deliveries(spark, "checkins", S.start_checkin_totals, read)
    assert S.latest_snapshot(spark, outputs[0]) is not None
    assert got.agg({"n_rows": "sum"}).first()[0] == L.read_table(spark, tables_dir("sf0.01"), "checkins").count()


def _folder_table(inbox: str, table: str, halves: list[list[dict]]) -> None:
    """Write ``table`` as a folder of files whose names don't tell the table."""
    os.mkdir(f"{inbox}/{table}.parquet")
    for i, rows in enumerate(halves):
        pq.write_table(pa.Table.from_pylist(rows), f"{inbox}/{table}.parquet/part-{i}.parquet")


def test_ratings_in_a_folder_of_files(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"user_id": f"u{i}", "business_id": "b", "stars": float(i)} for i in range(1, 8)]
    _folder_table(inbox, "train_ratings", [rows[:3], rows[3:]])
    got = streams.stream_ingest_ratings(spark, inbox).collect()
    assert sorted((r.user_id, r.stars) for r in got) == [(f"u{i}", float(i)) for i in range(1, 6)]


def test_reviews_in_a_folder_of_files_are_kept_once(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made up for the test; the second file delivers r2 again.
    review = {"user_id": "u", "business_id": "b", "stars": 4.0, "text": "fine", "date": datetime(2020, 1, 1)}
    review |= dict.fromkeys(("useful", "funny", "cool"), 0)
    _folder_table(inbox, "reviews", [[review | {"review_id": x} for x in half] for half in (("r1", "r2"), ("r2", "r3"))])
    assert sorted(r.review_id for r in streams.stream_ingest_reviews(spark, inbox).collect()) == ["r1", "r2", "r3"]
    assert [r.n_reviews for r in streams.stream_business_review_stats(spark, inbox).collect()] == [3]
