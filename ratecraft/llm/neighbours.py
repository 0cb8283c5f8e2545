"""Approximate nearest neighbours by sharded neighbour graphs.

Vectors are dealt to shards by hash, and each shard gets its own graph.  The
indexes form a table; each block of queries meets each shard in a task of its
own, and the nearest of all shards are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.neighbour_graph import BATCH, beam_search, build
from ratecraft.llm.vectors import matrix, usable
from ratecraft.sources.storage import materialize, run_dir

SHARD_ROWS = 8_000
QUERY_BLOCK = 2_048
QUERY_BEAM = 384
#: Most tasks of a search; beyond it a task searches several shards, one after another.
SEARCH_TASKS = 20_000

INDEX = "shard long, start int, size int, nodes binary, vectors binary, graph binary"


def index(vectors: DataFrame, rows: int) -> DataFrame:
    """One row per shard of ``vectors`` (node, embedding), holding its vectors and graph."""
    shards = max(1, math.ceil(rows / SHARD_ROWS))

    def make(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        points = matrix(table["embedding"]).astype(np.float32)
        graph, start = build(points)
        row = {
            "shard": key[0].as_py(), "start": start, "size": points.shape[1], "nodes": table["node"].to_numpy().tobytes(),
            "vectors": points.tobytes(), "graph": graph.astype(np.int32).tobytes(),
        }
        types = {"start": pa.int32(), "size": pa.int32()}
        return pa.table({k: pa.array([v], types.get(k)) for k, v in row.items()})

    # Vectors of different lengths never share a shard.
    shard = F.pmod(F.xxhash64("node"), F.lit(shards)) * 65_536 + F.size("embedding")
    return vectors.withColumn("shard", shard).groupBy("shard").applyInArrow(make, INDEX)


def search(indexes: DataFrame, queries: DataFrame, k: int, beam: int = QUERY_BEAM) -> DataFrame:
    """The ``k`` nearest nodes that each shard has for each of ``queries`` (query_id, embedding).

    Distances are Euclidean, in double precision.
    """
    size = F.size("embedding").alias("size")
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    packed = queries.groupBy(size, F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("long").alias("part")).agg(
        F.collect_list(F.struct("query_id", "embedding")).alias("queries")
    )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                width = row["size"].as_py()
                nodes = np.frombuffer(row["nodes"].as_py(), np.int64)
                vectors = np.frombuffer(row["vectors"].as_py(), np.float32).reshape(-1, width)
                graph = np.frombuffer(row["graph"].as_py(), np.int32).reshape(len(nodes), -1)
                asked = row["queries"].values
                names, points = asked.field("query_id").to_numpy(), matrix(asked.field("embedding"))
                for start in range(0, len(names), BATCH):
                    some = points[start : start + BATCH]
                    ids, _ = beam_search(some.astype(np.float32), vectors, graph, row["start"].as_py(), beam)
                    ids = ids[:, : 2 * k]
                    exact = np.sqrt(((some[:, None] - vectors[ids].astype(np.float64)) ** 2).sum(2))
                    exact[ids < 0] = np.inf
                    best = np.lexsort((nodes[ids], exact), axis=1)[:, :k]
                    exact, ids = np.take_along_axis(exact, best, 1), np.take_along_axis(ids, best, 1)
                    found = np.isfinite(exact)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat(names[start : start + BATCH], found.sum(1)),
                        "node": nodes[ids[found]],
                        "score": exact[found],
                    })

    # The low 16 bits of a shard's number are its vectors' length.
    shards = (indexes.agg(F.max(F.shiftright("shard", 16))).first()[0] or 0) + 1
    # More tasks than pairs, as hashing puts some pairs together; a given number isn't merged again.
    tasks = min(4 * shards * blocks, SEARCH_TASKS)
    width = F.col("size").cast("long")
    asked = packed.withColumn("shard", F.explode(F.sequence(width, width + (shards - 1) * 65_536, F.lit(65_536).cast("long"))))
    held = indexes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    meet = ["shard", "part"]
    return held.repartition(tasks, *meet).join(asked.drop("size").repartition(tasks, *meet), meet).mapInArrow(look, "query_id long, node long, score double")


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``rows`` (vec_id, embedding) to each of ``queries``, itself left out.

    Equal vectors share a node, with the k + 1 smallest ids of them, as no
    query needs more.  Ties go to the smaller vec_id.  Unusable vectors
    (null, zero, null or non-finite components) take no part.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "neighbours")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    alike = rows.filter(usable(F.col("embedding"))).select("vec_id", "embedding").withColumn("n", F.row_number().over(copies))
    alike = alike.filter(F.col("n") <= k + 1).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids"))
    alike = materialize(spark, alike, f"{folder}/vectors")
    indexes = materialize(spark, index(alike.select("node", "embedding"), alike.count()), f"{folder}/index")
    asked = queries.filter(usable(F.col("embedding"))).select(F.col("vec_id").alias("query_id"), "embedding")
    found = search(indexes, asked, k + 1).join(alike.select("node", "ids"), "node")
    found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, rows.filter("vec_id % 100 = 0"))
