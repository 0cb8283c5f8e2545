"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c.  After a random rotation the coordinates are cut into blocks; in at
least one of them the pair is within that block's share of the distance.  Each
block is joined on its own: vectors are ranged into slabs by the block's first
coordinate, and only slabs closer than the share allows meet.  Pairs found in
any block are verified on the original vectors, and counted in the first block
that finds them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.components import components, join_labels
from ratecraft.llm.vectors import distinct_vectors, matrix
from ratecraft.sources.storage import materialize, run_dir

LEAST_COSINE = 0.9
BLOCKS = 4
SLAB_ROWS = 16_000
TILE = 2048
#: Above this share of candidates in a tile, all its cosines are computed at once.
DENSE = 0.01
#: More than the rounding error of distances computed for a whole tile at once.
SLACK = 1e-5


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def count_links(
    a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, block: int, blocks: int, least: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Links that ``block`` is the first to find between the rows of ``a`` and ``b``.

    Returns the links of each row of both, copies counted, and each row's
    group among them all.  ``same``: a and b are the same rows.
    """
    links = np.zeros(len(a) + len(b), np.int64)
    labels = np.arange(len(a) + len(b))
    turn = rotation(a.shape[1])
    cuts = np.array_split(np.arange(a.shape[1]), blocks)
    turned = [(x @ turn).astype(np.float32) for x in (a, b)]
    allowed = [(2 - 2 * least) * len(c) / a.shape[1] + 1e-5 for c in cuts]

    def apart(block: int, i: slice | np.ndarray, j: slice | np.ndarray, pairs: bool) -> np.ndarray:
        x, y = (t[k][:, cuts[block]] for t, k in zip(turned, (i, j)))
        if pairs:
            return ((x - y) ** 2).sum(1)
        return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * (x @ y.T)

    for i in range(0, len(a), TILE):
        for j in range(i if same else 0, len(b), TILE):
            near = apart(block, slice(i, i + TILE), slice(j, j + TILE), False) <= allowed[block] + SLACK
            if same and i == j:
                near = np.triu(near, 1)
            left, right = np.nonzero(near)
            if len(left) > DENSE * near.size:
                alike = a[i : i + TILE] @ b[j : j + TILE].T >= least
                keep = alike[left, right]
            else:
                keep = np.einsum("ij,ij->i", a[i + left], b[j + right]) >= least
            left, right = i + left[keep], j + right[keep]
            # One formula decides for every block, so each link counts in exactly one.
            for other in range(block + 1):
                for start in range(0, len(left), 1 << 18) if len(left) else ():
                    part = slice(start, start + (1 << 18))
                    found = apart(other, left[part], right[part], True) <= allowed[other]
                    left[part][found == (other < block)] = -1
                right, left = right[left >= 0], left[left >= 0]
            np.add.at(links, left, copies_b[right])
            np.add.at(links, len(a) + right, copies_a[left])
            join_labels(labels, left, len(a) + right)
    return links, labels


def near_duplicate_vectors(rows: DataFrame, least: float = LEAST_COSINE, blocks: int = BLOCKS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``rows`` (vec_id, embedding).

    Equal vectors are folded into one before the join and count as linked.
    Vectors that are null, zero or hold null or non-finite components, and
    vectors of different lengths, link with nothing.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "vector_dedup")
    distinct = materialize(spark, distinct_vectors(rows), f"{folder}/distinct")
    slabs = max(1, math.ceil(distinct.count() / SLAB_ROWS))
    sizes = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()] or [1]
    first = {s: rotation(s)[:, [c[0] for c in np.array_split(np.arange(s), blocks) if len(c)]] for s in sizes}

    @F.arrow_udf("array<double>")
    def coordinates(column: pa.Array) -> pa.Array:
        unit = [x / np.linalg.norm(x) for x in (np.asarray(v.as_py(), np.float64) for v in column)]
        return pa.array([(x @ first[len(x)]).tolist() for x in unit], pa.list_(pa.float64()))

    placed = materialize(spark, distinct.withColumn("at", coordinates("embedding")), f"{folder}/placed")
    met = None
    for block in range(blocks):
        at = F.get("at", F.lit(block))
        ends = placed.agg(F.percentile_approx(at, [i / slabs for i in range(1, slabs)], 10_000)).first()[0] if slabs > 1 else []
        ends = np.unique([-2.0, *(ends or []), 2.0])
        # Blocks differ by at most one coordinate; the widest has the largest share.
        reach = math.sqrt((2 - 2 * least) * max(math.ceil(s / blocks) / s for s in sizes)) + 1e-3
        # The slabs within reach of a slab lie side by side: one row each tells the first and the last.
        begins, stops = ends[:-1], ends[1:]
        first_near = np.minimum(np.searchsorted(stops, begins - reach), np.arange(len(begins)))
        last_near = np.maximum(np.searchsorted(begins, stops + reach, "right") - 1, np.arange(len(begins)))
        near = spark.createDataFrame(pa.table({"slab": np.arange(len(begins)), "first": first_near, "last": last_near}))
        own = placed.withColumn("at", at).filter("at is not null")
        if len(begins) > 1:
            splits = [-math.inf, *ends[1:-1].tolist(), math.inf]
            own = Bucketizer(splits=splits, inputCol="at", outputCol="slab").transform(own)
            own = own.withColumn("slab", F.col("slab").cast("long"))
        else:
            own = own.withColumn("slab", F.lit(0).cast("long"))
        own = own.join(near, "slab").withColumn("other", F.explode(F.sequence("first", "last")))
        own = own.select(
            F.lit(block).alias("block"), F.least("slab", "other").alias("low"), F.greatest("slab", "other").alias("high"),
            F.size("embedding").alias("size"), (F.col("slab") > F.col("other")).alias("is_high"), "node", "copies", "embedding",
        )
        met = own if met is None else met.union(own)

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, low, high, _ = (k.as_py() for k in key)
        table = table.sort_by([("is_high", "ascending"), ("node", "ascending")])
        vectors, nodes, copies = matrix(table["embedding"]), table["node"].to_numpy(), table["copies"].to_numpy()
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        cut = len(table) if low == high else int((~table["is_high"].to_numpy()).sum())
        a, b = slice(0, cut), slice(0, cut) if low == high else slice(cut, None)
        links, labels = count_links(vectors[a], vectors[b], copies[a], copies[b], block, blocks, least, low == high)
        both = np.concatenate([nodes[a], nodes[b]])
        some = (links > 0) | (labels != np.arange(len(labels)))
        return pa.table({"node": both[some], "links": links[some], "root": both[labels][some]})

    found = met.groupBy("block", "low", "high", "size").applyInArrow(link, "node long, links long, root long")
    found = materialize(spark, found, f"{folder}/links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return (
        rows.select("vec_id", "embedding")
        .join(known, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies, its group, and whether it stays."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
