"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.storage import materialize, run_dir


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair (a[i], b[i]) in place.

    ``labels`` names each item's group by its smallest item, before and after.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node``, ``component``.

    ``edges`` has long columns ``a`` and ``b``, in any order, repeats allowed.
    The component is its smallest node.  Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, until
    all hang on their component's root; a hub's edges are joined, never
    gathered in one row or task.  Rounds are written tables, so a lost
    executor costs one round.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.select(high, low).filter("a > b").distinct()
    before, turn = None, 0
    while True:
        edges = materialize(spark, edges, f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, turn = state, turn + 1
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least).filter("a > b").distinct()
