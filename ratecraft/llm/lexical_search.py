"""Exact ranked search by words, with ball trees over sparse document vectors.

A document's vector has a coordinate for each search term: the term's weight times
its saturated frequency, so a score is the inner product with the term counts of a
query.  Documents are held in ball trees.  A ball's centre and radius bound the
scores of all documents inside: the search opens the best ball first and stops at
the first that can't reach the results so far.  Scores are whole numbers,
computed exactly at the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.tokens import raw, slices, strings
from ratecraft.sources.storage import materialize, run_dir

#: Text of the queries that are searched together; each block reads all documents once.
BLOCK_BYTES = 256 << 10
#: Documents in a leaf and, at most, in a tree; cells of all centres of a tree.
LEAF = 32
TREE = 1 << 14
CELLS = 1 << 24
#: Terms are dealt to bands by weight, and a ball has a radius in each.
BANDS = 16
NO_ID = np.iinfo(np.int64).max

#: Bytes of terms, A-Z in lower case; every other byte is a space.
LETTERS = np.array(
    [ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], np.uint8
)


def terms(texts: pa.Array) -> pa.Array:
    """The terms of each text: runs of ASCII letters, digits and all characters beyond ASCII."""
    text, begins, lengths = raw(texts)
    start = int(begins[0]) if len(begins) else 0
    plain = LETTERS[text[start : start + int(lengths.sum())]]
    bounds = np.append(0, np.cumsum(lengths)).astype(np.int64)
    cut = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(plain))
    return pc.ascii_split_whitespace(cut)  # with empty strings at the ends of a text


@dataclass
class Query:
    """Which terms a query has, by their place in the vocabulary, how often, and its best documents so far."""

    number: int
    item: int | None
    terms: np.ndarray
    counts: np.ndarray
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    names: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def offer(self, scores: np.ndarray, names: np.ndarray, k: int) -> None:
        kept = scores > 0
        scores, names = np.append(self.scores, scores[kept]), np.append(self.names, names[kept])
        best = np.lexsort((names, -scores))[:k]
        self.scores, self.names = scores[best], names[best]


class BallTree:
    """Documents with sparse vectors, halved again and again into balls.

    Documents are rows ``begins[i]`` to ``begins[i + 1]`` of ``terms`` and ``values``;
    each has at least one.  Node i has the children 2i + 1 and 2i + 2.
    """

    def __init__(self, names: np.ndarray, begins: np.ndarray, terms: np.ndarray, values: np.ndarray, bands: np.ndarray):
        sizes, n = np.diff(begins), len(names)
        depth = max(0, math.ceil(math.log2(n / LEAF)))
        self.inner = (1 << depth) - 1
        rows = np.arange(n)
        sections = [rows]
        for _ in range(depth):
            sections = [half for rows in sections for half in self._halves(rows, begins, sizes, terms, values, len(bands))]
        order = np.concatenate(sections)
        at = np.repeat(begins[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(len(terms))
        self.names, self.terms, self.values = names[order], terms[at], values[at]
        self.begins = np.append(0, np.cumsum(sizes[order]))
        self.leaves = np.append(0, np.cumsum([len(s) for s in sections]))
        self._measure(np.repeat(np.arange(n), sizes[order]), bands, depth)

    @staticmethod
    def _halves(rows, begins, sizes, terms, values, width) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` by which of two documents far apart they resemble more, in equal numbers."""
        n = sizes[rows]
        at = np.repeat(begins[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        mine, own, starts = terms[at], values[at].astype(np.float64), np.cumsum(n) - n

        def likeness(row: int) -> np.ndarray:
            one = np.zeros(width)
            span = slice(begins[rows[row]], begins[rows[row] + 1])
            one[terms[span]] = values[span]
            return np.add.reduceat(one[mine] * own, starts) / max(np.linalg.norm(one), 1)

        left = likeness(int(np.argmax(np.add.reduceat(own * own, starts))))
        order = np.argsort(likeness(int(left.argmin())) - left, kind="stable")
        return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]

    def _measure(self, doc: np.ndarray, bands: np.ndarray, depth: int) -> None:
        """Centres (by term and node) and radii (by band and node) of all balls."""
        n_nodes, values = 2 * self.inner + 1, self.values.astype(np.float64)
        self.centres = np.zeros((len(bands), n_nodes), np.float32)
        self.radii = np.zeros((BANDS, n_nodes))
        squares = np.bincount(doc * BANDS + bands[self.terms], values**2, len(self.names) * BANDS)
        for level in range(depth + 1):
            first, count = (1 << level) - 1, 1 << level
            bounds = self.leaves[:: 1 << (depth - level)]
            node = np.repeat(np.arange(count), np.diff(bounds))
            cell = self.terms * count + node[doc]
            sums = np.bincount(cell, values, len(bands) * count).reshape(-1, count)
            centres = (sums / np.diff(bounds)).astype(np.float32)
            self.centres[:, first : first + count] = centres
            length = np.zeros((BANDS, count))
            np.add.at(length, bands, centres.astype(np.float64) ** 2)
            shared = np.bincount(
                doc * BANDS + bands[self.terms], values * centres.ravel()[cell], len(self.names) * BANDS
            )
            sizes = squares.reshape(-1, BANDS) + length.T[node]
            # Rounding errs by far less than this share of the sizes involved.
            far = np.maximum(sizes - 2 * shared.reshape(-1, BANDS), 0) + 1e-12 * sizes
            self.radii[:, first : first + count] = np.sqrt(np.maximum.reduceat(far, bounds[:-1])).T

    def search(self, query: Query, weights: np.ndarray, bands: np.ndarray, k: int) -> None:
        """Offer ``query`` every document that may be among its best ``k``; ``weights`` has its counts by term."""
        spread = np.sqrt(np.bincount(bands[query.terms], query.counts.astype(np.float64) ** 2, BANDS))
        highest = query.counts @ self.centres[query.terms].astype(np.float64) + spread @ self.radii
        highest = (highest * (1 + 1e-9) + 1).tolist()
        balls = [(-highest[0], 0)]
        while balls:
            bound, node = heapq.heappop(balls)
            if len(query.scores) == k and -bound < query.scores[-1]:
                return
            if node < self.inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(balls, (-highest[child], child))
                continue
            first, last = self.leaves[node - self.inner], self.leaves[node - self.inner + 1]
            start, stop = self.begins[first], self.begins[last]
            scores = np.add.reduceat(
                weights[self.terms[start:stop]] * self.values[start:stop], self.begins[first:last] - start
            )
            if len(query.scores) < k or scores.max() >= query.scores[-1]:
                query.offer(scores, self.names[first:last], k)


VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each document's number of terms, and those of ``vocabulary`` in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in slices(strings(batch.column("text"))):
                words = terms(part)
                ends = words.offsets.to_numpy() - words.offsets[0].as_py()
                flat = words.flatten()
                met = np.append(0, np.cumsum(raw(flat)[2] > 0))[ends]
                place = pc.fill_null(pc.index_in(flat, vocabulary), -1).to_numpy()
                known = np.flatnonzero(place >= 0)
                doc = np.searchsorted(ends, known, "right") - 1
                keys, n = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                doc, place = np.divmod(keys, max(1, len(vocabulary)))
                bounds = np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (place, n)]
                names = batch.column("doc_id").slice(row, len(part))
                row += len(part)
                yield pa.RecordBatch.from_arrays([names, pa.array(np.diff(met)), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, VECTORS)


def search_block(docs: DataFrame, items: list[tuple[int | None, str]], k: int, folder: str) -> DataFrame:
    """The best documents of ``items`` (id and text), ranked within each task only."""
    spark = docs.sparkSession
    words = [Counter(w for w in found if w) for found in terms(pa.array([t for _, t in items], pa.large_string())).to_pylist()]
    vocabulary = pa.array(sorted(set().union(*words)), pa.large_string())
    place = {w: i for i, w in enumerate(vocabulary.to_pylist())}
    vectors = materialize(spark, term_counts(docs, vocabulary), folder)
    n_docs, n_terms = vectors.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(place), np.int64)
    # At most one row for each term of this block's queries.
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in holding], np.int64)
    bands = np.empty(len(weight), np.int64)
    bands[np.argsort(weight, kind="stable")] = np.arange(len(weight)) * BANDS // max(1, len(weight))
    queries = [
        (i, name, np.array([place[w] for w in found], np.int64), np.array([*found.values()], np.int64))
        for i, ((name, _), found) in enumerate(zip(items, words))
        if found
    ]
    tree_size = max(LEAF, min(TREE, CELLS // max(1, len(weight)) * LEAF // 2))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Query(*q) for q in queries]
        counts = np.zeros(len(weight), np.int64)
        for table in gathered(batches, tree_size):
            names, length, held = (table[c].to_numpy() for c in ("doc_id", "n", "size"))
            place = table["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            often = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            m = np.repeat(100 - 75 + 75 * length * n_docs // n_terms, held)
            values = weight[place] * (1_000_000_000 * often // (1000 * often + 8 * m))
            tree = BallTree(names, np.append(0, np.cumsum(held)), place, values, bands)
            for query in found:
                counts[query.terms] = query.counts
                tree.search(query, counts, bands, k)
                counts[query.terms] = 0
        for query in found:
            size = len(query.scores)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([query.number] * size, pa.int64()),
                    pa.array([query.item] * size, pa.int64()),
                    pa.array(query.names),
                    pa.array(query.scores),
                ],
                ["number", "item_id", "doc_id", "score"],
            )

    held = vectors.withColumn("size", F.size("terms").cast("long")).filter("size > 0")
    return held.withColumn("doc_id", F.coalesce("doc_id", F.lit(int(NO_ID)))).mapInArrow(
        search, "number long, item_id long, doc_id long, score long"
    )


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """``batches`` joined and cut into tables of at most ``rows`` rows."""
    kept, n = [], 0
    for batch in batches:
        while n + len(batch) >= rows:
            yield pa.Table.from_batches([*kept, batch.slice(0, rows - n)])
            batch, kept, n = batch.slice(rows - n), [], 0
        kept, n = [*kept, batch], n + len(batch)
    if n:
        yield pa.Table.from_batches(kept)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Only scores above 0
    count; equal ones go by doc_id, a null id last.  A null text has no terms.
    Items are searched in blocks of bounded text, each against all documents.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lexical_search")
    items = items.filter("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1) // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        rows = [tuple(r) for r in items.filter(block == i).collect()]
        best = materialize(spark, search_block(docs, rows, k, f"{folder}/vectors{i}"), f"{folder}/best{i}")
        best = best.withColumn("block", F.lit(i))
        found = best if found is None else found.union(best)
    order = Window.partitionBy("block", "number").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
    )


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, items)
