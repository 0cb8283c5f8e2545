"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Fingerprints within a few bits of each other also have nearly the same Hamming
distance to any third fingerprint.  So each fingerprint's distances to many
fixed references are tabulated; pairs whose distances to some reference differ
by more than the allowed bits are discarded, and the rest compared exactly.

To find the pairs without comparing all, references are used that differ in
one half-byte each: two such distances together tell the number of bits set in
that half-byte.  Two fingerprints within ``bits`` bits disagree on these
counts in at most ``bits`` half-bytes, so of ``bits + 2`` or more sections of
half-bytes they agree on all but ``bits``.  Fingerprints meet under every such
choice of sections.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.blocks import meeting_blocks
from ratecraft.llm.components import components, join_labels
from ratecraft.llm.tokens import strings
from ratecraft.sources.storage import materialize, run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
HALF_BYTES = 16
#: Bits of information in the number of bits set in a random half-byte.
HALF_BYTE_ENTROPY = 2.03
BLOCK_ROWS = 50_000
PAIRS_AT_ONCE = 1 << 21
LOWER = bytes(range(256)).lower()
REFERENCES = np.random.default_rng(7).integers(0, 1 << 64, 24, np.uint64)


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of ``text``: bits set in over half of the shingles' hashes.

    Words are separated by ASCII white space and lower-cased in A-Z only.  A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    found = text.translate(LOWER).split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    count = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, runs)), ">u8", count)
    total = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        total += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text as a signed long; null has no words."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        out = [simhash(t.as_py(), words) for t in strings(column).cast(pa.large_binary())]
        return pa.array(np.array(out, np.uint64).view(np.int64))

    return hashed(text)


def sections(rows: int, bits: int) -> list[range]:
    """Equal sections of the half-bytes; more of them, the more rows must be told apart."""
    for n in range(bits + 2, HALF_BYTES + 1):
        if rows / 2 ** (HALF_BYTE_ENTROPY * HALF_BYTES * (n - bits) / n) <= 64:
            break
    ends = [round(i * HALF_BYTES / n) for i in range(n + 1)]
    return [range(a, b) for a, b in itertools.pairwise(ends)]


def meeting_keys(value: Column, rows: int, bits: int) -> Column:
    """An array of keys; fingerprints within ``bits`` bits share at least one."""
    to_zero = F.bit_count(value)
    counts = []
    for i in range(HALF_BYTES):
        mask = 15 << 4 * i
        to_mask = F.bit_count(value.bitwiseXOR(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        counts.append(F.shiftright(to_zero - to_mask + 4, 1))
    parts = sections(rows, bits)
    chosen = itertools.combinations(range(len(parts)), len(parts) - bits)
    return F.array(*(F.xxhash64(F.lit(k), *(counts[i] for s in c for i in parts[s])) for k, c in enumerate(chosen)))


def close_groups(values: np.ndarray, blocks: np.ndarray, bits: int) -> np.ndarray:
    """Join values of the same block within ``bits`` bits; each row's group, by its first row."""
    labels = np.arange(len(values))
    table = np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)
    _, block = np.unique(blocks, return_inverse=True)
    place = block.astype(np.int64) * 128 + table[:, 0]
    order = np.argsort(place, kind="stable")
    place = place[order]
    # In this order, the partners of a row are those that follow within ``bits`` of its distance.
    partners = np.searchsorted(place, place + bits, "right") - np.arange(len(place)) - 1
    partners = np.minimum(partners, np.searchsorted(place, (place >> 7) + 1 << 7) - np.arange(len(place)) - 1)
    done = np.cumsum(partners)
    start = 0
    while start < len(place):
        base = done[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(done, base + PAIRS_AT_ONCE, "right")))
        n = partners[start:stop]
        left = np.repeat(np.arange(start, stop), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(done[start:stop] - n - base, n)
        left, right = order[left], order[right]
        for column in range(1, table.shape[1]):
            near = np.abs(table[left, column] - table[right, column]) <= bits
            left, right = left[near], right[near]
            if len(left) < 1000:
                break
        same = np.bitwise_count(values[left] ^ values[right]) <= bits
        join_labels(labels, left[same], right[same])
        start = stop
    return labels


def near_groups(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Components of distinct fingerprints linked at ``bits`` or fewer differing bits.

    ``prints`` is a written table of ``node`` and ``fingerprint``, both distinct.
    Returns ``node`` and ``component`` for every node that has a link.
    """
    rows = prints.count()
    keyed = prints.withColumn("key", F.explode(F.array_distinct(meeting_keys(F.col("fingerprint"), rows, bits))))
    met = meeting_blocks(keyed, "key", F.col("fingerprint"), BLOCK_ROWS // 2)
    tasks = max(1, math.ceil(rows * math.comb(len(sections(rows, bits)), bits) / BLOCK_ROWS))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        values = table["fingerprint"].to_numpy().view(np.uint64)
        groups = close_groups(values, table["block"].to_numpy(), bits)
        linked = nodes != nodes[groups]
        edges = np.unique(np.stack([nodes[linked], nodes[groups][linked]]), axis=1)
        return pa.table({"a": edges[0], "b": edges[1]})

    met = met.select("node", "fingerprint", "block", F.pmod("block", F.lit(tasks)).alias("task"))
    return components(met.groupBy("task").applyInArrow(link, "a long, b long"))


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Exact copies are folded into one fingerprint before any pair is sought.
    ``component_id`` is the smallest doc_id reachable over links, itself included.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    marked = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint"))
    marked = materialize(spark, marked, f"{folder}/documents")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    prints = materialize(spark, prints, f"{folder}/fingerprints")
    groups = near_groups(prints.filter("node is not null"), bits)
    named = prints.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of every group of near copies: that with the smallest doc_id.

    A null doc_id comes after all others.  Rows that share a doc_id but not
    their text are different documents; rows that share both are one.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "one_of_each")
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", row.alias("row"))
    marked = docs.select(fingerprint(F.col("text")).alias("node"), first.alias("first"))
    prints = marked.groupBy("node").agg(F.min("first").alias("first")).withColumn("fingerprint", F.col("node"))
    prints = materialize(spark, prints, f"{folder}/fingerprints")
    groups = prints.join(near_groups(prints.select("node", "fingerprint")), "node", "left")
    kept = groups.groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first")).select("first.row")
    whole = docs.select(F.struct("*").alias("whole"), row.alias("row"))
    return whole.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("whole.*")
