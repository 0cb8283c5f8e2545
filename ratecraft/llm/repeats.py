"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is assigned to its anchor: the section of
``GRAM`` bytes within it that has the smallest hash.  Copies of a string have
copies of its anchor at the same place, so only strings with equal anchors
need comparing.  The strings that share one anchor occurrence lie side by side
and form a stretch of text.

Stretches that occur several times as a whole are repeats throughout; they are
folded into one with a count.  Where an anchor has different stretches, these
are suffix-sorted in shards: neighbours with a common prefix of ``length``
bytes are repeats, and the sorted shards are merged by binary search.

An anchor with more different stretches than one task can sort, as a passage
in a large share of all documents has, is worked on by all tasks instead: its
strings are dealt by their hashes, and those found in two stretches are repeats.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.suffix_array import common_prefixes, suffix_array
from ratecraft.llm.tokens import give_back, raw, slices
from ratecraft.sources.storage import materialize, run_dir

LENGTH = 400
GRAM = 160
SLICE_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
#: Stretches that one task sorts, and the most of one anchor that are sorted at all.
TASK_ROWS = 5_000

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
PLACE = np.uint64((1 << 26) - 1)

STRETCHES = "doc_id long, begin long, strings long, anchor long, content long"


@functools.lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class RollingHash:
    """Hashes of any stretches of ``text`` in constant time each."""

    def __init__(self, text: np.ndarray):
        room = 1 << max(20, int(len(text)).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(LETTERS[text] * powers(BASE, room)[: len(text)], out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), room)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[begin]) * self.back[begin]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)


def stretches(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple:
    """First string, number of strings, anchor hash and content hash of every stretch.

    ``begins`` and ``sizes`` tell where each document lies in ``text``.
    """
    span = length - gram + 1
    hashed = RollingHash(text)
    n = max(0, len(text) - gram + 1)
    at = np.arange(n)
    keys = hashed(at, at + gram) & ~PLACE | at.astype(np.uint64)
    keys = np.concatenate([keys, np.full(-n % span + span, ~np.uint64(0))]).reshape(-1, span)
    up = np.minimum.accumulate(keys, axis=1).ravel()
    down = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(down[: len(up) - span + 1], up[span - 1 :]) & PLACE
    strings = np.maximum(sizes - length + 1, 0)
    first = np.repeat(begins - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    anchor = smallest[first].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(first) != 1)])[: len(first)])
    count = np.diff(np.append(new, len(first)))
    begin, anchor = first[new], anchor[new]
    return begin, count, hashed(anchor, anchor + gram), hashed(begin, begin + count + length - 1)


def sections(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, length: int) -> Iterator[tuple]:
    """A very long text in sections that overlap by less than one string; others as they are."""
    if len(sizes) == 1 and sizes[0] > 4 * SLICE_BYTES:
        for start in range(0, int(sizes[0]) - length + 1, SLICE_BYTES):
            stop = min(int(sizes[0]), start + SLICE_BYTES + length - 1)
            yield start, text[begins[0] + start : begins[0] + stop], np.zeros(1, np.int64), np.array([stop - start])
    elif len(sizes):
        end = int(begins[-1] + sizes[-1])
        yield 0, text[begins[0] : end], begins - begins[0], sizes


def all_stretches(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The stretches of every document's UTF-8 bytes (columns STRETCHES)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, row = batch.column("doc_id"), 0
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            for part in slices(texts, SLICE_BYTES):
                ids = names.slice(row, len(part)).to_numpy(zero_copy_only=False)
                row += len(part)
                for shift, text, begins, sizes in sections(*raw(part), length):
                    begin, count, anchor, content = stretches(text, begins, sizes, length, gram)
                    owner = np.searchsorted(begins, begin, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(x)
                            for x in (ids[owner], begin - begins[owner] + shift, count, anchor.view(np.int64), content.view(np.int64))
                        ],
                        [c.split()[0] for c in STRETCHES.split(", ")],
                    )
        give_back()

    return docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(cut, STRETCHES)


def repeated_strings(texts: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings also start elsewhere in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    shard = np.cumsum(sizes) // SHARD_BYTES
    found, keys = [], []
    for s in np.unique(shard):
        own = np.flatnonzero(shard == s)
        text = np.concatenate([texts[i] for i in own])
        ends = np.cumsum(sizes[own])
        is_string = np.ones(len(text), bool)
        for back in range(1, length):
            is_string[ends - back] = False
        order = suffix_array(text, length)
        shared = common_prefixes(text, order, length)
        group = np.cumsum(shared[order] < length)
        in_order = is_string[order]
        members = np.bincount(group[in_order], minlength=len(text) + 1)
        repeated = np.zeros(len(text), bool)
        repeated[order[in_order]] = members[group[in_order]] > 1
        starts = np.flatnonzero(is_string)
        found.append((own, ends, starts, repeated))
        keys.append(RollingHash(text)(starts, starts + length))
    ordered = [np.sort(k) for k in keys]
    out: list[np.ndarray] = [None] * len(texts)
    for s, (own, ends, starts, repeated) in enumerate(found):
        for other, there in enumerate(ordered):
            if other != s:
                at = np.minimum(np.searchsorted(there, keys[s]), len(there) - 1)
                repeated[starts[there[at] == keys[s]]] = True
        for i, end in zip(own, ends):
            out[i] = repeated[end - sizes[i] : end - length + 1]
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def shared_strings(stretches: DataFrame, length: int) -> DataFrame:
    """Runs of strings (``first``, ``last``) that occur in another stretch of the same anchor too.

    ``stretches`` has ``anchor``, ``content``, ``copies`` and ``text``; only
    those with one copy are reported.  The work grows with the number of
    strings, and no task holds an anchor's stretches together.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in slices(batch.column("text").cast(pa.large_binary()), SLICE_BYTES):
                text, begins, sizes = raw(part)
                shift, end = begins[0], begins[-1] + sizes[-1]
                strings = np.maximum(sizes - length + 1, 0)
                owner = np.repeat(np.arange(len(part)), strings)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
                start = begins[owner] - shift + at
                keys = RollingHash(text[shift:end])(start, start + length)
                own = batch.slice(row, len(part)).select(["anchor", "content", "copies"]).take(pa.array(owner))
                row += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(at), pa.array(keys.view(np.int64))], ["anchor", "content", "copies", "at", "key"]
                )

    @F.arrow_udf("array<struct<first: long, last: long>>")
    def joined(places: pa.Array) -> pa.Array:
        found = [runs(np.bincount(p) > 0) for p in places.to_pylist()]
        pairs = [[{"first": x, "last": y} for x, y in zip(a.tolist(), b.tolist())] for a, b in found]
        return pa.array(pairs, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    spelt = stretches.mapInArrow(spell, "anchor long, content long, copies long, at long, key long")
    # Equal strings of one anchor never lie in the same stretch.
    several = spelt.groupBy("anchor", "key").agg(F.min("content").alias("a"), F.max("content").alias("b"))
    found = spelt.filter("copies = 1").join(several.filter("a != b").select("anchor", "key"), ["anchor", "key"])
    places = found.groupBy("anchor", "content").agg(F.collect_list("at").alias("places"))
    return places.select("anchor", "content", F.inline(joined("places")))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``stop``) covered by strings that occur elsewhere too."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    placed = materialize(spark, all_stretches(docs, length, gram), f"{folder}/stretches")
    distinct = placed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "begin", "strings")).alias("one")
    )
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", F.lit(True).alias("several"))
    # Most stretches are alone; the others are written, so that copies are counted once.
    met = distinct.join(several, "anchor", "left").filter("several or copies > 1")
    met = materialize(spark, met.select("anchor", "content", "copies", "one.*", "several"), f"{folder}/met")
    mixed = met.filter("several")
    text = F.substring(F.col("text").cast("binary"), F.col("begin").cast("int") + 1, F.col("strings").cast("int") + length - 1)
    tasks = max(1, math.ceil(mixed.count() / TASK_ROWS))
    hot = mixed.groupBy("anchor").count().filter(F.col("count") > TASK_ROWS).select("anchor")
    hot = materialize(spark, hot, f"{folder}/hot")

    def fetched(chosen: DataFrame) -> DataFrame:
        return chosen.join(docs.select("doc_id", "text"), "doc_id").select("anchor", "content", "copies", text.alias("text"))

    def sort(table: pa.Table) -> pa.Table:
        table = table.group_by(["anchor", "content"], use_threads=False).aggregate([("text", "first"), ("copies", "first")])
        texts = [np.frombuffer(t, np.uint8) for t in table["text_first"].to_pylist()]
        out = []
        for i, flags in enumerate(repeated_strings(texts, length)):
            if table["copies_first"][i].as_py() == 1:
                a, b = runs(flags)
                out.append((np.full(len(a), i), a, b))
        row, a, b = (np.concatenate(x) for x in zip(*out)) if out else [np.empty(0, np.int64)] * 3
        part = table.select(["anchor", "content"]).take(pa.array(row))
        del texts
        give_back()
        return part.append_column("first", pa.array(a)).append_column("last", pa.array(b))

    dealt = fetched(mixed.join(hot, "anchor", "left_anti")).withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    partly = dealt.groupBy("task").applyInArrow(sort, "anchor long, content long, first long, last long")
    if not hot.isEmpty():
        partly = partly.union(shared_strings(fetched(mixed.join(hot, "anchor", "left_semi")), length))
    wholly = met.filter("copies > 1").select("anchor", "content", F.lit(0).cast("long"), "strings")
    return placed.join(wholly.union(partly).toDF("anchor", "content", "first", "last"), ["anchor", "content"]).select(
        "doc_id", (F.col("begin") + F.col("first")).alias("start"), (F.col("begin") + F.col("last") + length - 1).alias("stop")
    )


def without_ranges(docs: DataFrame, ranges: DataFrame, columns: str, use) -> DataFrame:
    """Apply ``use(kept bytes, removed, runs)`` to each text of ``docs`` less its ``ranges``.

    Adds the struct ``cut`` with the fields of ``columns``.  Null counts as the empty text.
    """
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    @F.arrow_udf(columns)
    def cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        out = []
        for text, a, b in zip(texts, starts, stops):
            text = (text.as_py() or "").encode()
            n_removed = n_runs = 0
            if a.is_valid:
                a, b = np.sort(a.values.to_numpy()), np.sort(b.values.to_numpy())
                apart = np.flatnonzero(a[1:] > b[:-1])
                a, b = a[np.append(0, apart + 1)], b[np.append(apart, len(b) - 1)]
                n_removed, n_runs = int((b - a).sum()), len(a)
                text = b"".join(text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
            out.append(use(text, n_removed, n_runs))
        return pa.array(out, cut_type)

    cut_type = pa.struct([(n, {"long": pa.int64(), "string": pa.string()}[t]) for n, t in (c.split() for c in columns.split(", "))])
    return docs.join(by_doc, "doc_id", "left").withColumn("cut", cut("text", "starts", "stops")).drop("starts", "stops")


def _digest(kept: bytes, n_removed: int, n_runs: int) -> dict:
    return {
        "n_bytes": len(kept) + n_removed,
        "n_removed": n_removed,
        "n_spans": n_runs,
        "kept_sha256": hashlib.sha256(kept).hexdigest(),
    }


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the checksum of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return without_ranges(docs, repeated_ranges(docs), columns, _digest).select("doc_id", "cut.*")


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes cut out of ``text``; other columns as they were.

    A cut inside a character leaves U+FFFD.  Documents are told apart by doc_id
    and text, so null and repeated ids do no harm.
    """
    use = lambda kept, n_removed, n_runs: {"kept": kept.decode("utf-8", "replace")}
    name = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("doc_id")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    named = docs.select(others.alias("others"), name, "text")
    cut = without_ranges(named, repeated_ranges(named, length, gram), "kept string", use)
    text = F.when(F.col("text").isNotNull(), F.col("cut.kept")).alias("text")
    return cut.select(*[text if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])
