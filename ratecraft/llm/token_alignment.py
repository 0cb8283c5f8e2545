"""Aligning the tokens of two tokenizers over the same bytes.

Byte offsets where tokens of both end cut a text into groups.  A byte range of a
text gives a fragment: an open prefix, closed groups and an open suffix.  Two
neighbouring fragments compose into one, the suffix and the prefix between them
becoming a group or part of one, and it doesn't matter which are composed first.
So very long texts are cut into ranges that different tasks tokenize, and their
fragments are composed as a tree.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from ratecraft.llm.merges import byte_letters
from ratecraft.llm.tokens import slices, strings
from ratecraft.sources.storage import materialize, run_dir

#: Texts of more bytes are cut into ranges of as many characters.
RANGE = 1 << 16
#: Text that one task tokenizes, of those that are cut, and fragments composed at once.
TASK_BYTES = 8 << 20
FAN_IN = 32
#: Text that is tokenized, and tokens that are summed up, at once.
SLICE_BYTES = 1 << 20
SLICE_TOKENS = 1 << 19
#: The most usual id pairs, whose counts are sent to all tasks; all others are joined by a shuffle.
USUAL_PAIRS = 1 << 19
#: Both tokenizers begin anew at a single space between two other characters.
BREAK = re.compile(r"\S (?=\S)")

#: How byte-level BPE splits a text into words.  A fast encoder splits by it too, but
#: runs out of stack on long white space, which is left to the tokenizer's own library.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MUCH_SPACE = re.compile(r"\s{1000}")

FRAGMENT = "whole boolean, a array<int>, b array<int>, a_ends array<int>, b_ends array<int>"


@dataclass
class Fragment:
    """Token ids in a byte range, and how many come before each end that both share.

    What lies before the first shared end is the open prefix, what lies after the
    last one the open suffix.  ``whole`` is false if the ids don't spell the text.
    """

    whole: bool
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def __add__(self, after: Fragment) -> Fragment:
        if not (self.whole and after.whole):
            return NOTHING
        return Fragment(
            True,
            np.concatenate([self.a, after.a]),
            np.concatenate([self.b, after.b]),
            np.concatenate([self.a_ends, after.a_ends + len(self.a)]),
            np.concatenate([self.b_ends, after.b_ends + len(self.b)]),
        )


NOTHING = Fragment(False, *[np.empty(0, np.int32)] * 4)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *parts]).astype(np.int32))


def columns(fragments: list[Fragment]) -> dict[str, pa.Array]:
    """Fragments as Arrow columns."""
    out = {f.name: [getattr(x, f.name) for x in fragments] for f in fields(Fragment)}
    return {n: pa.array(v, pa.bool_()) if n == "whole" else lists(v) for n, v in out.items()}


class TokenPair:
    """A byte-level BPE tokenizer, A, and a sentencepiece one, B, over the same bytes."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as f:
            spec = f.read()
        self.a = Tokenizer.from_str(spec)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_file)
        byte = {letter: b for b, letter in byte_letters().items()}
        model = json.loads(spec)["model"]
        vocab = model["vocab"]
        merges = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merges != sorted(merges):
            raise ValueError("the ids of this vocabulary don't follow its merges")
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, token))
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        ranks = {self.a_bytes[i]: i for token, i in vocab.items() if token not in special}
        self.fast = Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.a_sizes = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64)

    def a_ids(self, text: str) -> list[int]:
        if MUCH_SPACE.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def fragments(self, texts: list[str], ranges: list[tuple[int, int]] | None = None) -> list[Fragment]:
        """The fragment of each text, or of the given byte range of it.

        Texts begin with a space, which B adds itself.  An empty text has no tokens.
        """
        a = map(self.a_ids, texts)
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        out = []
        for i, (text, x, y) in enumerate(zip(texts, a, b)):
            raw = text.encode()
            spelt = b"".join(map(self.a_bytes.__getitem__, x)), b"".join(map(self.b_bytes.__getitem__, y))
            if spelt != (raw, raw):
                out.append(NOTHING)
                continue
            x, y = np.array(x, np.int32), np.array(y, np.int32)
            x_ends, y_ends = np.cumsum(self.a_sizes[x]), np.cumsum(self.b_sizes[y])
            ends = np.zeros((2, len(raw) + 1), bool)
            ends[0, x_ends] = ends[1, y_ends] = True
            shared = ends[0] & ends[1]
            first, last = ranges[i] if ranges else (0, len(raw))
            x_own, y_own = (slice(*np.searchsorted(e, [first, last], "right")) for e in (x_ends, y_ends))
            out.append(
                Fragment(
                    True,
                    x[x_own],
                    y[y_own],
                    np.flatnonzero(shared[x_ends[x_own]]) + 1,
                    np.flatnonzero(shared[y_ends[y_own]]) + 1,
                )
            )
        return out


@functools.lru_cache(maxsize=1)
def token_pair(a_file: str, b_file: str) -> TokenPair:
    """One per Python worker."""
    return TokenPair(a_file, b_file)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of ``size`` characters that cover ``text``, each as bytes of a surrounding part.

    The part reaches to the nearest breaks on both sides, so its tokens are those
    of the whole text.
    """
    for start in range(0, len(text), size):
        stop, width, begin = min(len(text), start + size), 256, 0
        while start:
            breaks = [m.start() + 1 for m in BREAK.finditer(text, max(0, start - width), start + 1)]
            if breaks or width >= start:
                begin = breaks[-1] if breaks else 0
                break
            width *= 4
        after = BREAK.search(text, stop - 1)
        end = after.start() + 1 if after and stop < len(text) else len(text)
        before = len(text[begin:start].encode())
        yield text[begin:end], before, before + len(text[start:stop].encode())


Batches = Iterator[pa.RecordBatch]


def aligned(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    size: int = RANGE,
    finish: Callable[[Batches], Batches] = iter,
    schema: str = f"doc_id long, {FRAGMENT}",
) -> DataFrame:
    """Each row's doc_id, its ids by A (of a space and the text) and B, and where its groups end.

    Group i has the A ids from ``a_ends[i - 1]`` up to ``a_ends[i]``, likewise B's.
    Special strings are plain text.  A text that is null, empty or not spelt
    exactly by the tokens has none.  Null and repeated ids are kept, each row by
    itself.  The tokenizer files must be readable on every executor.  ``finish``
    turns batches of these rows into rows of ``schema`` in the tasks that made them.
    """

    def whole(batches: Batches) -> Batches:
        pair = token_pair(a_file, b_file)
        for batch in batches:
            row = 0
            for part in slices(strings(batch.column("text")), SLICE_BYTES):
                found = pair.fragments([f" {t}" if t else "" for t in part.to_pylist()])
                names = batch.column("doc_id").slice(row, len(part))
                row += len(part)
                yield pa.RecordBatch.from_pydict({"doc_id": names} | columns(found))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for row, name, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                for i, (part, first, last) in enumerate(byte_ranges(f" {text.as_py()}", size)):
                    found = {"row": row, "doc_id": name, "part": i, "text": part, "first": first, "last": last}
                    yield pa.RecordBatch.from_pylist([found], schema=parts_schema)

    def tokenize(batches: Batches) -> Batches:
        pair = token_pair(a_file, b_file)
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                first, last = one["first"][0].as_py(), one["last"][0].as_py()
                found = pair.fragments(one["text"].to_pylist(), [(first, last)])
                yield pa.RecordBatch.from_pydict({n: one[n] for n in ("row", "doc_id", "part")} | columns(found))

    def compose(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        found = [
            Fragment(w.as_py(), *(x.values.to_numpy() for x in rest))
            for w, *rest in zip(*(table[f.name] for f in fields(Fragment)))
        ]
        first = table.slice(0, 1)
        kept = {"row": first["row"], "doc_id": first["doc_id"], "part": pa.array([first["part"][0].as_py() // FAN_IN])}
        return pa.table(kept | columns([functools.reduce(Fragment.__add__, found)]))

    names = {"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int64()}
    parts_schema = pa.schema(names | {"text": pa.string(), "first": pa.int64(), "last": pa.int64()})
    keys = "row long, doc_id long, part long"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    short = docs.filter(F.coalesce(F.octet_length("text") <= size, F.lit(True)))
    long = docs.filter(F.octet_length("text") > size)
    total, longest = long.agg(F.sum(F.octet_length("text").cast("long")), F.max(F.octet_length("text"))).first()
    out = short.mapInArrow(lambda batches: finish(whole(batches)), schema)
    if longest:
        parts = long.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            cut, f"{keys}, text string, first long, last long"
        )
        found = parts.repartition(-(-total // TASK_BYTES), "row", "part").mapInArrow(tokenize, f"{keys}, {FRAGMENT}")
        many = -(-longest // size) + 1
        while many > 1:
            found = found.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(compose, f"{keys}, {FRAGMENT}")
            many = -(-many // FAN_IN)
        out = out.union(found.drop("row", "part").mapInArrow(finish, schema))
    return out


def numbered(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group and how often each occurs there, by group."""
    keys, n = np.unique(groups << 16 | ids, return_counts=True)
    return keys >> 16, keys & 0xFFFF, n


def linked(docs: np.ndarray, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """All different pairs of ids that share a group, by document: document, ids, occurrences.

    ``docs`` has each group's document, ``a`` and ``b`` the groups and ids of all tokens.
    """
    group, left, n = numbered(*a)
    other, right, m = numbered(*b)
    begins = np.searchsorted(other, np.arange(len(docs) + 1))
    partners = np.diff(begins)[group]
    ends = np.cumsum(partners)
    at = np.repeat(begins[group] - (ends - partners), partners) + np.arange(ends[-1] if len(ends) else 0)
    keys = np.repeat(docs[group] << 32 | left << 16, partners) | right[at]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    n = (np.repeat(n, partners) * m[at])[order]
    return keys[starts] >> 32, keys[starts] >> 16 & 0xFFFF, keys[starts] & 0xFFFF, np.add.reduceat(n, starts) if len(n) else n


SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a: int, b: int, n: long>>"


def light(batches: Batches) -> Batches:
    """The rows of ``batches`` in slices of about SLICE_TOKENS; a longer row stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("a")).to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def summarize(batches: Batches) -> Batches:
    """Counts and checksum of each document's groups, and its different linked id pairs.

    The checksum is of ``a1,a2|b1;a3|b2,b3``: the ids of A and B in order, by group.
    """
    names = [str(i) for i in range(1 << 16)]
    closed = [[(n + mark).encode() for n in names] for mark in (",", "|", ";")]
    written = [n for marks in closed for n in marks]
    for batch in light(batches):
        a, b, a_ends, b_ends = (batch.column(c) for c in ("a", "b", "a_ends", "b_ends"))
        sizes = [np.diff(c.offsets.to_numpy()).astype(np.int64) for c in (a, b, a_ends)]
        doc = np.repeat(np.arange(len(batch)), sizes[2])
        tokens, order, texts = [], [], []
        for column, ends, n, last in ((a, a_ends, sizes[0], 1), (b, b_ends, sizes[1], 2)):
            ids = column.flatten().to_numpy().astype(np.int64)
            stops = ends.flatten().to_numpy() + (np.cumsum(n) - n)[doc]
            closes = np.zeros(len(ids), np.int64)
            closes[stops - 1] = 1
            group = np.cumsum(closes) - closes
            tokens.append((group, ids))
            texts.append(closes * last << 16 | ids)
            order.append(group * 2 + last - 1)
        mixed = np.concatenate(texts)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        sums = [
            hashlib.sha256(b"".join(map(written.__getitem__, mixed[i:j]))[:-1]).hexdigest() if j > i else ""
            for i, j in zip([0, *stops], stops)
        ]
        owner, left, right, n = linked(doc, *tokens)
        ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        links = pa.StructArray.from_arrays([left.astype(np.int32), right.astype(np.int32), n], ["a", "b", "n"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, sizes), pa.array(sums, pa.string()), pa.ListArray.from_arrays(ends, links)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
        )


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are.

    A link is an A and a B token in one group; an id pair's count is the number of
    documents that link it.  ``n_best`` counts the links whose pair has the highest
    count of its A id, ``count_sum`` adds up the counts of all links.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    out = run_dir(spark, "token_alignment")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = aligned(docs, *files, finish=summarize, schema=SUMMARY)
    found = materialize(spark, found.withColumn("row", F.monotonically_increasing_id()), f"{out}/documents")
    scores = link_scores(found, out)
    zero = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return found.join(scores, "row", "left").na.fill(zero).select(
        "doc_id", "n_a", "n_b", "n_groups", *zero, "groups_sha256"
    )


def link_scores(found: DataFrame, folder: str) -> DataFrame:
    """By ``row`` of a written table with ``links``: their number, those of the best pairs, and the counts' sum."""
    spark = found.sparkSession
    links = found.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = materialize(spark, links.groupBy("a", "b").agg(F.count("*").alias("docs")), f"{folder}/counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    best = (F.col("docs") == F.col("most")).alias("best")
    counts = materialize(spark, counts.join(most, "a").select("a", "b", "docs", best), f"{folder}/best")
    n_pairs, n_links = counts.agg(F.count("*"), F.sum("docs")).first()
    # No more than USUAL_PAIRS pairs can have so large a share of all links.
    usual = F.col("docs") >= (n_links / USUAL_PAIRS if n_pairs > USUAL_PAIRS else 0)
    head = F.broadcast(counts.filter(usual))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("row").agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"),
        )

    scores = summed(links.join(head, ["a", "b"]))
    if n_pairs > USUAL_PAIRS:
        rare = links.join(head, ["a", "b"], "left_anti").join(counts.filter(~usual), ["a", "b"])
        sums = [F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")]
        scores = scores.union(summed(rare)).groupBy("row").agg(*sums)
    return scores
