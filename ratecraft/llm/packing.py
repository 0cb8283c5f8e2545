"""Packing documents into fixed-length training sequences with little padding.

Every document's ids, closed by an end id, are first cut into full windows.
The remainders are packed by best-fit decreasing: longest first, each into the
open window with the least room that still holds it, which a segment tree over
the remaining room finds in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tokens import give_back, share_file, slices, strings, word_tokenizer
from ratecraft.sources.storage import materialize, run_dir

WINDOW = 4096
END_ID = 2
#: Remainders that one task packs; each group leaves a few windows part-filled.
GROUP = 100_000
#: Text that is tokenized at once.
SLICE_BYTES = 3 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class RoomTree:
    """Open windows by remaining room; finds the tightest that holds a length."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.open = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the tightest window with room for ``length``, removed."""
        node = length + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece, numbered from 0, and its offset there.

    Equal lengths are taken in their given order.
    """
    order = np.argsort(-lengths, kind="stable")
    tree, opened = RoomTree(window), 0
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        found = tree.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, number[i] = found
        offset[i] = window - room
        tree.add(room - length, found[1])
    return number, offset


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """The pieces of every document: full windows, then what remains.

    A null text counts as empty and has the end id alone.  ``ids_crc32`` is the
    checksum of a piece's ids as little-endian 32-bit numbers.
    """
    shared = share_file(docs.sparkSession, tokenizer_file)
    end = np.array([END_ID], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(shared.value)
        for batch in batches:
            names, row = batch.column("doc_id"), 0
            for part in slices(strings(batch.column("text")), SLICE_BYTES):
                ids, bounds = encoder.encode(part)
                out = []
                for name, a, b in zip(names.slice(row, len(part)).to_pylist(), bounds, bounds[1:]):
                    own = np.concatenate([ids[a:b], end])
                    out += [
                        (name, s, len(x := own[s : s + window]), zlib.crc32(x), len(own), x)
                        for s in range(0, len(own), window)
                    ]
                row += len(part)
                *numbers, pieces = zip(*out)
                columns = [pa.array(c, pa.int64()) for c in numbers]
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])
                del ids, own, out, pieces, columns
        give_back()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """``pieces`` with the sequence that each is in and its offset there.

    ``pieces`` must be a written table with a unique number ``piece``.  Groups are
    drawn by a hash of the piece, so no document or source gathers in one task;
    the same input always gives the same sequences.  The ids stay out of the
    groups, which would be too large with them, and are joined to their places.
    """
    n_groups = max(1, round(pieces.count() / group))
    schema = "piece long, sequence_id long, offset long"

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(c, "ascending") for c in ("doc_id", "start", "ids_crc32")]
        )
        number, offset = best_fit_decreasing(table["length"].to_numpy(), window)
        first = key[0].as_py() << 32
        return pa.table({"piece": table["piece"], "sequence_id": number + first, "offset": offset})

    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(n_groups))
    light = pieces.select("piece", "doc_id", "start", "length", "ids_crc32", dealt.alias("pack_group"))
    placed = light.groupBy("pack_group").applyInArrow(fill, schema)
    return pieces.join(placed, "piece").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every piece of every document with its place in the training sequences.

    ``ids_crc32`` stands for its ids, as little-endian 32-bit numbers.
    """

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_dir).select(
        "doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The ids of ``docs`` in pieces, each with its sequence and its offset there.

    The pieces are written as a table first, so texts are tokenized once.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(docs, path).withColumn("piece", F.monotonically_increasing_id())
    return pack(materialize(spark, pieces, run_dir(spark, "packing")))
