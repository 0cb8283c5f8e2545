"""Exact tokenization of many texts."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratecraft.llm.merges import WordMerges

SLICE_BYTES = 4 << 20
#: UTF-8 bytes below this write letters up to U+00FF, which have one lower-case
#: form of the same length and are already composed.
PLAIN_END = 0xC4
PLAIN_BYTES = 32


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file (a few MB), read once by the driver."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def strings(column: pa.Array) -> pa.Array:
    """``column`` as long strings, null becoming the empty string."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of consecutive texts of about ``max_bytes``; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes behind long strings, and where each string begins and how long it is."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return text, bounds[:-1], np.diff(bounds)


def runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given runs of ``flat`` end to end, and where each ends; fewer than 2**31 values in all."""
    ends = np.cumsum(sizes)
    source = np.repeat((starts - ends + sizes).astype(np.int32), sizes)
    source += np.arange(len(source), dtype=np.int32)
    return flat[source], ends


def give_back() -> None:
    """Return memory that is no longer used to the machine, as a worker may idle for minutes after its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class WordTokenizer:
    """Token ids of whole texts for tokenizers that ignore case and white space.

    Such a tokenizer never forms a token across white space, so a text's ids
    are the ids of its words in order, and each distinct word of a batch is
    encoded once.  Plain words (Latin letters, then full stops or commas) are
    merged here, all others encoded by the library.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole, *apart, nothing = [
            e.ids for e in self.tokenizer.encode_batch(["DA.,b", "da", ".,", "b", " \n"], add_special_tokens=False)
        ]
        if whole != [i for ids in apart for i in ids] or nothing:
            raise ValueError("this tokenizer's words can't be encoded one by one")
        self.merges = WordMerges(spec)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's ids begin and end."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        letters = pc.utf8_rtrim(words, characters=".,")
        text, begins, lengths = raw(words)
        kept = raw(letters)[2]
        plain = pc.utf8_is_alpha(letters).to_numpy(zero_copy_only=False) & (kept <= PLAIN_BYTES)
        if len(words):
            # The last word may be empty and so begin past the end.
            plain &= np.maximum.reduceat(np.append(text, np.uint8(0)), begins) < PLAIN_END
        # Each word is two parts: its letters and the marks after them, or all of it and nothing.
        stems = pc.utf8_lower(letters.filter(pa.array(plain))).dictionary_encode()
        marks = np.where(plain, lengths - kept, 0)
        rest = self.tokenizer.encode_batch_fast(
            words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False
        )
        rest = [np.array(e.ids, np.uint32) for e in rest]
        found = [
            self.merges.merge(*raw(stems.dictionary)),
            self.merges.merge(text, begins + kept, marks),
            (np.concatenate([*rest, np.empty(0, np.uint32)]), np.fromiter(map(len, rest), np.int64, len(rest))),
        ]
        flat = np.concatenate([ids for ids, _ in found])
        counts = np.concatenate([n for _, n in found])
        parts = np.empty((len(words), 2), np.int64)
        parts[plain, 0] = stems.indices.to_numpy()
        parts[:, 1] = len(stems.dictionary) + np.arange(len(words))
        parts[~plain, 0] = len(stems.dictionary) + len(words) + np.arange(len(rest))

        # The ids of each distinct word, then those of the texts.
        order = parts.ravel()
        flat, ends = runs(flat, (np.cumsum(counts) - counts)[order], counts[order])
        stops = ends[1::2]
        sizes = np.diff(stops, prepend=0)
        order = coded.indices.to_numpy()
        ids, ends = runs(flat, (stops - sizes)[order], sizes[order])
        return ids, np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]


@functools.lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One per Python worker."""
    return WordTokenizer(spec)
