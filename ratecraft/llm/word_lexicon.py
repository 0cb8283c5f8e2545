"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus's most frequent words are compiled, with their ids, into a minimal
acyclic automaton that shares prefixes and suffixes.  Each arc carries the
number of words that sort before it, so the sum along a word's path is the
word's rank, which points at its ids.  Workers map the automaton from a file.
Words outside the lexicon get their ids by the tokenizer's own merges, so
results never depend on what the lexicon holds.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm.merges import WordMerges, byte_letters
from ratecraft.llm.tokens import give_back, share_file, slices, strings
from ratecraft.sources.storage import run_dir, write_bytes

#: White space as the tokenizer's splitting rule has it; Python's own class is wider.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that are always split apart: a word with the space before it, or
#: white space up to the last character before a word.
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall

LEXICON_WORDS = 50_000
REMEMBERED = 200_000
#: Text that is encoded at once.
SLICE_BYTES = 2 << 20
#: Size of a file that holds an array without elements.
EMPTY_FILE = 128
#: Longer runs of letters are left to the library.
LONGEST = 32


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """About the ``size`` most frequent words of all texts, sorted.

    Every slice of texts reports the words that make up at least 1/(4 ``size``)
    of it.  A word that frequent overall is so in some slice, so none is missed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(strings(batch.column(0))):
                found = Counter()
                for text in part.to_pylist():
                    found.update(WORDS(text))
                least = max(2, found.total() / (4 * size))
                kept = {w: n for w, n in found.items() if n >= least and len(w) <= 64}
                yield pa.RecordBatch.from_pydict({"word": list(kept), "n": pa.array(kept.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return sorted(r.word for r in counted.orderBy(F.desc("n"), "word").limit(size).collect())


class Lexicon:
    """A minimal acyclic automaton from words (as bytes) to their ranks."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray):
        self.arcs, self.targets, self.before, self.final = arcs, targets, before, final

    @classmethod
    def compile(cls, words: list[bytes]) -> Lexicon:
        """``words`` must be sorted and distinct."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((byte, state), ...)), equal ones shared
        counts: list[int] = []

        def freeze(final: bool, arcs: dict[int, int]) -> int:
            state = (final, tuple(arcs.items()))
            if state not in known:
                known[state] = len(states)
                states.append(state)
                counts.append(final + sum(counts[t] for t in arcs.values()))
            return known[state]

        path: list[list] = [[False, {}]]  # the states of the last word, still open
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1][last[len(path) - 1]] = freeze(final, arcs)

        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            close(shared)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        close(0)
        root = freeze(*path[0])
        arcs, targets, before = [], [], []
        for number, (final, out) in enumerate(states):
            passed = int(final)
            for byte, target in out:
                arcs.append(number << 8 | byte)
                targets.append(target)
                before.append(passed)
                passed += counts[target]
        made = cls(
            np.array(arcs, np.int64), np.array(targets, np.int32), np.array(before, np.int32),
            np.array([*(s[0] for s in states), root], np.int32),
        )
        return made

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, -1 for a word that it lacks."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.final[-1], np.int64)
        rank = np.zeros(len(words), np.int64)
        if not len(self.arcs):
            return rank - 1
        alive, step = np.arange(len(words)), 0
        while len(alive := alive[lengths[alive] > step]):
            wanted = state[alive] << 8 | text[begins[alive] + step]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[at] == wanted
            rank[alive[~found]] = -1
            alive, at = alive[found], at[found]
            rank[alive] += self.before[at]
            state[alive] = self.targets[at]
            step += 1
        rank[(rank >= 0) & (self.final[state] == 0)] = -1
        return rank


def compile_lexicon(spec: str, words: list[str]) -> dict[str, np.ndarray]:
    """The automaton of ``words`` and their ids, as the arrays that workers map."""
    tokenizer = Tokenizer.from_str(spec)
    coded = sorted({w.encode() for w in words})
    ids = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in coded], add_special_tokens=False)]
    return vars(Lexicon.compile(coded)) | {
        "ids": np.array([i for x in ids for i in x], np.uint32),
        "ends": np.cumsum([0, *map(len, ids)]),
    }


def share_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> dict[str, str]:
    """Write ``arrays`` to the shared folder and have Spark copy them to every executor, once each.

    Returns their file names there.
    """
    folder, names = run_dir(spark, "lexicon"), {}
    for name, values in arrays.items():
        raw = io.BytesIO()
        np.save(raw, values)
        names[name] = f"{os.path.basename(folder)}-{name}.npy"
        write_bytes(spark, raw.getvalue(), f"{folder}/{names[name]}")
        spark.sparkContext.addFile(f"{folder}/{names[name]}")
    return names


def mapped(names: dict[str, str]) -> dict[str, np.ndarray]:
    """Shared arrays as read-only file mappings, whose pages all workers of an executor share."""
    paths = {name: SparkFiles.get(file) for name, file in names.items()}
    # An empty array can't be mapped.
    return {n: np.load(p, mmap_mode="r" if os.path.getsize(p) > EMPTY_FILE else None) for n, p in paths.items()}


class ByteCodec:
    """Encodes and decodes as the byte-level BPE tokenizer of ``spec`` does."""

    def __init__(self, spec: str, lexicon: dict[str, np.ndarray]):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids, self.ends = lexicon["ids"], lexicon["ends"]
        self.lexicon = Lexicon(**{n: a for n, a in lexicon.items() if n not in ("ids", "ends")})
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.merges = WordMerges(spec)
        byte = {letter: b for b, letter in byte_letters().items()}
        vocab = self.tokenizer.get_vocab()
        self.pieces = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.pieces[i] = bytes(map(byte.__getitem__, token))

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        ranks = self.lexicon.ranks([w.encode() for w in new])
        unseen = [w for w, r in zip(new, ranks) if r < 0]
        for w, r in zip(new, ranks.tolist()):
            if r >= 0:
                self.known[w] = self.ids[self.ends[r] : self.ends[r + 1]].tobytes()
        # A run of letters is one word to the tokenizer; it splits anything else itself.
        plain = [w for w in unseen if w.lstrip(" ").isalpha() and len(w) <= LONGEST]
        self.known.update(zip(plain, self.merges.merge_words([w.encode() for w in plain])))
        other = [w for w in unseen if w not in self.known]
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, found))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text; special strings in a text become their own ids."""
        split = [None if any(s in t for s in self.special) else WORDS(t) for t in texts]
        self._learn(list({w for words in split if words for w in words}))
        for text, words in zip(texts, split):
            if words is None:
                yield self.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                yield array("I", b"".join(map(self.known.__getitem__, words))).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special strings included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[str, ByteCodec] = {}
CODED = "doc_id long, ids array<int>, decoded string"
Batches = Iterator[pa.RecordBatch]


def coded(docs: DataFrame, tokenizer_file: str, finish: Callable[[Batches], Batches] = iter, schema: str = CODED) -> DataFrame:
    """Each row's doc_id, the ids of its whole text, and the text decoded from them.

    Null counts as the empty text, which has no ids.  Null and repeated doc_ids
    are kept.  ``finish`` turns batches of these rows into rows of ``schema`` in
    the tasks that made them.
    """
    spark = docs.sparkSession
    shared = share_file(spark, tokenizer_file)
    names = share_arrays(spark, compile_lexicon(shared.value, frequent_words(docs)))
    key = names["arcs"]

    def both_ways(batches: Batches) -> Batches:
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = ByteCodec(shared.value, mapped(names))
        codec = _codecs[key]
        for batch in batches:
            row = 0
            for part in slices(strings(batch.column("text")), SLICE_BYTES):
                ids = [array("i", x) for x in codec.encode(part.to_pylist())]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
                decoded = pa.array(map(codec.decode, ids), pa.string())
                doc = batch.column("doc_id").slice(row, len(part))
                row += len(part)
                yield pa.RecordBatch.from_arrays([doc, lists, decoded], ["doc_id", "ids", "decoded"])
        give_back()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: finish(both_ways(batches)), schema)


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def digests(batches: Batches) -> Batches:
    """Number of ids, and checksums of the ids joined by commas and of the decoded text."""
    names = [f"{i}," for i in range(1 << 16)]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        doc, ids, decoded = batch.columns
        n, flat = np.diff(ids.offsets.to_numpy()).astype(np.int64), ids.flatten().to_numpy()
        ends = np.cumsum(n)
        sums = [sha("".join(map(names.__getitem__, flat[a:b].tolist()))[:-1]) for a, b in zip(ends - n, ends)]
        texts = [sha(t.as_py()) for t in decoded]
        yield pa.RecordBatch.from_arrays(
            [doc, pa.array(n), pa.array(sums, pa.string()), pa.array(texts, pa.string())],
            [c.split()[0] for c in DIGESTS.split(", ")],
        )


def encoded_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return coded(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, digests, DIGESTS)
