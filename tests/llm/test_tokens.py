"""Token counts, packing and the byte codec against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm import packing, token_counts, tokens, word_lexicon

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
# Made-up fragments that meet at awkward places.
PARTS = ["a", "b ", "'", "re", "'re ", " ", "\n", "é", "é", "1", "12", "<|endoftext|>", "<|END", "!", "..", ",", "字", "  ", "\x1c", "\xa0", "Ab", "İ", "ß", "👍", "\x85", "Éa"]


def odd_texts(n: int, length: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(PARTS, k=r.randint(0, length))) for _ in range(n)]


def test_chunks_are_spliced_as_if_encoded_whole():
    library = Tokenizer.from_file(WORDS)
    for text in odd_texts(400, 300) + ["x" * 900, "x" * 500 + " y" * 200]:
        ids = [i for run in token_counts.encode_in_chunks(library, text, 60, 34) for i in run]
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_library():
    encoder = tokens.WordTokenizer(open(WORDS, encoding="utf-8").read())
    texts = [*odd_texts(3000, 50), "", "Hello, World."]
    ids, bounds = encoder.encode(pa.array(texts, pa.large_string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):
        tokens.WordTokenizer(open(BYTES, encoding="utf-8").read())


def test_token_counts_with_nulls_and_long_texts(spark):
    library = Tokenizer.from_file(WORDS)
    texts = [None, "", "one two", "long text " * 9000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = rows.select("doc_id", token_counts.token_count(F.col("text"), WORDS, spark).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)
    }


def test_best_fit_takes_the_tightest_window():
    number, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert number.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]
    r = np.random.default_rng(1)
    lengths = r.integers(1, 101, 2000)
    number, offset = packing.best_fit_decreasing(lengths, 100)
    for w in range(number.max() + 1):
        own = np.flatnonzero(number == w)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert lengths[own].sum() <= 100
    assert lengths.sum() / (100 * (number.max() + 1)) > 0.98


def test_packed_pieces_hold_every_id_once(spark, tmp_path):
    library = Tokenizer.from_file(WORDS)
    texts = [None, "", "a b c", "word " * 10_000, "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, FOLDER).collect()
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids == ids[r.start : r.start + r.length].tolist() for r in own)
    assert packing.pack_documents(docs.filter("false"), FOLDER).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in packing.packed_documents(spark, str(tmp_path), FOLDER).collect():
        ids = np.array(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], np.uint32)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_codec_returns_ids_and_texts(spark, tmp_path):
    library = Tokenizer.from_file(BYTES)
    texts = [None, "", *odd_texts(50, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = word_lexicon.coded(docs, BYTES).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in rows} == want
    decoded = {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert {r.doc_id: r.decoded for r in rows} == decoded
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in word_lexicon.encoded_documents(spark, str(tmp_path), FOLDER).collect():
        ids = want[r.doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(decoded[r.doc_id]))


def test_lexicon_ranks_words_and_rejects_others():
    r = random.Random(2)
    words = sorted({"".join(r.choices("abc", k=r.randint(1, 6))).encode() for _ in range(300)})
    lexicon = word_lexicon.Lexicon.compile(words)
    assert lexicon.ranks(words).tolist() == list(range(len(words)))
    others = [w for w in (b"", b"abcd", b"d", b"cccccccc") if w not in words]
    assert (lexicon.ranks(others) == -1).all()
    assert len(lexicon.final) - 1 < len(words)
    assert word_lexicon.Lexicon.compile([]).ranks([b"a"]).tolist() == [-1]


def test_codec_equals_the_library_both_ways():
    spec = open(BYTES, encoding="utf-8").read()
    codec = word_lexicon.ByteCodec(spec, word_lexicon.compile_lexicon(spec, [" the", " a", "b"]))
    texts = [*odd_texts(3000, 50), "", "the the a b"]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == codec.tokenizer.decode(ids, skip_special_tokens=False)
