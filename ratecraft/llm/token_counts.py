"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks, so memory stays bounded.  Two
neighbouring chunks are spliced where both begin a new word at the same
character: a tokenizer's word splitting reads forwards only, so from such a
place on both chunks split the text alike.  When an overlap holds no such
place, it is widened, in the end to the whole chunk and beyond.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecraft.llm.tokens import share_file, slices, strings, word_tokenizer

CHUNK = 1 << 15
OVERLAP = 128
#: Characters before a chunk's end where the missing text could still change the
#: splitting: more than the longest special string or look-ahead.
GUARD = 32


def _chunk(tokenizer: Tokenizer, text: str, start: int, stop: int) -> tuple[list[int], dict[int, int]]:
    """Ids of a chunk, and the number of ids before each word start (a position in ``text``)."""
    found = tokenizer.encode(text[start:stop], add_special_tokens=False)
    words = found.word_ids
    return found.ids, {
        start + at: i
        for i, (at, _) in enumerate(found.offsets)
        if i == 0 or words[i] != words[i - 1]
    }


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP
) -> Iterator[list[int]]:
    """The ids of ``text`` as whole-text encoding gives them, in runs of bounded size."""
    start, stop, first = 0, min(chunk, len(text)), 0
    ids, words = _chunk(tokenizer, text, start, stop)
    while stop < len(text):
        width = overlap
        while True:
            begin = max(start, stop - width)
            end = min(len(text), begin + max(chunk, 2 * width))
            next_ids, next_words = _chunk(tokenizer, text, begin, end)
            common = [p for p in next_words if start < p <= stop - GUARD and p in words]
            if common or begin == start:
                break
            width *= 4
        if common:
            cut = max(common)
            yield ids[first : words[cut]]
            start, first = cut, next_words[cut]
        else:
            # No boundary in the whole chunk: the longer one that starts where it did replaces it.
            first = 0
            chunk *= 2
        ids, words, stop = next_ids, next_words, end
    yield ids[first:]


def token_count(text: Column, tokenizer_file: str, spark: SparkSession) -> Column:
    """Number of tokens of each whole text, without added special tokens (null: 0).

    The tokenizer must drop white space.  Texts longer than one chunk are
    encoded in overlapping chunks, all others at once.
    """
    shared = share_file(spark, tokenizer_file)

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        encoder = word_tokenizer(shared.value)
        counts = []
        for part in slices(strings(column)):
            long = pc.greater(pc.utf8_length(part), CHUNK).to_numpy(zero_copy_only=False)
            _, bounds = encoder.encode(pc.if_else(pa.array(long), "", part))
            n = np.diff(bounds)
            for i in np.flatnonzero(long):
                n[i] = sum(map(len, encode_in_chunks(encoder.tokenizer, part[i].as_py())))
            counts.append(n)
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count(text)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path, spark).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
