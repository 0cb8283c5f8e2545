"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the product of their vectors, permuted by position.  A
text is the sum of its three-letter vectors, a language the sum of its texts,
and a text gets the language whose sum has the highest cosine with its own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.sampling import about
from ratecraft.llm.tokens import give_back, slices, strings

DIMENSIONS = 1024
TRAINING_ROWS = 20_000
UNKNOWN = "und"
#: Text whose triples are held at once.
SLICE_BYTES = 2 << 20
#: Code points share a letter vector modulo this prime; letters of one alphabet hardly ever do.
LETTERS = 251
VECTORS = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))
PERMUTED = [np.roll(VECTORS, shift, axis=1) for shift in (2, 1, 0)]


@functools.lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of ``text`` and their counts; other characters are gaps."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(is_letter()[points], points % LETTERS + 1, 0).astype(np.int64)
    codes = np.concatenate([[0], codes[(codes > 0) | np.append(True, codes[:-1] > 0)[: len(codes)]], [0]])
    grams = (codes[:-2] * (LETTERS + 1) + codes[1:-1]) * (LETTERS + 1) + codes[2:]
    return np.unique(grams[codes[1:-1] > 0], return_counts=True)


def bound(grams: np.ndarray) -> np.ndarray:
    """The vector of each letter triple."""
    rest, third = np.divmod(grams, LETTERS + 1)
    first, second = np.divmod(rest, LETTERS + 1)
    return PERMUTED[0][first] * PERMUTED[1][second] * PERMUTED[2][third]


class Bundler:
    """Sums of triple vectors; keeps the vectors of usual triples and makes those of others anew."""

    def __init__(self, remembered: int = 10_000, at_once: int = 4096):
        self.remembered, self.at_once, self.known = remembered, at_once, np.empty(0, np.int64)
        self.vectors = np.empty((0, DIMENSIONS), np.float32)

    def learn(self, texts: list[np.ndarray]) -> None:
        """Remember the triples of ``texts``, or those in most of them if there are too many."""
        grams, n = np.unique(np.concatenate(texts), return_counts=True)
        known = np.union1d(self.known, grams)
        if len(known) > self.remembered:
            known = np.sort(grams[np.argsort(-n, kind="stable")[: self.remembered]])
        if len(known) != len(self.known) or (known != self.known).any():
            self.known, self.vectors = known, bound(known).astype(np.float32)

    def __call__(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.float32)
        at = np.minimum(np.searchsorted(self.known, grams), max(0, len(self.known) - 1))
        met = self.known[at] == grams if len(self.known) else np.zeros(len(grams), bool)
        if met.all():
            return counts @ self.vectors[at]
        total = counts[met] @ self.vectors[at[met]]
        grams, counts = grams[~met], counts[~met]
        for start in range(0, len(grams), self.at_once):
            part = slice(start, start + self.at_once)
            total += counts[part] @ bound(grams[part]).astype(np.float32)
        return total


def profiles(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """The unit vector of every language in ``labelled`` (doc_id, text, lang), from about ``rows`` texts.

    Triples are counted by language on the cluster; what reaches the driver is
    bounded by the alphabet, not by the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                grams, counts = trigrams("\n".join(texts))
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    sample = about(labelled.filter("lang is not null and text is not null"), rows, "doc_id")
    found = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = {}
    for lang, part in found.groupby("lang"):
        total = np.zeros(DIMENSIONS)
        for start in range(0, len(part), 10_000):
            some = part.iloc[start : start + 10_000]
            total += some["n"].to_numpy(np.float64) @ bound(some["gram"].to_numpy())
        out[lang] = total / max(np.linalg.norm(total), 1e-9)
    return out


def language(text: Column, learned: dict[str, np.ndarray]) -> Column:
    """A struct of the closest language, the cosine with it, at least 0, and whether there are letters.

    Texts that are null or have no letter are UNKNOWN with score 0; so are all
    texts if nothing was learned.  Ties go to the language first in order.
    """
    names = sorted(learned)
    table = np.array([learned[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    @F.arrow_udf("lang string, score double, letters boolean")
    def closest(column: pa.Array) -> pa.Array:
        langs, scores, letters, bundle = [], [], [], Bundler()
        for part in slices(strings(column), SLICE_BYTES):
            found = [trigrams(t) for t in part.to_pylist()]
            bundle.learn([g for g, _ in found])
            for grams, counts in found:
                letters.append(len(grams) > 0)
                if not len(grams) or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                vector = bundle(grams, counts)
                cosines = vector @ table / max(float(np.linalg.norm(vector)), 1e-9)
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
        give_back()
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())],
            ["lang", "score", "letters"],
        )

    return closest(text)


def held_out() -> Column:
    """The fifth of all documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = language(F.col("text"), profiles(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language: null, or without a letter.

    Texts with letters also stay if no language could be learned from ``docs``,
    as when it has no column ``lang``.
    """
    learned = profiles(docs.filter(~held_out())) if "lang" in docs.columns else {}
    return docs.filter(language(F.col("text"), learned)["letters"])
