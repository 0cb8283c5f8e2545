"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ratecraft.llm import lexical_search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    found = [(name, Counter(words), len(words)) for name, text in docs if (words := terms(text))]
    total = sum(n for *_, n in found)
    holding = Counter(w for _, words, _ in found for w in words)
    out = []
    for item, text in items:
        scores = []
        for name, words, n in found:
            m = 25 + 75 * n * len(found) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holding[t] + 1)))
                * (10**9 * words[t] // (1000 * words[t] + 8 * m))
                for t in terms(text)
                if t in words
            )
            if score > 0:
                scores.append((-score, name))
        out += [(item, i + 1, name, -score) for i, (score, name) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch, tmp_path):
    r = random.Random(4)
    # Made-up words with marks, upper case and letters beyond ASCII.
    words = ["the", "Of", "a", *(f"{a}{b}" for a in ["é", "x", "Q", "7", "字"] for b in "abcdefgh")]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = ["".join(w + r.choice(" .,_\n\x00") for w in r.choices(words, weights, k=r.randint(0, 40))) for _ in range(900)]
    texts += [None, "", " ..", "x" * 5000, "the " * 30_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    items = [(i, " ".join(r.choices(words, k=6))) for i in range(30)] + [(30, None), (31, ""), (32, "unknown"), (3, "the the xa")]
    monkeypatch.setattr(lexical_search, "TREE", 200)
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lexical_search.benchmark_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(row) for row in found.collect()) == ranked(docs, items)


def test_search_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "one two", "x"), (5, "one two", "y")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(None, "two", 1)], "item_id long, text string, rank int")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(None, 1, 5), (None, 2, None)]
    assert lexical_search.search(docs.filter("false"), items).count() == 0
    assert lexical_search.search(docs, items.filter("false")).count() == 0
