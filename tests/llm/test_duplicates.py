"""Duplicate finders against brute force."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from ratecraft.llm import components, language_id, personal_data, repeats, simhash, suffix_array, vector_dedup
from ratecraft.llm.neighbours import nearest


def test_suffix_array_and_common_prefixes():
    r = random.Random(3)
    for _ in range(150):
        text = bytes(r.choices(b"ab", k=r.randint(1, 60))) * r.randint(1, 3)
        letters = np.frombuffer(text, np.uint8)
        order = suffix_array.suffix_array(letters, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.common_prefixes(letters, order, 1000)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_repeated_ranges_cover_exactly_the_repeats(spark):
    r = random.Random(4)
    length = 40
    passage = "".join(r.choices("abcdefgh é", k=90))
    texts = [None, "", "short"] + ["".join(r.choices("abcdefgh é", k=r.randint(0, 200))) for _ in range(30)]
    texts += [r.choice(texts[3:]) + passage[r.randint(0, 30) :] + str(i) for i in range(30)]
    texts += ["xy" * 100, texts[5], texts[5], "k" * 39]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for p in range(len(t) - length + 1):
            seen[t[p : p + length]] = seen.get(t[p : p + length], 0) + 1
    want = {
        (i, q) for i, t in enumerate(raw) for p in range(len(t) - length + 1)
        if seen[t[p : p + length]] > 1 for q in range(p, p + length)
    }
    found = repeats.repeated_ranges(docs, length, 16).collect()
    assert {(x.doc_id, q) for x in found for q in range(x.start, x.stop)} == want


def test_no_task_gets_all_stretches_of_a_common_passage(spark, monkeypatch):
    r = random.Random(14)
    length, passage = 40, "".join(r.choices("abcdefgh", k=30))
    part = lambda: "".join(r.choices("abcdefgh", k=40))
    lefts = [part() for _ in range(150)]
    # Some share a little more than the passage, so that strings repeat in part of a stretch.
    texts = [lefts[i % 150] + passage + part() for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = lambda: {(x.doc_id, q) for x in repeats.repeated_ranges(docs, length, 16).collect() for q in range(x.start, x.stop)}
    want = covered()
    assert len(want) >= 300 * length
    sort = repeats.repeated_strings

    def bounded(stretches, length):
        if len(stretches) > 100:
            raise MemoryError(f"{len(stretches)} stretches in one task")
        return sort(stretches, length)

    monkeypatch.setattr(repeats, "TASK_ROWS", 20)
    monkeypatch.setattr(repeats, "repeated_strings", bounded)
    assert covered() == want


def test_copies_of_stretches_are_counted_once(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 9), (2, "abcdefgh" * 9)], "doc_id long, text string")
    plan = repeats.repeated_ranges(docs, 40, 16)._jdf.queryExecution().optimizedPlan().toString()
    # The counts are written before the ranges are put together, which would repeat them.
    assert "Join" in plan and "Aggregate" not in plan


def test_repeats_are_merged_across_shards(monkeypatch):
    r = np.random.default_rng(5)
    base = r.integers(0, 4, 3000).astype(np.uint8)
    texts = [base[a : a + 120] for a in r.integers(0, 2800, 60)]
    whole = repeats.repeated_strings(texts, 50)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    assert all((a == b).all() for a, b in zip(whole, repeats.repeated_strings(texts, 50)))


def test_simhash_groups_equal_brute_force(spark):
    r = random.Random(6)
    texts = [None, "", " \n", "One", "one", "one two"]
    base = [" ".join(r.choices(["alpha", "beta", "gamma", "delta", "eps", "zeta"], k=60)) for _ in range(20)]
    texts += base + [t + r.choice([" end", "", " x"]) for t in base * 5]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    prints = np.array([simhash.simhash((t or "").encode()) for t in texts], np.uint64)
    labels = np.arange(len(texts))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    components.join_labels(labels, a, b)
    got = {x.doc_id: x.component_id for x in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(labels.tolist()))
    assert prints[0] == prints[2] == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(labels.tolist())


def test_repeated_rows_and_null_ids_lose_no_text(spark):
    r = random.Random(15)
    text = lambda: " ".join("".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(100))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, c), (None, d), (None, d), (3, None), (None, None), (4, e), (0, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(1, a), (2, b), (2, c), (None, d), (3, None), (0, e)], key=str)
    kept = simhash.keep_one_of_each(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == want
    assert sorted(map(tuple, repeats.remove_repeats(kept).collect()), key=str) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(6, 15)] + [(3, 3)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 20 for i in range(20, 41)} | {i: 5 for i in range(5, 15)}


def vectors(spark):
    r = np.random.default_rng(8)
    points = r.normal(size=(300, 16))
    points = np.concatenate([points, points[:80] + r.normal(size=(80, 16)) * 0.3, points[:20]])
    rows = [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), np.array([v for _, v in rows[: len(points)]])


def test_vector_links_equal_brute_force(spark, monkeypatch):
    rows, points = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    labels = np.arange(len(unit))
    components.join_labels(labels, *np.nonzero(near))
    monkeypatch.setattr(vector_dedup, "SLAB_ROWS", 100)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    want = {i: (int(near[i].sum()), int(labels[i])) for i in range(len(unit))}
    assert got == want | {i: (0, i) for i in range(1000, 1004)}


def test_links_at_a_blocks_limit_count_once():
    r = np.random.default_rng(16)
    n, size = 1500, 64
    apart = r.normal(size=(n, 4, 16))
    apart *= np.sqrt([0.05001, 0.045, 0.04, 0.04])[:, None] / np.linalg.norm(apart, axis=2)[:, :, None]
    apart = apart.reshape(n, size)
    middle = r.normal(size=(n, size))
    middle -= apart * ((middle * apart).sum(1) / (apart**2).sum(1))[:, None]
    middle *= (np.sqrt(1 - (apart**2).sum(1) / 4) / np.linalg.norm(middle, axis=1))[:, None]
    a, b = ((middle + side * apart / 2) @ vector_dedup.rotation(size).T for side in (-1, 1))
    one = np.ones(n, np.int64)
    found = sum(vector_dedup.count_links(a, b, one, one, block, 4, 0.9, False)[0] for block in range(4))
    assert (found == 1).all()


def test_neighbours_are_nearly_all_found(spark):
    rows, points = vectors(spark)
    found = nearest(rows, rows.filter("vec_id % 20 = 0"), 5).collect()
    hits = 0
    for q in range(0, len(points), 20):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - far[v]) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(len(far)), far))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(points), 20))


def test_stages_return_all_columns_as_they_were(spark):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=500))
    names = ["found", "cut", "starts", "stops", "_row", "_doc_id", "whole", "row", "met", "kept", "first", "node"]
    # Made-up rows: a shared passage, a repeated row, a null id and a null text.
    rows = [(1, "one " + passage), (2, "two 2 and more " + passage + " end"), (3, "three"), (3, "three"), (None, "four"), (5, None)]
    rows = [(i, text, *[f"{n} {i}" for n in names]) for i, text in rows]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    for stage, left in (
        (language_id.keep_known_languages, [1, 2, 3, 3, None]),
        (simhash.keep_one_of_each, [1, 2, 3, None, 5]),
        (repeats.remove_repeats, [1, 2, 3, 3, None, 5]),
        (personal_data.mask_personal_data, [1, 2, 3, 3, None, 5]),
    ):
        got = stage(docs).collect()
        assert sorted([r.doc_id for r in got], key=str) == sorted(left, key=str)
        assert all(list(r)[2:] == [f"{n} {r.doc_id}" for n in names] and list(r.asDict())[2:] == names for r in got)
        assert stage(docs.filter("false")).count() == 0


def test_vectors_that_link_with_nothing(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [])]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_dedup.near_duplicate_vectors(rows).collect()
    assert sorted(tuple(r) for r in got) == [(i, 0, i, True) for i in range(1, 6)]
    assert vector_dedup.near_duplicate_vectors(rows.filter("false")).count() == 0


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    r = random.Random(21)
    # Random words, made up for this test.
    words = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(3, 6))) for _ in range(n))
    passage, line = words(55), words(12)
    assert 240 < len(passage) < 400
    around = [(words(40), words(40)) for _ in range(3)]
    rows = [(i, f"{a}|{passage}|{b}") for i, (a, b) in enumerate(around)] + [(i, f"{words(30)} {line}") for i in (3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {i: f"{a}{b}" for i, (a, b) in enumerate(around)} | dict(rows[3:])
    assert {x.doc_id: x.text for x in corpus_pipeline.without_repeats(spark, docs, "").collect()} == want
