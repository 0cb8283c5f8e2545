"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratecraft.llm import token_alignment
from ratecraft.llm.merges import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up fragments that meet at awkward places.
PARTS = ["a", "b ", "'re ", " ", "\n", "é", "12", "<|endoftext|>", "<s>", "..", "字", "  ", "\x1c", "\xa0", "👍", "token ", "ization "]


def groups(text: str | None) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    if not text:
        return [], [], []
    byte = {c: i for i, c in byte_letters().items()}
    left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    right = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
        return [], [], []
    ends = [list(accumulate(len(t) for _, t in side)) for side in (left, right)]
    found, start = [], 0
    for stop in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for (i, _), e in zip(side, own) if start < e <= stop] for side, own in zip((left, right), ends)))
        start = stop
    return [i for i, _ in left], [i for i, _ in right], found


def expected(docs: list[tuple]) -> list[tuple]:
    found = [(name, *groups(text)) for name, text in docs]
    links = [[(x, y) for a, b in parts for x in a for y in b] for *_, parts in found]
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for (name, a, b, parts), own in zip(found, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in parts)
        out.append(
            (
                name, len(a), len(b), len(parts), len(own),
                sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
                hashlib.sha256(text.encode()).hexdigest() if parts else "",
            )
        )
    return sorted(out)


def test_alignments_whole_and_in_ranges(spark, monkeypatch, tmp_path):
    r = random.Random(7)
    texts = ["".join(r.choices(PARTS, k=r.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "▁", "odd ▁ " * 50, " ", "x" * 700, " " * 3000 + "a b", "one two " * 300, texts[0], texts[0]]
    docs = list(enumerate(texts))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(docs)

    def found() -> list[tuple]:
        return sorted(tuple(row) for row in token_alignment.document_alignments(spark, str(tmp_path), FOLDER).collect())

    assert found() == want
    # Ranges so short that most texts are cut, composed two by two, and most pairs joined by a shuffle.
    whole = token_alignment.aligned
    monkeypatch.setattr(token_alignment, "aligned", lambda *a, **k: whole(*a, size=37, **k))
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "USUAL_PAIRS", 40)
    assert found() == want


def test_fragments_compose_in_any_order():
    pair = token_alignment.token_pair(*FILES)
    text = " tokenization of 字 naïve wörds 👍👍, and  more" * 3
    parts = [pair.fragments([t], [(a, b)])[0] for t, a, b in token_alignment.byte_ranges(text, 5)]
    while len(parts) > 1:
        i = random.Random(len(parts)).randrange(len(parts) - 1)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    (whole,) = pair.fragments([text])
    for name in ("a", "b", "a_ends", "b_ends"):
        assert getattr(parts[0], name).tolist() == getattr(whole, name).tolist()


def test_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1)], "doc_id long, text string, a int")
    (row,) = token_alignment.aligned(docs, *FILES).collect()
    assert (row.doc_id, len(row.a), row.a_ends) == (None, 2, [1, 2])
    assert token_alignment.aligned(docs.filter("false"), *FILES).count() == 0
