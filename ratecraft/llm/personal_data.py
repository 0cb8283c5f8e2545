"""Personal data and secrets in texts.

Fixed patterns find e-mail and network addresses, card and phone numbers.  A
semi-Markov conditional random field adds what they miss, such as passwords and
access keys.  It scores whole candidate spans, by their make-up and by the word
before, and dynamic programming picks the best set of spans, their borders and
their kinds together.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.sampling import about

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Words that a span of the random field may have.
LONGEST = 4
FEATURES = 1 << 13
TRAINING_ROWS = 600
WINDOWS_PER_TEXT = 3

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: What may start a secret: a digit or @, an assignment, a capital within a word, or a long word.
OPENING = re.compile(r"(?:[0-9@]|[=:](?=\S)|(?<=\w)[=:]|[a-z][A-Z]|(?<!\S)\S{16})\S*")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Starting only where a run of digits starts finds the same matches in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: How secrets in the training texts are recognised; the field learns their make-up.
SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|\b(?:password|passwd|pwd)=\S+|(?<== \")[0-9a-f]{20,}(?=\")")
#: Passwords may lack digits, so each is also learned with letters in their place.
SPELT = str.maketrans("0123456789", "qzxjkvbwyp")
MARKS = "\"'()[]{}<>,.;:!?"

Span = tuple[int, int, int]  # kind (an index of KINDS), start, end


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right is doubled."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words, as their places, around those that OPENING finds."""
    marked = [m.start() for m in OPENING.finditer(text)]
    if not marked:
        return
    words = [m.span() for m in re.finditer(r"\S+", text)]
    starts = [a for a, _ in words]
    first = last = bisect.bisect_right(starts, marked[0]) - 1
    for i in (*(bisect.bisect_right(starts, m) - 1 for m in marked[1:]), len(words) + LONGEST):
        if i > last + 2:
            yield words[max(0, first - 1) : last + 2]
            first = i
        last = i


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without marks around it."""
    while start < end and text[start] in MARKS:
        start += 1
    while end > start and text[end - 1] in MARKS:
        end -= 1
    return start, end


def traits(text: str, start: int, end: int, before: str, words: int) -> np.ndarray:
    """Numbers of the features that a whole candidate span has."""
    span = text[start:end]
    digits = [c for c in span if c in "0123456789"]
    letters = sum(map(str.isalpha, span))
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", span[:40]))))
    names = [
        "any",
        f"words {words}",
        f"digits {min(len(digits), 20)}",
        f"letters {letters.bit_length()}",
        f"mixed {bool(digits) and letters > 0} {(end - start) // 8}",
        f"dots {span.count('.')} {'@' in span} {span[:1] == '+'}",
        f"shape {shape[:6]}",
        f"outer {shape[:1]}{shape[-1:]} {words}",
        f"luhn {12 < len(digits) < 20 and passes_luhn(''.join(digits))}",
        f"assigned {before[-1:] in ('=', ':')} {'=' in span}",
        f"named {span.partition('=')[0].lower() if '=' in span else ''}",
        f"hex {len(span) > 15 and not set(span.lower()) - set('0123456789abcdef')}",
        f"upper {span.isupper()} {min(len(span), 24) // 4}",
    ]
    return np.array([zlib.crc32(n.encode()) % FEATURES for n in names])


class SpanField:
    """The random field: a weight for every feature and kind; words outside spans score 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, len(KINDS))) if weights is None else weights

    def candidates(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray]]:
        out = []
        for i in range(len(words)):
            before = text[slice(*words[i - 1])] if i else ""
            for j in range(i + 1, min(len(words), i + LONGEST) + 1):
                start, end = trimmed(text, words[i][0], words[j - 1][1])
                out.append((i, j, traits(text, start, end, before, j - i)))
        return out

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The spans of the highest-scoring segmentation."""
        score, back = [0.0] + [-np.inf] * len(words), [None] * (len(words) + 1)
        options: dict[int, list] = {}
        for i, j, features in self.candidates(text, words):
            values = self.weights[features].sum(0)
            options.setdefault(j, []).append((i, int(values.argmax()), float(values.max())))
        for j in range(1, len(words) + 1):
            score[j] = score[j - 1]
            for i, kind, value in options[j]:
                if score[i] + value > score[j]:
                    score[j], back[j] = score[i] + value, (i, kind)
        found, j = [], len(words)
        while j:
            if back[j]:
                i, kind = back[j]
                found.append((kind, *trimmed(text, words[i][0], words[j - 1][1])))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One step up the log-likelihood of the true spans, by forward and backward sums."""
        parts = self.candidates(text, words)
        scores = [self.weights[f].sum(0) for _, _, f in parts]
        n = len(words)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0
        totals = [np.logaddexp.reduce(s) for s in scores]
        by_end = sorted(range(len(parts)), key=lambda k: parts[k][1])
        at = 0
        for j in range(1, n + 1):
            forward[j] = forward[j - 1]
            while at < len(by_end) and parts[by_end[at]][1] == j:
                k = by_end[at]
                forward[j] = np.logaddexp(forward[j], forward[parts[k][0]] + totals[k])
                at += 1
        at = len(parts) - 1
        for i in range(n - 1, -1, -1):
            backward[i] = backward[i + 1]
            while at >= 0 and parts[at][0] == i:
                backward[i] = np.logaddexp(backward[i], backward[parts[at][1]] + totals[at])
                at -= 1
        for (i, j, features), score in zip(parts, scores):
            step = -np.exp(forward[i] + score + backward[j] - forward[n])
            place = trimmed(text, words[i][0], words[j - 1][1])
            for kind in range(len(KINDS)):
                step[kind] += (kind, *place) in truth
            np.add.at(self.weights, features, rate * step)


def fit(docs: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 4) -> SpanField:
    """A field learned from about ``rows`` texts with digits, WINDOWS_PER_TEXT places in each.

    The fixed patterns and SECRET label them.  Only words near the spans reach the driver.
    """

    @F.arrow_udf("array<string>")
    def near(column: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() for t in column):
            spread = sorted(windows(text), key=lambda w: zlib.crc32(text[w[0][0] : w[-1][1]][:200].encode()))
            out.append([text[w[0][0] : w[-1][1]] for w in spread[:WINDOWS_PER_TEXT] if len(w) < 40])
        return pa.array(out, pa.list_(pa.string()))

    secret = docs.filter(F.col("text").rlike(r"AKIA[0-9A-Z]{16}|password=|token = \""))
    other = docs.filter(F.col("text").rlike("[0-9]"))
    chosen = about(secret, rows // 2, "text").union(about(other, rows // 2, "text"))
    texts = sorted(r.t for r in chosen.select(F.explode(near("text")).alias("t")).distinct().collect())
    texts += sorted({SECRET.sub(lambda m: m[0].translate(SPELT) if "=" in m[0] else m[0], t) for t in texts} - set(texts))
    field = SpanField()
    for turn in range(rounds):
        for text in texts:
            truth = {(k, *trimmed(text, a, b)) for k, a, b in pattern_spans(text)}
            truth |= {(4, *trimmed(text, *m.span())) for m in SECRET.finditer(text)}
            for words in windows(text):
                field.learn(text, words, truth, 0.2 / (1 + turn))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: those and the field's others that touch none."""
    fixed = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in fixed)
    added = []
    for words in windows(text):
        near = taken[max(0, bisect.bisect(taken, (words[0][0],)) - 3) : bisect.bisect(taken, (words[-1][1],))]
        for kind, start, end in field.best(text, words):
            if end > start and all(b <= start or end <= a for a, b in near):
                added.append((kind, start, end))
    return fixed, sorted(fixed + added)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; null texts have none.

    The counts and the checksum cover the fixed patterns, ``spans`` everything found.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = fit(docs.select("text")).weights
    counts = [f"n_{k}" for k in KINDS[:4]]

    @F.arrow_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def report(column: pa.Array) -> pa.Array:
        field, rows = SpanField(weights), []
        for text in (t.as_py() for t in column):
            fixed, spans = all_spans(text or "", field)
            kinds = [k for k, _, _ in fixed]
            rows.append((*map(kinds.count, range(4)), hashlib.sha256(listed(fixed).encode()).hexdigest(), listed(spans)))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64()] * 4 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*counts, "base_sha256", "spans"])

    return docs.select("doc_id", report("text").alias("found")).select("doc_id", "found.*")


def masked(text: Column, field: SpanField) -> Column:
    """Each text with every span replaced by its kind in brackets; null stays null."""
    weights = field.weights

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        own, out = SpanField(weights), []
        for text in (t.as_py() for t in column):
            parts, last = [], 0
            for kind, start, end in sorted(all_spans(text or "", own)[1], key=lambda s: s[1:]):
                if end > last:
                    parts += [text[last : max(last, start)], f"[{KINDS[kind].upper()}]"]
                    last = end
            out.append(None if text is None else "".join([*parts, text[last:]]))
        return pa.array(out, pa.string())

    return mask(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` masked; nothing else changes."""
    return docs.withColumn("text", masked(F.col("text"), fit(docs.select("text"))))
