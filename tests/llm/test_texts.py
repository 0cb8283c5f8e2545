"""Personal data, page texts, languages and the pipeline."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from ratecraft.llm import html_text, language_id, personal_data


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    """The fixed patterns, written without regard to speed."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        d = [int(c) for c in digits(m[0])][::-1]
        if 13 <= len(d) <= 19 and sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(d)) % 10 == 0:
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


def test_fixed_patterns():
    r = random.Random(7)
    for _ in range(20_000):
        text = "".join(r.choices("a.@1-0 +(5)%é.1@", k=r.randint(0, 40)))
        assert personal_data.pattern_spans(text) == plain_patterns(text)


def test_span_field_finds_unseen_secrets(spark):
    # Invented keys and addresses.
    r = random.Random(8)
    key = lambda: "".join(r.choices("0123456789abcdef", k=32))
    texts = [f'some words token = "{key()}" and more version {i}.0 of it' for i in range(80)]
    texts += [f"call +1 (555) 555-01{i} or mail someone{i}@example.com in 20{i}" for i in range(10, 90)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", *texts])], "doc_id long, text string")
    field = personal_data.fit(docs.select("text"))
    fresh = [f'other token = "{key()}" here 7.0 now' for _ in range(20)]
    assert sum(personal_data.all_spans(t, field)[1] == [(4, 15, 47)] for t in fresh) >= 19
    assert personal_data.all_spans("plain text of version 3. Nothing else in 4.0 here", field)[1] == []
    got = {x.doc_id: x.text for x in docs.withColumn("text", personal_data.masked(F.col("text"), field)).collect()}
    assert got[0] is None and got[1] == ""
    assert "@" not in got[100] and "[EMAIL]" in got[100] and "[PHONE]" in got[100]


def test_secrets_of_letters_alone_are_masked(spark):
    # Invented passwords.
    r = random.Random(12)
    word = lambda k: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=k))
    texts = [f"we set password={word(5)}{r.randint(10, 999)}{word(3)} for the old machine {i} today" for i in range(80)]
    texts += [f"the ratio=high case: version {i} of someThing went well at the start" for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.fit(docs.select("text"))
    plain = "they said password=letmeinplease in the middle of a talk"
    assert personal_data.all_spans(plain, field)[1] == [(4, 10, 32)]
    assert personal_data.all_spans("note: someThing about an uncharacteristically long word", field)[1] == []
    fresh = spark.createDataFrame([(plain,)], "text string").select(personal_data.masked(F.col("text"), field))
    assert fresh.first()[0] == "they said [SECRET] in the middle of a talk"


PAGE = """<html><head><title>Menu page</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="ad">Buy now</div><article><h1>Head {0}</h1><p>First &amp; <b>bold</b>er   text of some length {0}.
<div class="promo">Subscribe today</div><p>Second part, long enough to matter.</p></article>
<div id="comments"><p>Reader says hello</p></div><footer>&copy; site</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(i, PAGE.format(i)) for i in range(30)] + [(99, None)], "page_id long, html string")
    weights = html_text.learn_weights(pages)
    want = "Head 7 First & bolder text of some length 7. Second part, long enough to matter."
    assert html_text.main_text(PAGE.format(7), weights) == want
    unmarked = PAGE.format(7).replace("<article>", "<div>").replace("</article>", "</div>")
    assert html_text.main_text(unmarked, weights) == want
    got = {r.page_id: r.t for r in pages.select("page_id", html_text.extracted(F.col("html"), weights).alias("t")).collect()}
    assert got[99] == "" and got[7] == want


def test_side_parts_end_without_their_end_tags():
    weights = {"": 1.0, "p": -0.5, "div": -0.5}
    story = "A story that is long enough to be the main text of this page."
    for page in (
        f'<body><p class="notice">We use cookies<p>{story}</body>',
        f'<body><ul><li class="menu-item">Home</ul><p>{story}</p></body>',
        f'<body><ul><li class="menu-item"><a>Home</a><li>{story}</ul></body>',
        f'<body><dl><dt class="ad">Buy<dd>{story}</dl></body>',
        f'<body><table><tr><td class="sidebar">Links<td>{story}</table></body>',
        f'<body><div><span class="share">Send</div><p>{story}</p></body>',
        f'<body><div class="banner">Sale<article><p>{story}</p></article></body>',
        f'<body><nav>Home<main><p>{story}</p></main></body>',
    ):
        assert html_text.main_text(page, weights) == story, page
    nested = f'<p>{story}</p><div class="comments"><ul><li>One<li><div>Two</b></div></ul><p>Three<p>Four</div>'
    assert html_text.main_text(nested, weights) == story


SENTENCES = {
    "en": "the quick brown fox jumps over that lazy dog while the weather is nice and warm".split(),
    "de": "der schnelle braune fuchs springt über den faulen hund während das wetter schön und warm ist".split(),
}


def test_languages_of_held_out_texts(spark):
    r = random.Random(9)
    rows = [(i, " ".join(r.choices(SENTENCES[lang], k=12)), lang) for i in range(200) for lang in [r.choice(["en", "de"])]]
    rows += [(900, None, "en"), (901, "12 !!", "de"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language_id.profiles(docs.filter("doc_id < 100"))
    found = docs.select("doc_id", "lang", language_id.language(F.col("text"), learned).alias("f")).collect()
    tested = [x for x in found if 100 <= x.doc_id < 900]
    assert sum(x.f.lang == x.lang for x in tested) >= 0.98 * len(tested)
    assert all(x.f.lang == "und" and x.f.score == 0 for x in found if x.doc_id >= 900)
    kept = language_id.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 200
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {x.doc_id for x in language_id.keep_known_languages(unlabelled).collect()} == set(range(200))


def test_pipeline_stages_take_effect(spark, tmp_path):
    r = random.Random(10)
    text = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(n))
    passage, twice = text(120), text(80)
    # Invented documents: copies, a shared passage, an address, and texts without language.
    texts = [twice, twice, text(50) + passage, passage + text(60), text(30) + " me@example.com", "123", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in rows} == {0, 2, 3, 4}
    assert max(x.doc_tokens for x in rows if x.doc_id in (2, 3)) < 1000
