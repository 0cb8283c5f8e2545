"""The main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags
negative; how much depends on the tag, learned from pages that mark their
article with an ``article`` element.  One scan finds the contiguous region with
the highest total score, which is the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.sampling import about

TRAINING_PAGES = 5_000

#: A comment or declaration, an element whose content is not markup, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""",
    re.S | re.I,
)
#: Elements that never hold article text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in a class, id or role that mark such a part in any element.
ASIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|"""
    r"""cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|footer|header|share|social|related|newsletter|subscribe)(?![a-z])""",
    re.I,
)
#: Elements that flow within a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be left out: what ends them when it opens, and what they can't be left through.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
ENDED_BY |= dict.fromkeys(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(),
    ({"p"}, {"table", "td", "th", "button"}),
)


class OpenElements:
    """The elements that are open at a place of a page, outermost first."""

    def __init__(self):
        self.names: list[str] = []
        self.counts = Counter()

    def _leave(self, names: set[str], walls: set[str]) -> None:
        """Close the innermost element in ``names``, and all within it, unless one of ``walls`` is between."""
        if any(self.counts[n] for n in names):
            for i in range(len(self.names) - 1, -1, -1):
                if self.names[i] in names:
                    self.counts.subtract(self.names[i:])
                    del self.names[i:]
                    return
                if self.names[i] in walls:
                    return

    def start(self, name: str) -> None:
        if name in ENDED_BY:
            self._leave(*ENDED_BY[name])

    def enter(self, name: str) -> None:
        self.names.append(name)
        self.counts[name] += 1

    def end(self, name: str) -> None:
        """An end tag; that of an inline element or a cell's content never closes what is around it."""
        if name in INLINE:
            last = next((i for i in range(len(self.names) - 1, -1, -1) if self.names[i] not in INLINE), -1) if self.counts[name] else 0
            if self.counts[name] and name in self.names[last + 1 :]:
                self._leave({name}, set())
        else:
            self._leave({name}, set() if name in TABLE else {"td", "th"})


TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "body", "html"}


def pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The tags and texts of a page in order: tag name or "", text, in an article, in a side part.

    A side part ends with its element: at its end tag, at that of an element
    around it, or where HTML lets the end tag be left out.  It also ends where
    the main element or, for parts known by their names only, the page's first article opens.
    """
    at, article, articles = 0, 0, 0
    opened, side, depth = OpenElements(), "", 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            yield "", page[at : tag.start()], article > 0, bool(side)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing, attributes, within = tag[2], tag[4], bool(side)
        if closing:
            opened.end(name)
        else:
            opened.start(name)
        if side and (
            len(opened.names) < depth
            or not closing and (name == "main" or name == "article" and not articles and side not in ASIDE)
        ):
            side = ""
            within = within and closing
        if not closing and name not in VOID and not (attributes.endswith("/") and name == side):
            opened.enter(name)
            if not side and (
                name in ASIDE and not (article and name == "header") or name not in ("html", "body", "article", "main") and ASIDE_NAMES.search(attributes)
            ):
                side, depth = name, len(opened.names)
        if name == "article":
            articles += not closing
            article = max(0, article + (-1 if closing else 1))
        yield name, "", article > 0, bool(side) or within
    if at < len(page):
        yield "", page[at:], article > 0, bool(side)


def evidence(page: str) -> Counter:
    """How often each tag, and words (""), occur inside and outside the marked article."""
    found = Counter()
    for name, text, article, side in pieces(page):
        if not side:
            found[name, article] += 1 if name else len(text.split())
    return found


def learn_weights(pages: DataFrame, rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Score of a word ("") and of each tag, from about ``rows`` pages with an article element."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for page in batch.column(0).to_pylist():
                total.update(evidence(page))
            names, inside = zip(*total) if total else ((), ())
            yield pa.RecordBatch.from_pydict(
                {"name": pa.array(names, pa.string()), "inside": pa.array(inside, pa.bool_()), "n": pa.array(total.values(), pa.int64())}
            )

    marked = about(pages.filter(F.lower("html").contains("<article")), rows, "page_id")
    counts = marked.select("html").mapInArrow(count, "name string, inside boolean, n long")
    counts = counts.groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("a"), F.sum("n").alias("n")
    )
    weights = {"": 1.0}
    for row in counts.orderBy(F.desc("n"), "name").limit(200).collect():
        odds = math.log((row.a + 1) / (row.n - row.a + 1))
        weights[row.name] = min(3.0, max(0.2, odds)) if row.name == "" else min(-0.1, odds)
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the highest-scoring region, side parts left out; "" if nothing scores.

    White space runs become one space, character references characters.
    """
    word, other = weights[""], weights.get("div", -1.0)
    parts = list(pieces(page))
    best = total = 0.0
    begin, region = 0, (0, 0)
    for i, (name, text, _, side) in enumerate(parts):
        if total <= 0:
            total, begin = 0.0, i
        if side:
            continue  # left out of the text anyway, so an advert doesn't split the article
        total += weights.get(name, other) if name else len(text.split()) * word
        if total > best:
            best, region = total, (begin, i + 1)
    out = []
    for name, text, _, side in parts[slice(*region)]:
        if not side:
            out.append(" " if name and name not in INLINE else html.unescape(text))
    return " ".join("".join(out).split())


def extracted(page: Column, weights: dict[str, float]) -> Column:
    """The main text of each whole page; null pages have none."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", weights) for p in column.to_pylist()], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    text = extracted(F.col("html"), learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
