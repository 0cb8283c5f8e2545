"""Host rules, and rules mined from judged URLs."""

from __future__ import annotations

import pytest

from ratecraft.llm import url_rules

# Made-up addresses.
URLS = {
    "https://a.example.com/en/x?q=/de/": ("a.example.com", "/en/x", "example.com/en/", "block"),
    "http://WWW.Example.com/en/#top": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://one.net/fr/": ("one.net", "/fr/", "net/fr/", "block"),
    "x://one.net/fr": ("one.net", "/fr", None, None),
    "x://one.com?a=/": ("one.com", "", None, None),
    "x://ÉA.com/É": ("Éa.com", "/É", "com/", "allow"),
    "no address": ("", "", None, None),
    "a://b://c/d": ("b:", "//c/d", None, None),
    None: ("", "", None, None),
    "": ("", "", None, None),
}


def test_host_rules_on_odd_urls(spark, tmp_path):
    rows = [(i, url, "") for i, url in enumerate(URLS)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()}
    for i, (host, path, rule, verdict) in enumerate(URLS.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")


def test_rules_need_all_their_tokens(spark):
    # Casinos are blocked unless they are in the news, and so is one shop's basket.
    judged = [
        *((f"http://casino{i}.org/play/{i}", "block") for i in range(20)),
        *((f"http://casino{i}.org/news/{i}", "allow") for i in range(20)),
        *((f"http://paper{i}.org/news/{i}", "allow") for i in range(20)),
        *((f"http://shop.org/basket?id={i}", "block") for i in range(20)),
        ("http://shop.org/", None),
        (None, "block"),
    ]
    rules = url_rules.mine_rules(spark.createDataFrame(judged, "url string, verdict string"), support=0.05)
    found = {(tuple(r.tokens), r.verdict): r for r in rules.collect()}
    assert found[("path:news",), "allow"].confidence == 1
    assert found[("path:play",), "block"].support == pytest.approx(0.25)
    assert not any(set(tokens) > {"path:news"} for tokens, _ in found)
    urls = {
        "https://other.org/news/casino": "allow",
        "https://casino9.org/play": "block",
        "https://shop.org/basket": "block",
        "https://new.org": "allow",
        None: "allow",
    }
    rows = spark.createDataFrame([(u, v, 1, 2) for u, v in urls.items()], "url string, verdict string, row int, met int")
    judged = url_rules.judge(rows, rules)
    assert judged.columns == ["url", "verdict", "row", "met", "mined"]
    assert all(r.mined == r.verdict and (r.row, r.met) == (1, 2) for r in judged.collect())


def test_no_judged_urls(spark):
    none = spark.createDataFrame([], "url string, verdict string")
    rules = url_rules.mine_rules(none)
    assert rules.count() == 0
    assert url_rules.judge(none, rules).count() == 0
    one = spark.createDataFrame([("http://a.org",)], "url string")
    assert [r.mined for r in url_rules.judge(one, rules, "block").collect()] == ["block"]
