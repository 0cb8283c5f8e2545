"""URL filtering by host rules and by association rules mined from judged URLs.

A URL is a set of tokens: the words of its host, path and query.  FP-growth
finds the token combinations that go with a verdict, and those that are
frequent and reliable enough become rules.  A URL is then judged by an inverted
index from tokens to rules: a rule fires when all its tokens are met.  Hand-written
host rules come first.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.sampling import about
from ratecraft.sources.storage import materialize, run_dir

ALLOW, BLOCK = "allow", "block"
#: Host and path of each rule, with its verdict.
HOST_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Judged URLs that rules are mined from; of more, a sample of about this size is taken.
TRAINING_URLS = 200_000
SUPPORT = 0.005
CONFIDENCE = 0.9
#: Tokens of one URL that enter the mining, those first that tell verdicts apart best.
#: Combinations grow as a power of two with them.  Judging uses all tokens.
BASKET = 12


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def host_rule(host: Column, path: Column, rules: dict[str, str] = HOST_RULES) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def tokens(url: Column) -> Column:
    """The different words of a URL, each with the part it stands in; digits count as ``0``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)://[^?#]*(.*)", 1)

    def words(part: Column, kind: str) -> Column:
        cut = F.split(F.regexp_replace(F.lower(part), r"\p{N}+", "0"), r"[^\p{L}\p{M}0]+")
        return F.transform(F.filter(cut, lambda w: w != ""), lambda w: F.concat(F.lit(f"{kind}:"), w))

    return F.array_distinct(F.concat(words(host(url), "host"), words(path(url), "path"), words(after, "query")))


def mine_rules(
    judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, rows: int = TRAINING_URLS
) -> DataFrame:
    """Token combinations that tell the verdict: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``judged`` has a ``url`` and a ``verdict``, ``allow`` or ``block``; every
    different URL counts once, and rows without either are left out.  A rule is
    kept if it is at least so frequent and reliable, and more reliable than the
    same rule with one token less.  Without judged URLs there are no rules.
    """
    spark, folder = judged.sparkSession, run_dir(judged.sparkSession, "url_rules")
    judged = judged.select("url", "verdict").filter(F.col("verdict").isin(ALLOW, BLOCK) & F.col("url").isNotNull())
    judged = materialize(spark, judged.distinct(), f"{folder}/judged")
    sample = about(judged, rows, "url").select("verdict", tokens(F.col("url")).alias("tokens"))
    blocked = F.avg((F.col("verdict") == BLOCK).cast("double"))
    n, share = sample.agg(F.count("*"), blocked).first()
    # A token is frequent only in its own share of URLs, so there are at most
    # (tokens a URL) / support of them.
    frequent = (
        sample.select("verdict", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"), blocked.alias("blocked"))
        .filter(F.col("n") >= max(1, support * n))
        .orderBy(F.desc(F.abs(F.col("blocked") - F.lit(share))), "token")
    )
    telling = F.array(*[F.lit(r.token) for r in frequent.collect()]).cast("array<string>")
    basket = F.slice(F.array_intersect(telling, "tokens"), 1, BASKET)
    baskets = sample.select(F.array_append(basket, F.col("verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    found = materialize(
        spark,
        found.select(
            F.array_sort("antecedent").alias("tokens"),
            F.col("consequent")[0].alias("verdict"),
            "confidence",
            "support",
        ).filter(F.col("verdict").isin(ALLOW, BLOCK)),
        f"{folder}/found",
    )
    shorter = found.select("tokens", "verdict", F.col("confidence").alias("enough"))
    dull = (
        found.withColumn("token", F.explode("tokens"))
        .withColumn("whole", F.col("tokens"))
        .withColumn("tokens", F.array_except("whole", F.array("token")))
        .join(shorter, ["tokens", "verdict"])
        .filter("enough >= confidence")
        .select(F.col("whole").alias("tokens"), "verdict")
    )
    return materialize(spark, found.join(dull, ["tokens", "verdict"], "left_anti"), f"{folder}/rules")


def judge(urls: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``urls`` with the verdict of the most reliable rule that fits, as column ``mined``.

    Ties go to the more frequent rule, then to ``block``.  A URL that no rule
    fits, null included, gets ``default``.  Other columns of ``urls`` are kept;
    a column of theirs called ``mined`` is replaced.
    """
    index = rules.withColumn("size", F.size("tokens")).withColumn("rule", F.xxhash64("tokens", "verdict"))
    index = index.withColumn("token", F.explode("tokens")).drop("tokens")
    known = [r.token for r in index.select("token").distinct().collect()]  # frequent tokens only
    # URLs with the same known tokens have the same verdict, so each such set is judged once.
    met = F.array_sort(F.filter(tokens(F.col("url")), lambda t: t.isin(known)))
    rows = urls.select(F.struct("*").alias("row"), met.alias("met"))
    verdicts = (
        rows.select("met").distinct().withColumn("token", F.explode("met"))
        .join(index, "token")
        .groupBy("met", "rule", "size", "verdict", "confidence", "support")
        .count()
        .filter("count = size")
        .groupBy("met")
        .agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("verdict"))
    )
    # Written first, so that its true size tells whether every task can have it whole.
    verdicts = materialize(urls.sparkSession, verdicts, run_dir(urls.sparkSession, "url_verdicts"))
    found = rows.join(verdicts, "met", "left").select("row", F.coalesce("verdict", F.lit(default)).alias("mined"))
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c != "mined"]
    return found.select(*kept, "mined")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL: the host rule's verdict, else that of mined rules.

    The pages that a host rule judges are the examples the other rules are mined from.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    pages = pages.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    pages = pages.withColumn("rule", host_rule(F.col("host"), F.col("path")))
    listed = F.create_map(*[F.lit(x) for item in HOST_RULES.items() for x in item])[F.col("rule")]
    rules = mine_rules(pages.select("url", listed.alias("verdict")))
    return judge(pages, rules).select(
        "page_id", "host", "path", "rule", F.coalesce(listed, "mined").alias("verdict")
    )
