"""Allow and block verdicts for pages, shared by all addresses of a page.

Redirects and canonical links say that addresses stand for the same page.
Their connected components carry a block from any address of a page to the
others, unless a rule speaks about the address itself.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.llm.graph import connected_components
from rfmlab.session import materialize

#: Host, path and verdict of each rule; a rule also holds for subdomains and for longer paths.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash sign or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash sign or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _declared(html: Column, tag: str, link: str) -> Column:
    """The address in the first tag that fits, or null."""
    found = F.regexp_extract(F.regexp_extract(html, tag, 0), link, 1)
    return F.when(found != "", F.regexp_replace(found, "&amp;", "&"))


def _absolute(link: Column, url: Column) -> Column:
    """A link with scheme and host; those relative to the page's folder are left out, as null."""
    scheme = F.regexp_extract(url, "^([^:/?#]*):", 1)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(scheme, F.lit("://"), url_host(url), link))
    )


def same_page_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses (``a``, ``b``) that stand for one page, as its canonical link or refresh tag says."""
    canonical = _declared(F.col("html"), r"(?is)<link\s[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = _declared(F.col("html"), r"(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)")
    # What follows a hash sign is a place within the page.
    page = F.substring_index(F.col("url"), "#", 1)
    links = F.transform(F.array(_absolute(canonical, F.col("url")), _absolute(refresh, F.col("url")), page), lambda link: F.substring_index(link, "#", 1))
    return pages.where(F.contains("url", F.lit("://"))).select(F.col("url").alias("a"), F.explode(links).alias("b")).where("a <> b").distinct()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest fitting rule and its verdict, or nulls, to distinct addresses (``url``)."""
    parts = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    fitting = (
        urls.select("url", url_path(F.col("url")).alias("path"), F.explode(suffixes).alias("rule_host"))
        .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
        .select("url", F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict").alias("found"))
        .groupBy("url").agg(F.max_by("found", F.struct(F.length("found.rule"), "found.rule", "found.rule_verdict")).alias("found"))
    )
    return urls.join(fitting, "url", "left").select("url", "found.rule", F.col("found.rule_verdict").alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block);
    ``redirects``, if known from a crawl, has pairs of addresses ``a`` and
    ``b``.  The longest rule that fits an address decides.  An address without
    a rule is blocked if a rule blocks any address of the same page, and
    allowed otherwise.  A null address, or one without ``://``, has no host,
    path or rule and is allowed.  Only stated links count: addresses that merely
    look alike are different pages.  Other columns of ``pages`` are ignored,
    repeated rows stay, and an empty table gives an empty result.  Returns ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``, one row for each row of ``pages``.
    """
    links = same_page_links(pages)
    links = materialize(links if redirects is None else links.unionByName(redirects.select("a", "b")).distinct(), "same-page")
    urls = links.select(F.col("a").alias("url")).unionByName(links.select(F.col("b").alias("url"))).unionByName(pages.select("url")).where("url IS NOT NULL").distinct()
    judged = materialize(match_rules(urls, rules), "judged-urls")
    places = connected_components(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    placed = judged.withColumn("node", F.xxhash64("url")).join(places, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocked = placed.where("verdict = 'block'").select("component", F.lit("block").alias("inherited")).distinct()
    verdicts = placed.join(blocked, "component", "left").select("url", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on all pages under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"), rules)
