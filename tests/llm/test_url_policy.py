from pyspark.sql import functions as F

from rfmlab.llm.url_policy import RULES, judge_pages


def brute(url):
    """Host, path, rule and its verdict by plain string handling."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_blocks_that_aliases_inherit(spark):
    canonical = lambda to: f"<html><head><LINK href='{to}' rel=canonical></head>"
    pages = [
        ("http://EXAMPLE.com/en/1", "x"), ("https://www.example.com/en/1", "x"), ("https://a.net/es/2?x=1#y", "x"), ("https://xnet/es/2", "x"),
        ("https://copy.org/a", canonical("http://example.com/en/7?a=1&amp;b=2")), ("http://www.copy.org/a/?utm_source=q", "x"),
        ("https://chain.org/b", '<meta http-equiv="refresh" content="0; url=//copy.org/a#top">'), ("https://free.org/c", canonical("/d")),
        ("https://ok.com/z", canonical("https://copy.org/a")), ("https://free.org/d/", ""), (None, canonical("https://example.com/en/1")),
        ("no scheme example.com/en/", None), ("https://net", None), ("https://b.net/de/://es/", None), ("https://free.org/" + "long/" * 50_000, None),
    ]
    rows = [(i, u, h, "x") for i, (u, h) in enumerate(pages)] + [(0, *pages[0], "y"), (None, *pages[4], "z")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_pages(table, rules).collect()
    assert len(got) == len(rows)
    inherited = {4, 6, None}  # 5 merely looks like 4
    for r in got:
        url = pages[4 if r.page_id is None else r.page_id][0]
        host, path, rule, verdict = brute(url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or ("block" if r.page_id in inherited else "allow")), url
    more = spark.createDataFrame([("https://free.org/c", "https://q.net/fr/"), (None, "x")], "a string, b string")
    assert {r.page_id for r in judge_pages(table, rules, more).where("verdict = 'block' AND rule IS NULL").collect()} == inherited | {7}
    assert judge_pages(table.where(F.lit(False)), rules).count() == 0
