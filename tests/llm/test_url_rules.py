"""URL verdicts against a plain loop over all rules, on made-up URLs."""

import random
import re

from vitrine.llm.url_rules import UNWANTED_HOST_WORDS, host_word_rules, judge_urls, site_rules

SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "shop.org/sale")]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for verdict, site in SITES:
        of_host, slash, of_path = site.partition("/")
        if (host == of_host or host.endswith("." + of_host)) and path.startswith(slash + of_path):
            fits.append((len(site), site, verdict))
    if fits:
        return host, path, *max(fits)[1:]
    unwanted = set(re.split("[^a-z0-9]", host)) & set(UNWANTED_HOST_WORDS)
    return host, path, None, "block" if unwanted else "allow"


def test_equals_a_loop_over_all_rules(spark):
    rng = random.Random(2)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "a.b.net", "net", "xnet", "my-casino.org", "casinos.org", "shop.org",
             "m.shop.org", "example.com.au", "pills.example", "", "é.com", "İpoker.org", "a\nb.com", "user@host.com:80"]
    paths = ["", "/", "/en/", "/en", "/EN/", "/es/x", "/sale", "/sales/1", "/en/casino", "?a=/en/", "#/en/", "/en?x#y", "//en/", "/e\nn/"]
    urls = [None, "", "no scheme", "://", "http:/x", *(f"{rng.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths)]
    urls += urls[:40] + ["https://a.net/://b.com/en/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = site_rules(spark, SITES).unionByName(host_word_rules(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, "url", rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_patterns_without_tokens_and_signs_of_regular_expressions(spark):
    rows = [("part", "track", "block", False), ("signs", "/a+b(c)[d].$x/", "block", False), ("wild", "||cdn*.site.org/img", "block", False)]
    rules = spark.createDataFrame(rows, "rule string, pattern string, verdict string, named boolean")
    urls = ["http://x.org/mytracker", "http://x.org/a+b(c)[d].$x/", "http://x.org/aab(c)d.$x/", "http://cdn7.site.org/img7", "http://cdn/7.site.org/img"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, "url", rules).collect()}
    assert [got[u] for u in urls] == ["block", "block", "allow", "block", "allow"]
    assert judge_urls(pages.limit(0), "url", rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, "url", rules.limit(0), "keep").collect()} == {"keep"}
