"""URL verdicts against rules tried one by one."""

import re

from tally.llm import url_filters

SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "a-b.org/x.y")]
URLS = [
    None, "", "example.com/en/", "http://example.com/en/page", "http://EXAMPLE.com/en/", "http://example.com/EN/",
    "http://sub.www.example.com/en/?q=http://x.net/", "http://notexample.com/en/", "http://example.com", "https://a-b.org/x.yz",
    "https://a-b.org/xzy", "ftp://x.a-b.org/x.y#f", "://com/", "http:///com/", "http://com?x", "x://y://com/", "http://com/\nsecond line",
]


def _plain(url):
    """Host, path and the longest fitting rule, or None."""
    after = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", after).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [
        (len(site), site, verdict) for verdict, site in SITES
        if f".{host}".endswith("." + site.split("/", 1)[0]) and path.startswith("/" + site.split("/", 1)[1])
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_site_rules(spark):
    d = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id int, url string, host string")
    found = url_filters.judge_urls(d, [url_filters.site_rule(*s) for s in SITES]).collect()
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in found} == {(i, *_plain(u)) for i, u in enumerate(URLS * 2)}
    assert len(found) == 2 * len(URLS)


def test_phrase_rules_give_way_to_site_rules(spark):
    urls = ["http://free.spins.net/", "http://freespins.net/", "http://free-spins.com/", "http://x.net/free-spins"]
    d = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [url_filters.phrase_rule("block", "free spins"), url_filters.site_rule("allow", "com/")]
    found = url_filters.judge_urls(d, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow"]
    assert url_filters.judge_urls(d.limit(0), rules).count() == 0


def test_rules_without_words_and_extra_columns(spark):
    urls = ["http://x.com", "http://x.com/a", "http://x.comx/", "http://x.日本/", "http://x.org/日本", "http://y.日本"]
    d = spark.createDataFrame([(i, u, 7, 8) for i, u in enumerate(urls)], "page_id int, url string, address int, found int")
    rules = [url_filters.site_rule("block", "COM"), url_filters.site_rule("block", "日本/")]
    found = url_filters.judge_urls(d, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "block", "allow", "allow"]
    assert {(r.address, r.found) for r in found} == {(7, 8)}
