"""URL rules against a test of every rule on every URL."""

from __future__ import annotations

import re

from proofsheet.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a-b.net", "/", "block"), ("b.net", "/es/x", "allow"), (None, "/", "block"), ("org", None, "block"), ("io", "", "block")]
URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x=/fr/", "https://example.com/en/a", "https://notexample.com/en/a",
        "http://x.www.example.com/en/", "http://example.com", "http://example.com?u=http://b.net/es/", "http://example.com/EN/",
        "http://a-b.net/es/1", "http://b.net/es/x#t", "http://c.b.net/es/y", "http://net/es/", "http://a..net/es/", "x://io", "x://i.io#a",
        "http://\u00dcber.com/\nen", "http://com/", "http://com:80/", "http://example.com.evil.org/en/"] + ["http://hot.example.com/en/7"] * 40


def expected(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and p is not None
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return url, host, path, rule, verdict


def test_matches_every_rule_on_every_url(spark):
    pages = spark.createDataFrame([(u, "kept", 1) for u in URLS], "url string, note string, host int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    got = sorted((r.url, r.host, r.path, r.rule, r.verdict) for r in rows if r.url is not None)
    assert got == sorted(expected(u) for u in URLS if u is not None)
    assert sum(r.url is None and r.rule is None and r.host == "" for r in rows) == 1
    assert {r.note for r in rows} == {"kept"}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in judge_urls(pages, rules, default="block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), rules).count() == 0
