"""URL rules against a plain search over all rules, and digest collisions."""

import re

import numpy as np
import pytest

from seatwise.llm import urls

URLS = [None, "", "no scheme", "http://example.org", "http://Example.ORG/es/x", "https://a.b.example.org/en/12?x#y",
        "http://example.org/en/2", "http://notexample.org/es/", "ftp://x.com/de/", "x://y.com?/de/", "http://com/fr/", "http:///de/",
        "http://a.com#/de/", "http://a.com/de/http://b.org/", "http://ÜBER.com/de/", "http://..com/de/", "http://x.com:80/de/"]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if host and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_equal_plain_search(spark):
    pages = spark.createDataFrame(list(enumerate(URLS + URLS)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as f")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_pages(pages).collect()}
    assert got == {i: plain(u, urls.RULES) for i, u in enumerate(URLS + URLS)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/de/")], "page_id long, url string")
    assert urls.judge_pages(pages, ()).first().verdict == "allow"
    assert urls.judge_pages(pages.limit(0)).count() == 0


def test_equal_digests_are_told_apart_by_the_stored_text(monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda key: len(key) % 3)
    rules = [urls.Rule("block" if i % 2 else "allow", f"site{i}.net", "/") for i in range(50)]
    index = urls.UrlIndex(np.frombuffer(urls.index_bytes(rules), np.uint8))
    keys = [f"site{i}.net/" for i in range(60)]
    found = index.find(keys)
    assert (found[50:] == -1).all() and len(set(found[:50])) == 50
    assert [bool(index.blocked[f]) for f in found[:50]] == [bool(i % 2) for i in range(50)]
