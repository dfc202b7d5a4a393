"""Addresses against plain string functions, and learned verdicts on held-out made-up addresses."""

import random
import re

import pytest

from fundlens.llm.url_filter import RULES, filter_urls, fit

PAGES = "page_id long, url string, host int, features string, label string"


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in RULES if ("." + host).endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fitting, key=len, default=None)


URLS = [
    None, "", "no scheme/at/all", "http://", "http://com/", "http://com", "https://A.B.COM/x?y#z", "http://example.com/en/1",
    "http://sub.example.com/en/", "http://www.example.com/en/1", "http://notexample.com/en/1", "http://example.com/en",
    "http://x.net/es/1", "http://x.net/fr/", "http://x.net/EN/1", "http://x.org/es/://y.com/", "http://İX.net/es/?q=1&r=2",
    "http://x.com?a/b", "http://x.com#/en/", "ftp://example.com:80/en/", "http://x.net/es/\nline", "http://x.org/" + "a一" * 50_000,
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, url, 1, "x", "y") for i, url in enumerate(URLS + URLS[:3])] + [(None, URLS[6], 1, "x", "y")], PAGES)
    labelled = spark.createDataFrame([], "url string, blocked boolean")
    found = filter_urls(pages, fit(labelled), RULES).collect()
    assert len(found) == len(URLS) + 4
    for row in found:
        host, path, rule = plain_verdict(URLS[row.page_id % len(URLS)] if row.page_id is not None else URLS[6])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, RULES.get(rule, "allow"))


def made_up_urls(n, seed):
    """Half articles with short addresses, half tracking links with many numbered parameters."""
    draw, rows = random.Random(seed), []
    for _ in range(n):
        blocked = draw.random() < 0.5
        numbers = "&".join(f"{draw.choice('abcd')}={draw.randrange(10**6)}" for _ in range(draw.randrange(3, 9) if blocked else draw.randrange(2)))
        rows.append((f"http://{draw.choice(['news', 'shop', 'blog'])}{draw.randrange(50)}.example.org/{draw.choice(['story', 'item'])}/{draw.randrange(999)}?{numbers}", blocked))
    return rows


@pytest.mark.parametrize("only", [None, True])
def test_learned_verdicts(spark, only):
    labelled = [(url, blocked) for url, blocked in made_up_urls(600, 1) if only is None or blocked == only]
    model = fit(spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, blocked boolean"), trees=5)
    held_out = made_up_urls(300, 2) + [(None, only)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(held_out)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in filter_urls(pages, model, {}).collect()}
    right = sum((verdicts[i] == "block") == (blocked if only is None else only) for i, (_, blocked) in enumerate(held_out))
    assert len(verdicts) == 301 and right >= (280 if only is None else 301)


def test_no_pages(spark):
    labelled = spark.createDataFrame(made_up_urls(50, 3), "url string, blocked boolean")
    assert filter_urls(spark.createDataFrame([], PAGES), fit(labelled, trees=2), RULES).collect() == []
