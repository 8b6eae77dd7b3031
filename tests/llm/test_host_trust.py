from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.host_trust import SITE_RULES, Rule, fitting_rule, host_links, judge_pages, spread, url_host, url_path

RULES = [Rule("allow", "good.example"), Rule("block", "bad.example"), Rule("block", "good.example", "/ads/")]


def link(*hosts):
    return "<html>" + "".join(f'<p><A class="x" href="https://{h}/p?q">go</a>' for h in hosts) + "</html>"


# Pages made up for the test: id, url, html.
PAGES = [
    (1, "https://good.example/a", link("FRIEND.example", "good.example")),
    (2, "https://www.good.example/ads/1", link()),
    (3, "http://bad.example/", link("victim.example")),
    (4, "http://promoter.example/x", link("bad.example", "bad.example")),
    (5, "http://friend.example/x?y#z", '<a href="/local">no host</a><a href=//second.example>plain</a>'),
    (6, "http://victim.example", link()), (7, "http://second.example/", None), (8, "http://alone.example/", ""),
    (9, None, None), (9, "no scheme", "x"), (None, "http://Bad.Example?x", link()), (10, "http://a.promoter.example/q", ""),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*p, "x", 1) for p in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, pages int")


def test_url_parts(spark):
    urls = {"http://A.b/C?d#e": ("a.b", "/C"), "x://h": ("h", ""), "h/p": ("", ""), None: ("", ""), "a://b?c/d": ("b", ""),
            "http://h/p://q": ("h", "/p://q"), "://É.x#": ("É.x", ""), "http://h:80//a\nb": ("h:80", "//a\nb")}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == urls


def test_verdicts(pages):
    rows = judge_pages(pages, RULES).collect()
    assert len(rows) == len(PAGES)
    assert {(r["page_id"], r["host"]): (r["rule"], r["verdict"]) for r in rows} == {
        (1, "good.example"): ("good.example/", "allow"), (2, "www.good.example"): ("good.example/ads/", "block"),
        (3, "bad.example"): ("bad.example/", "block"), (4, "promoter.example"): (None, "block"),
        (5, "friend.example"): (None, "allow"), (6, "victim.example"): (None, "allow"),
        (7, "second.example"): (None, "allow"), (8, "alone.example"): (None, "allow"), (9, ""): (None, "allow"),
        (None, "bad.example"): (None, "block"), (10, "a.promoter.example"): (None, "block")}


def test_longest_rule_wins(spark):
    urls = {"http://x.org/a": "org/", "http://example.org/es/a": "example.org/es/", "http://example.org/en/19": "example.org/en/1",
            "http://example.org/en/2": "org/", "http://org": None, "http://xorg/": None, "http://a.com/de/": "com/de/",
            "http://a.com/fr": None}
    url = F.col("url")
    found = fitting_rule(SITE_RULES, url_host(url), url_path(url))["rule"].alias("rule")
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", found).collect()
    assert {r["url"]: r["rule"] for r in rows} == urls


def test_spread_equals_power_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 3), ("c", "a", 1), ("d", "c", 1), ("c", "e", 4)]
    seeds = [("a", 1.0, 0.0), ("d", 0.5, 0.0), ("e", 0.0, 1.0), ("b", 0.0, 0.25)]
    got = spread(spark.createDataFrame(edges, "source string, target string, pages long"),
                 spark.createDataFrame(seeds, "host string, trust double, distrust double"), 0.5, 0.01).collect()
    for column, ways, start in (("trust", edges, 1), ("distrust", [(b, a, n) for a, b, n in edges], 2)):
        total, moving = Counter(), Counter({s[0]: s[start] for s in seeds})
        out = Counter()
        for a, _, n in ways:
            out[a] += n
        left = 1.0
        while True:
            total.update(moving)
            if left <= 0.01:
                break
            now, left = Counter(), left * 0.5
            for a, b, n in ways:
                now[b] += 0.5 * moving[a] * n / out[a]
            moving = now
        assert {r["host"]: r[column] for r in got} == pytest.approx({r["host"]: total[r["host"]] for r in got})


def test_links(pages):
    named = pages.select(url_host(F.col("url")).alias("host"), "html")
    assert {tuple(r) for r in host_links(named).collect()} == {
        ("good.example", "friend.example", 1), ("bad.example", "victim.example", 1), ("promoter.example", "bad.example", 1),
        ("friend.example", "second.example", 1), ("good.example", "www.good.example", 1),
        ("www.good.example", "good.example", 1), ("promoter.example", "a.promoter.example", 1),
        ("a.promoter.example", "promoter.example", 1)}


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
