"""URL parts, rule choice and shrunken host reputations on pages made up for the test."""

import pytest

from carepulse.llm import url_reputation as ur

URLS = [
    (1, "HTTP://A.Example.ORG/es/1?x=/fr/", "a.example.org", "/es/1", "example.org/es/", "block"),
    (2, "https://example.org/en/2#t", "example.org", "/en/2", "org/", "allow"),
    (3, "https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (4, "https://x.com/fr/9", "x.com", "/fr/9", "com/fr/", "allow"),
    (5, "no address", "", "", None, "allow"),
    (6, None, "", "", None, "allow"),
    (7, "http://x.org", "x.org", "", None, "allow"),
    (7, "a://b://c/d", "b:", "//c/d", None, "allow"),
    (None, "http://ÀB.net/p?q", "Àb.net", "/p", None, "allow"),
]


def test_parts_and_rules(spark):
    web = spark.createDataFrame([r[:2] for r in URLS], "page_id long, url string").selectExpr("*", "'clash' AS host", "1 AS label")
    got = [tuple(r)[:5] for r in ur.judge_urls(web).collect()]
    assert sorted(got, key=repr) == sorted(((r[0], *r[2:]) for r in URLS), key=repr)
    assert ur.judge_urls(web.limit(0)).count() == 0


def test_hosts_with_blocked_pages_are_blocked_beyond_their_rules(spark):
    rows = [f"http://bad.com/de/{i}" for i in range(40)] + [f"http://good{i % 4}.com/fr/{i}" for i in range(80)]
    rows += ["http://bad.com/en/1", "http://good1.com/en/1", "http://new.com/en/1", "http://once.com/de/1", "http://once.com/en/1"]
    web = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    verdicts = {r.host: r.verdict for r in ur.judge_urls(web).where("rule IS NULL").collect()}
    assert verdicts == {"bad.com": "block", "good1.com": "allow", "new.com": "allow", "once.com": "allow"}


def test_posterior_lies_between_the_host_and_its_domain(spark):
    judged = [("a.x.com", "block")] * 3 + [("b.x.com", "allow")] * 30 + [("c.x.com", None)]
    rows = {r.host: r for r in ur.host_reputation(spark.createDataFrame(judged, "host string, label string")).collect()}
    share = {h: r.alpha / (r.alpha + r.beta) for h, r in rows.items()}
    assert share["b.x.com"] < share["c.x.com"] < share["a.x.com"] < 1
    assert rows["a.x.com"].n == 3 and rows["c.x.com"].n == 0
    assert rows["b.x.com"].alpha + rows["b.x.com"].beta == pytest.approx(rows["c.x.com"].alpha + rows["c.x.com"].beta + 30)
