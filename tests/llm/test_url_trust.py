"""Page verdicts by rules and by host trust, on pages made up for the tests."""

from __future__ import annotations

from parcelframe.llm import url_trust
from parcelframe.llm.url_trust import ALLOW, BLOCK, UrlRule

COLUMNS = "page_id long, url string, html string, host string, rule string"


def judged(spark, pages, **options):
    df = spark.createDataFrame([(i, url, html, "another", "column") for i, (url, html) in enumerate(pages)], COLUMNS)
    return [tuple(r)[1:] for r in url_trust.judge_pages(df, **options).orderBy("page_id").collect()]


def test_rules_fit_hosts_subdomains_and_path_starts(spark):
    urls = ["http://Blog.Example.ORG/es/1?x=/en", "https://example.org/en/12", "http://a.org/x#y", "http://a.org", "http://notexample.com/de/7",
            "HTTP://COM/fr/", "http://example.com/es/", "http://aorg/", "mailto:x", None, "", "x://É.org?/es/", "http://a.net/http://b.org/"]
    assert judged(spark, [(u, None) for u in urls]) == [
        ("blog.example.org", "/es/1", "example.org/es/", BLOCK), ("example.org", "/en/12", "example.org/en/1", BLOCK),
        ("a.org", "/x", "org/", ALLOW), ("a.org", "", None, ALLOW), ("notexample.com", "/de/7", "com/de/", BLOCK),
        ("com", "/fr/", "com/fr/", ALLOW), ("example.com", "/es/", None, ALLOW), ("aorg", "/", None, ALLOW), ("", "", None, ALLOW),
        ("", "", None, ALLOW), ("", "", None, ALLOW), ("É.org", "", None, ALLOW), ("a.net", "/http://b.org/", None, ALLOW)]


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    link = lambda *hosts: " ".join(f'<a class="x" HREF="//{h}/p">x</a>' for h in hosts)
    pages = [("http://good.test/", link("friend.test")), ("http://bad.test/", link("victim.test", "good.test")),
             ("http://farm.test/", link("BAD.test", "farm.test")), ("http://ring.test/", link("farm.test")),
             ("http://friend.test/", link("bad.test")), ("http://victim.test/", "<a href='/home'>x</a>"), ("http://new.test/", None)]
    got = {host: verdict for host, _, _, verdict in judged(spark, pages, rules=rules, ratio=0.5)}
    assert got == {"good.test": ALLOW, "bad.test": BLOCK, "farm.test": BLOCK, "ring.test": BLOCK, "friend.test": ALLOW,
                   "victim.test": ALLOW, "new.test": ALLOW}


def test_spread_equals_the_fixed_point(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a")], "source string, target string")
    rank = {r["host"]: r["rank"] for r in url_trust.spread(links, spark.createDataFrame([("a", 1.0)], "host string, seed double"), tolerance=0.02).collect()}
    expected = dict.fromkeys("abc", 0.0)
    for _ in range(200):
        expected = {"a": 0.15 + 0.85 * expected["c"], "b": 0.425 * expected["a"], "c": 0.425 * expected["a"] + 0.85 * expected["b"]}
    assert all(abs(rank[h] - expected[h]) < 0.02 for h in "abc")


def test_repeated_rows_and_empty_table(spark):
    assert len(judged(spark, [("http://a.org/", "")] * 3)) == 3
    assert judged(spark, []) == []
