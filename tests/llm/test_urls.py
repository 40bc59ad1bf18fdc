import os
from urllib.parse import urlsplit

from txnrisk.llm.urls import RULES, judge_urls


def test_rules_and_parts(spark):
    cases = {
        "http://a.EXAMPLE.net/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/de/": ("example.net", "/de/", "net/"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None),
        "http://x.example.com/de/1#a": ("x.example.com", "/de/1", "example.com/de/"),
        "http://b.org/fr/?a=b": ("b.org", "/fr/", "org/fr/"),
        "http://b.net?x=/": ("b.net", "", None),
        "x://y://z/": ("y:", "//z/", None),
        "b.net/": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "h", "s") for i, u in enumerate(cases)] + [(None, None, "h", "s")], "page_id long, url string, host string, suffix string")
    got = judge_urls(pages).collect()
    assert len(got) == len(pages.collect())
    for r in got:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule) == cases[list(cases)[r.page_id]]
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, {}).collect()} == {"allow"}


def test_trees_learn_what_labelled_urls_look_like(spark):
    good = [(i, f"https://site{i % 7}.example.org/news/story-about-{'abcdefgh'[i % 8]}") for i in range(200)]
    bad = [(1000 + i, f"http://x{i * 7919 % 10007}.shop.biz/{i * 104729}?a={i}&b=2&c=3&id={i * 31}") for i in range(200)]
    rules = {"site1.example.org/": "allow", "site2.example.org/": "allow", "site3.example.org/": "allow"}
    rules |= {f"x{i * 7919 % 10007}.shop.biz/": "block" for i in range(60)}
    got = judge_urls(spark.createDataFrame(good + bad, "page_id long, url string"), rules).where("rule is null").collect()
    right = [(r.page_id >= 1000) == (r.verdict == "block") for r in got]
    assert len(right) > 200 and sum(right) / len(right) > 0.95


def test_hosts_on_pages(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet"))
    url = {r.page_id: urlsplit(r.url) for r in pages.select("page_id", "url").collect()}
    for r in judge_urls(pages).collect():
        assert (r.host, r.path) == (url[r.page_id].netloc.lower(), url[r.page_id].path)
