"""Verdicts against a direct search through all rules."""

from __future__ import annotations

import random
import re

import pytest

from flightlens.llm import url_rules as ur


def brute_force(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"), key=lambda f: f[0])
    return host, path, best[1], best[2]


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_verdicts_equal_brute_force(spark, partitions):
    rng = random.Random(9)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "xa.com", "com", "net", "a-b.net", "a.net", "A.Net:80", "", "u@a.com", "é.org", "a.com."]
    paths = ["", "/", "/en/", "/en/x", "/de", "/de/1?x=://z/en/", "#/en/", "?/"]
    urls = [None, "", "no scheme", "://", "http:/a.com/"] + [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    urls += ["http://hot.a.com/en/"] * 300
    rules = ur.RULES + [("block", "a.com", ""), ("allow", "b.a.com", "/en"), ("block", "hot.a.com", "/en/"), ("allow", "com", "/de/1")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, range string")
        found = {r.page_id: tuple(r)[1:] for r in ur.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()}
        assert ur.judge_urls(pages.limit(0), spark.createDataFrame(rules, "verdict string, host string, path string")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: brute_force(u, rules) for i, u in enumerate(urls)}


def test_pages_table(spark, data_root):
    found = ur.judged_pages(spark, f"{data_root}/sf0.001").collect()
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: brute_force(u, ur.RULES) for i, u in pages.items()}
