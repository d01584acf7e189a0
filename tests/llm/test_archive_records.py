"""Derived archive records: text, links and references."""

from __future__ import annotations

import base64
import hashlib
import time

from flightlens.llm import archive_records as ar

PAGE = """<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body>
<!-- <p>gone</p> --><script>var t="</p>";</script><p>One <b>two</b> 3 &lt; 4<br>next</p><a href='/x?a=1&amp;b=2'>link</a></body></html>"""


def test_text_and_fields():
    assert ar.plain_text(PAGE) == "One two 3 < 4\nnext\nlink"
    assert ar.page_fields(PAGE, "X-A: 1\r\n\r\n") == "title: A & B\r\nlanguage: en\r\noutlink: /x?a=1&b=2 a/@href\r\nhttp-header: X-A: 1\r\n"
    assert ar.plain_text("a < b <unclosed") == "a < b <unclosed" and ar.plain_text("<script>x") == ""


def test_records_refer_to_their_response(spark):
    rows = [(1, "http://a.com/", PAGE, "x"), (2, None, None, "x"), (3, "http://a.com/", "", "x"), (3, "http://a.com/", "", "x")]
    responses = ar.responses_of(spark.createDataFrame(rows, "page_id long, url string, html string, record string"))
    ids = {r.page_id: r.response_id for r in responses.collect()}
    found = ar.derive_records(responses).collect()
    assert len(found) == 2 * len(rows) and {r.refers_to for r in found} == set(ids.values())
    text = next(r for r in found if r.record_type == "conversion" and r.refers_to == ids[1])
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert text.payload_digest == digest(PAGE.encode()) and text.block_digest == digest(text.block.encode())
    head, _, body = bytes(text.record).partition(b"\r\n\r\n")
    assert body == text.block.encode() + b"\r\n\r\n"
    assert f"WARC-Refers-To: {ids[1]}" in head.decode() and f"Content-Length: {len(text.block.encode())}" in head.decode()
    assert ar.derive_records(responses.limit(0)).collect() == []


def test_repeated_pages_are_records_of_their_own(spark, tmp_path):
    page = spark.createDataFrame([(7, "http://a.com/", PAGE)], "page_id long, url string, html string")
    page.unionAll(page).unionAll(page).coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    first, again = (ar.page_records(spark, str(tmp_path)).select("page_id", "record_id").collect() for _ in range(2))
    assert len({r.record_id for r in first}) == 6 and {r.page_id for r in first} == {7}
    assert sorted(first) == sorted(again)


def test_a_long_page_of_open_tags_is_read_once():
    page = "<a " * 350_000
    begun = time.process_time()
    assert ar.plain_text(page) == page.strip() and ar.page_fields(page, "") == ""
    assert time.process_time() - begun < 5
    assert ar.plain_text('<a title="1 < 2" href=x>link</a>') == "link"
    assert ar.page_fields('<a title="1 < 2" href=x>', "") == "outlink: x a/@href\r\n"
