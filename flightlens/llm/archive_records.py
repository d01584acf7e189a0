"""Archive records derived from web responses: metadata and plain text.

For every response two WARC/1.1 records are made.  The ``metadata`` record
holds the page's title, language and links; the ``conversion`` record its
plain text.  Both name the response they come from, and keep its address,
date, payload digest and HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<head\b.*?(?:</head\s*>|(?=<body\b)|\Z)", re.I | re.S)
# The rest of a tag: it ends where another tag opens, so open tags are never read twice.
_REST = r"[^<>]*(?:<(?![/!?a-zA-Z])[^<>]*)*>"
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre)\b" + _REST, re.I)
_TAG = re.compile("<[/!?a-zA-Z]" + _REST)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<(a|img|link|script|iframe)\b[^<>]*?(?:<(?![/!?a-zA-Z])[^<>]*?)*?\b(href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
RECORD = (
    "response_id string, record_type string, record_id string, refers_to string, target_uri string,"
    " payload_digest string, block_digest string, content_type string, block string, record binary"
)


def plain_text(page: str) -> str:
    """Visible text, one line per block."""
    text = _TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def _one_line(text: str) -> str:
    return " ".join(text.split())


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_fields(page: str, headers: str) -> str:
    """Metadata block: one ``name: value`` line each for title, language, links and source headers."""
    fields = []
    if title := _TITLE.search(page):
        fields.append(("title", _one_line(html.unescape(title[1]))))
    if language := _LANGUAGE.search(page):
        fields.append(("language", language[1]))
    for tag, attribute, *target in _LINK.findall(page):
        fields.append(("outlink", f"{_one_line(html.unescape(''.join(target)))} {tag.lower()}/@{attribute.lower()}"))
    fields += [("http-header", line.strip()) for line in headers.splitlines() if line.strip()]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORD.split(", ")]
    for batch in batches:
        kept = batch.select(range(5, batch.num_columns))
        for begin in range(0, batch.num_rows, 500):
            rows = []
            for source, address, date, headers, page in zip(*(c.to_pylist() for c in batch.slice(begin, 500).columns[:5])):
                page, address = page or "", _one_line(address or "")
                payload = _digest(page.encode())
                for kind, content_type, block in (
                    ("metadata", "application/warc-fields", page_fields(page, headers or "")),
                    ("conversion", "text/plain; charset=utf-8", plain_text(page)),
                ):
                    data = block.encode()
                    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{source} {kind}").urn
                    head = [
                        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{own}>", f"WARC-Refers-To: {source}",
                        *([f"WARC-Target-URI: {address}"] if address else []), f"WARC-Date: {date}",
                        f"WARC-Source-Payload-Digest: {payload}", f"WARC-Block-Digest: {_digest(data)}",
                        f"Content-Type: {content_type}", f"Content-Length: {len(data)}",
                    ]
                    record = "\r\n".join(head).encode() + b"\r\n\r\n" + data + b"\r\n\r\n"
                    rows.append((source, kind, f"<{own}>", source, address or None, payload, _digest(data), content_type, block, record))
            own_columns = [pa.array(v, pa.binary() if n == "record" else pa.string()) for n, v in zip(names, zip(*rows))]
            source_rows = pa.array([begin + k // 2 for k in range(len(rows))])
            yield pa.record_batch([*kept.take(source_rows).columns, *own_columns], [*kept.schema.names, *names])


def derive_records(responses: DataFrame, *keep: str) -> DataFrame:
    """Metadata and conversion records of ``responses (response_id, url, date,
    headers, html)``, each with the response's columns named in ``keep``.

    A null page gives two records with empty blocks; a null address is left
    out.  Record ids follow from the response's, so a second run makes the
    same records.  Concatenating ``record`` gives a valid WARC file.
    """
    columns = [F.col(c).cast("string") for c in ("response_id", "url", "date", "headers", "html")]
    kept = "".join(f"`{c}` {responses.schema[c].dataType.simpleString()}, " for c in keep)
    return responses.select(*columns, *keep).mapInArrow(_records, kept + RECORD)


def responses_of(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", place: Column | None = None) -> DataFrame:
    """Stored pages as responses.  The id follows from page id and address, and
    from ``place`` where given, which tells repeated rows apart.  Pages carry no
    fetch date, so one is given for all."""
    key = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url", *([] if place is None else [place])))
    urn = F.regexp_replace(key, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")
    return pages.select(
        "page_id", urn.alias("response_id"), "url", F.lit(date).alias("date"), F.lit("Content-Type: text/html").alias("headers"), "html"
    )


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived records of every page of ``pages``, each stored row a response of its own."""
    place = F.concat_ws(":", "_metadata.file_name", F.col("_metadata.row_index").cast("string"))
    return derive_records(responses_of(spark.read.parquet(f"{tables_dir}/pages.parquet"), place=place), "page_id")
