"""Allow and block rules for URLs by a sorted sweep.

A host is written with its labels reversed (``www.example.com`` becomes
``com/example/www/``), so a rule covers one interval of sorted hosts: its own
host and all subdomains.  Rules and URLs are sorted together; a sweep keeps
the stack of rules whose interval it is in.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.sampling import hash_sample

#: Hosts sampled to cut the sorted hosts into even ranges; they never change a verdict.
SAMPLED_HOSTS = 2_000
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
_KINDS = "range int, host_key binary, is_url boolean, id long, host string, path string, verdict string"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A to Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _host_key(host: Column) -> Column:
    """Reversed labels, each closed by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")).cast("binary")


def _deal(bounds: list[bytes], is_url: bool):
    """Give each row its range.  A rule goes to every range its interval
    touches.  A host so frequent that it fills several ranges is spread over
    them by id."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, rows = [], []
            for row, (key, number) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                low = bisect_left(bounds, key)
                if is_url:
                    ranges.append(low + (number or 0) % (bisect_right(bounds, key) - low + 1))
                    rows.append(row)
                else:
                    touched = range(low, bisect_left(bounds, key[:-1] + b"0") + 1)
                    ranges += touched
                    rows += [row] * len(touched)
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *batch.take(pa.array(rows, pa.int64())).columns], ["range", *batch.schema.names])

    return deal


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk rules and URLs in host order.  Each entry of the stack is a host
    with its rules by path and the lengths of those paths."""
    stack: list[tuple[bytes, dict[str, tuple[str, str]], list[int]]] = []
    current = None
    for batch in batches:
        kept, rules, verdicts = [], [], []
        columns = [batch.column(k).to_pylist() for k in range(7)]
        for row, (part, key, is_url, _, host, path, verdict) in enumerate(zip(*columns)):
            if part != current:
                stack, current = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                _, by_path, lengths = stack[-1]
                by_path[path] = min(by_path.get(path, (verdict, host + path)), (verdict, host + path))
                if len(path) not in lengths:
                    lengths.append(len(path))
                continue
            best = max(
                (by_path[path[:n]][::-1] for _, by_path, lengths in stack for n in lengths if path[:n] in by_path),
                key=lambda rule: len(rule[0]),
                default=(None, None),
            )
            kept.append(row)
            rules.append(best[0])
            verdicts.append(best[1])
        some = batch.take(pa.array(kept, pa.int64()))
        yield pa.record_batch(
            {
                "page_id": some.column(3), "host": some.column(4), "path": some.column(5),
                "rule": pa.array(rules, pa.string()), "verdict": pa.array(verdicts, pa.string()),
            }
        )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Apply ``rules (verdict, host, path)`` to every URL.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's.  The longest fitting rule (host and path together) decides;
    of equal rules with different verdicts, ``allow`` wins.  Returns
    ``(page_id, host, path, rule, verdict)``.  Without a fitting rule the rule
    is null and the verdict ``default``.  A null URL, or one without ``://``,
    has an empty host and path.
    """
    urls = pages.select(F.col(id_column).cast("long").alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    urls = urls.select(_host_key(F.col("host")).alias("host_key"), F.lit(True).alias("is_url"), "id", "host", "path", F.lit(default).alias("verdict"))
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    own = rules.where("host is not null and path is not null").select(
        _host_key(host).alias("host_key"), F.lit(False).alias("is_url"), F.lit(0).cast("long").alias("id"), host.alias("host"), "path", "verdict"
    )
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(bytes(r[0]) for r in hash_sample(urls.select("host_key", "id"), SAMPLED_HOSTS, "id", "host_key").collect())
    bounds = [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []
    both = urls.mapInArrow(_deal(bounds, True), _KINDS).unionByName(own.mapInArrow(_deal(bounds, False), _KINDS))
    swept = both.repartition(ranges, "range").sortWithinPartitions("range", "host_key", "is_url").mapInArrow(
        _sweep, "page_id long, host string, path string, rule string, verdict string"
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of RULES on every URL of ``pages``."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
