"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are compared as Python values (``collect`` and ``fetchall``), so a
null and a NaN stay different.  Rows are paired by sorting on a coarse
form of every value, then doubles are compared with a relative and an
absolute tolerance of 1e-9.
"""

from __future__ import annotations

import math

import duckdb

TABLES = ("ontime_rows", "airports", "payload_files")
TOLERANCE = 1e-9


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _plain(v):
    """Python value with bytes as hex, ints as floats, lists as tuples."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, float):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(v) -> str:
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return "0" if abs(v) < 1e-6 else f"{v:.5g}"
    if isinstance(v, tuple):
        return repr(tuple(_key(x) for x in v))
    return "<null>" if v is None else repr(v)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows) -> list[tuple]:
    plain = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(plain, key=lambda r: tuple(_key(v) for v in r))


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(tables_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(spark_df, columns: list[str], rows: list[tuple]) -> None:
    assert spark_df.columns == columns
    a, b = _sorted(spark_df.collect()), _sorted(rows)
    assert len(a) == len(b)
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))]
    assert not diffs, diffs[:3]
