"""The file parse rules written as DuckDB SQL snippets.

These restate, independently of the Spark code, how a landed text field
reads: missing when null or exactly NA; numbers are trimmed of ASCII spaces
and must be a decimal or exponent numeral or a NaN / Infinity spelling.
The reference queries beside the jobs are built from these snippets.
"""

from __future__ import annotations

NUMERAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = 'NA')"


def trimmed(c: str) -> str:
    return f"trim({c}, ' ')"


def is_number(c: str) -> str:
    t = trimmed(c)
    return (
        f"(regexp_full_match({t}, '{NUMERAL_RE}') "
        f"OR regexp_full_match(lower({t}), '[+-]?(nan|infinity)'))"
    )


def number(c: str) -> str:
    t = trimmed(c)
    return (
        f"(CASE WHEN {missing(c)} THEN NULL "
        f"WHEN regexp_full_match({t}, '{NUMERAL_RE}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+]?infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '-infinity') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def whole(c: str, sql_type: str, low: float, high: float) -> str:
    t = trimmed(c)
    d = number(c)
    return (
        f"(CASE WHEN {missing(c)} THEN NULL "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) "
        f"WHEN NOT isnan({d}) AND {d} >= {low!r} AND {d} <= {high!r} AND {d} = floor({d}) "
        f"THEN CAST({d} AS {sql_type}) END)"
    )


def flag(c: str) -> str:
    d = number(c)
    return (
        f"(CASE WHEN NOT isnan({d}) AND {d} > -2147483649.0 AND {d} < 2147483648.0 "
        f"THEN CAST(trunc({d}) AS INTEGER) END)"
    )


def finite(c: str) -> str:
    d = number(c)
    return f"(CASE WHEN NOT isnan({d}) AND abs({d}) < CAST('Infinity' AS DOUBLE) THEN {d} END)"


def whole_int(c: str) -> str:
    return whole(c, "INTEGER", -2147483648.0, 2147483647.0)


def date() -> str:
    y, m, d = (f"CAST({whole_int(c)} AS VARCHAR)" for c in ('"Year"', '"Month"', "DayofMonth"))
    return f"TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"


def text(c: str) -> str:
    return f"(CASE WHEN {missing(c)} THEN NULL ELSE {c} END)"


def period(c: str = "source_file") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]{{4}})\\.csv$', 1), '') AS INTEGER)"


# The typed flights over the landed lines, as a DuckDB query.
TYPED_FLIGHTS_SQL = f"""
SELECT
  {period()} AS period,
  {whole('"Year"', 'INTEGER', -2147483648.0, 2147483647.0)} AS "Year",
  {whole('FlightNum', 'BIGINT', -9.223372036854775e18, 9.223372036854774e18)} AS FlightNum,
  {number('ArrDelay')} AS ArrDelay,
  {number('DepDelay')} AS DepDelay,
  {text('Origin')} AS Origin,
  {text('Dest')} AS Dest,
  {number('Distance')} AS Distance,
  {flag('Cancelled')} AS Cancelled,
  {flag('Diverted')} AS Diverted
FROM ontime_rows
"""


def with_flights(body: str) -> str:
    """A query over the typed flights, visible as ``flights``."""
    return f"WITH flights AS ({TYPED_FLIGHTS_SQL})\n{body}"


RAW_COLUMN_LIST = (
    'source_file, ingest_ts, "Year", "Month", DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, '
    "CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, "
    "DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, "
    "WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay"
)
