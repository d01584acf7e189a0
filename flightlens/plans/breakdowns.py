"""Yearly breakdowns by carrier, month, delay cause and cancellation code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import breakdowns
from flightlens.plans.sql_rules import flag, number, period, text, whole, with_flights
from flightlens.sources import landing


def carrier_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and file year: flights, cancellations, diversions, mean delay."""
    return breakdowns.carrier_year_report(landing.read_ontime_rows(spark, tables_dir))


def monthly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year and month: flights and mean arrival delay."""
    return breakdowns.monthly_delay_profile(landing.read_ontime_rows(spark, tables_dir))


def delay_cause_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year: lines carrying delay causes and the minutes of each cause."""
    return breakdowns.delay_cause_minutes(landing.read_ontime_rows(spark, tables_dir))


def cancellation_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year and cancellation code: cancelled lines."""
    return breakdowns.cancellation_code_counts(landing.read_ontime_rows(spark, tables_dir))


def route_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, the trend line of its yearly mean arrival delay."""
    return breakdowns.route_delay_trend(landing.read_typed_flights(spark, tables_dir))


def carrier_share_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport, year and carrier: departures and share of the airport's departures."""
    return breakdowns.carrier_share_by_airport(landing.read_ontime_rows(spark, tables_dir))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and origin airport, the part of arrival delay explained by late departure."""
    return breakdowns.delay_propagation(landing.read_typed_flights(spark, tables_dir))


_MEASURES = (
    f"count(*)::BIGINT AS flights, count(*) FILTER (WHERE {flag('Cancelled')} = 1)::BIGINT AS cancelled, "
    f"count(*) FILTER (WHERE {flag('Diverted')} = 1)::BIGINT AS diverted, avg({number('ArrDelay')}) AS avg_arr_delay"
)
CARRIER_YEAR_REPORT_SQL = (
    f"SELECT {period()} AS period, {text('UniqueCarrier')} AS carrier, {_MEASURES} FROM ontime_rows GROUP BY 1, 2"
)
_ANY_MONTH = whole('"Month"', "INTEGER", -2147483648.0, 2147483647.0)
_MONTH = f"(CASE WHEN {_ANY_MONTH} BETWEEN 1 AND 12 THEN {_ANY_MONTH} END)"
MONTHLY_DELAY_PROFILE_SQL = (
    f"SELECT {period()} AS period, {_MONTH} AS month, count(*)::BIGINT AS flights, "
    f"avg({number('ArrDelay')}) AS avg_arr_delay FROM ontime_rows GROUP BY 1, 2"
)
_CAUSES = breakdowns.DELAY_CAUSES
DELAY_CAUSE_MINUTES_SQL = (
    f"SELECT {period()} AS period, count(*) FILTER (WHERE "
    + " OR ".join(f"{number(c)} IS NOT NULL" for c in _CAUSES)
    + ")::BIGINT AS lines_with_cause, "
    + ", ".join(f"sum({number(c)}) AS {name}" for c, name in _CAUSES.items())
    + " FROM ontime_rows GROUP BY 1"
)
CANCELLATION_CODE_COUNTS_SQL = (
    f"SELECT {period()} AS period, {text('CancellationCode')} AS code, count(*)::BIGINT AS cancelled "
    f"FROM ontime_rows WHERE {flag('Cancelled')} = 1 GROUP BY 1, 2"
)
ROUTE_DELAY_TREND_SQL = with_flights(
    """
, yearly AS (
  SELECT Origin, Dest, period::DOUBLE AS x, avg(ArrDelay) AS y FROM flights
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest, period
)
, s AS (
  SELECT Origin, Dest, count(*) AS n, covar_pop(x, y) AS sxy, var_pop(x) AS sxx, avg(x) AS mx, avg(y) AS my
  FROM yearly WHERE y IS NOT NULL AND NOT isnan(y) GROUP BY Origin, Dest
)
SELECT Origin, Dest,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       mx AS mean_period, my AS mean_delay,
       n::BIGINT AS periods
FROM s
"""
)
CARRIER_SHARE_BY_AIRPORT_SQL = f"""
WITH c AS (
  SELECT {period()} AS period, {text('Origin')} AS airport, {text('UniqueCarrier')} AS carrier, count(*)::BIGINT AS flights
  FROM ontime_rows WHERE {text('Origin')} IS NOT NULL GROUP BY 1, 2, 3
)
SELECT period, airport, carrier, flights, share_pct FROM (
  SELECT *, flights / sum(flights) OVER (PARTITION BY period, airport) * 100.0 AS share_pct FROM c
) WHERE carrier IS NOT NULL
"""
DELAY_PROPAGATION_SQL = with_flights("""
SELECT period, Origin AS airport, count(*)::BIGINT AS late_flights,
       sum(greatest(ArrDelay, 0)) AS arr_delay_minutes,
       sum(greatest(least(DepDelay, ArrDelay), 0)) AS explained_minutes,
       sum(greatest(least(DepDelay, ArrDelay), 0)) / nullif(sum(greatest(ArrDelay, 0)), 0) AS explained_share
FROM flights WHERE isfinite(DepDelay) AND isfinite(ArrDelay) AND DepDelay > 0 GROUP BY 1, 2
""")
