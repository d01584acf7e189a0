"""Yearly trend reports, each one scan of the typed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import cleaning, trends
from flightlens.plans.sql_rules import with_flights
from flightlens.sources import landing
from flightlens.sources.sinks import store_and_read


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_typed_flights(spark, tables_dir)


def _stored(spark: SparkSession, df: DataFrame, name: str, tables_dir: str, by_period: bool = False) -> DataFrame:
    return store_and_read(spark, df, name, (tables_dir,), ["period"] if by_period else None)


def flight_count_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per file year: null Year, late rows and repeats all count."""
    return _stored(spark, trends.flights_per_year(_flights(spark, tables_dir)), "flight_count_trend", tables_dir)


def arr_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per file year, early arrivals included."""
    return _stored(spark, trends.avg_arr_delay_per_year(_flights(spark, tables_dir)), "arr_delay_trend", tables_dir)


def distance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per file year and that mean rounded half to even."""
    return _stored(spark, trends.avg_distance_per_year(_flights(spark, tables_dir)), "distance_trend", tables_dir)


def cancelled_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the cancellation flag per file year."""
    return _stored(spark, trends.cancelled_per_year(_flights(spark, tables_dir)), "cancelled_trend", tables_dir)


def diverted_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a diversion flag of exactly 1 per file year."""
    return _stored(spark, trends.diverted_per_year(_flights(spark, tables_dir)), "diverted_trend", tables_dir)


def diverted_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diverted lines as a percentage of all lines, per file year."""
    return _stored(spark, trends.diverted_pct_per_year(_flights(spark, tables_dir)), "diverted_share_trend", tables_dir)


def cancelled_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cancelled (flag exactly 1) as a percentage of all lines, per file year."""
    return _stored(spark, trends.cancelled_pct_per_year(_flights(spark, tables_dir)), "cancelled_share_trend", tables_dir)


def total_arr_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total of arrival delay minutes per file year."""
    return trends.total_arr_delay_per_year(_flights(spark, tables_dir))


def yearly_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest yearly value of every yearly metric."""
    return trends.yearly_extremes(_flights(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yearly metric in one table, stored partitioned by file year."""
    return _stored(spark, trends.yearly_summary(_flights(spark, tables_dir)), "yearly_summary", tables_dir, True)


def clean_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly summary of the flights left after the drop-null clean-up."""
    clean = cleaning.drop_null_rows(_flights(spark, tables_dir))
    return trends.yearly_summary(clean)


def arr_delay_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line through the yearly mean arrival delays."""
    return trends.trend_line(trends.avg_arr_delay_per_year(_flights(spark, tables_dir)))


_SUMMARY_COLUMNS = """
  count(*)::BIGINT AS flights,
  avg(ArrDelay) AS avg_arr_delay,
  avg(Distance) AS avg_distance,
  round_even(avg(Distance), 0) AS rounded_distance,
  sum(Cancelled)::BIGINT AS cancelled_sum,
  count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled,
  count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted,
  sum(ArrDelay) AS total_arr_delay,
  (count(*) FILTER (WHERE Cancelled = 1))::DOUBLE / count(*)::DOUBLE * 100 AS cancelled_pct,
  (count(*) FILTER (WHERE Diverted = 1))::DOUBLE / count(*)::DOUBLE * 100 AS diverted_pct
"""

FLIGHT_COUNT_TREND_SQL = with_flights("SELECT period, count(*)::BIGINT AS flights FROM flights GROUP BY period")
ARR_DELAY_TREND_SQL = with_flights("SELECT period, avg(ArrDelay) AS avg_arr_delay FROM flights GROUP BY period")
DISTANCE_TREND_SQL = with_flights(
    "SELECT period, avg(Distance) AS avg_distance, round_even(avg(Distance), 0) AS rounded_distance "
    "FROM flights GROUP BY period"
)
CANCELLED_TREND_SQL = with_flights("SELECT period, sum(Cancelled)::BIGINT AS cancelled FROM flights GROUP BY period")
DIVERTED_TREND_SQL = with_flights(
    "SELECT period, count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted FROM flights GROUP BY period"
)
DIVERTED_SHARE_TREND_SQL = with_flights(
    "SELECT period, count(*) FILTER (WHERE Diverted = 1)::BIGINT AS diverted, count(*)::BIGINT AS flights, "
    "(count(*) FILTER (WHERE Diverted = 1))::DOUBLE / count(*)::DOUBLE * 100 AS diverted_pct "
    "FROM flights GROUP BY period"
)
CANCELLED_SHARE_TREND_SQL = with_flights(
    "SELECT period, count(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled, count(*)::BIGINT AS flights, "
    "(count(*) FILTER (WHERE Cancelled = 1))::DOUBLE / count(*)::DOUBLE * 100 AS cancelled_pct "
    "FROM flights GROUP BY period"
)
TOTAL_ARR_DELAY_TREND_SQL = with_flights(
    "SELECT period, sum(ArrDelay) AS total_arr_delay FROM flights GROUP BY period"
)
YEARLY_SUMMARY_SQL = with_flights(f"SELECT period, {_SUMMARY_COLUMNS} FROM flights GROUP BY period")
CLEAN_YEARLY_SUMMARY_SQL = with_flights(
    f"SELECT period, {_SUMMARY_COLUMNS} FROM flights "
    'WHERE "Year" IS NOT NULL AND FlightNum IS NOT NULL AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL '
    "AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL AND Cancelled IS NOT NULL "
    "AND Diverted IS NOT NULL GROUP BY period"
)
YEARLY_PEAKS_SQL = with_flights(
    f"""
, yearly AS (SELECT period, {_SUMMARY_COLUMNS} FROM flights GROUP BY period)
, long AS (
  SELECT 'flights' AS metric, flights::DOUBLE AS value FROM yearly
  UNION ALL SELECT 'avg_arr_delay', avg_arr_delay FROM yearly
  UNION ALL SELECT 'avg_distance', avg_distance FROM yearly
  UNION ALL SELECT 'cancelled', cancelled_sum::DOUBLE FROM yearly
  UNION ALL SELECT 'diverted', diverted::DOUBLE FROM yearly
  UNION ALL SELECT 'diverted_pct', diverted_pct FROM yearly
  UNION ALL SELECT 'cancelled_pct', cancelled_pct FROM yearly
)
SELECT metric, min(value) AS min_value, max(value) AS max_value FROM long GROUP BY metric
"""
)
ARR_DELAY_TREND_LINE_SQL = with_flights(
    """
, yearly AS (SELECT period::DOUBLE AS x, avg(ArrDelay) AS y FROM flights GROUP BY period)
, pts AS (SELECT * FROM yearly WHERE y IS NOT NULL AND NOT isnan(y))
, s AS (SELECT count(*) AS n, covar_pop(x, y) AS sxy, var_pop(x) AS sxx, var_pop(y) AS syy,
               avg(x) AS mx, avg(y) AS my FROM pts)
SELECT CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       n::BIGINT AS periods
FROM s
"""
)
