"""Approximate reports and sampling over the typed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import estimates
from flightlens.sources import landing
from flightlens.sources.sinks import store_and_read


def approx_arr_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per year."""
    return estimates.arr_delay_quantiles(landing.read_typed_flights(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per year."""
    return estimates.distinct_routes(landing.read_typed_flights(spark, tables_dir))


def route_counts_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes of every span of years, answered from stored yearly summaries."""
    summaries = estimates.route_summaries(landing.read_typed_flights(spark, tables_dir))
    return estimates.routes_by_span(store_and_read(spark, summaries, "route_summaries", (tables_dir,)))


def approx_busiest_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origins with at least one percent of a year's departures."""
    return estimates.busiest_origins(landing.read_typed_flights(spark, tables_dir))


def sample_flights_by_period(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A repeatable one-percent sample of the flights of every year."""
    return landing.typed_flights(estimates.sample_lines(landing.read_ontime_rows(spark, tables_dir), fraction, seed))
