"""Route-network jobs over all file years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import network
from flightlens.sources import landing


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport with the smallest code of its connected part of the network."""
    return network.route_components(landing.read_typed_flights(spark, tables_dir))


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-weighted random-walk rank of every airport."""
    return network.airport_rank(landing.read_typed_flights(spark, tables_dir))


def hub_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin to every reachable airport."""
    return network.hub_hop_distance(landing.read_typed_flights(spark, tables_dir))


def critical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each year's network whose loss would cut airports off from the rest."""
    return network.critical_links(landing.read_typed_flights(spark, tables_dir))
