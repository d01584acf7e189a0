"""Yearly breakdowns by carrier, month, delay cause and cancellation code.

These read landed columns that the typed flights leave out (carrier, month,
cancellation code and the five delay-cause minutes), parsed with the same
rules as the typed flights.  Each is one grouped aggregate with map-side
combining, so the shuffle holds one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import parse_double, parse_flag, parse_int, period_of, present_text

# The five delay-cause columns (reported from 2003 on) and their report names.
DELAY_CAUSES = {
    "CarrierDelay": "carrier_minutes",
    "WeatherDelay": "weather_minutes",
    "NASDelay": "nas_minutes",
    "SecurityDelay": "security_minutes",
    "LateAircraftDelay": "late_aircraft_minutes",
}


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(parse_flag("Cancelled") == 1).alias("cancelled"),
        F.count_if(parse_flag("Diverted") == 1).alias("diverted"),
        F.avg(parse_double("ArrDelay")).alias("avg_arr_delay"),
    ]


def carrier_year_report(raw: DataFrame) -> DataFrame:
    """Per carrier code (exact text) and file year: flights, cancellations,
    diversions and mean arrival delay.  Lines without a carrier form a null group."""
    carrier = present_text("UniqueCarrier")
    return (
        raw.groupBy(period_of("source_file").alias("period"), carrier.alias("carrier"))
        .agg(*_measures())
    )


def monthly_delay_profile(raw: DataFrame) -> DataFrame:
    """Per file year and flight month (1 to 12): flights and mean arrival delay.
    Lines without a readable month form a null group."""
    month = parse_int("Month")
    month = F.when(month.between(1, 12), month)
    return (
        raw.groupBy(period_of("source_file").alias("period"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(parse_double("ArrDelay")).alias("avg_arr_delay"))
    )


def delay_cause_minutes(raw: DataFrame) -> DataFrame:
    """Per file year: lines with any cause minutes, and the total of each cause."""
    causes = {name: parse_double(c) for c, name in DELAY_CAUSES.items()}
    any_cause = F.lit(False)
    for c in causes.values():
        any_cause = any_cause | c.isNotNull()
    return raw.groupBy(period_of("source_file").alias("period")).agg(
        F.count_if(any_cause).alias("lines_with_cause"),
        *[F.sum(c).alias(name) for name, c in causes.items()],
    )


def cancellation_code_counts(raw: DataFrame) -> DataFrame:
    """Per file year and cancellation code (exact text, null kept): cancelled lines."""
    return (
        raw.where(parse_flag("Cancelled") == 1)
        .groupBy(period_of("source_file").alias("period"), present_text("CancellationCode").alias("code"))
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per route, the least-squares line of its yearly mean arrival delay.

    Yearly means come from one aggregate per (route, year); the line is then
    fitted per route from population moments, so a busy route costs no more
    than a quiet one.  The line is given by its slope and its centre
    (mean_period, mean_delay), which stays exact where an intercept at year
    zero would magnify rounding; the intercept is mean_delay - slope *
    mean_period.  Routes with fewer than two usable years get a null slope.
    """
    yearly = (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest", "period")
        .agg(F.avg("ArrDelay").alias("y"))
        .where(F.col("y").isNotNull() & ~F.isnan("y"))
        .select("Origin", "Dest", F.col("period").cast("double").alias("x"), "y")
    )
    stats = yearly.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("periods"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.when((F.col("periods") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return stats.select(
        "Origin", "Dest", slope.alias("slope"), F.col("mx").alias("mean_period"), F.col("my").alias("mean_delay"),
        F.col("periods").cast("bigint").alias("periods"),
    )


def carrier_share_by_airport(raw: DataFrame) -> DataFrame:
    """Per origin airport, file year and carrier: departures and share (%) of
    the airport's departures that year.  Totals come from a window over the
    aggregated (airport, year, carrier) rows, never over flights, and include
    departures without a carrier."""
    origin, carrier = present_text("Origin"), present_text("UniqueCarrier")
    counts = (
        raw.where(origin.isNotNull())
        .groupBy(period_of("source_file").alias("period"), origin.alias("airport"), carrier.alias("carrier"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("period", "airport"))
    return counts.select(
        "period", "airport", "carrier", "flights", (F.col("flights") / total * F.lit(100.0)).alias("share_pct")
    ).where(F.col("carrier").isNotNull())


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Per file year and origin airport, how much of the arrival delay of
    flights that left late was already there at departure.

    ``explained_minutes`` adds up the smaller of departure and arrival delay
    of each flight that also arrived late; the share is null when none did.
    """
    left, arrived = F.col("DepDelay"), F.col("ArrDelay")
    limit = F.lit(float("inf"))
    late = flights.where((left > 0) & (left < limit) & (arrived < limit) & (arrived > -limit))
    return (
        late.groupBy("period", F.col("Origin").alias("airport"))
        .agg(
            F.count(F.lit(1)).alias("late_flights"),
            F.sum(F.greatest(arrived, F.lit(0.0))).alias("arr_delay_minutes"),
            F.sum(F.greatest(F.least(left, arrived), F.lit(0.0))).alias("explained_minutes"),
        )
        .withColumn("explained_share", F.try_divide("explained_minutes", "arr_delay_minutes"))
    )
