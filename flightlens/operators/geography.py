"""Airport and state roll-ups, and checks of the airport lookup.

Flights join the lookup by exact code text.  Roll-ups count per
(period, airport) first and join the lookup afterwards, so the join sees one
row per airport and year instead of one per flight, and the hub airport's
share of the lines never lands in one join task.  The planner picks the join
from the size of the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.sources.sinks import cut_lineage

def lookup_states(airports: DataFrame) -> DataFrame:
    return airports.select("iata", "state")


def flights_per_airport(flights: DataFrame, key: str = "Origin") -> DataFrame:
    """Flights per file year and airport code.

    The null code forms its own group, whose count of non-null codes is 0.
    """
    return flights.groupBy("period", F.col(key).alias("airport")).agg(
        F.count(key).alias("flights")
    )


def join_airport_state(flights: DataFrame, airports: DataFrame, key: str = "Origin") -> DataFrame:
    """Each flight plus the state of its airport (inner join on exact text).

    Null and unknown codes drop out; a code listed k times yields k rows.
    """
    states = lookup_states(airports)
    joined = flights.join(states, flights[key] == states["iata"], "inner")
    return joined.select(*[flights[c] for c in flights.columns], states["state"])


def _airport_counts_to_states(per_airport: DataFrame, airports: DataFrame) -> DataFrame:
    """Join per-airport partial results to the lookup; keeps extra keys such as period."""
    states = lookup_states(airports)
    return per_airport.join(states, per_airport["airport"] == states["iata"], "inner").drop("iata")


def state_flights(flights: DataFrame, airports: DataFrame, key: str = "Origin") -> DataFrame:
    """Flights per state over all years; null and the text NA stay apart."""
    per_airport = flights.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("airport")).agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = _airport_counts_to_states(per_airport, airports)
    return joined.groupBy("state").agg(F.sum("n").alias("flights"))


def flights_by_origin_state(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return state_flights(flights, airports, "Origin")


def flights_by_dest_state(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return state_flights(flights, airports, "Dest")


def period_airport_counts(flights: DataFrame, key: str = "Origin") -> DataFrame:
    """Lines and summed arrival delay per (period, airport code), null code included.

    This is the only pass over the flights that the running-total reports
    need.  Its size is periods times airports, whatever the number of
    flights, and it is checkpointed so that the branches built on it (the
    period list, first years, yearly totals) do not scan the flights again.
    """
    return cut_lineage(
        flights.groupBy("period", F.col(key).alias("airport")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("delay_sum")
        )
    )


def state_year_counts(per_airport: DataFrame, airports: DataFrame) -> DataFrame:
    """n(state, period): joined flights per state and file year."""
    joined = _airport_counts_to_states(per_airport.where(F.col("airport").isNotNull()), airports)
    return joined.groupBy("period", "state").agg(F.sum("n").alias("n"))


def _running_state_flights(per_airport: DataFrame, airports: DataFrame) -> DataFrame:
    counts = state_year_counts(per_airport, airports)
    periods = per_airport.select("period").distinct()
    first_seen = counts.groupBy("state").agg(F.min("period").alias("first_period"))
    # A period is a 4-digit file year, so this side has at most 10,000 rows.
    grid = F.broadcast(periods).join(
        first_seen, F.col("period") >= F.col("first_period"), "inner"
    ).select(F.col("state").alias("g_state"), F.col("period").alias("g_period"))
    yearly = counts.select(F.col("state").alias("c_state"), F.col("period").alias("c_period"), F.col("n").alias("c_n"))
    filled = grid.join(
        yearly,
        F.col("g_state").eqNullSafe(F.col("c_state")) & (F.col("g_period") == F.col("c_period")),
        "left",
    ).select(
        F.col("g_state").alias("state"), F.col("g_period").alias("period"), F.coalesce("c_n", F.lit(0)).alias("n")
    )
    w = Window.partitionBy("state").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "period", "state", F.sum("n").over(w).cast("bigint").alias("cumulative_flights")
    ).where(F.col("cumulative_flights") > 0)


def cumulative_state_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Running departures per origin state through the file years.

    A state appears from its first period with a flight and carries its
    total through later periods without flights, so the yearly counts are
    first spread over every (state, period) pair from the state's first
    period on.  Everything after the single pass over the flights works on
    rows per state and period.
    """
    return _running_state_flights(period_airport_counts(flights), airports)


def state_delay_index(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Sum over years of running departures divided by that year's total delay.

    The total delay D(y) covers every flight of the year, known airport or
    not, and comes from the same per-airport pass as the running counts.
    Years whose D is null or zero are skipped; a NaN D makes the index NaN.
    """
    per_airport = period_airport_counts(flights)
    running = _running_state_flights(per_airport, airports)
    total = per_airport.groupBy("period").agg(F.sum("delay_sum").alias("total_arr_delay"))
    usable = total.where(F.col("total_arr_delay").isNotNull() & (F.col("total_arr_delay") != 0))
    # One row per period; adaptive execution broadcasts it at run time.
    joined = running.join(usable, "period", "left")
    ratio = F.col("cumulative_flights") / F.col("total_arr_delay")
    return joined.groupBy("state").agg(
        F.coalesce(F.sum(ratio), F.lit(0.0)).alias("delay_index")
    )


def avg_arr_delay_by_state(flights: DataFrame, airports: DataFrame, key: str = "Origin") -> DataFrame:
    """Mean arrival delay of the flights joined to each state.

    Per-airport sums and counts are combined after the join, which equals
    the mean over the joined flights, each airport counted under every state
    it is listed with.
    """
    per_airport = flights.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("airport")).agg(
        F.sum("ArrDelay").alias("s"), F.count("ArrDelay").alias("c")
    )
    joined = _airport_counts_to_states(per_airport, airports)
    return joined.groupBy("state").agg(
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_arr_delay")
    )


def _flight_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.sum("ArrDelay").alias("delay_sum"),
        F.count("ArrDelay").alias("delay_count"),
    ]


def _finish_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("flights").cast("bigint").alias("flights"),
        F.col("cancelled").cast("bigint").alias("cancelled"),
        F.col("diverted").cast("bigint").alias("diverted"),
        F.when(F.col("delay_count") > 0, F.col("delay_sum") / F.col("delay_count")).alias("avg_arr_delay"),
    )


def airport_year_report(flights: DataFrame, key: str = "Origin") -> DataFrame:
    """Departures, cancellations, diversions and mean delay per airport and year."""
    agg = flights.where(F.col(key).isNotNull()).groupBy("period", F.col(key).alias("airport")).agg(
        *_flight_measures()
    )
    return _finish_measures(agg, ["period", "airport"])


def state_year_report(flights: DataFrame, airports: DataFrame, key: str = "Origin") -> DataFrame:
    """The airport-year measures rolled up to origin states."""
    per_airport = flights.where(F.col(key).isNotNull()).groupBy(
        "period", F.col(key).alias("airport")
    ).agg(*_flight_measures())
    joined = _airport_counts_to_states(per_airport, airports)
    agg = joined.groupBy("period", "state").agg(
        F.sum("flights").alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("diverted").alias("diverted"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_count").alias("delay_count"),
    )
    return _finish_measures(agg, ["period", "state"])


def route_year_report(flights: DataFrame) -> DataFrame:
    """Flights, mean distance and mean delay per (Origin, Dest) route and year."""
    return flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).groupBy(
        "period", "Origin", "Dest"
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("Distance").alias("avg_distance"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
    )


def top_airports(flights: DataFrame, key: str = "Origin", k: int = 10) -> DataFrame:
    """The k busiest airports of each year; ties go to the smaller code.

    Ranking runs on the per-airport counts, a few thousand rows per year.
    """
    counts = flights.where(F.col(key).isNotNull()).groupBy("period", F.col(key).alias("airport")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    # Binary order of the UTF-8 bytes is code-point order.
    w = Window.partitionBy("period").orderBy(F.desc("flights"), F.col("airport").cast("binary"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("period", "rank", "airport", "flights")


def code_counts(flights: DataFrame) -> DataFrame:
    """``(period, role, code, flights)`` for every origin and destination code,
    from one pass over the flights."""
    ends = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("Origin").alias("code")),
            F.struct(F.lit("dest").alias("role"), F.col("Dest").alias("code")),
        )
    )
    return (
        flights.select("period", ends.alias("end"))
        .select("period", "end.role", "end.code")
        .where(F.col("code").isNotNull())
        .groupBy("period", "role", "code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used as origin or destination that the lookup does not list."""
    codes = airports.select("iata").distinct()
    counts = code_counts(flights)
    return counts.join(codes, counts["code"] == codes["iata"], "left_anti")


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    """Codes listed more than once, with their number of distinct states.

    A null state counts as one value and the text NA as another.
    """
    return (
        airports.groupBy("iata")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct("state") + F.max(F.col("state").isNull().cast("int"))).alias("states"),
        )
        .where(F.col("copies") >= 2)
        .select("iata", "copies", F.col("states").cast("bigint").alias("states"))
    )


def airports_without_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Lookup rows whose code is never an origin or destination."""
    used = code_counts(flights).select("code").distinct()
    return airports.select("iata", "state").join(used, F.col("iata") == F.col("code"), "left_anti")
