"""Flights placed in time: how many are in the air, when delays are low, and how far a day's plan reaches.

Moments are minutes since 1970 on the local clock, so they add up as plain
integers; ``moment`` turns them back into timestamps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import clock_minutes, date_of, parse_flag, present_text, whole_number
from flightlens.sources.landing import with_numbers

DAY_MINUTES = 24 * 60
#: Longest flight and largest departure delay that a line may state, in minutes.
LONGEST_FLIGHT = DAY_MINUTES
LARGEST_DELAY = 9999
LATE_MINUTES = 15
_DATE = ["Year", "Month", "DayofMonth"]


def moment(minutes: str) -> Column:
    """The timestamp of a column of minutes since 1970."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, {minutes})")


def _planned_departure() -> Column:
    return F.unix_date(date_of(*[f"n_{c}" for c in _DATE])) * DAY_MINUTES + clock_minutes("n_CRSDepTime")


def departures(corrected: DataFrame, *more: str) -> DataFrame:
    """``(airport, leaves, delay)`` of each flight that left, plus the numbers of the fields in ``more``."""
    delay = whole_number("n_DepDelay")
    return (
        with_numbers(corrected.where(~F.coalesce(parse_flag("Cancelled") == 1, F.lit(False))), [*_DATE, "CRSDepTime", "DepDelay", *more])
        .select(
            present_text("Origin").alias("airport"),
            (_planned_departure() + delay).alias("leaves"),
            F.when(delay.between(-LARGEST_DELAY, LARGEST_DELAY), delay).alias("delay"),
            *[F.col(f"n_{c}") for c in more],
        )
        .dropna(subset=["airport", "leaves", "delay"])
    )


def flights_in_air(corrected: DataFrame) -> DataFrame:
    """Per origin airport and clock hour, the flights in the air and the most at one moment.

    Each flight is cut at midnight, so a day of an airport can be swept on its
    own: a running sum over its take-offs and landings.  Between two changes the
    number in the air stays the same, also over full hours.  The flights are
    shuffled once, by airport and day.
    """
    lasts = whole_number("n_ActualElapsedTime")
    flights = departures(corrected, "ActualElapsedTime").where(lasts.between(1, LONGEST_FLIGHT)).select(
        "airport", "leaves", (F.col("leaves") + lasts).alias("lands")
    )
    days = F.sequence(F.floor(F.col("leaves") / DAY_MINUTES), F.floor((F.col("lands") - 1) / DAY_MINUTES))
    pieces = flights.select("airport", "leaves", "lands", F.explode(days).alias("day")).repartition("airport", "day")
    midnight = (F.col("day") + 1) * DAY_MINUTES
    begins = F.struct(F.greatest("leaves", F.col("day") * DAY_MINUTES).alias("minute"), F.lit(1).alias("step"))
    ends = F.struct(F.least("lands", midnight).alias("minute"), F.lit(-1).alias("step"))
    changes = pieces.select("airport", "day", F.inline(F.array(begins, ends))).groupBy("airport", "day", "minute").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("begun")
    )
    swept = Window.partitionBy("airport", "day").orderBy("minute")
    levels = changes.select(
        "airport", "day", "minute", "begun", F.sum("change").over(swept).alias("aloft"), F.lead("minute").over(swept).alias("until")
    ).where("aloft > 0")
    first = F.floor(F.col("minute") / 60)
    hours = levels.select("*", F.explode(F.sequence(first, F.floor((F.col("until") - 1) / 60))).alias("hour"))
    # Flights in the air when an hour begins count in full, later ones as they take off.
    joined = F.when(F.col("minute") > F.col("hour") * 60, F.col("begun")).otherwise(F.col("aloft"))
    return (
        hours.groupBy("airport", "day", "hour")
        .agg(F.sum(joined).alias("flights"), F.max("aloft").alias("peak"))
        .select("airport", moment("hour * 60").alias("hour"), "flights", "peak")
    )


def best_times_to_fly(corrected: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Delay figures per airport and hour, weekday and month of departure, ranked within each calendar.

    Rows without an airport cover all airports together.  Flights are added up
    once per airport and combination of slots; the calendars and the totals come
    from these sums.
    """
    read = with_numbers(corrected, ["ArrDelay", "CRSDepTime", "DayOfWeek", "Month"])
    weekday, month = whole_number("n_DayOfWeek"), whole_number("n_Month")
    slots = {
        "hour": F.floor(clock_minutes("n_CRSDepTime") / 60).cast("int") % 24,
        "weekday": F.when(weekday.between(1, 7), weekday),
        "month": F.when(month.between(1, 12), month),
    }
    cells = (
        read.select(present_text("Origin").alias("origin"), F.col("n_ArrDelay").alias("delay"), *[c.alias(n) for n, c in slots.items()])
        .dropna(subset=["origin", "delay"])
        .groupBy("origin", *slots)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("minutes"), F.count_if(F.col("delay") >= late).alias("late"))
    )
    calendars = F.array(*[F.struct(F.lit(name).alias("calendar"), F.col(name).alias("slot")) for name in slots])
    figures = (
        cells.select("origin", "n", "minutes", "late", F.inline(calendars))
        .where("slot is not null")
        .withColumn("airport", F.explode(F.array("origin", F.lit(None))))
        .groupBy("airport", "calendar", "slot")
        .agg(
            F.sum("n").alias("flights"),
            (F.sum("minutes") / F.sum("n")).alias("avg_arr_delay"),
            (F.sum("late") / F.sum("n")).alias("late_share"),
        )
    )
    return figures.withColumn("place", F.rank().over(Window.partitionBy("airport", "calendar").orderBy("avg_arr_delay")))


def planned_legs(lines: DataFrame) -> DataFrame:
    """``(day, origin, dest, leaves, lands)`` of every leg of the timetable, each once.

    Clocks are local.  A leg lands at the moment that shows its arrival time and
    is nearest to its departure plus its planned duration, the earlier of two.
    """
    lasts, shown = whole_number("n_CRSElapsedTime"), clock_minutes("n_CRSArrTime")
    expected = F.col("leaves") + F.col("lasts")
    ahead = F.pmod(F.col("shown") - expected, F.lit(DAY_MINUTES))
    return (
        with_numbers(lines, [*_DATE, "CRSDepTime", "CRSArrTime", "CRSElapsedTime"])
        .select(
            date_of(*[f"n_{c}" for c in _DATE]).alias("day"),
            present_text("Origin").alias("origin"),
            present_text("Dest").alias("dest"),
            _planned_departure().alias("leaves"),
            F.when(lasts.between(1, LONGEST_FLIGHT), lasts).alias("lasts"),
            shown.alias("shown"),
        )
        .dropna()
        .withColumn("lands", expected + ahead - F.when(2 * ahead >= DAY_MINUTES, DAY_MINUTES).otherwise(0))
        .repartition("day")
        .groupBy("day", "origin", "dest", "leaves")
        .agg(F.min("lands").alias("lands"))
    )


def _first_arrivals(legs: pa.Table, hub: str) -> pa.Table:
    """The earliest arrival at each airport that one date's legs reach from ``hub``."""
    airports = pc.unique(pa.chunked_array(legs["origin"].chunks + legs["dest"].chunks, pa.string()))
    origin, dest = (pc.index_in(legs[c], airports).to_numpy() for c in ("origin", "dest"))
    leaves, lands = legs["leaves"].to_numpy(), legs["lands"].to_numpy()
    at_hub = pc.equal(airports, hub).to_numpy(zero_copy_only=False)
    never = np.iinfo(np.int64).max
    arrival, before = np.where(at_hub, -never, never), None
    while before is None or (arrival < before).any():
        before, caught = arrival.copy(), leaves >= arrival[origin]
        np.minimum.at(arrival, dest[caught], lands[caught])
    reached = np.flatnonzero((arrival < never) & ~at_hub)
    day = pa.repeat(legs["day"][0], len(reached)) if len(reached) else pa.array([], legs["day"].type)
    return pa.table({"day": day, "airport": airports.take(pa.array(reached)), "arrival": arrival[reached]})


def earliest_arrivals(lines: DataFrame, hub: str) -> DataFrame:
    """The earliest moment at which each airport can be reached from ``hub``, per date.

    A journey uses the legs of one date, so the dates are worked out side by
    side, each from its distinct legs.  Within a date, all legs that can be
    caught are followed until no arrival improves.  A local clock may show an
    earlier time on landing than at departure, so one pass in order of departure
    would miss connections.
    """
    legs = planned_legs(lines).select("day", "origin", "dest", F.col("leaves").cast("long"), F.col("lands").cast("long"))
    best = legs.groupBy("day").applyInArrow(lambda one_date: _first_arrivals(one_date, hub), "day date, airport string, arrival long")
    return best.select(F.col("day").alias("flight_date"), "airport", moment("arrival").alias("arrival"))
