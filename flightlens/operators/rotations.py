"""Aircraft followed from flight to flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import period_of, present_text, whole_number
from flightlens.sources.landing import with_numbers
from flightlens.sources.sinks import cut_lineage

LATE_MINUTES = 15
_DAY = ["tail", "year", "month", "day"]


def knock_on_delays(corrected: DataFrame, periods: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Per file year, how many late departures follow a late arrival of the same aircraft.

    ``corrected`` holds one version of each flight as landed text; ``periods``
    lists the file years to report.  A flight's predecessor is the aircraft's
    flight of the same day with the latest earlier scheduled departure, whatever
    file it came in.  When several leave at that moment, any that lands where
    the flight starts will do, and of these the latest arrival counts.

    The as-of match is two equality joins: the moments of an aircraft's day are
    few, each learns the moment before it, and flights look that moment up.
    """
    read = with_numbers(corrected, ["Year", "Month", "DayofMonth", "CRSDepTime", "DepDelay", "ArrDelay"]).select(
        period_of("source_file").alias("period"),
        present_text("TailNum").alias("tail"),
        whole_number("n_Year").alias("year"),
        whole_number("n_Month").alias("month"),
        whole_number("n_DayofMonth").alias("day"),
        whole_number("n_CRSDepTime").alias("leaves"),
        present_text("Origin").alias("origin"),
        present_text("Dest").alias("dest"),
        F.col("n_DepDelay").alias("dep_delay"),
        F.col("n_ArrDelay").alias("arr_delay"),
    )
    flights = cut_lineage(read.dropna(subset=[*_DAY, "leaves", "dep_delay", "arr_delay"]))
    arrivals = flights.groupBy(*_DAY, "leaves", "dest").agg(F.max("arr_delay").alias("before_delay"))
    day = Window.partitionBy(*_DAY).orderBy("leaves")
    moments = flights.select(*_DAY, "leaves").distinct().withColumn("before", F.lag("leaves").over(day))
    landed = arrivals.select(*_DAY, F.col("leaves").alias("before"), F.col("dest").alias("origin"), "before_delay")
    followed = flights.join(moments, [*_DAY, "leaves"]).join(landed, [*_DAY, "before", "origin"], "left")
    turned, left_late = F.col("before_delay").isNotNull(), F.col("dep_delay") >= late
    counts = followed.groupBy("period").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(turned).alias("turnarounds"),
        F.count_if(turned & left_late).alias("late_departures"),
        F.count_if(turned & left_late & (F.col("before_delay") >= late)).alias("knock_on"),
    )
    wanted = periods.select(F.col("period").alias("wanted")).distinct()
    return wanted.join(counts, F.col("wanted").eqNullSafe(F.col("period")), "left").select(
        F.col("wanted").alias("period"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]]
    )
