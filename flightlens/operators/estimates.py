"""Sketch-based estimates and sampling over the typed flights.

Percentiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++), so each task keeps a fixed-size
summary per year and only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of percentile_approx is about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def arr_delay_quantiles(
    flights: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate percentiles of arrival delay per file year (NaN left out)."""
    values = flights.where(F.col("ArrDelay").isNotNull() & ~F.isnan("ArrDelay"))
    q = F.percentile_approx("ArrDelay", list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    return (
        values.groupBy("period")
        .agg(q.alias("q"))
        .select("period", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])
    )


def distinct_routes(flights: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct (Origin, Dest) routes per file year."""
    return (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("period")
        .agg(F.approx_count_distinct(F.struct("Origin", "Dest"), rsd).alias("routes"))
    )


def route_summaries(flights: DataFrame, precision: int = 12) -> DataFrame:
    """One mergeable sketch of the distinct routes flown per file year.

    A sketch takes about ``2 ** precision`` bytes whatever the number of
    flights; at 12, estimates are off by about 2 %.
    """
    route = F.when(F.col("Origin").isNotNull() & F.col("Dest").isNotNull(), F.xxhash64("Origin", "Dest"))
    return flights.where("period is not null").groupBy("period").agg(F.hll_sketch_agg(route, precision).alias("routes"))


def routes_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated distinct routes of every span of file years, from ``route_summaries`` alone.

    Each year's sketch is dealt to all years a span holding it can start in;
    merging them in order then answers every end of such a span.
    """
    so_far = Window.orderBy("period")
    dealt = summaries.withColumn("starts", F.collect_list("period").over(so_far)).withColumn("first_period", F.explode("starts"))
    merged = F.hll_union_agg("routes").over(Window.partitionBy("first_period").orderBy("period"))
    return dealt.select("first_period", F.col("period").alias("last_period"), F.hll_sketch_estimate(merged).alias("routes"))


def busiest_origins(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Origins holding at least ``share`` of a year's lines, with their counts.

    Counting per (year, origin) is combined map-side, so the shuffle holds
    one row per airport and task; the counts are therefore exact, which is
    within any error bound a frequency sketch would give, at the same cost.
    The year's total is summed from these few rows, not from the lines.
    """
    counts = (
        flights.where(F.col("period").isNotNull())
        .groupBy("period", F.col("Origin").alias("airport"))
        .agg(F.count(F.lit(1)).alias("est_flights"))
        .withColumn("n", F.sum("est_flights").over(Window.partitionBy("period")))
    )
    return counts.where(F.col("airport").isNotNull() & (F.col("est_flights") >= share * F.col("n"))).drop("n")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of lines read from Parquet files, each kept
    independently with ``fraction``.

    A hash of the seed, the file's name and the line's place in it decides, so
    every file year is represented in proportion and the same files give the
    same lines however the read is split into tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return lines.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
