"""Airports matched by code and by place."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import parse_numeral
from flightlens.sources.sinks import cut_lineage

EARTH_MILES = 3958.8
#: Edges of the cells searched in turn, in earth radii (about 80, 400 and 2000 miles, then everywhere).
CELL_EDGES = (0.02, 0.1, 0.5, 2.1)
_AXES = ("x", "y", "z")


def airport_positions(airports: DataFrame) -> DataFrame:
    """Distinct ``(airport, x, y, z)``: the points of the unit sphere where an airport's rows place it.

    Rows without a readable latitude and longitude give none.
    """
    lat, long = F.radians("north"), F.radians("east")
    return (
        airports.select(F.col("iata").alias("airport"), parse_numeral("lat").alias("north"), parse_numeral("long").alias("east"))
        .where("airport is not null and north between -90 and 90 and east between -180 and 180")
        .select("airport", (F.cos(lat) * F.cos(long)).alias("x"), (F.cos(lat) * F.sin(long)).alias("y"), F.sin(lat).alias("z"))
        .distinct()
    )


def _length(sign: int) -> Column:
    """Length of the sum or difference of the two points of a pair."""
    return F.sqrt(reduce(Column.__add__, [F.pow(F.col(a) + sign * F.col(f"to_{a}"), F.lit(2.0)) for a in _AXES]))


def nearest_airports(airports: DataFrame, served: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` airports of ``served (airport)`` nearest to each airport of the lookup.

    Positions are points in space, so neither the date line nor the poles need
    care.  Space is cut into cubes, and an airport meets only those in its own
    and the adjoining cubes.  What lies within one edge is then complete; airports
    with fewer than ``k`` others that near go on to larger cubes, the last of
    which hold the whole globe.  Equal distances go by code.
    """
    waiting = cut_lineage(airport_positions(airports))
    targets = waiting.join(served.select("airport").distinct(), "airport", "left_semi").select(
        F.col("airport").alias("alternative"), *[F.col(a).alias(f"to_{a}") for a in _AXES]
    )
    order = Window.partitionBy("airport").orderBy("miles", "alternative")
    results = []
    for edge in CELL_EDGES:
        spread = targets
        for a in _AXES:
            cell = F.floor(F.col(f"to_{a}") / edge)
            spread = spread.withColumn(f"cell_{a}", F.explode(F.sequence(cell - 1, cell + 1)))
        here = waiting.withColumns({f"cell_{a}": F.floor(F.col(a) / edge) for a in _AXES})
        pairs = here.join(spread, [f"cell_{a}" for a in _AXES]).where(F.col("airport") != F.col("alternative"))
        near = (
            pairs.where(_length(-1) < edge)
            .groupBy("airport", "alternative")
            .agg(F.min(2 * EARTH_MILES * F.atan2(_length(-1), _length(1))).alias("miles"))
            .withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k)
        )
        if edge != CELL_EDGES[-1]:
            full = near.where(F.col("place") == k).select("airport")
            near = cut_lineage(near.join(full, "airport", "left_semi"))
            waiting = cut_lineage(waiting.join(near, "airport", "left_anti"))
        results.append(near)
    return reduce(DataFrame.unionByName, results).select("airport", "place", "alternative", "miles")


def _loose(code: str) -> Column:
    """The code without surrounding spaces and ASCII letter case."""
    return F.translate(F.trim(F.col(code)), string.ascii_uppercase, string.ascii_lowercase)


def _candidates(airports: DataFrame, code: Column, prefix: str) -> DataFrame:
    """One row per code: its state, and whether its lookup rows disagree on it."""
    return (
        airports.groupBy(code.alias(f"{prefix}_code"))
        .agg((F.count_distinct("state") + F.max(F.col("state").isNull().cast("int")) > 1).alias("mixed"), F.max("state").alias("state"))
        .select(f"{prefix}_code", F.struct("mixed", "state").alias(prefix))
    )


def with_settled_states(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight once, with ``<role>_outcome`` and ``<role>_state`` for origin and dest.

    A code takes the state of the lookup rows that spell it exactly or, without
    any, of those that differ only in letter case and surrounding spaces.  The
    outcome is ``missing``, ``unknown``, ``ambiguous`` (several states),
    ``matched`` or ``repaired``.  The lookup is reduced to one row per code first,
    so no flight is ever multiplied.
    """
    exact, loose = _candidates(airports, F.col("iata"), "exact"), _candidates(airports, _loose("iata"), "loose")
    for role, column in (("origin", "Origin"), ("dest", "Dest")):
        found = F.coalesce("exact", "loose")
        outcome = (
            F.when(F.col(column).isNull(), "missing").when(found.isNull(), "unknown").when(found["mixed"], "ambiguous")
            .when(F.col("exact").isNotNull(), "matched").otherwise("repaired")
        )
        flights = (
            flights.join(exact, F.col(column) == F.col("exact_code"), "left")
            .join(loose, _loose(column) == F.col("loose_code"), "left")
            .withColumns({f"{role}_outcome": outcome, f"{role}_state": F.when(~found["mixed"], found["state"])})
            .drop("exact", "exact_code", "loose", "loose_code")
        )
    return flights


def outcome_counts(settled: DataFrame) -> DataFrame:
    """Lines per file year, role and outcome of ``with_settled_states``."""
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_outcome").alias("outcome")) for r in ("origin", "dest")])
    both = settled.groupBy("period", "origin_outcome", "dest_outcome").count()
    return both.select("period", "count", F.inline(roles)).groupBy("period", "role", "outcome").agg(F.sum("count").alias("flights"))


def codes_to_review(settled: DataFrame) -> DataFrame:
    """The unknown and ambiguous codes with their role and number of lines."""
    codes = F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(c).alias("code"), F.col(f"{r}_outcome").alias("outcome")) for r, c in (("origin", "Origin"), ("dest", "Dest"))]
    )
    open_codes = settled.select(F.inline(codes)).where(F.col("outcome").isin("unknown", "ambiguous"))
    return open_codes.groupBy("role", "code", "outcome").agg(F.count(F.lit(1)).alias("flights"))
