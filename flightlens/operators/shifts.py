"""Years in which a route's arrival delay moved to a new lasting level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Price of a cut, in variances of the route.
CUT_PRICE = 10.0
_SHIFT_TYPE = pa.list_(pa.struct([("period", pa.int32()), ("delay_before", pa.float64()), ("delay_after", pa.float64())]))


def cheapest_cuts(counts: np.ndarray, means: np.ndarray, spreads: np.ndarray, price: float = CUT_PRICE) -> list[tuple[int, float, float]]:
    """Where to cut a series of years, with the mean before and after each cut.

    A year holds ``counts`` values with mean ``means`` and summed squared
    distance ``spreads`` from it.  A cutting costs the summed squared distance of
    all values from their stretch's mean plus ``price`` variances a cut.  Solved
    exactly from the last year back; of equally cheap cuttings, the one with the
    fewest cuts counts, then the one that cuts first.
    """
    middle = np.average(means, weights=counts)
    away = means - middle
    n, total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (counts, counts * away, spreads + counts * away**2))
    size = len(counts)
    fee = price * squares[-1] / n[-1]
    slack = 1e-9 * squares[-1] + 1e-24 * n[-1] * middle**2
    cost, cuts, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for i in range(size - 1, -1, -1):
        ends = np.arange(i + 1, size + 1)
        more = ends < size
        within = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (n[ends] - n[i])
        price_of = within + cost[ends] + fee * more
        near = ends[price_of <= price_of.min() + slack]
        following[i] = min(near, key=lambda end: (cuts[end] + (end < size), end))
        cost[i] = price_of[following[i] - i - 1]
        cuts[i] = cuts[following[i]] + (following[i] < size)
    edges = [0]
    while edges[-1] < size:
        edges.append(int(following[edges[-1]]))
    levels = [middle + (total[b] - total[a]) / (n[b] - n[a]) for a, b in zip(edges, edges[1:])]
    return list(zip(edges[1:-1], levels, levels[1:]))


@F.arrow_udf(ArrayType(StructType().add("period", "integer").add("delay_before", "double").add("delay_after", "double")))
def _shifts(years: pa.Array) -> pa.Array:
    found = []
    for series in years.to_pylist():
        period, *figures = (np.array([year[k] for year in series]) for k in ("period", "n", "mean", "spread"))
        found.append([{"period": int(period[at]), "delay_before": before, "delay_after": after} for at, before, after in cheapest_cuts(*figures)])
    return pa.array(found, _SHIFT_TYPE)


def route_delay_shifts(flights: DataFrame) -> DataFrame:
    """One row per route and year in which a new lasting level of arrival delay began.

    Lines are reduced to count, mean and spread per route and year where they are
    read, so a route's series is as short as the list of years.
    """
    yearly = (
        flights.where("period is not null and Origin is not null and Dest is not null and abs(ArrDelay) < double('infinity')")
        .groupBy("Origin", "Dest", "period")
        .agg(F.count("ArrDelay").alias("n"), F.avg("ArrDelay").alias("mean"), (F.var_pop("ArrDelay") * F.count("ArrDelay")).alias("spread"))
    )
    series = yearly.groupBy("Origin", "Dest").agg(F.sort_array(F.collect_list(F.struct("period", "n", "mean", "spread"))).alias("years"))
    return series.where(F.size("years") > 1).select("Origin", "Dest", F.inline(_shifts("years")))
