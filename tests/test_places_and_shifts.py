"""Delay shifts, route counts by span, nearest airports and critical links against brute force."""

from __future__ import annotations

from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from flightlens.operators import estimates, network, places, shifts
from flightlens.plans.estimates import route_counts_by_span
from flightlens.sources import landing


def flights(spark, rows):
    """Typed flights from ``(period, origin, dest, delay)``."""
    full = [(p, p, 1, d, 0.0, o, t, 1.0, 0, 0) for p, o, t, d in rows]
    return spark.createDataFrame(full, landing.TYPED_SCHEMA)


def best_cutting(series: dict[int, list[float]]) -> tuple[int, ...]:
    """The cheapest set of cuts, from trying all of them."""
    years, everything = sorted(series), np.concatenate(list(series.values()))
    options = []
    for n in range(len(years)):
        for cuts in combinations(years[1:], n):
            stretches = np.split(np.arange(len(years)), [years.index(c) for c in cuts])
            values = [np.concatenate([series[years[i]] for i in s]) for s in stretches]
            options.append((round(sum(len(v) * v.var() for v in values) + 10 * everything.var() * n, 6), n, cuts))
    return min(options)[2]


def test_shifts_match_every_possible_cutting(spark):
    random = np.random.default_rng(3)
    routes = {}
    for k in range(30):
        level, series = 0.0, {}
        for year in range(1990, 1998):
            level += random.choice([0, 0, 12, -9])
            if random.random() < 0.85:
                series[year] = list(np.round(random.normal(level, 4, random.integers(1, 12))))
        routes[f"R{k:02}"] = series
    routes["flat"] = {1990: [0.1] * 3, 1991: [0.1] * 7, 1992: [0.1]}
    rows = [(y, name, "X", float(d)) for name, series in routes.items() for y, ds in series.items() for d in ds]
    odd = [(1990, None, "X", 5.0), (1990, "R00", "X", None), (1991, "R00", "X", float("nan")), (1992, "R00", "X", float("inf"))]
    found: dict[str, list] = {name: [] for name in routes}
    for row in shifts.route_delay_shifts(flights(spark, rows + odd)).collect():
        found[row.Origin].append((row.period, row.delay_before, row.delay_after))
    assert sum(map(len, found.values())) > 10
    for name, series in routes.items():
        cuts = sorted(found[name])
        assert tuple(c[0] for c in cuts) == best_cutting(series)
        edges = [0, *(c[0] for c in cuts), 9999]
        levels = [np.mean([d for y, ds in series.items() if a <= y < b for d in ds]) for a, b in zip(edges, edges[1:])]
        assert [c[1:] for c in cuts] == [pytest.approx(pair) for pair in zip(levels, levels[1:])]


def test_spans_are_counted_from_yearly_summaries(spark, data_root):
    tables = f"{data_root}/sf0.01"
    routes: dict[int, set] = {}
    for p, o, d in landing.read_typed_flights(spark, tables).select("period", "Origin", "Dest").distinct().collect():
        routes.setdefault(p, set()).update([(o, d)] if o and d else [])
    found = {(r.first_period, r.last_period): r.routes for r in route_counts_by_span(spark, tables).collect()}
    assert set(found) == {(a, b) for a in routes for b in routes if a <= b}
    for (a, b), estimate in found.items():
        exact = len(set().union(*[r for p, r in routes.items() if a <= p <= b]))
        assert abs(estimate - exact) <= 0.1 * exact


def test_a_year_without_routes_counts_none(spark):
    summaries = estimates.route_summaries(flights(spark, [(1990, None, "A", 1.0), (1992, "A", "B", 1.0), (1992, "A", "B", 1.0)]))
    assert {tuple(r) for r in estimates.routes_by_span(summaries).collect()} == {(1990, 1990, 0), (1990, 1992, 1), (1992, 1992, 1)}


def test_nearest_airports_across_date_line_and_poles(spark):
    random = np.random.default_rng(5)
    points = [(f"P{k:03}", float(random.uniform(-90, 90)), float(random.uniform(-180, 180))) for k in range(150)]
    points += [("EAST", 10.0, 179.9), ("WEST", 10.0, -179.9), ("TWIN", 10.0, 179.9), ("POLE", 90.0, 0.0), ("TWIN", -40.0, 3.0)]
    lookup = spark.createDataFrame(
        [(c, str(a), str(b)) for c, a, b in points] + [("BAD", "", "n/a"), ("FAR", "91", "0"), ("EAST", "10.0", "179.9")],
        "iata string, lat string, long string",
    )
    served = {c for c, *_ in points if c[-1] not in "378"} | {"BAD", "NOWHERE"}
    found = places.nearest_airports(lookup, spark.createDataFrame([(c,) for c in served], "airport string"), k=4)

    def miles(a, b):
        (_, y, x), (_, v, u) = a, b
        y, x, v, u = map(radians, (y, x, v, u))
        return 2 * 3958.8 * asin(min(1, sqrt(sin((y - v) / 2) ** 2 + cos(y) * cos(v) * sin((x - u) / 2) ** 2)))

    expected = {}
    for code in {p[0] for p in points}:
        near: dict[str, float] = {}
        for a in (p for p in points if p[0] == code):
            for b in (p for p in points if p[0] in served and p[0] != code):
                near[b[0]] = min(near.get(b[0], 1e9), miles(a, b))
        for place, (other, far) in enumerate(sorted(near.items(), key=lambda kv: (round(kv[1], 6), kv[0]))[:4], 1):
            expected[code, place] = (other, pytest.approx(far, abs=1e-6))
    assert {(r.airport, r.place): (r.alternative, r.miles) for r in found.collect()} == expected


def test_critical_links_match_removal_of_each_link(spark):
    random = np.random.default_rng(8)
    links = {year: {tuple(sorted(map(str, random.choice(40, 2, replace=False)))) for _ in range(size)} for year, size in ((1990, 25), (1991, 45), (1992, 90))}
    rows = [(y, *(pair if k % 2 else pair[::-1]), 1.0) for y, pairs in links.items() for k, pair in enumerate(sorted(pairs))]
    odd = [(1990, "0", "0", 1.0), (1990, None, "1", 1.0), (1993, "a", "a", 1.0), *((y, b, a, d) for y, a, b, d in rows[:30])]

    def reached(start, pairs):
        group, size = {start}, 0
        while len(group) > size:
            size = len(group)
            group |= {x for pair in pairs if group & set(pair) for x in pair}
        return group

    expected = set()
    for year, pairs in links.items():
        for a, b in pairs:
            left, right = reached(a, pairs - {(a, b)}), reached(b, pairs - {(a, b)})
            if b not in left:
                expected.add((year, a, b, min(len(left), len(right))))
    found = network.critical_links(flights(spark, rows + odd)).collect()
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected
