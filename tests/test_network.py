"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from flightlens.operators import network
from flightlens.sources import landing


def flights_from_pairs(spark, pairs):
    rows = [(1990, o, d) for o, d in pairs]
    return spark.createDataFrame(rows, "period int, Origin string, Dest string")


# Small odd network: a self loop, null partners, a lone code, two parts and a dangling airport.
PAIRS = [
    ("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "AAA"), ("AAA", "AAA"), ("CCC", "DDD"),
    ("EEE", "FFF"), ("FFF", "EEE"), ("GGG", None), (None, "HHH"), ("AAA", "BBB"), ("ddd", "DDD"),
]


def brute_components(pairs):
    verts = sorted({v for p in pairs for v in p if v is not None})
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in verts:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_rank(pairs, d=0.85):
    verts = sorted({v for p in pairs for v in p if v is not None})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            w[idx[a], idx[b]] += 1
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / w[u].sum() if w[u].sum() > 0 else 1.0 / n
    x = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: x[idx[v]] for v in verts}


def brute_hops(pairs, hub):
    adj = {}
    for a, b in pairs:
        if a is not None and b is not None:
            adj.setdefault(a, set()).add(b)
    dist, queue = {hub: 0}, [hub]
    for u in queue:
        for v in sorted(adj.get(u, ())):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def test_small_network(spark):
    flights = flights_from_pairs(spark, PAIRS)
    comps = {r.airport: r.component for r in network.route_components(flights).collect()}
    assert comps == brute_components(PAIRS)
    ranks = {r.airport: r.rank for r in network.airport_rank(flights).collect()}
    want = brute_rank(PAIRS)
    assert ranks.keys() == want.keys()
    assert all(ranks[v] == pytest.approx(want[v], abs=1e-9) for v in want)
    hops = {r.airport: r.hops for r in network.hub_hop_distance(flights).collect()}
    assert hops == brute_hops(PAIRS, "AAA")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_network_on_tables(spark, data_root, dataset):
    flights = landing.read_typed_flights(spark, f"{data_root}/{dataset}")
    pairs = [(r.Origin, r.Dest) for r in flights.select("Origin", "Dest").collect()]
    comps = {r.airport: r.component for r in network.route_components(flights).collect()}
    assert comps == brute_components(pairs)
    ranks = {r.airport: r.rank for r in network.airport_rank(flights).collect()}
    want = brute_rank(pairs)
    assert max(abs(ranks[v] - want[v]) for v in want) < 1e-9
    counts = {}
    for o, _ in pairs:
        if o is not None:
            counts[o] = counts.get(o, 0) + 1
    hub = min(k for k, v in counts.items() if v == max(counts.values()))
    hops = {r.airport: r.hops for r in network.hub_hop_distance(flights).collect()}
    assert hops == brute_hops(pairs, hub)
