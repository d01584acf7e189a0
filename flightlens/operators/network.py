"""The route network: connected parts, random-walk ranking and hop distances.

The graph is built from the flights by aggregation, so its size is the
number of distinct routes, not of flights.  Each algorithm is a loop of
DataFrame joins and aggregates.  Every step's result is checkpointed to the
shared checkpoint folder, which cuts the lineage (a lost executor recomputes
one step, not the whole loop) and keeps plans from growing with the loop.
Only scalars (a change count, a total) come back to the driver per step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sources.sinks import cut_lineage


def _session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def route_pairs(flights: DataFrame) -> DataFrame:
    """Lines per (Origin, Dest) pair, null codes included.

    The single pass over the flights: edges and vertices both come from
    this aggregate, whose size is bounded by the number of airport pairs.
    It is checkpointed so that both branches read it instead of the flights.
    """
    return cut_lineage(
        flights.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
            F.count(F.lit(1)).alias("w")
        )
    )


def route_edges(pairs: DataFrame) -> DataFrame:
    """Directed routes (src, dst, w) between two known codes."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def airport_vertices(pairs: DataFrame) -> DataFrame:
    """Every non-null origin or destination code, once."""
    return (
        pairs.select(F.col("src").alias("v"))
        .unionByName(pairs.select(F.col("dst").alias("v")))
        .where(F.col("v").isNotNull())
        .distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def route_components(flights: DataFrame) -> DataFrame:
    """Label every airport with the smallest code of its connected part.

    Min-label propagation with pointer jumping: each step a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only shrink and always name a vertex of the same part, so
    the loop ends when no label changes.  String order is code-point order.
    """
    pairs = route_pairs(flights)
    routes = route_edges(pairs).select("src", "dst")
    links = _cut(
        routes.unionByName(routes.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _cut(airport_vertices(pairs).select("v", F.col("v").alias("label")))
    while True:
        offers = links.join(labels, links["src"] == labels["v"]).select(
            links["dst"].alias("v"), labels["label"].alias("offer")
        )
        best = (
            labels.select("v", F.col("label").alias("offer"))
            .unionByName(offers)
            .groupBy("v")
            .agg(F.min("offer").alias("best"))
        )
        hop = best.alias("a").join(best.alias("b"), F.col("a.best") == F.col("b.v"), "left").select(
            F.col("a.v").alias("v"), F.least(F.col("a.best"), F.coalesce(F.col("b.best"), F.col("a.best"))).alias("best")
        )
        step = _cut(
            hop.join(labels, "v").select("v", F.col("best").alias("label"), (F.col("best") != F.col("label")).alias("moved"))
        )
        labels = step.select("v", "label")
        if step.where("moved").limit(1).count() == 0:
            break
    return labels.select(F.col("v").alias("airport"), F.col("label").alias("component"))


def airport_rank(
    flights: DataFrame, damping: float = 0.85, tol: float = 1e-10
) -> DataFrame:
    """Damped random-walk rank weighted by flight counts (PageRank).

    rank(v) = (1 - d) / N + d * (sum of rank(u) * w(u, v) / W(u) over routes
    into v + the rank of airports with no outgoing route spread evenly).
    Power iteration stops when the L1 change falls below ``tol``.
    """
    pairs = route_pairs(flights)
    edges = route_edges(pairs).where(F.col("src") != F.col("dst"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    transitions = _cut(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    vertices = airport_vertices(pairs)
    nodes = _cut(
        vertices.join(out_w.select(F.col("src").alias("v"), F.lit(False).alias("dangling")), "v", "left")
        .select("v", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("v").alias("airport"), F.lit(0.0).alias("rank"))
    ranks = _cut(nodes.select("v", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        incoming = (
            transitions.join(ranks.select(F.col("v").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("flow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = _cut(
            ranks.join(incoming, "v", "left").select(
                "v",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            )
        )
        change, dangling_mass = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("v", "dangling", "rank")
        if change < tol:
            break
    return ranks.select(F.col("v").alias("airport"), "rank")


def busiest_origin(pairs: DataFrame) -> DataFrame:
    """One row: the origin with the most lines of ``route_pairs``, ties to the smallest code."""
    counts = pairs.where(F.col("src").isNotNull()).groupBy("src").agg(F.sum("w").alias("n"))
    return counts.orderBy(F.desc("n"), F.col("src").cast("binary")).limit(1).select(F.col("src").alias("airport"))


def hub_hop_distance(flights: DataFrame, hub: str | None = None) -> DataFrame:
    """Fewest flight legs from the hub (default: the busiest origin) to each airport.

    Breadth-first search: each step follows the routes out of the newest
    frontier and keeps airports not reached before.  Unreachable airports
    are absent.
    """
    spark = _session(flights)
    pairs = route_pairs(flights)
    legs = _cut(route_edges(pairs).select("src", "dst").where(F.col("src") != F.col("dst")))
    if hub is None:
        first = busiest_origin(pairs).first()
        if first is None:
            return spark.createDataFrame([], "airport string, hops int")
        hub = first[0]
    reached = _cut(spark.createDataFrame([(hub, 0)], "airport string, hops int"))
    frontier = reached
    for step in count(1):
        nxt = (
            frontier.join(legs, frontier["airport"] == legs["src"])
            .select(legs["dst"].alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(step).alias("hops"))
        )
        frontier = _cut(nxt)
        if frontier.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(frontier))
    return reached


def bridges(links: Iterable[tuple[str, str]]) -> list[tuple[str, str, int]]:
    """The links of an undirected graph that no other chain of links replaces,
    each with the size of the smaller of the two groups it holds together.

    A link of the depth-first tree is such a bridge when nothing below it links
    back above it.  ``links`` names every pair once.
    """
    near = defaultdict(list)
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    found = []
    order, above = {}, {}
    for root in near:
        tree, waiting = [], [(root, None)]
        while waiting:
            airport, source = waiting.pop()
            if airport not in order:
                order[airport], above[airport] = len(order), source
                tree.append(airport)
                waiting += [(other, airport) for other in near[airport] if other not in order]
        reach, size = {}, {}
        for airport in reversed(tree):
            below = [other for other in near[airport] if above[other] == airport]
            back = [order[other] for other in near[airport] if other != above[airport]]
            reach[airport] = min([order[airport], *back, *(reach[other] for other in below)])
            size[airport] = 1 + sum(size[other] for other in below)
        for airport in tree[1:]:
            if reach[airport] == order[airport]:
                pair = sorted((airport, above[airport]))
                found.append((*pair, min(size[airport], len(tree) - size[airport])))
    return found


def critical_links(flights: DataFrame) -> DataFrame:
    """Per file year, the links whose loss would cut airports off, and how many.

    The flights are reduced to distinct airport pairs first.  A year's network
    then has a few thousand links however many flights there are, so one task
    takes a year.
    """
    pair = F.least("Origin", "Dest").alias("a"), F.greatest("Origin", "Dest").alias("b")
    links = flights.where("period is not null and Origin <> Dest").select("period", *pair).distinct()

    def of_year(year: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(bridges(zip(year["a"], year["b"])), columns=["airport_a", "airport_b", "cut_off"])
        return found.assign(period=year["period"].iloc[0])[["period", *found.columns]]

    return links.groupBy("period").applyInPandas(of_year, "period int, airport_a string, airport_b string, cut_off long")
