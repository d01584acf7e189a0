"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.sources.sinks import cut_lineage


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component
    is its smallest node.

    Alternating star contraction: every node hands its larger neighbours,
    then its smaller ones, to the smallest node around it.  The graph turns
    into stars in a number of rounds that grows with the logarithm of its
    size.  Each round is a grouped minimum (combined before the shuffle) and
    a join, so no node's neighbourhood is ever gathered in one place.  Every
    round is checkpointed; only a count and a checksum reach the driver.
    """
    pairs = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        large = (
            both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        small = (
            large.join(_smallest_neighbour(large), "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
            .select("p.a", "p.b")
            .where("a <> b")
            .distinct()
        )
        pairs = cut_lineage(small)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
