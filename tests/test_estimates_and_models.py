"""Sketch error bounds, sample size, and held-out model quality."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from flightlens.operators import estimates
from flightlens.plans.estimates import sample_flights_by_period
from flightlens.sources import landing


def test_quantiles_within_rank_error(spark, data_root):
    flights = landing.read_typed_flights(spark, f"{data_root}/odd")
    got = estimates.arr_delay_quantiles(flights).collect()
    values = {}
    for r in flights.where(F.col("ArrDelay").isNotNull() & ~F.isnan("ArrDelay")).select("period", "ArrDelay").collect():
        values.setdefault(r.period, []).append(r.ArrDelay)
    assert {r.period for r in got} == set(values)
    for r in got:
        v = np.sort(values[r.period])
        n = len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_routes_and_busiest_origins(spark, data_root):
    flights = landing.read_typed_flights(spark, f"{data_root}/odd")
    exact = {
        r.period: r.n
        for r in flights.where("Origin IS NOT NULL AND Dest IS NOT NULL")
        .groupBy("period").agg(F.count_distinct("Origin", "Dest").alias("n")).collect()
    }
    for r in estimates.distinct_routes(flights).collect():
        assert abs(r.routes - exact[r.period]) <= 0.1 * exact[r.period]
    lines = {r.period: r["count"] for r in flights.groupBy("period").count().collect()}
    counts = {(r.period, r.Origin): r["count"] for r in flights.where("Origin IS NOT NULL").groupBy("period", "Origin").count().collect()}
    got = {(r.period, r.airport): r.est_flights for r in estimates.busiest_origins(flights).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * lines[k[0]]} <= got.keys()
    assert all(v >= 0.005 * lines[k[0]] and abs(v - counts[k]) <= 0.001 * lines[k[0]] for k, v in got.items())


def test_sample_size_and_repeatability(spark, data_root):
    tables = f"{data_root}/sf0.01"
    flights = landing.read_typed_flights(spark, tables)
    lines = {r.period: r["count"] for r in flights.groupBy("period").count().collect()}
    first = sample_flights_by_period(spark, tables, 0.01, 5).collect()
    for p, n in lines.items():
        assert abs(sum(r.period == p for r in first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        again = sample_flights_by_period(spark, tables, 0.01, 5)
        assert sorted(map(str, first)) == sorted(map(str, again.collect()))
        assert again.exceptAll(flights).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
