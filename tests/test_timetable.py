"""Flights in the air and journeys take a fixed number of shuffles, however long they are."""

from __future__ import annotations

from flightlens.operators import timetable
from tests.test_flight_store import lines


def test_flights_in_air_are_shuffled_once(spark):
    rows = [
        dict(Origin="A", CRSDepTime="2330", DepDelay="0", ActualElapsedTime="90"),
        dict(Origin="A", CRSDepTime="2300", DepDelay="0", ActualElapsedTime="30"),
    ]
    found = timetable.flights_in_air(lines(spark, rows))
    assert [(r.hour.day, r.hour.hour, r.flights, r.peak) for r in found.orderBy("hour").collect()] == [(3, 23, 2, 1), (4, 0, 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_a_long_journey_takes_no_more_jobs_than_a_short_one(spark):
    """Every airport of a chain of legs is found; the legs are not joined once per connection."""
    rows = [dict(Origin=f"P{k}", Dest=f"P{k + 1}", CRSDepTime=f"{k + 1}00", CRSArrTime=f"{k + 1}30", CRSElapsedTime="30") for k in range(12)]
    late = dict(Origin="P3", Dest="P9", CRSDepTime="200", CRSArrTime="230", CRSElapsedTime="30")
    spark.sparkContext.setJobGroup("journey", "one long journey")
    found = timetable.earliest_arrivals(lines(spark, [*rows, late]), "P0").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("journey")
    spark.sparkContext.setJobGroup("", "")
    assert {r.airport: (r.arrival.hour, r.arrival.minute) for r in found} == {f"P{k + 1}": (k + 1, 30) for k in range(12)}
    assert len(jobs) <= 4
