"""The versioned flight store and the reports that follow deliveries, aircraft and contradictions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flightlens.operators import cleaning, deliveries, quality, rotations, trends
from flightlens.plans import store
from flightlens.sources import landing, versions

DAY = datetime.datetime(2001, 1, 1)
PLAIN = dict(Year="2000", Month="1", DayofMonth="3", DayOfWeek="1", UniqueCarrier="XX", Cancelled="0", Diverted="0", Distance="100")


def lines(spark, rows):
    """Landed lines of the year 2000; ``sent`` is the number of days until delivery."""
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'ingest_ts' else 'string'}" for c in landing.RAW_COLUMNS)
    full = [PLAIN | {"source_file": "2000.csv", "ingest_ts": DAY + datetime.timedelta(r.get("sent", 0))} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in landing.RAW_COLUMNS) for r in full], schema)


def test_readers_keep_the_old_version_until_a_refresh_ends(spark, tmp_path, monkeypatch):
    tables = str(tmp_path)
    first = lines(spark, [dict(FlightNum="1", ArrDelay="5"), dict(FlightNum="1", ArrDelay="5"), dict(FlightNum="2", ArrDelay="12a")])
    first.write.parquet(f"{tables}/ontime_rows.parquet")
    root = store.flight_store(spark, tables)
    assert [tuple(r) for r in store.refresh_flight_store(spark, tables).collect()] == [(2000, 3, 1, 1, 0, 1)]
    number = versions.last_publication(spark, root).number
    store.refresh_flight_store(spark, tables)
    assert versions.last_publication(spark, root).number == number

    lines(spark, [dict(FlightNum="1", ArrDelay="9", sent=4)]).write.mode("append").parquet(f"{tables}/ontime_rows.parquet")
    with monkeypatch.context() as stopped:
        stopped.setattr(trends, "yearly_summary", lambda flights: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh_flight_store(spark, tables)
    assert [r.ArrDelay for r in versions.read_current(spark, root, "flights").collect()] == [5.0]
    assert [tuple(r) for r in store.refresh_flight_store(spark, tables).collect()] == [(2000, 4, 1, 1, 1, 1)]
    assert [r.ArrDelay for r in versions.read_current(spark, root, "flights").collect()] == [9.0]
    assert [r.bad_columns for r in versions.read_current(spark, root, "quarantined").collect()] == [["ArrDelay"]]


def test_history_equals_corrections_on_every_prefix(spark):
    rows = [dict(FlightNum=str(k % 7), ArrDelay=str(3 * k % 11), Cancelled=str(k % 2), sent=k // 6) for k in range(40)]
    raw = lines(spark, rows + rows[:3] + [dict(FlightNum="9", ArrDelay="NaN", sent=2)])
    for row in deliveries.report_history(raw).collect():
        known = landing.typed_flights(cleaning.latest_versions(raw.where(F.col("ingest_ts") <= F.lit(row.ingest_ts)))).collect()
        delays = [f.ArrDelay for f in known if f.ArrDelay == f.ArrDelay]
        assert (row.flights, row.cancelled) == (len(known), sum(f.Cancelled for f in known))
        assert row.avg_arr_delay == pytest.approx(sum(delays) / len(delays))


def test_knock_on_delays_with_ties(spark):
    leg = lambda tail, at, origin, dest, dep, arr, **more: dict(
        TailNum=tail, CRSDepTime=at, Origin=origin, Dest=dest, DepDelay=dep, ArrDelay=arr, FlightNum=f"{tail}{at}{origin}{dest}", **more
    )
    rows = [
        leg("N1", "900", "A", "B", "0", "20"), leg("N1", "900", "C", "B", "0", "3"), leg("N1", "900", "D", "E", "0", "99"),
        leg("N1", "1200", "B", "A", "15", "1"), leg("N1", "1500", "B", "A", "30", "1"),
        leg("N2", "900", "A", "B", "0", "14", source_file="1999.csv"), leg("N2", "1000", "B", "A", "40", "40"),
        leg("N2", "1000", "B", "A", "40", "40", DayofMonth="4"), leg("NA", "1100", "B", "A", "40", "40"),
    ]
    periods = spark.createDataFrame([(1999,), (2000,), (2001,), (None,)], "period int")
    found = {r[0]: tuple(r)[1:] for r in rotations.knock_on_delays(lines(spark, rows), periods).collect()}
    assert found == {1999: (1, 0, 0, 0), 2000: (7, 2, 2, 1), 2001: (0, 0, 0, 0), None: (0, 0, 0, 0)}


def test_contradictions_are_counted_and_named(spark):
    times = dict(ArrDelay="10", DepDelay="4", ActualElapsedTime="66", CRSElapsedTime="60", TaxiOut="6", AirTime="50", TaxiIn="10")
    rows = [
        times, times | dict(DayOfWeek="2", ArrDelay="11"), times | dict(Month="2", DayofMonth="30"), times | dict(AirTime="50.4"),
        dict(Cancelled="1", ArrTime="900"), dict(Cancelled="1", ArrTime="NA", Year="NA"),
    ]
    judged = quality.judged_lines(lines(spark, rows))
    assert {r.rule: (r.checked, r.failed) for r in quality.cross_field_audit(judged).collect()} == {
        "weekday": (5, 2), "elapsed": (4, 1), "air": (4, 0), "causes": (0, 0), "cancelled": (2, 1),
    }
    assert sorted(r.broken_rules for r in quality.contradictory_lines(judged).collect()) == [["cancelled"], ["weekday"], ["weekday", "elapsed"]]


def test_years_without_flights_are_reported(spark):
    flights = landing.typed_flights(lines(spark, [dict(FlightNum="1", ArrDelay="5")]))
    found = {r.period: (r.flights, r.cancelled_sum, r.avg_arr_delay) for r in trends.yearly_summary(flights, [1999, 2000]).collect()}
    assert found == {1999: (0, None, None), 2000: (1, 0, 5.0)}


def test_repeated_flights_are_set_apart_before_any_field_is_read(spark, tmp_path, monkeypatch):
    lines(spark, [dict(FlightNum="1"), dict(FlightNum="1", ArrDelay="x", sent=1)]).write.parquet(f"{tmp_path}/ontime_rows.parquet")
    plans, split = [], cleaning.split_by_repeats
    monkeypatch.setattr(cleaning, "split_by_repeats", lambda raw, *key: plans.append(raw._jdf.queryExecution().toString()) or split(raw, *key))
    assert [tuple(r) for r in store.refresh_flight_store(spark, str(tmp_path)).collect()] == [(2000, 2, 1, 0, 0, 1)]
    assert len(plans) == 1 and "bad_columns" not in plans[0]
