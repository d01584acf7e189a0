"""Operators on the hand-checked fixture, against values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightlens.operators import cleaning, geography, quality, trends
from flightlens.sources import landing
from tests.fixture_data import HEADER, YEAR_FILES, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    return write_fixture(tmp_path_factory.mktemp("fixture"))


@pytest.fixture(scope="module")
def raw(spark, fixture_dir):
    return landing.scan_yearly_csv(spark, str(fixture_dir), [1987, 1988, 1989], typed=False)


@pytest.fixture(scope="module")
def flights(raw):
    return landing.typed_flights_from_any(raw)


@pytest.fixture(scope="module")
def airports(spark, fixture_dir):
    return landing.scan_airports_csv(spark, str(fixture_dir / "airports.csv"))


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_typed_scan_tags_the_file_year(flights):
    rows = flights.orderBy("FlightNum").collect()
    assert [r.period for r in rows] == [1987] * 4 + [1988] * 4 + [1989] * 2
    assert rows[9].Year is None and rows[9].Cancelled is None
    assert math.isnan(rows[1].DepDelay)
    assert rows[7].Origin is None


def test_yearly_metrics(flights):
    s = {r.period: r for r in trends.yearly_summary(flights).collect()}
    assert [s[y].flights for y in (1987, 1988, 1989)] == [4, 4, 2]
    assert s[1987].avg_arr_delay == pytest.approx(20 / 3)
    assert s[1988].avg_arr_delay == pytest.approx(40 / 3)
    assert s[1989].avg_arr_delay == pytest.approx(5)
    assert s[1987].avg_distance == pytest.approx(5300 / 3)
    assert [s[y].cancelled_sum for y in (1987, 1988, 1989)] == [1, 0, 0]
    assert [s[y].diverted for y in (1987, 1988, 1989)] == [0, 1, 0]
    assert [s[y].diverted_pct for y in (1987, 1988, 1989)] == [0, 25, 0]
    assert [s[y].cancelled_pct for y in (1987, 1988, 1989)] == [25, 0, 0]
    assert [s[y].total_arr_delay for y in (1987, 1988, 1989)] == [20, 40, 10]


def test_state_roll_ups(flights, airports):
    origin = by_key(geography.flights_by_origin_state(flights, airports), "state", "flights")
    dest = by_key(geography.flights_by_dest_state(flights, airports), "state", "flights")
    assert origin == {"CA": 4, "NY": 2, "NA": 1, None: 1}
    assert dest == {"CA": 5, "NY": 2, "NA": 1, None: 1}
    avg = by_key(geography.avg_arr_delay_by_state(flights, airports), "state", "avg_arr_delay")
    assert avg == {"CA": 12, "NY": 6, "NA": 10, None: 4}


def test_cumulative_flights_fill_years_without_flights(flights, airports):
    rows = geography.cumulative_state_flights(flights, airports).collect()
    got = {(r.state, r.period): r.cumulative_flights for r in rows}
    assert got == {
        ("CA", 1987): 2, ("CA", 1988): 4, ("CA", 1989): 4,
        ("NY", 1987): 1, ("NY", 1988): 1, ("NY", 1989): 2,
        ("NA", 1988): 1, ("NA", 1989): 1,
        (None, 1989): 1,
    }


def test_state_delay_index(flights, airports):
    got = by_key(geography.state_delay_index(flights, airports), "state", "delay_index")
    assert got["CA"] == pytest.approx(0.6)
    assert got["NY"] == pytest.approx(0.275)
    assert got["NA"] == pytest.approx(0.125)
    assert got[None] == pytest.approx(0.1)
    assert "IL" not in got


def test_cleaning(raw, flights):
    kept = cleaning.drop_null_rows(flights)
    assert sorted(r.FlightNum for r in kept.collect()) == [1, 2, 5, 7, 9]
    typed_all_columns = landing.typed_flights_from_any(raw).withColumn("CancellationCode", F.col("Year"))
    sparse = cleaning.drop_null_rows(typed_all_columns, typed_all_columns.columns)
    assert sparse.count() == 5
    subset = cleaning.drop_null_subset(flights, ["ArrDelay"])
    assert sorted(r.FlightNum for r in subset.collect()) == [1, 2, 4, 5, 7, 8, 9, 10]


def test_flights_per_airport_null_key_counts_zero(flights):
    rows = geography.flights_per_airport(flights).collect()
    assert len(rows) == 9
    assert [(r.period, r.flights) for r in rows if r.airport is None] == [(1988, 0)]


def test_profiles(raw):
    nulls = {(r.period, r.column_name): r.null_count for r in quality.null_profile(raw).collect()}
    ones = {k for k, v in nulls.items() if v}
    assert ones == {
        (1987, "ArrDelay"), (1987, "DepDelay"), (1987, "Distance"),
        (1988, "ArrDelay"), (1988, "Origin"),
        (1989, "Year"), (1989, "Cancelled"), (1989, "Diverted"),
    }
    assert all(v == 1 for k, v in nulls.items() if k in ones)
    assert len(nulls) == 27
    nans = by_key(quality.nan_profile(raw), "column_name", "nan_count")
    assert nans["DepDelay"] == 1 and sum(nans.values()) == 1


def test_yearly_extremes(flights):
    got = {r.metric: (r.min_value, r.max_value) for r in trends.yearly_extremes(flights).collect()}
    assert got["flights"] == (2, 4)
    assert got["avg_arr_delay"] == pytest.approx((5, 40 / 3))


def test_variants(spark, tmp_path):
    """Odd years: header only, all-null delay, negative and zero totals, flags 1.0 and 2, junk."""
    files = {
        1990: [],
        1991: ["1991,1,1,NA,1,LAX,SFO,2,1.0,NA,2", "1991,1,2,NA,1,LAX,SFO,3,2,NA,1.0"],
        1992: ["1992,1,3,-5,1,LAX,SFO,12a,0,NA,0", "1992,1,4,5,1,SFO,LAX, 7,0,NA,0"],
    }
    folder = write_fixture(tmp_path / "variants", files)
    flights = landing.scan_yearly_csv(spark, str(folder), [1990, 1991, 1992])
    airports = landing.scan_airports_csv(spark, str(folder / "airports.csv"))
    s = {r.period: r for r in trends.yearly_summary(flights).collect()}
    assert 1990 not in s
    assert s[1991].avg_arr_delay is None and s[1991].total_arr_delay is None
    assert s[1991].avg_distance == 2.5 and s[1991].rounded_distance == 2
    assert s[1991].cancelled_sum == 3 and s[1991].cancelled == 1 and s[1991].diverted == 1
    assert s[1992].total_arr_delay == 0 and s[1992].avg_distance == 7
    index = by_key(geography.state_delay_index(flights, airports), "state", "delay_index")
    assert index == {"CA": 0.0}


def test_repeated_iata_multiplies_joined_rows(spark, flights):
    airports = spark.createDataFrame([("LAX", "CA"), ("LAX", "NV"), ("SFO", "CA")], "iata string, state string")
    got = by_key(geography.flights_by_origin_state(flights, airports), "state", "flights")
    assert got == {"CA": 4, "NV": 3}
    dup = geography.duplicate_airport_codes(airports).collect()
    assert [(r.iata, r.copies, r.states) for r in dup] == [("LAX", 2, 2)]


def test_reordered_header_binds_by_name(spark, tmp_path):
    columns = HEADER.split(",")
    order = list(reversed(range(len(columns))))
    swapped = {1988: [",".join(line.split(",")[i] for i in order) for line in YEAR_FILES[1988]]}
    folder = write_fixture(tmp_path / "reordered", {1987: YEAR_FILES[1987]})
    write_fixture(folder, swapped, ",".join(columns[i] for i in order))
    flights = landing.scan_yearly_csv(spark, str(folder), [1987, 1988])
    got = {r.FlightNum: (r.Origin, r.ArrDelay) for r in flights.where("period = 1988").collect()}
    assert got == {5: ("LAX", 30.0), 6: ("LAX", None), 7: ("XNA", 10.0), 8: (None, 0.0)}


def test_select_columns_matches_names_case_insensitively_and_keeps_repeats(flights):
    df = cleaning.select_columns(flights, ["origin", "Origin", "arrdelay"])
    assert df.columns == ["Origin", "Origin", "ArrDelay"]
    assert df.count() == flights.count()


def test_nan_profile_for_one_year(raw):
    assert by_key(quality.nan_profile(raw, 1988), "column_name", "nan_count")["DepDelay"] == 0
    assert by_key(quality.nan_profile(raw, 1987), "column_name", "nan_count")["DepDelay"] == 1


def test_column_head_orders_with_nulls_last(flights):
    head = [r.ArrDelay for r in quality.column_head(flights, "ArrDelay", 1987, 3).collect()]
    assert head == [-4.0, 10.0, 14.0]
    everything = [r.ArrDelay for r in quality.column_head(flights, "ArrDelay", 1988, 10).collect()]
    assert everything == [0.0, 10.0, 30.0, None]


def test_filter_flag_on_cancellations(flights):
    assert [r.FlightNum for r in cleaning.filter_flag(flights, "Cancelled").collect()] == [3]


def test_year_without_some_columns_reads_them_as_null(spark, tmp_path):
    folder = write_fixture(tmp_path / "narrow", {1987: YEAR_FILES[1987]})
    (folder / "1990.csv").write_text("Year,FlightNum,ArrDelay,Origin,Dest\n1990,11,7,LAX,SFO\n")
    flights = landing.scan_yearly_csv(spark, str(folder), [1987, 1990])
    row = flights.where("period = 1990").first()
    assert (row.FlightNum, row.ArrDelay, row.Origin, row.Dest) == (11, 7.0, "LAX", "SFO")
    assert row.Cancelled is None and row.Diverted is None and row.Distance is None
    assert flights.where("period = 1987").count() == 4
