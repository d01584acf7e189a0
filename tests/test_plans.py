"""Plan shape: built-in expressions only, one scan per report, pruned reads,
and the lookup broadcast into the flight join."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from flightlens.operators import estimates, geography, quality, trends
from flightlens.sources import landing


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


@pytest.fixture(scope="module")
def flights(spark, data_root):
    return landing.read_typed_flights(spark, f"{data_root}/sf0.001")


def test_yearly_summary_is_one_scan_without_python(flights):
    text = plan_text(trends.yearly_summary(flights))
    assert "Python" not in text
    assert scans(text) == 1


def test_reports_read_only_the_columns_they_use(flights):
    text = plan_text(trends.avg_arr_delay_per_year(flights))
    assert "ArrDelay" in text and "TailNum" not in text and "DepDelay" not in text


def test_flight_join_broadcasts_the_lookup(spark, data_root, flights):
    airports = landing.read_airports(spark, f"{data_root}/sf0.001")
    text = plan_text(geography.join_airport_state(flights, airports))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_state_roll_up_aggregates_before_the_join(spark, data_root, flights):
    airports = landing.read_airports(spark, f"{data_root}/sf0.001")
    df = geography.flights_by_origin_state(flights, airports)
    text = plan_text(df, "extended")
    optimized = text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]
    join_at = optimized.index("Join Inner")
    assert "Aggregate" in optimized[join_at:], "per-airport counts should sit below the join"


def test_null_profile_scans_once(spark, data_root):
    raw = landing.read_ontime_rows(spark, f"{data_root}/sf0.001")
    text = plan_text(quality.null_profile(raw))
    assert scans(text) == 1 and "Python" not in text


def test_busiest_origins_scan_once(flights):
    assert scans(plan_text(estimates.busiest_origins(flights))) == 1
