"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from flightlens.plans import airports, breakdowns, ingest, movements, payloads, quality, store, trends
from flightlens.streaming import jobs as streaming
from tests.compare import assert_same_rows, run_sql

CASES = [
    (ingest.ingest_flight_files, ingest.INGEST_FLIGHT_FILES_SQL),
    (ingest.ingest_airports, ingest.INGEST_AIRPORTS_SQL),
    (ingest.drop_unused_columns, ingest.DROP_UNUSED_COLUMNS_SQL),
    (ingest.select_columns, ingest.SELECT_COLUMNS_SQL),
    (ingest.filter_flag_rows, ingest.FILTER_FLAG_ROWS_SQL),
    (ingest.drop_null_rows, ingest.DROP_NULL_ROWS_SQL),
    (ingest.drop_null_subset, ingest.DROP_NULL_SUBSET_SQL),
    (ingest.dedupe_flight_rows, ingest.DEDUPE_FLIGHT_ROWS_SQL),
    (ingest.upsert_flight_corrections, ingest.UPSERT_FLIGHT_CORRECTIONS_SQL),
    (ingest.quarantine_bad_rows, ingest.QUARANTINE_BAD_ROWS_SQL),
    (ingest.export_flights_csv, ingest.EXPORT_FLIGHTS_CSV_SQL),
    (ingest.landing_file_manifest, ingest.LANDING_FILE_MANIFEST_SQL),
    (trends.flight_count_trend, trends.FLIGHT_COUNT_TREND_SQL),
    (trends.arr_delay_trend, trends.ARR_DELAY_TREND_SQL),
    (trends.distance_trend, trends.DISTANCE_TREND_SQL),
    (trends.cancelled_trend, trends.CANCELLED_TREND_SQL),
    (trends.diverted_trend, trends.DIVERTED_TREND_SQL),
    (trends.diverted_share_trend, trends.DIVERTED_SHARE_TREND_SQL),
    (trends.cancelled_share_trend, trends.CANCELLED_SHARE_TREND_SQL),
    (trends.total_arr_delay_trend, trends.TOTAL_ARR_DELAY_TREND_SQL),
    (trends.yearly_peaks, trends.YEARLY_PEAKS_SQL),
    (trends.yearly_summary, trends.YEARLY_SUMMARY_SQL),
    (trends.clean_yearly_summary, trends.CLEAN_YEARLY_SUMMARY_SQL),
    (trends.arr_delay_trend_line, trends.ARR_DELAY_TREND_LINE_SQL),
    (airports.flights_per_airport, airports.FLIGHTS_PER_AIRPORT_SQL),
    (airports.join_airport_state, airports.JOIN_AIRPORT_STATE_SQL),
    (airports.origin_state_flights, airports.ORIGIN_STATE_FLIGHTS_SQL),
    (airports.dest_state_flights, airports.DEST_STATE_FLIGHTS_SQL),
    (airports.cumulative_state_flights, airports.CUMULATIVE_STATE_FLIGHTS_SQL),
    (airports.state_delay_index, airports.STATE_DELAY_INDEX_SQL),
    (airports.avg_arr_delay_by_origin_state, airports.AVG_ARR_DELAY_BY_ORIGIN_STATE_SQL),
    (airports.avg_arr_delay_by_dest_state, airports.AVG_ARR_DELAY_BY_DEST_STATE_SQL),
    (airports.state_year_flights, airports.STATE_YEAR_FLIGHTS_SQL),
    (airports.airport_year_report, airports.AIRPORT_YEAR_REPORT_SQL),
    (airports.route_year_flights, airports.ROUTE_YEAR_FLIGHTS_SQL),
    (airports.top_origin_airports, airports.TOP_ORIGIN_AIRPORTS_SQL),
    (airports.top_dest_airports, airports.TOP_DEST_AIRPORTS_SQL),
    (airports.unknown_airport_codes, airports.UNKNOWN_AIRPORT_CODES_SQL),
    (airports.duplicate_airport_codes, airports.DUPLICATE_AIRPORT_CODES_SQL),
    (airports.airports_without_flights, airports.AIRPORTS_WITHOUT_FLIGHTS_SQL),
    (quality.null_values_report, quality.NULL_VALUES_REPORT_SQL),
    (quality.null_count_vs_total, quality.NULL_COUNT_VS_TOTAL_SQL),
    (quality.nan_profile, quality.NAN_PROFILE_SQL),
    (quality.column_head, quality.COLUMN_HEAD_SQL),
    (quality.junk_value_profile, quality.JUNK_VALUE_PROFILE_SQL),
    (quality.flag_value_counts, quality.FLAG_VALUE_COUNTS_SQL),
    (quality.late_rows_by_period, quality.LATE_ROWS_BY_PERIOD_SQL),
    (payloads.verify_payload_roundtrip, payloads.VERIFY_PAYLOAD_ROUNDTRIP_SQL),
    (breakdowns.carrier_year_report, breakdowns.CARRIER_YEAR_REPORT_SQL),
    (breakdowns.monthly_delay_profile, breakdowns.MONTHLY_DELAY_PROFILE_SQL),
    (breakdowns.delay_cause_minutes, breakdowns.DELAY_CAUSE_MINUTES_SQL),
    (breakdowns.cancellation_code_counts, breakdowns.CANCELLATION_CODE_COUNTS_SQL),
    (breakdowns.route_delay_trend, breakdowns.ROUTE_DELAY_TREND_SQL),
    (breakdowns.carrier_share_by_airport, breakdowns.CARRIER_SHARE_BY_AIRPORT_SQL),
    (breakdowns.delay_propagation, breakdowns.DELAY_PROPAGATION_SQL),
    (store.refresh_flight_store, store.REFRESH_FLIGHT_STORE_SQL),
    (store.report_history, store.REPORT_HISTORY_SQL),
    (store.cleaned_report_book, store.CLEANED_REPORT_BOOK_SQL),
    (quality.cross_field_audit, quality.CROSS_FIELD_AUDIT_SQL),
    (movements.knock_on_delays, movements.KNOCK_ON_DELAYS_SQL),
    (movements.flights_in_air, movements.FLIGHTS_IN_AIR_SQL),
    (movements.best_times_to_fly, movements.BEST_TIMES_TO_FLY_SQL),
    (movements.earliest_arrivals, movements.EARLIEST_ARRIVALS_SQL),
    (airports.conform_airport_codes, airports.CONFORM_AIRPORT_CODES_SQL),
    (airports.nearest_alternative_airports, airports.NEAREST_ALTERNATIVE_AIRPORTS_SQL),
    (streaming.stream_ingest_flight_files, streaming.STREAM_INGEST_FLIGHT_FILES_SQL),
    (streaming.stream_yearly_counts, streaming.STREAM_YEARLY_COUNTS_SQL),
    (streaming.stream_origin_state_flights, streaming.STREAM_ORIGIN_STATE_FLIGHTS_SQL),
    (streaming.stream_null_profile, streaming.STREAM_NULL_PROFILE_SQL),
    (streaming.stream_dedupe_flight_rows, streaming.STREAM_DEDUPE_FLIGHT_ROWS_SQL),
    (streaming.stream_upsert_corrections, streaming.STREAM_UPSERT_CORRECTIONS_SQL),
    (streaming.stream_landing_volume, streaming.STREAM_LANDING_VOLUME_SQL),
]

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql):
    tables_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    columns, rows = run_sql(tables_dir, sql)
    assert_same_rows(job(spark, tables_dir), columns, rows)
